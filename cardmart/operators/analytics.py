"""Analytics over the reports: overview, histories, leaderboards, cards,
extremes, debuts and landmarks.

Aggregates are partial-then-final (map-side combine).  Joins of matches to
events pre-aggregate both sides to one row per event first, so a popular
event repeated across many fetches never multiplies rows.  Leaderboards use
``orderBy().limit()``, which Spark plans as a distributed top-k.  Per-group
"first row by an ordering" uses ``min_by`` over an ordering struct, which
also combines map-side, so no group is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import format_count, format_mmss, location_label, ws_trim
from .facts import growing

MATCH_KEYS = ["event_name", "event_year", "match_number"]
DEBUT_PHRASES = ("ladder", "tables ladders and chairs", "steel cage")


def _asc_nulls_last(*cols: Column | str) -> list[Column]:
    """Ordering-struct fields that sort each column ascending with NULLs last."""
    out = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out.extend([c.isNull(), c])
    return out


def _first_by(key_fields: list[Column], value_cols: list[str]) -> Column:
    """The value struct of the row with the least ordering key."""
    return F.min_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(*key_fields))


def _scalar(agg_df: DataFrame) -> Column:
    """A one-row, one-column aggregate as a scalar subquery: computed once,
    then read as a constant by every row, with no join."""
    return agg_df.scalar()


def _year_int(c: str = "event_year") -> Column:
    return F.col(c).try_cast("int")


# ------------------------------------------------------------ matches x events


def _match_event_groups(matches: DataFrame) -> DataFrame:
    """Per (name, year) of the match report: counts and duration sums."""
    d = F.col("match_duration_seconds")
    return matches.groupBy("event_name", "event_year").agg(
        F.count("match_number").alias("_cnt"),
        F.min(d).alias("_min_d"),
        F.max(d).alias("_max_d"),
        F.sum(d).alias("_sum_d"),
        F.count(d).alias("_n_d"),
        F.count_if(F.col("is_championship_match")).alias("_n_champ"),
    )


def dataset_overview(matches: DataFrame, events: DataFrame) -> DataFrame:
    """One row: years covered, first year, mean attendance, matches per event
    and mean match duration over matches joined to their events.

    Matches join events on (name, year) by plain equality and repeat once per
    matching event row; each side is reduced to one row per event before the
    join, so the repeat is a multiplication, not a row copy.
    """
    m = _match_event_groups(matches)
    e = (
        events.filter(F.col("event_name").isNotNull() & F.col("event_year").isNotNull())
        .groupBy("event_name", "event_year")
        .agg(F.count(F.lit(1)).alias("_k"), F.min("event_attendance").alias("_att"))
    )
    j = m.join(growing(e), ["event_name", "event_year"], "left").select(
        "*", F.coalesce(F.col("_k"), F.lit(1)).alias("_mult")
    )
    k = F.col("_mult")
    # One aggregate pass, read as one scalar struct.
    stats = _scalar(j.agg(F.struct(
        F.avg(F.col("_cnt") * k).alias("per_event"),
        F.avg("_att").alias("attendance"),
        (F.sum(F.col("_sum_d") * k) / F.sum(F.col("_n_d") * k)).alias("duration"),
    )))
    per_event, attendance, duration = stats["per_event"], stats["attendance"], stats["duration"]
    years = matches.agg(
        F.count_distinct("event_year").alias("n_years"),
        F.min(_year_int()).cast("bigint").alias("first_year"),
    )
    return years.select(
        "n_years",
        "first_year",
        F.bround(attendance, 0).cast("bigint").alias("avg_attendance"),
        F.bround(per_event, 0).cast("bigint").alias("avg_matches_per_event"),
        F.bround(duration, 0).cast("bigint").alias("avg_duration_seconds"),
    )


def event_history(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Per (year, location, attendance): match count, shortest, longest and mean
    duration, and championship matches."""
    m = _match_event_groups(matches)
    e = (
        events.filter(F.col("event_year").isNotNull() & F.col("event_attendance").isNotNull())
        .select(
            "event_name",
            "event_year",
            location_label("event_city", "event_state", "event_country").alias("location"),
            "event_attendance",
        )
        .groupBy("event_name", "event_year", "location", "event_attendance")
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    j = m.join(growing(e), ["event_name", "event_year"], "inner")
    k = F.col("_k")
    return j.groupBy("event_year", "location", "event_attendance").agg(
        F.sum(F.col("_cnt") * k).alias("matches"),
        F.min("_min_d").alias("shortest_seconds"),
        F.max("_max_d").alias("longest_seconds"),
        (F.sum(F.col("_sum_d") * k) / F.sum(F.col("_n_d") * k)).alias("mean_seconds"),
        F.sum(F.col("_n_champ") * k).alias("championship_matches"),
    )


def matches_with_event_context(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Each match with its event's attendance, venue and location; a match
    repeats once per matching event row."""
    e = events.select(
        F.col("event_name").alias("_en"),
        F.col("event_year").alias("_ey"),
        "event_attendance",
        "event_venue",
        "event_city",
        "event_state",
        "event_country",
    )
    j = matches.join(growing(e), (matches["event_name"] == e["_en"]) & (matches["event_year"] == e["_ey"]), "left")
    return j.select(
        "event_name", "event_year", "match_number", "match_type", "title", "match_duration_seconds",
        "is_championship_match", "event_attendance", "event_venue", "event_city", "event_state", "event_country",
    )


# ---------------------------------------------------------------- match types


def match_type_summary(matches: DataFrame) -> DataFrame:
    """Per match type label: matches, shortest, longest and mean duration, title matches."""
    d = F.col("match_duration_seconds")
    return (
        matches.filter(F.col("match_type").isNotNull())
        .groupBy("match_type")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.min(d).alias("shortest_seconds"),
            F.max(d).alias("longest_seconds"),
            F.avg(d).alias("mean_seconds"),
            F.count_if(F.col("is_championship_match")).alias("championship_matches"),
        )
    )


def top_match_types(matches: DataFrame, k: int = 15) -> DataFrame:
    """The k most common match types with display-formatted durations."""
    top = match_type_summary(matches).orderBy(F.desc("matches"), F.asc("match_type")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("matches"), F.asc("match_type"))))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "match_type",
        "matches",
        format_count("matches").alias("matches_text"),
        format_mmss("shortest_seconds").alias("shortest"),
        format_mmss("longest_seconds").alias("longest"),
        format_mmss("mean_seconds").alias("mean"),
        "championship_matches",
    )


# ------------------------------------------------------------------ by year


def dated(report: DataFrame) -> DataFrame:
    """Rows with an event date and year; undated rows are future events."""
    return report.filter(F.col("event_date").isNotNull() & F.col("event_year").isNotNull())


def attendance_by_year(events: DataFrame) -> DataFrame:
    """Total attendance per year over dated events; 0 when all are NULL."""
    return dated(events).groupBy("event_year").agg(
        F.coalesce(F.sum("event_attendance"), F.lit(0)).cast("bigint").alias("total_attendance")
    )


def duration_by_year(matches: DataFrame) -> DataFrame:
    """Mean match duration per year over dated matches, in seconds and minutes."""
    return (
        dated(matches)
        .groupBy("event_year")
        .agg(F.avg("match_duration_seconds").alias("mean_seconds"))
        .select("event_year", "mean_seconds", (F.col("mean_seconds") / 60).alias("mean_minutes"))
    )


def duration_by_year_and_title(matches: DataFrame) -> DataFrame:
    """Mean minutes per year for title matches (flag true or NULL) and others."""
    d = F.col("match_duration_seconds")
    title = F.coalesce(F.col("is_championship_match"), F.lit(True))
    return dated(matches).groupBy("event_year").agg(
        (F.avg(F.when(title, d)) / 60).alias("title_minutes"),
        (F.avg(F.when(~title, d)) / 60).alias("non_title_minutes"),
    )


def duration_histogram(matches: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of dated match durations, every bin present."""
    vals = matches.filter(F.col("event_date").isNotNull() & F.col("match_duration_seconds").isNotNull()).select(
        F.col("match_duration_seconds").cast("double").alias("x")
    )
    b = _scalar(vals.agg(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"),
                                  F.count(F.lit(1)).alias("total"))))
    lo0, hi0, total = b["lo"], b["hi"], b["total"]
    lo = F.when(lo0 == hi0, lo0 - 30).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + 30).otherwise(hi0)
    width = (hi - lo) / bins
    binned = vals.select(F.least(F.floor((F.col("x") - lo) / width) + 1, F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("_n"))
    spark = matches.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).filter(total > 0)
    out = all_bins.join(counts, "bin", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return out.select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("low_seconds"),
        (lo + F.col("bin") * width).alias("high_seconds"),
        n.alias("n"),
        (F.lit(100.0) * n / total).alias("pct"),
    )


# ------------------------------------------------------------ cards and mains


def main_events(matches: DataFrame) -> DataFrame:
    """Per (name, year): the highest-numbered match, ties by least type, title, duration."""
    cols = ["event_name", "event_year", "match_number", "match_type", "title", "match_duration_seconds",
            "is_championship_match"]
    key = [-F.col("match_number"), *_asc_nulls_last("match_type", "title", "match_duration_seconds",
                                                     "is_championship_match")]
    return (
        matches.filter(F.col("event_name").isNotNull() & F.col("event_year").isNotNull()
                       & F.col("match_number").isNotNull())
        .groupBy("event_name", "event_year")
        .agg(_first_by(key, cols[2:]).alias("_m"))
        .select("event_name", "event_year", *[F.col(f"_m.{c}").alias(c) for c in cols[2:]])
    )


def card_sides(results: DataFrame) -> DataFrame:
    """Per match: sorted distinct winners and losers, each joined by ', '."""
    r = results.filter(F.col("participant_role").isin("winner", "loser"))
    r = r.select(*MATCH_KEYS, "participant_role", "wrestler_name").distinct()
    return r.groupBy(*MATCH_KEYS).agg(
        F.array_join(F.array_sort(F.collect_list(F.when(F.col("participant_role") == "winner",
                                                        F.col("wrestler_name")))), ", ").alias("winners"),
        F.array_join(F.array_sort(F.collect_list(F.when(F.col("participant_role") == "loser",
                                                        F.col("wrestler_name")))), ", ").alias("losers"),
    )


def _card_rows(matches: DataFrame) -> DataFrame:
    """Everything on a match's card but its two sides, and the numeric duration behind ``length``."""
    return matches.dropna(subset=MATCH_KEYS).select(
        *MATCH_KEYS,
        "match_type",
        format_mmss("match_duration_seconds").alias("length"),
        F.when(F.col("is_championship_match"), F.coalesce(F.col("title"), F.lit(""))).otherwise(F.lit(""))
        .alias("title"),
        "match_duration_seconds",
    )


def _with_sides(picked: DataFrame, results: DataFrame) -> DataFrame:
    """A few picked, distinct matches with the sides of their cards; no other card is built."""
    r = results.filter(F.col("participant_role").isin("winner", "loser"))
    r = r.select(*MATCH_KEYS, "participant_role", "wrestler_name")
    side = lambda role: F.array_join(F.array_sort(F.collect_set(
        F.when(F.col("participant_role") == role, F.col("wrestler_name")))), ", ")
    return picked.join(growing(r), MATCH_KEYS, "left").groupBy(*picked.columns).agg(
        side("winner").alias("winners"), side("loser").alias("losers"))


def match_cards(matches: DataFrame, results: DataFrame) -> DataFrame:
    """One display card per match row: type, sorted winners and losers, length, title."""
    sides = [F.coalesce(c, F.lit("")).alias(c) for c in ("winners", "losers")]
    return _card_rows(matches).join(growing(card_sides(results)), MATCH_KEYS, "left").select(
        *MATCH_KEYS, "match_type", *sides, "length", "title")


CARD_COLUMNS = ["event_name", "event_year", "match_number", "match_type", "winners", "losers", "length", "title"]


def attendance_extremes(events: DataFrame, matches: DataFrame, results: DataFrame) -> DataFrame:
    """The best- and worst-attended events with their main event's card."""
    e = events.filter(F.col("event_attendance").isNotNull()).select(
        "event_name",
        "event_year",
        "event_attendance",
        location_label("event_city", "event_state", "event_country").alias("location"),
        "event_venue",
    )
    cols = e.columns
    tie = _asc_nulls_last("event_year", "event_name", "location", "event_venue")
    ext = e.agg(
        _first_by([-F.col("event_attendance"), *tie], cols).alias("largest"),
        _first_by([F.col("event_attendance"), *tie], cols).alias("smallest"),
    )
    ext = ext.select(
        F.explode(F.array(
            F.struct(F.lit("largest").alias("kind"), F.col("largest").alias("e")),
            F.struct(F.lit("smallest").alias("kind"), F.col("smallest").alias("e")),
        )).alias("_x")
    ).filter(F.col("_x.e").isNotNull()).select("_x.kind", *[F.col(f"_x.e.{c}").alias(c) for c in cols])
    mains = main_events(matches).select(*MATCH_KEYS, "match_duration_seconds")
    out = _with_sides(ext.join(growing(mains), ["event_name", "event_year"], "left"), results)
    return out.select(
        "kind", "event_name", "event_year", "event_attendance", "location", "event_venue",
        "winners", "losers", format_mmss("match_duration_seconds").alias("length"),
    )


def duration_extremes(matches: DataFrame, results: DataFrame) -> DataFrame:
    """Cards of the longest match and of the shortest one above zero seconds."""
    cards = _card_rows(matches).filter(F.col("match_duration_seconds").isNotNull())
    cols = cards.columns
    tie = _asc_nulls_last("event_year", "event_name", "match_number", "match_type", "length", "title")
    d = F.col("match_duration_seconds")
    longest = cards.agg(_first_by([-d, *tie], cols).alias("e")).select(F.lit("longest").alias("kind"), "e")
    shortest = cards.filter(d > 0).agg(_first_by([d, *tie], cols).alias("e")).select(
        F.lit("shortest").alias("kind"), "e")
    both = longest.unionByName(shortest).filter(F.col("e").isNotNull()).select("kind", "e.*")
    return _with_sides(both, results).select("kind", *CARD_COLUMNS, "match_duration_seconds")


def match_type_debuts(matches: DataFrame, results: DataFrame, phrases: Iterable[str] = DEBUT_PHRASES) -> DataFrame:
    """Per phrase, the card of the earliest match whose type contains it."""
    cards = _card_rows(matches).drop("match_duration_seconds")
    ph = cards.select("*", F.explode(F.array(*[F.lit(p) for p in phrases])).alias("phrase"))
    ph = ph.filter(F.lower(F.col("match_type")).contains(F.col("phrase")))
    key = _asc_nulls_last(_year_int(), "match_number", "event_name", "event_year", "match_type", "length", "title")
    first = ph.groupBy("phrase").agg(_first_by(key, cards.columns).alias("c")).select("phrase", "c.*")
    return _with_sides(first, results).select("phrase", *CARD_COLUMNS)


# ---------------------------------------------------------------- landmarks


def _yearly_series(by_year: DataFrame, value: str) -> DataFrame:
    """The whole yearly series as one array of (year, value) structs.

    A yearly series has at most one row per event year, and staged years
    lie in a fixed span, so the array's size is bounded by that span.
    """
    return by_year.agg(
        F.array_sort(F.collect_list(F.struct(_year_int().alias("y"), F.col("event_year").alias("event_year"),
                                             F.col(value).alias("v")))).alias("s")
    )


def attendance_landmarks(by_year: DataFrame) -> DataFrame:
    """Flag the latest, highest and lowest years of attendance by year.

    Flags are independent; ties on the total go to the later year.
    """
    s = _yearly_series(by_year, "total_attendance")
    pick = F.col("s")
    latest = F.array_max(F.transform(pick, lambda x: x["y"]))
    highest = F.array_max(F.transform(pick, lambda x: F.named_struct(F.lit("v"), x["v"], F.lit("y"), x["y"])))["y"]
    lowest = F.array_min(F.transform(pick, lambda x: F.named_struct(F.lit("v"), x["v"], F.lit("ny"), -x["y"])))["ny"]
    marks = s.select(F.explode("s").alias("x"), latest.alias("_l"), highest.alias("_h"), (-lowest).alias("_lo"))
    return marks.select(
        F.col("x.event_year").alias("event_year"),
        F.col("x.v").alias("total_attendance"),
        (F.col("x.y") == F.col("_l")).alias("is_latest"),
        (F.col("x.y") == F.col("_h")).alias("is_highest"),
        (F.col("x.y") == F.col("_lo")).alias("is_lowest"),
    )


def duration_landmarks(by_year: DataFrame) -> DataFrame:
    """Label one year each as latest, then highest, then lowest mean minutes.

    Each label is taken among the years not yet labelled; ties go to the
    later year.
    """
    s = _yearly_series(by_year.filter(F.col("mean_minutes").isNotNull()), "mean_minutes")
    arr = F.col("s")
    latest = F.array_max(F.transform(arr, lambda x: x["y"]))
    rest = F.filter(arr, lambda x: x["y"] != latest)
    highest = F.array_max(F.transform(rest, lambda x: F.named_struct(F.lit("v"), x["v"], F.lit("y"), x["y"])))["y"]
    rest2 = F.filter(rest, lambda x: x["y"] != F.coalesce(highest, F.lit(-1)))
    lowest = -F.array_min(F.transform(rest2, lambda x: F.named_struct(F.lit("v"), x["v"], F.lit("ny"), -x["y"])))["ny"]
    marks = s.select(F.explode("s").alias("x"), latest.alias("_l"), highest.alias("_h"), lowest.alias("_lo"))
    y = F.col("x.y")
    label = (
        F.when(y == F.col("_l"), F.lit("latest"))
        .when(y == F.col("_h"), F.lit("highest"))
        .when(y == F.col("_lo"), F.lit("lowest"))
    )
    return marks.select(F.col("x.event_year").alias("event_year"), F.col("x.v").alias("mean_minutes"),
                        label.alias("label"))


def title_duration_landmarks(by_year_title: DataFrame) -> DataFrame:
    """Latest year with a value for each of the title and non-title series."""
    y = _year_int()
    series = by_year_title.select(
        "event_year",
        F.explode(F.array(
            F.struct(F.lit("title").alias("series"), F.col("title_minutes").alias("minutes")),
            F.struct(F.lit("non_title").alias("series"), F.col("non_title_minutes").alias("minutes")),
        )).alias("_s"),
    ).select("event_year", "_s.series", "_s.minutes").filter(F.col("minutes").isNotNull())
    return series.groupBy("series").agg(F.max_by(F.struct("event_year", "minutes"), y).alias("_v")).select(
        "series", "_v.event_year", "_v.minutes"
    )


def weekday_attendance(events: DataFrame) -> DataFrame:
    """Events and mean attendance per day of the week."""
    return events.filter(F.col("event_day_name").isNotNull()).groupBy("event_day_name").agg(
        F.count(F.lit(1)).alias("n_events"), F.avg("event_attendance").alias("mean_attendance")
    )


def event_card_counts(matches: DataFrame) -> DataFrame:
    """Per event: distinct matches, distinct title matches and distinct titles."""
    champ = F.col("is_championship_match")
    return (
        matches.filter(F.col("event_name").isNotNull() & F.col("event_year").isNotNull())
        .groupBy("event_name", "event_year")
        .agg(
            F.count_distinct("match_number").alias("n_matches"),
            F.count_distinct(F.when(champ, F.col("match_number"))).alias("n_championship_matches"),
            F.count_distinct(F.when(champ, F.col("title"))).alias("n_titles"),
        )
    )


def promotion_year_summary(matches: DataFrame) -> DataFrame:
    """Per promotion and year: events, matches, title matches and mean length."""
    return (
        matches.filter(F.col("promotion").isNotNull() & F.col("event_year").isNotNull())
        .groupBy("promotion", "event_year")
        .agg(
            F.count_distinct("event_name").alias("n_events"),
            F.count(F.lit(1)).alias("n_matches"),
            F.count_if(F.col("is_championship_match")).alias("n_title_matches"),
            F.avg("match_duration_seconds").alias("mean_seconds"),
        )
    )


def venue_history(events: DataFrame) -> DataFrame:
    """Per venue (with its location): events, first and last year, attendance."""
    y = _year_int()
    return (
        events.filter(F.col("event_venue").isNotNull())
        .groupBy("event_venue", "event_city", "event_state", "event_country")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.min(y).alias("first_year"),
            F.max(y).alias("last_year"),
            F.sum("event_attendance").alias("total_attendance"),
            F.max("event_attendance").alias("max_attendance"),
        )
    )


def location_attendance(events: DataFrame) -> DataFrame:
    """Per country and state: events, total and mean attendance."""
    return events.groupBy("event_country", "event_state").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.coalesce(F.sum("event_attendance"), F.lit(0)).cast("bigint").alias("total_attendance"),
        F.avg("event_attendance").alias("mean_attendance"),
    )
