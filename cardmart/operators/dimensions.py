"""Dimension builders: calendar, event, location, venue, promotion, title,
match type and participant.

Each dimension is a ``distinct`` over staged columns plus a deterministic
text key, so building one is a single partial-then-final aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parse
from ..functions.text import non_blank, surrogate_key, title_case, ws_trim

CALENDAR_START = dt.date(1988, 1, 1)
CALENDAR_END = dt.date(2035, 12, 31)

ROLES = ("winner", "loser", "draw_participant_1", "draw_participant_2")
ROLE_COLUMNS = {
    "winner": "match_winner",
    "loser": "match_loser",
    "draw_participant_1": "draw_participant_1",
    "draw_participant_2": "draw_participant_2",
}


def date_key(d) -> F.Column:
    """``yyyymmdd`` of a date as a number."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def calendar_date_key(d, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> F.Column:
    """The calendar key of a date, NULL when the calendar has no such day.

    The calendar holds every day of its span, so this equals a lookup in
    ``dim_date`` without the join.
    """
    d = F.col(d) if isinstance(d, str) else d
    return F.when(d.between(F.lit(start), F.lit(end)), date_key(d))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day of the span; weeks start on Sunday, numbered 0-53."""
    n_days = (end - start).days + 1
    days = spark.range(0, n_days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    dow = F.dayofweek("d")
    return days.select(
        date_key("d").alias("dim_date_key"),
        F.col("d").alias("date_day"),
        F.year("d").cast("bigint").alias("year"),
        F.month("d").cast("bigint").alias("month"),
        F.dayofmonth("d").cast("bigint").alias("day"),
        F.quarter("d").cast("bigint").alias("quarter"),
        F.date_format("d", "EEEE").alias("day_name"),
        dow.cast("bigint").alias("day_of_week"),
        F.floor((F.dayofyear("d") + 7 - dow) / 7).cast("bigint").alias("week_of_year"),
        F.trunc("d", "month").alias("first_day_of_month"),
        F.last_day("d").alias("last_day_of_month"),
        dow.isin(1, 7).alias("is_weekend"),
    )


def dim_event(stage_infobox: DataFrame) -> DataFrame:
    """Distinct staged (name, year, date, promotion), NULLs included as values."""
    cols = ["event_name", "event_year", "event_date", "promotion"]
    return stage_infobox.select(*cols).distinct().select(surrogate_key(*cols).alias("dim_event_key"), *cols)


def dim_location(stage_infobox: DataFrame) -> DataFrame:
    """Distinct staged (city, state, country) with a non-blank city."""
    cols = ["event_city", "event_state", "event_country"]
    return (
        stage_infobox.filter(non_blank("event_city"))
        .select(*cols)
        .distinct()
        .select(surrogate_key(*cols).alias("dim_location_key"), *cols)
    )


def dim_venue(stage_infobox: DataFrame) -> DataFrame:
    """Distinct staged (venue, city, state, country) with a non-blank venue."""
    cols = ["event_venue", "event_city", "event_state", "event_country"]
    return (
        stage_infobox.filter(non_blank("event_venue"))
        .select(*cols)
        .distinct()
        .select(surrogate_key(*cols).alias("dim_venue_key"), *cols)
    )


def dim_promotion(stage_infobox: DataFrame) -> DataFrame:
    """Distinct non-blank promotions after alias mapping (case and spaces matter)."""
    promo = parse.canonical_promotion("promotion")
    return (
        stage_infobox.filter(non_blank("promotion"))
        .select(promo.alias("promotion"))
        .distinct()
        .select(surrogate_key("promotion").alias("dim_promotion_key"), "promotion")
    )


def dim_title(stage_results: DataFrame) -> DataFrame:
    """Distinct trimmed non-blank titles, case-sensitive."""
    return (
        stage_results.filter(non_blank("title"))
        .select(ws_trim("title").alias("title"))
        .distinct()
        .select(surrogate_key("title").alias("dim_title_key"), "title")
    )


def dim_match_type(stage_results: DataFrame) -> DataFrame:
    """Distinct canonical match types, keyed on the lower-case form and
    labelled in title case."""
    v = parse.canonical_match_type("match_type")
    return (
        stage_results.filter(non_blank("match_type"))
        .select(v.alias("v"))
        .filter(non_blank("v"))
        .distinct()
        .select(surrogate_key("v").alias("dim_match_type_key"), title_case("v").alias("match_type"))
    )


def unpivot_roles(stage_results: DataFrame, keys=("event_name", "event_year", "match_number")) -> DataFrame:
    """One row per non-blank role value of each staged match; repeats stay."""
    roles = F.array(
        *[F.struct(F.lit(r).alias("participant_role"), F.col(c).alias("wrestler_name")) for r, c in ROLE_COLUMNS.items()]
    )
    return (
        stage_results.select(*keys, F.explode(roles).alias("_p"))
        .select(*keys, "_p.participant_role", "_p.wrestler_name")
        .filter(non_blank("wrestler_name"))
    )


def cleaned_participants(stage_results: DataFrame, keys=("event_name", "event_year", "match_number")) -> DataFrame:
    """Role rows with each name cleaned to its participant form; empties dropped.

    Names are cleaned before the roles become rows, as a filter on a parsed column would parse it twice.
    """
    cleaned = {c: F.when(non_blank(c), parse.clean_participant(c)).alias(c) for c in ROLE_COLUMNS.values()}
    return unpivot_roles(stage_results.withColumns(cleaned), keys).filter(F.col("wrestler_name") != "")


def dim_wrestler(stage_results: DataFrame) -> DataFrame:
    """Distinct cleaned names over winners, losers and both draw sides."""
    names = cleaned_participants(stage_results, keys=()).select("wrestler_name").distinct()
    return names.select(surrogate_key("wrestler_name").alias("dim_wrestler_key"), "wrestler_name")
