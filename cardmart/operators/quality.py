"""Data checks over the warehouse: not-null and unique declarations,
referential integrity, match-type key audits and orphaned matches.

All declared checks of a model share one aggregate over it; checks never
raise, they report failure counts so a build can continue and publish them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import parse
from ..functions.text import non_blank
from .dimensions import ROLE_COLUMNS

# The declared checks: (model, column, check).
DECLARED_CHECKS = [
    ("stage_raw_infobox", "event_name", "not_null"),
    ("stage_raw_infobox", "event_year", "not_null"),
    ("stage_raw_results", "event_name", "not_null"),
    ("stage_raw_results", "event_year", "not_null"),
    ("stage_raw_results", "match_number", "not_null"),
    ("dim_date", "dim_date_key", "unique"),
    ("dim_date", "dim_date_key", "not_null"),
    ("dim_event", "dim_event_key", "unique"),
    ("dim_event", "dim_event_key", "not_null"),
    ("dim_event", "event_name", "not_null"),
    ("dim_location", "dim_location_key", "unique"),
    ("dim_location", "dim_location_key", "not_null"),
    ("dim_venue", "dim_venue_key", "unique"),
    ("dim_venue", "dim_venue_key", "not_null"),
    ("dim_promotion", "dim_promotion_key", "unique"),
    ("dim_promotion", "dim_promotion_key", "not_null"),
    ("dim_title", "dim_title_key", "unique"),
    ("dim_title", "dim_title_key", "not_null"),
    ("dim_match_type", "dim_match_type_key", "unique"),
    ("dim_match_type", "dim_match_type_key", "not_null"),
    ("dim_wrestler", "dim_wrestler_key", "unique"),
    ("dim_wrestler", "dim_wrestler_key", "not_null"),
    ("bridge_match_wrestler", "dim_event_key", "not_null"),
    ("fact_match_metrics", "dim_event_key", "not_null"),
    ("fact_event_metrics", "dim_event_key", "unique"),
    ("fact_event_metrics", "dim_event_key", "not_null"),
]

# Foreign keys: (model, column, parent dimension).
FOREIGN_KEYS = [
    ("fact_event_metrics", "dim_event_key", "dim_event"),
    ("fact_event_metrics", "dim_date_key", "dim_date"),
    ("fact_event_metrics", "dim_location_key", "dim_location"),
    ("fact_event_metrics", "dim_venue_key", "dim_venue"),
    ("fact_event_metrics", "dim_promotion_key", "dim_promotion"),
    ("fact_match_metrics", "dim_event_key", "dim_event"),
    ("fact_match_metrics", "dim_date_key", "dim_date"),
    ("fact_match_metrics", "dim_promotion_key", "dim_promotion"),
    ("fact_match_metrics", "dim_title_key", "dim_title"),
    ("fact_match_metrics", "dim_match_type_key", "dim_match_type"),
    ("bridge_match_wrestler", "dim_event_key", "dim_event"),
    ("bridge_match_wrestler", "dim_wrestler_key", "dim_wrestler"),
]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """One row: number of rows where the column is NULL."""
    return df.agg(F.count_if(F.col(column).isNull()).cast("bigint").alias("failures"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row: number of distinct non-NULL values occurring more than once."""
    repeated = df.filter(F.col(column).isNotNull()).groupBy(column).count().filter(F.col("count") > 1)
    return repeated.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """The repeated non-NULL values of a column and how often each occurs."""
    return df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")


def count_failures(df: DataFrame, not_null: list[str], unique: str | None = None) -> DataFrame:
    """One row per check (column_name, check, failures) of one model, from a single aggregate.

    With a ``unique`` column, NULLs are first counted per value of it, so
    one grouping serves both kinds of check.
    """
    nulls = [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(not_null)]
    if unique is None:
        counts = df.agg(*nulls)
    else:
        per_value = df.groupBy(F.col(unique).alias("_value")).agg(F.count(F.lit(1)).alias("_n"), *nulls)
        counts = per_value.agg(
            F.count_if(F.col("_value").isNotNull() & (F.col("_n") > 1)).alias("_repeated"),
            *[F.coalesce(F.sum(f"_null_{i}"), F.lit(0)).alias(f"_null_{i}") for i in range(len(not_null))],
        )
    found = [(c, "not_null", f"_null_{i}") for i, c in enumerate(not_null)]
    found += [(unique, "unique", "_repeated")] if unique else []
    each = [F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("check"), F.col(n).cast("bigint").alias("failures"))
            for c, k, n in found]
    return counts.select(F.inline(F.array(*each)))


def run_checks(models: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """One row per declared check with its failure count and pass flag."""
    rows = []
    for model in dict.fromkeys(m for m, _, _ in checks):
        not_null = [c for m, c, k in checks if m == model and k == "not_null"]
        unique = [c for m, c, k in checks if m == model and k == "unique"]
        parts = [count_failures(models[model], not_null, *unique[:1])]
        parts += [count_failures(models[model], [], c) for c in unique[1:]]
        rows += [part.select(F.lit(model).alias("model"), "*") for part in parts]
    return reduce(DataFrame.unionByName, rows).select("*", (F.col("failures") == 0).alias("passed"))


def referential_checks(models: dict[str, DataFrame], keys=FOREIGN_KEYS) -> DataFrame:
    """Per foreign key: non-NULL keys absent from the parent, and NULL keys.

    Used and known keys of all checks meet in one grouping, so no dimension is copied to every machine
    and a frequent key is one row per task.
    """
    spark = models[keys[0][0]].sparkSession
    key_of = lambda model, column, i, known: models[model].select(
        F.lit(i).alias("_i"), F.col(column).cast("string").alias("_key"), F.lit(known).alias("_known"))
    rows = [key_of(model, column, i, False) for i, (model, column, _) in enumerate(keys)]
    rows += [key_of(parent, column, i, True).filter(F.col("_key").isNotNull()) for i, (_, column, parent) in enumerate(keys)]
    per_key = reduce(DataFrame.unionByName, rows).groupBy("_i", "_key").agg(
        F.count_if(~F.col("_known")).alias("_n"), F.max("_known").alias("_known"))
    total = lambda found: F.coalesce(F.sum(F.when(found, F.col("_n"))), F.lit(0)).cast("bigint")
    key = F.col("_key")
    counts = per_key.groupBy("_i").agg(total(key.isNotNull() & ~F.col("_known")).alias("failures"), total(key.isNull()).alias("null_rows"))
    checks = spark.createDataFrame([(i, *k) for i, k in enumerate(keys)], "_i int, model string, column_name string, parent string")
    return checks.join(counts, "_i", "left").select(
        "model", "column_name", "parent", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("failures", "null_rows")])


def domain_checks(stage_results: DataFrame, dim_match_type: DataFrame, bridge: DataFrame) -> DataFrame:
    """Rows with values outside their accepted domain, one row per check.

    Covers participant roles, match types without a label, and outcomes
    whose sides contradict each other.  A winner without a loser is fine,
    as in a battle royal.
    """
    winner, loser = non_blank("match_winner"), non_blank("match_loser")
    names = [parse.clean_participant(c) for c in ("match_winner", "match_loser")]
    offending = {
        "loser_without_winner": loser & ~winner,
        "outcome_missing": ~F.col("is_draw") & ~winner & ~loser,
        "draw_side_missing": F.col("is_draw") & ~(non_blank("draw_participant_1") & non_blank("draw_participant_2")),
        "winner_is_loser": (names[0] == names[1]) & (names[0] != ""),
    }
    sides = stage_results.agg(*[F.count_if(c).alias(k) for k, c in offending.items()]).select(F.inline(F.array(*[
        F.struct(F.lit("stage_raw_results").alias("model"), F.lit(k).alias("check"), F.col(k).alias("failures"))
        for k in offending
    ])))
    types = stage_results.filter(non_blank("match_type")).groupBy(
        parse.match_type_join_key("match_type").alias("join_form")).agg(F.count(F.lit(1)).alias("n"))
    labels = dim_match_type.select(parse.match_type_join_key("match_type").alias("join_form")).distinct()
    unknown = types.join(labels, "join_form", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))
    roles = bridge.agg(F.count_if(~F.coalesce(F.col("participant_role").isin(*ROLE_COLUMNS), F.lit(False))).alias("failures"))
    named = lambda df, model, check: df.select(F.lit(model).alias("model"), F.lit(check).alias("check"), "failures")
    out = sides.unionByName(named(unknown, "stage_raw_results", "match_type_accepted")).unionByName(
        named(roles, "bridge_match_wrestler", "role_accepted"))
    return out.select("model", "check", F.col("failures").cast("bigint").alias("failures"), (F.col("failures") == 0).alias("passed"))


def match_type_key_collisions(stage_results: DataFrame, dim_match_type: DataFrame) -> DataFrame:
    """Dimension labels sharing a join form, and staged types with no dimension row."""
    dim = dim_match_type.select(parse.match_type_join_key("match_type").alias("join_form"), "match_type")
    shared = (
        dim.groupBy("join_form")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("match_type")).alias("labels"))
        .filter(F.col("n") >= 2)
        .select(F.lit("shared").alias("kind"), "join_form", "n", "labels")
    )
    staged = stage_results.filter(non_blank("match_type")).groupBy("match_type").agg(
        F.count(F.lit(1)).alias("n")
    ).select(parse.match_type_join_key("match_type").alias("join_form"), "match_type", "n")
    orphans = staged.join(dim.select("join_form").distinct(), "join_form", "left_anti")
    # Staged types that share a join form are reported together under it.
    orphan_rows = orphans.groupBy("join_form").agg(F.sum("n").cast("bigint").alias("n")).select(
        F.lit("orphan").alias("kind"), "join_form", "n", F.array().cast("array<string>").alias("labels")
    )
    return shared.select("kind", "join_form", F.col("n").cast("bigint").alias("n"), "labels").unionByName(orphan_rows)


def orphan_matches(stage_results: DataFrame, dim_event: DataFrame, raw_results: DataFrame) -> DataFrame:
    """Staged matches whose (name, year) is not in the event dimension."""
    from ..operators.staging import drop_header_rows

    ev = dim_event.select(F.col("event_name").alias("_n"), F.col("event_year").alias("_y")).distinct()
    s = stage_results.select("event", "event_name", "event_year")
    orphans = s.join(
        ev, (s["event_name"] == ev["_n"]) & (s["event_year"].cast("string") == ev["_y"]), "left_anti"
    )
    counts = orphans.groupBy("event", "event_name", "event_year").agg(F.count(F.lit(1)).alias("n_rows"))
    raw = drop_header_rows(raw_results).select(
        "event", parse.event_name("event").alias("event_name"), parse.event_year("event").alias("event_year"),
        "page_id",
    )
    fetches = raw.groupBy("event", "event_name", "event_year").agg(F.count_distinct("page_id").alias("n_fetches"))
    return counts.join(fetches, [counts[c].eqNullSafe(fetches[c]) for c in ("event", "event_name", "event_year")],
                       "left").select(counts["event"], counts["event_name"], counts["event_year"], "n_rows",
                                      "n_fetches")
