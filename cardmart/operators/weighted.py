"""Weighted (pre-aggregated) forms of fanned-out reports.

The result report joins match-fact rows to bridge rows on (event key,
match number).  Both sides repeat per fetch of a popular event, so the
report grows with the product of the two repeat counts, and one event can
hold a large share of it.  Here each side is first collapsed to its
distinct rows with a count, the compact sides are joined, and the product
of the counts is carried as the weight ``n``.  Aggregates then use ``n``
instead of the repeated rows; row-level outputs expand ``n`` at the very
end, spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .facts import growing

RESULT_COLUMNS = [
    "match_number",
    "event_name",
    "event_year",
    "match_type",
    "title",
    "is_championship_match",
    "match_duration_seconds",
    "participant_role",
    "wrestler_name",
]

# Rows generated per chunk when expanding a weight; chunks are spread over
# tasks before the final expansion so a heavy row never lands in one task.
EXPAND_CHUNK = 4096


def weighted_result_metrics(fact_match: DataFrame, bridge: DataFrame, dim_event: DataFrame,
                            dim_match_type: DataFrame, dim_title: DataFrame, dim_wrestler: DataFrame,
                            keep: tuple[str, ...] = (), columns: tuple[str, ...] = tuple(RESULT_COLUMNS)) -> DataFrame:
    """The result report as rows with their multiplicity ``n``, and the key columns to keep.

    Expanding every row ``n`` times gives these columns of the result report exactly.  Both sides are counted
    over the columns asked for before they meet.  So name only what is needed: without the match's own
    details, no participant of a popular event is paired with all their variants.
    """
    wanted = {*columns, *keep}
    typed, titled = wanted & {"match_type", "dim_match_type_key"}, wanted & {"title", "dim_title_key"}
    details = [c for c in ("is_championship_match", "match_duration_seconds") if c in wanted]
    match = ["dim_event_key", "match_number", *(["dim_title_key"] if titled else []), *details]
    f = (
        fact_match.filter(F.col("dim_event_key").isNotNull() & F.col("dim_match_type_key").isNotNull())
        .groupBy(*match, "dim_match_type_key")
        .agg(F.count(F.lit(1)).alias("_nf"))
    )
    b = (
        bridge.groupBy("dim_event_key", "match_number", *[c for c in ("participant_role",) if c in wanted], "dim_wrestler_key")
        .agg(F.count(F.lit(1)).alias("_nb"))
    )
    e = dim_event.select("dim_event_key", "event_name", "event_year")
    typ = dim_match_type.select("dim_match_type_key", "match_type")
    tit = dim_title.select("dim_title_key", "title")
    wr = dim_wrestler.select("dim_wrestler_key", "wrestler_name")
    f = f.join(growing(typ), "dim_match_type_key", "inner")
    if not typed:
        f = f.groupBy(*match).agg(F.sum("_nf").alias("_nf"))
    if titled:
        f = f.join(growing(tit), "dim_title_key", "left")
    j = (
        f.join(growing(e), "dim_event_key", "inner")
        .join(growing(b), ["dim_event_key", "match_number"], "inner")
        .join(growing(wr), "dim_wrestler_key", "inner")
    )
    return j.select(*keep, *columns, (F.col("_nf") * F.col("_nb")).alias("n"))


def chunks_of(weighted: DataFrame, weight: str = "n", chunk: int = EXPAND_CHUNK) -> DataFrame:
    """The rows cut into chunks, numbered ``_c``, of ``_k`` copies and at most ``chunk``."""
    cols = [c for c in weighted.columns if c != weight]
    last = F.floor((F.col(weight) - 1) / chunk).cast("int")
    cut = weighted.select(*cols, F.col(weight).alias("_w"), F.explode(F.sequence(F.lit(0), last)).alias("_c"))
    return cut.select(*cols, "_c", F.least(F.lit(chunk), F.col("_w") - F.col("_c") * chunk).cast("int").alias("_k"))


def expand(weighted: DataFrame, weight: str = "n", chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Repeat every row ``weight`` times and drop the weight column.

    Heavy rows are cut into chunks of at most ``chunk`` copies; the chunk
    rows are redistributed round-robin before the copies are generated.
    """
    cols = [c for c in weighted.columns if c != weight]
    chunks = chunks_of(weighted, weight, chunk)
    parts = int(weighted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heavy = chunks.filter(F.col("_k") > 1).repartition(parts)
    light = chunks.filter(F.col("_k") <= 1)
    copies = heavy.select(*cols, F.explode(F.array_repeat(F.lit(0), F.col("_k"))).alias("_x")).select(*cols)
    return light.select(*cols).unionByName(copies)
