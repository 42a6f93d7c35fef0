"""Graph jobs over sides and matches: opponent circles and a win-rank score.

Both are iterative DataFrame jobs.  Each round is a join and an aggregate;
every round the working table is stored in the shared
checkpoint folder so the plan never grows with the number of rounds, and
a lost executor only repeats the rounds since the last checkpoint.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .components import giant_components
from .facts import growing
from .history import meetings

MATCH_KEYS = ["event_name", "event_year", "match_number"]


def opponent_components(weighted_results: DataFrame) -> DataFrame:
    """Connected circles of sides that shared a match.

    Each side of a match is linked to the match's least name, so a battle royal adds one edge per
    entrant rather than one per pair of entrants.  A component is named by its least name.
    """
    sides = weighted_results.filter(F.col("wrestler_name").isNotNull()).select(*MATCH_KEYS, "wrestler_name").distinct()
    first = sides.groupBy(*MATCH_KEYS).agg(F.min("wrestler_name").alias("_first"))
    edges = sides.join(first, MATCH_KEYS, "left").select(F.col("wrestler_name").alias("a"), F.coalesce("_first", "wrestler_name").alias("b"))
    found = stored(giant_components(edges).select(F.col("node").alias("wrestler_name"), "component"), "circles")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return found.join(sizes, "component").select("wrestler_name", "component", "component_size")


def participant_win_rank(weighted_results: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Random-surfer score over the who-beat-whom graph (edges loser -> winner).

    Dangling mass (sides that never lost) is spread evenly.  Iterates until
    no score changes by more than ``tol`` of itself.  The rounds know sides by number, and the
    edges are dealt out by loser once, so a round shuffles only scores.
    """
    parts = int(weighted_results.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = stored(meetings(weighted_results).groupBy("loser", "winner").agg(F.count(F.lit(1)).cast("double").alias("w")), "edges")
    out = edges.groupBy("loser").agg(F.sum("w").alias("out"))
    roles = weighted_results.filter(F.col("participant_role").isin("winner", "loser"))
    nodes = roles.select("wrestler_name").distinct().join(growing(out), F.col("wrestler_name") == F.col("loser"), "left")
    nodes = stored(nodes.select(F.monotonically_increasing_id().alias("v"), "wrestler_name", "out"), "sides")
    n = nodes.count()
    if n == 0:
        return nodes.select("wrestler_name", F.lit(0.0).alias("score"))
    loser = nodes.select(F.col("v").alias("src"), F.col("wrestler_name").alias("loser"), "out")
    winner = nodes.select(F.col("v").alias("dst"), F.col("wrestler_name").alias("winner"))
    edges = edges.join(growing(loser), "loser").join(growing(winner), "winner").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    edges = edges.repartition(parts, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    scores = nodes.select("v", F.col("out").isNotNull().alias("has_out"), F.lit(1.0 / n).alias("s"))
    while True:
        dangling = scores.filter(~F.col("has_out")).agg(F.coalesce(F.sum("s"), F.lit(0.0))).scalar()
        flow = edges.join(growing(scores), edges["src"] == scores["v"]).groupBy("dst").agg(
            F.sum(F.col("s") * F.col("p")).alias("f")
        )
        base = F.lit((1 - damping) / n)
        new = stored(
            scores.join(growing(flow), scores["v"] == flow["dst"], "left")
            .select(
                "v", "has_out",
                (base + damping * (F.coalesce("f", F.lit(0.0)) + dangling / n)).alias("s"),
                F.col("s").alias("_old"),
            ),
            "scores",
        )
        delta = new.agg(F.max(F.abs(F.col("s") - F.col("_old")) / F.col("s"))).first()[0]
        scores = new.drop("_old")
        if delta is None or delta < tol:
            break
    edges.unpersist()
    return nodes.join(growing(scores), "v").select("wrestler_name", F.col("s").alias("score"))
