"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the least node it is connected to, for every node on an edge.

    Alternates two steps until nothing changes: each node's larger neighbours are linked
    to its least neighbour, then its smaller ones are.  Both keep the components, and a chain of n
    nodes needs about log n rounds.  Edges with a null end are left out.
    Every round is checkpointed, so neither the plan nor the work after a lost executor grows.
    """
    checkpoint_root(edges.sparkSession)
    u, v = F.col(a), F.col(b)
    ends = edges.filter(u.isNotNull() & v.isNotNull()).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct().checkpoint()
    links = ends.filter("u <> v")
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("link"))
        links = small.select("link.*").filter("u <> v").distinct().checkpoint()
        # Components are stars around their least node once a round changes no link.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    alone = ends.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return alone.join(links, alone["node"] == links["u"], "left").select("node", F.coalesce("v", "node").alias("component"))


def merge_neighbours(links: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Merges each node of the links (u, v) into one of its neighbours, or leaves it as it is.

    Nodes are ranked by a hash that differs from ``seed`` to ``seed``; each goes to the first of its neighbours and
    itself.  Returns the moves (u, target), and the links that are left between targets.
    """
    ranked = lambda c: F.struct(F.xxhash64(F.lit(seed), c).alias("rank"), F.col(c).alias("node"))
    both = links.union(links.select("v", "u"))
    first = both.groupBy("u").agg(F.min(ranked("v")).alias("_first"))
    moves = stored(first.select("u", F.least(ranked("u"), "_first")["node"].alias("target")), "moves")
    ends = links.join(moves, "u").select(F.col("target").alias("_a"), "v").join(moves.toDF("v", "_b"), "v")
    left = ends.filter("_a <> _b").select(F.greatest("_a", "_b").alias("u"), F.least("_a", "_b").alias("v"))
    return moves, stored(left.distinct(), "links")


def giant_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The same result as ``connected_components``, for graphs where most nodes may be in one component.

    There, a star would put most links behind one key.  Here, neighbours are merged until no link is left,
    then the moves are followed back.  The graph shrinks by a good part in each round, chains and hubs
    included, so all rounds together handle little more than the first.
    Edges with a null end are left out.
    """
    u, v = F.col(a), F.col(b)
    ends = edges.filter(u.isNotNull() & v.isNotNull()).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct()
    ends = stored(ends, "edges")
    links, rounds, least = ends.filter("u <> v"), [], None
    while not links.isEmpty():
        moves, links = merge_neighbours(links, len(rounds))
        # The least of all nodes that were merged into a target so far.
        merged = moves.withColumn("least", F.col("u")) if least is None else moves.join(least, "u")
        least = stored(merged.groupBy(F.col("target").alias("u")).agg(F.min("least").alias("least")), "least-nodes")
        rounds.append((moves, least))
    nodes = ends.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    if not rounds:
        return nodes.select("node", F.col("node").alias("component"))
    found = None
    for moves, least in reversed(rounds):
        if found is not None:  # targets that were merged further
            least = least.join(found, "u", "left").select("u", F.coalesce("component", "least").alias("least"))
        found = stored(moves.join(least.toDF("target", "component"), "target").select("u", "component"), "components")
    return nodes.join(found, nodes["node"] == found["u"], "left").select("node", F.coalesce("component", "node").alias("component"))
