"""Clusters of vectors around centroids, in exact integers.

Every vector keeps its dot products with all centroids.  When centroids move, only
their changed components are multiplied and added to these products; the nearest centroid then
follows from the products and the centroids' squared lengths alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

#: Components stay below this size, so that squared distances fit 64 bits.
LIMIT = 1 << 26


def integer_vectors(vectors: DataFrame, components: int, scale: int) -> DataFrame:
    """vec_id and ``x``, floor(scale * component), of vectors with exactly so many components, all finite."""
    values = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = vectors.filter((F.size("embedding") == components) & finite)
    large = F.exists(values, lambda v: F.abs(v) * scale >= LIMIT)
    x = F.when(large, F.raise_error(F.lit(f"a component times {scale} reaches {LIMIT}")).cast("array<long>")).otherwise(F.transform(values, lambda v: F.floor(v * scale)))
    return whole.select("vec_id", x.alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _assign(state: DataFrame, centroids: np.ndarray, before: np.ndarray) -> DataFrame:
    """The state with dot products, nearest centroid and squared distance after the centroids moved."""
    k, components = centroids.shape
    change = centroids - before
    lengths = (centroids**2).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, dots = _matrix(batch.column("x"), components), _matrix(batch.column("dots"), k).copy()
            for j in range(k):
                moved = np.flatnonzero(change[j])
                dots[:, j] += x[:, moved] @ change[j, moved]
            far = lengths - 2 * dots
            cluster = far.argmin(axis=1)  # the smaller number of equally near ones
            distance = far[np.arange(len(x)), cluster] + (x**2).sum(axis=1)
            bounds = pa.array(np.arange(0, dots.size + 1, k), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("x"), pa.ListArray.from_arrays(bounds, pa.array(dots.reshape(-1))), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "x", "dots", "cluster", "distance"]
            )

    kind = state.schema["vec_id"].dataType.simpleString()
    return state.select("vec_id", "x", "dots").mapInArrow(update, f"vec_id {kind}, x array<long>, dots array<long>, cluster int, distance long")


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; an empty cluster keeps its centroid."""
    k, components = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, components + 1), np.int64)
        for batch in batches:
            x, cluster = _matrix(batch.column("x"), components), batch.column("cluster").to_numpy()
            for j in range(k):
                own = x[cluster == j]
                total[j, :-1] += own.sum(axis=0)
                total[j, -1] += len(own)
        at = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(at // (components + 1)), pa.array(at % (components + 1)), pa.array(total.reshape(-1))], ["cluster", "place", "total"])

    sums = np.zeros((k, components + 1), np.int64)
    for cluster, place, total in state.select("x", "cluster").mapInArrow(add, "cluster long, place long, total long").groupBy("cluster", "place").agg(F.sum("total")).collect():
        sums[cluster, place] = total
    count = sums[:, -1:]
    return np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centroids)


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, components: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Per vector: vec_id, cluster, distance (squared) and ``centroid``, the final centroid of its cluster.

    Vectors (vec_id, embedding) with another number of ``components``, or with a null or non-finite one, drop out.  A
    component x counts as floor(scale * x).  The first centroids are the k vectors with the least SHA-256 of
    "seed:vec_id"; those without vec_id come last, and vectors with one vec_id go by their components.  Each of the ``rounds`` assigns every vector to its nearest
    centroid (of equally near ones the first) and moves each centroid to the floor of its vectors' mean.  Fewer than k vectors give as
    many clusters, an empty table no rows, and repeated rows repeated results.  Other columns are ignored.

    The state between rounds is cached, not checkpointed: a lost part is computed again from the stored
    vectors by at most one narrow step a round.
    """
    checkpoint_root(vectors.sparkSession)
    exact = integer_vectors(vectors, components, scale)
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = exact.orderBy(name.asc_nulls_last(), "x").limit(k).select("x").collect()
    centroids = np.array([r.x for r in start], np.int64).reshape(-1, components)
    before, cached = np.zeros_like(centroids), []
    state = exact.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(start)))
    for _ in range(rounds if start else 0):
        state = _assign(state, centroids, before).persist()
        cached.append(state)
        before, centroids = centroids, _means(state, centroids)
        if len(cached) > 1:
            cached.pop(0).unpersist()
        if (before == centroids).all():
            break  # later rounds change nothing
    places = F.array(*(F.array(*map(F.lit, c)).cast("array<long>") for c in centroids.tolist())) if start else F.lit(None).cast("array<array<long>>")
    done = _assign(state, centroids, before).select("vec_id", "cluster", "distance").checkpoint()
    for old in cached:
        old.unpersist()
    return done.withColumn("centroid", F.get(places, F.col("cluster")))
