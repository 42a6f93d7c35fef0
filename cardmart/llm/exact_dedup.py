"""Exact duplicates by sorting contents.

Sampled splitters range-partition the normalised texts, each partition is sorted
externally, and equal texts then stand next to each other, where neighbours are compared
in full.  The splitters order by a short prefix, a hash and the id, so samples stay
small and a text with very many copies spreads over several partitions.  Only
the first and last group of a partition can go on in another one; those few are
merged by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .words import slices

PREFIX_BYTES = 16


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lower-cases A-Z only: other letters are bytes above 127 in UTF-8, which bytes.lower() leaves alone."""
    for batch, texts in slices(batches):
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([t.lower() for t in texts], pa.binary())], ["doc_id", "norm"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of equal neighbours of one sorted partition: each row gets its group's digest, largest id and size."""
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    text, ids, first = None, [], True

    def group(edge: bool) -> tuple[list, str, object, int, bool]:
        return ids, hashlib.sha256(text).hexdigest(), max((x for x in ids if x is not None), default=None), len(ids), edge

    def rows(groups: list, kind: pa.DataType) -> pa.RecordBatch:
        each = [(x, *g[1:]) for g in groups for x in g[0]]
        columns = list(zip(*each, strict=True)) or [[]] * 5
        kinds = [kind, pa.string(), kind, pa.int64(), pa.bool_()]
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        return pa.RecordBatch.from_arrays([*arrays, pa.array([part] * len(each), pa.int32())], ["doc_id", "text_sha256", "keep", "size", "edge", "part"])

    kind = pa.int64()
    for batch in batches:
        norm, own, kind = batch.column("norm"), batch.column("doc_id").to_pylist(), batch.schema.field("doc_id").type
        if not len(norm):
            continue
        starts = [0, *(i + 1 for i, x in enumerate(pc.not_equal(norm[1:], norm[:-1]).to_pylist()) if x), len(norm)]
        done = []
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            value = norm[start].as_py()
            if text != value:
                if text is not None:
                    done.append(group(first))
                    first = False
                text, ids = value, []
            ids += own[start:end]
        yield rows(done, kind)
    if text is not None:
        yield rows([group(True)], kind)


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical after lower-casing A-Z; a null text is
    empty.  Of equal texts the largest doc_id stays.  If an id is repeated with equal texts, its rows
    count and stay together.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    norm = docs.select("doc_id", "text").mapInArrow(_normalise, f"doc_id {kind}, norm binary")
    order = [F.substring("norm", 1, PREFIX_BYTES), F.xxhash64("norm"), "doc_id"]
    sorted_ = norm.repartitionByRange(*order).sortWithinPartitions(order[0], order[1], "norm", "doc_id")
    rows = sorted_.mapInArrow(_groups, f"doc_id {kind}, text_sha256 string, keep {kind}, size long, edge boolean, part int").checkpoint()
    # At most two groups for each partition.
    edges = rows.filter("edge").groupBy("text_sha256", "part").agg(F.max("keep").alias("keep"), F.max("size").alias("size"))
    merged = edges.groupBy("text_sha256").agg(F.max("keep").alias("edge_keep"), F.sum("size").alias("edge_size"))
    keep, size = F.coalesce("edge_keep", "keep"), F.coalesce("edge_size", "size")
    return rows.join(merged, "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), size.alias("group_size"), F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"
    )
