"""Removal of passages that occur earlier in the corpus, exact to the word.

A word goes when it stands in a run of ``sure_words`` words that occurs earlier, wherever the
run begins or ends.  Winnowing finds these runs without comparing all of them: the fingerprint of a run is that of its
grams of ``gram_words`` words with the least hash, so equal runs have equal fingerprints.  Neighbouring runs with one
fingerprint form a block.  Of blocks that are equal as a whole, all but the first go; single runs are
compared only between different blocks around the same fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ..session import scratch_dir
from .words import Words, hash_words, mix, slices, span_hashes

#: Bits of the filter for fingerprints that occur again.  A crowded filter lets more blocks through to the exact comparison; it loses none.
FILTER_BITS = 1 << 27
#: A hash that more than one in so many rows carry is hot; there are at most this many of them.
HOT_HASHES = 1000
#: Names a row by its doc_id and a hash of doc_id and text.
ROW = "struct(doc_id, xxhash64(doc_id, text) AS hash) AS row"


def fingerprints(words: Words, gram_words: int, sure_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all runs of ``sure_words`` words within a text, the first word of each one's fingerprint, and the hashes of all grams."""
    grams = span_hashes(words.hash, np.arange(max(0, len(words.hash) - gram_words + 1)), np.arange(gram_words, len(words.hash) + 1))
    last = np.repeat(words.first[1:], np.diff(words.first))
    runs = np.flatnonzero(np.arange(len(last)) + sure_words <= last)
    if not len(runs):
        return runs, runs, grams
    least = np.lib.stride_tricks.sliding_window_view(grams, sure_words - gram_words + 1).argmin(axis=1)
    return runs, runs + least[runs], grams


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once and read by each later step."""
    folder = scratch_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _bits(hashes: DataFrame) -> np.ndarray:
    """A bitmap of the low bits of the hashes: what isn't in it isn't among them."""
    bit = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for part, bits in parts.collect():
        out[part - 1] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def _among(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each hash may be one of those in a bitmap."""
    bit = hashes & np.uint64(FILTER_BITS - 1)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _behind_first(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """The rows that stand behind the ``first`` place of their hash; ``firsts`` also tells how many rows (``n``) each repeated hash has.

    The few hot hashes are broadcast, so the rows of a passage with countless copies stay where they are.
    """
    hot = F.broadcast(firsts.filter(F.col("n") * HOT_HASHES > firsts.agg(F.sum("n")).scalar()).select("hash", "first"))
    rare = rows.join(hot, "hash", "left_anti").join(firsts.select("hash", "first"), "hash")
    return rows.join(hot, "hash").unionByName(rare).filter(F.struct("row", "start") > F.col("first")).select("row", "start", "size")


def repeated_runs(docs: DataFrame, gram_words: int = 25, sure_words: int = 50) -> DataFrame:
    """Runs of words that occur earlier in the corpus: ``row`` (as ROW) and ``runs``, an array of (start, size) in words."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches):
            _, chosen, grams = fingerprints(hash_words(texts), gram_words, sure_words)
            yield pa.RecordBatch.from_arrays([pa.array(grams[np.unique(chosen)].view(np.int64))], ["hash"])

    marks = docs.select("text").mapInArrow(sketch, "hash long")
    shared = docs.sparkSession.sparkContext.broadcast(_bits(marks.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")))

    def cut_blocks(batch: pa.RecordBatch, texts: list[bytes]) -> tuple[Words, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Words, runs, the first run of each block and one past the last, and of each block: text, start, size, gram, hash and key."""
        words = hash_words(texts)
        runs, chosen, grams = fingerprints(words, gram_words, sure_words)
        known = _among(grams[chosen], shared.value)
        runs, chosen = runs[known], chosen[known]
        marked, first, count = np.unique(chosen, return_index=True, return_counts=True)
        start, size = runs[first], count + sure_words - 1
        text = np.searchsorted(words.first, start, "right") - 1
        hashes = span_hashes(words.hash, start, start + size)
        ids = batch.column("row").field("hash").to_numpy(zero_copy_only=False).view(np.uint64)
        key = mix(hashes ^ mix(ids[text] + (start - words.first[text]).astype(np.uint64)))
        return words, runs, np.append(first, len(runs)), [text, start - words.first[text], size, grams[marked], hashes, key]

    def all_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            text, start, size, *hashes = cut_blocks(batch, texts)[3]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(text)), pa.array(start, pa.int32()), pa.array(size, pa.int32()), *(pa.array(x.view(np.int64)) for x in hashes)], ["row", "start", "size", "gram", "hash", "key"]
            )

    row_kind = f"row struct<doc_id: {kind}, hash: bigint>"
    rows = docs.select(F.expr(ROW), "text")
    blocks = _stored(rows.mapInArrow(all_blocks, f"{row_kind}, start int, size int, gram long, hash long, key long"), "passage-blocks")
    place = F.struct("row", "start")
    firsts = blocks.groupBy("hash").agg(F.min(F.struct("row", "start", "gram", "key")).alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = _stored(firsts.select("hash", F.struct("first.row", "first.start").alias("first"), "first.gram", "first.key", "n"), "passage-firsts")
    later = _behind_first(blocks.select("row", "start", "size", "hash"), firsts.filter("n > 1"))
    varied = firsts.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("gram")
    names = F.explode(F.array("key", "first.row.hash")).alias("hash")  # blocks to compare, and the texts that hold them
    compared = docs.sparkSession.sparkContext.broadcast(_bits(firsts.join(varied, "gram", "left_semi").select(names)))

    def single_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            holds = _among(batch.column("row").field("hash").to_numpy(zero_copy_only=False).view(np.uint64), compared.value)
            batch, texts = batch.filter(pa.array(holds)), list(compress(texts, holds))
            words, runs, first, (*_, key) = cut_blocks(batch, texts)
            runs = runs[np.repeat(_among(key, compared.value), np.diff(first))]
            text = np.searchsorted(words.first, runs, "right") - 1
            hashes = span_hashes(words.hash, runs, runs + sure_words)
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(text)), pa.array(runs - words.first[text], pa.int32()), pa.array(hashes.view(np.int64))], ["row", "start", "hash"])

    single = _stored(rows.mapInArrow(single_runs, f"{row_kind}, start int, hash long"), "passage-runs")
    known = _stored(single.groupBy("hash").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1"), "passage-run-firsts")
    again = _behind_first(single.withColumn("size", F.lit(sure_words)), known)
    return later.union(again).groupBy("row").agg(F.collect_list(F.struct("start", "size")).alias("runs"))


def without_runs(text: str, runs: list[dict]) -> tuple[str, int]:
    """The text without these runs (start and size in words), and how many lines lost words.

    A line that loses all its words goes with its marks and its line break.
    """
    data = text.encode()
    start = hash_words([data]).start
    gone = np.zeros(len(start) + 1, np.int64)
    for run in runs:
        gone[run["start"]] += 1
        gone[run["start"] + run["size"]] -= 1
    edges = np.flatnonzero(np.diff(np.cumsum(gone) > 0, prepend=False))
    breaks = np.concatenate([[-1], np.flatnonzero(np.frombuffer(data, np.uint8) == 10), [len(data)]])
    kept, at, lines, counted = [], 0, 0, 0
    for a, b in edges.reshape(-1, 2).tolist():
        top, bottom = np.searchsorted(breaks, start[[a, b - 1]]).tolist()  # each line is named by the break that ends it
        lines += bottom - max(top, counted + 1) + 1
        counted = bottom
        line_start, line_end = int(breaks[top - 1]) + 1, int(breaks[bottom])
        opens, closes = a == 0 or start[a - 1] < line_start, b == len(start) or start[b] > line_end
        cut_from, cut_to = line_start if opens else int(start[a]), line_end if closes else int(start[b])
        if opens and closes:
            if cut_to < len(data):
                cut_to += 1
            else:
                cut_from -= 1
        kept.append(data[at : max(at, cut_from)])
        at = cut_to
    return b"".join([*kept, data[at:]]).decode(), lines


@F.udf(StructType([StructField("text", StringType()), StructField("removed", IntegerType())]), useArrow=True)
def _without(text: str | None, runs: list | None):
    return None if runs is None else without_runs(text, runs)


def drop_repeated_lines(docs: DataFrame, gram_words: int = 25, sure_words: int = 50) -> DataFrame:
    """The documents without passages that stand earlier in the corpus, and ``removed_lines``, how many lines lost words.

    Every run of ``sure_words`` words or more that occurs earlier goes in full, and nothing else does.  Passages may begin
    and end within lines.  Earlier means a smaller doc_id, or further up in the same text.  Words are compared without case.
    Null and empty texts, and identical repeated rows of one doc_id, stay as they are; all columns are kept, but for an earlier
    ``removed_lines``.
    """
    names = [c for c in docs.columns if c != "removed_lines"]
    gone = repeated_runs(docs, gram_words, sure_words)
    rows = docs.select(F.struct(*names).alias("doc"), F.expr(ROW))
    new = F.when(F.col("runs").isNotNull(), F.col("doc.text"))
    cut = rows.join(gone, "row", "left").select("doc", _without(new, "runs").alias("cut"))
    text = F.when(F.col("cut").isNull(), F.col("doc.text")).otherwise(F.col("cut.text"))
    return cut.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in names), F.coalesce("cut.removed", F.lit(0)).alias("removed_lines"))
