"""Ranked lexical search over a grid of terms and documents.

The grid is cut into blocks of documents.  A block's cells hold the impact of a term in a document, in
a quadtree without its empty parts whose nodes know the largest impact below them (a K2-treap).  The rows of a
query's terms descend together, always where their weighted maxima promise most, and what can't
reach the best documents found so far is never opened.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_dir
from .words import hash_words, slices

#: Cells of a block, and documents in it, at most (but for a single document with more terms).
BLOCK_CELLS, BLOCK_DOCS = 1 << 20, 1 << 14
#: Document ranges that a search opens at once.
OPENED = 128

_ONES = np.array([bin(i).count("1") for i in range(16)], np.int64)


def _spread(x: np.ndarray) -> np.ndarray:
    """Puts a zero bit above each bit of numbers below 2 ** 31."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


class K2Treap:
    """Positive values of distinct cells (row, column), each node with its largest value.

    Nodes stand level by level.  Four bits of a node tell which quarters aren't empty; these
    follow each other on the next level, so counting bits in front of a node finds its children.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.height = int(max(rows.max(), columns.max(), 1)).bit_length()
        place = (_spread(rows) << np.uint64(1)) | _spread(columns)
        order = np.argsort(place)
        place, top = place[order], values[order]
        levels = [(np.zeros(len(top), np.uint8), top)]
        for _ in range(self.height):
            above = place >> np.uint64(2)
            first = np.flatnonzero(np.concatenate([[True], above[1:] != above[:-1]]))
            quarters = np.left_shift(1, (place & np.uint64(3)).astype(np.uint8)).astype(np.uint8)
            place, top = above[first], np.maximum.reduceat(top, first)
            levels.append((np.bitwise_or.reduceat(quarters, first), top))
        nothing = (np.zeros(1, np.uint8), np.zeros(1, values.dtype))
        self.quarters, self.top = (np.concatenate(x) for x in zip(*levels[::-1], nothing, strict=True))
        ones = _ONES[self.quarters]
        self.children = np.cumsum(ones) - ones + 1

    def best_columns(self, rows: np.ndarray, weights: np.ndarray, k: int, least: int, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Columns with the k largest weighted sums over the rows, and these sums, if ``least`` or more.

        Of equal sums, the columns that come first in ``order`` (a number for each column) are taken.
        """
        none = len(self.top) - 1
        found, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Entries: minus the largest bound, a number that settles ties, level, bounds in falling order, columns, and a node for each row.
        heap = [(-(2**62), 0, 0, np.array([2**62]), np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int64))]
        entries = 0
        while heap and -heap[0][0] >= least:
            _, _, level, bounds, columns, nodes = heapq.heappop(heap)
            if len(bounds) > OPENED:
                entries += 1
                heapq.heappush(heap, (-int(bounds[OPENED]), entries, level, bounds[OPENED:], columns[OPENED:], nodes[OPENED:]))
            columns, nodes = columns[:OPENED], nodes[:OPENED]
            quarters, children = self.quarters[nodes], self.children[nodes]
            half = (((rows >> (self.height - 1 - level)) & 1) * 2).astype(np.uint8)
            below = []
            for side in (0, 1):
                at = np.left_shift(1, half + side).astype(np.uint8)
                below.append(np.where(quarters & at, children + _ONES[quarters & (at - 1)], none))
            nodes = np.concatenate(below)
            columns = np.concatenate([2 * columns, 2 * columns + 1])
            bounds = self.top[nodes] @ weights
            kept = np.flatnonzero(bounds >= least)
            if not len(kept):
                continue
            if level + 1 < self.height:
                kept = kept[np.argsort(-bounds[kept])]
                entries += 1
                heapq.heappush(heap, (-int(bounds[kept[0]]), entries, level + 1, bounds[kept], columns[kept], nodes[kept]))
                continue
            found, sums = np.concatenate([found, columns[kept]]), np.concatenate([sums, bounds[kept]])
            best = np.lexsort([order[found], -sums])[:k]
            found, sums = found[best], sums[best]
            if len(sums) == k:
                least = max(least, int(sums[-1]))
        return found, sums


def _item_terms(items: DataFrame) -> DataFrame:
    """item_id and the distinct hashed terms of its texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            words = hash_words(texts)
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), pa.array(words.hash.view(np.int64)))], ["item_id", "terms"])

    kind = items.schema["item_id"].dataType.simpleString()
    each = items.select("item_id", "text").mapInArrow(cut, f"item_id {kind}, terms array<long>").select("item_id", F.explode("terms").alias("term"))
    return each.groupBy("item_id").agg(F.array_sort(F.collect_set("term")).alias("terms"))


def _counted(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """doc_id, number of terms ``n``, and which of the sorted ``terms`` each document holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maybe = np.zeros(1 << 16, bool)
        maybe[terms & np.uint64(0xFFFF)] = True
        for batch, texts in slices(batches):
            words = hash_words(texts)
            known = np.flatnonzero(maybe[words.hash & np.uint64(0xFFFF)])
            place = np.minimum(np.searchsorted(terms, words.hash[known]), len(terms) - 1)
            same = terms[place] == words.hash[known]
            text = np.searchsorted(words.first, known[same], "right") - 1
            cells, counts = np.unique((text << 32) | place[same], return_counts=True)
            bounds = pa.array(np.searchsorted(cells >> 32, np.arange(len(texts) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in (cells & 0xFFFFFFFF, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.first)), *lists], ["doc_id", "n", "terms", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n long, terms array<int>, counts array<int>")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in blocks of bounded size."""
    held, cells, docs = [], 0, 0
    for batch in batches:
        ends = np.cumsum(batch.column("terms").value_lengths().to_numpy())
        at = 0
        while at < len(batch):
            room = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK_CELLS - cells, "right"))
            end = min(max(room, at + (not held)), at + BLOCK_DOCS - docs, len(batch))
            if end > at:
                held.append(batch.slice(at, end - at))
                cells, docs = cells + int(ends[end - 1] - (ends[at - 1] if at else 0)), docs + end - at
            at = end
            if at < len(batch):
                yield pa.Table.from_batches(held).combine_chunks()
                held, cells, docs = [], 0, 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def impacts(tf: np.ndarray, n: np.ndarray, documents: int, length: int) -> np.ndarray:
    """How much a term counts that occurs ``tf`` times in a document of ``n`` terms, from 0 to 1,000,000."""
    n = n.astype(object) if len(n) and int(n.max()) * 90 * documents >= 2**63 else n
    m = (10 + 90 * n * documents // length).astype(np.int64)
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def _best(rows: DataFrame, k: int) -> DataFrame:
    """The k best rows of each item with their rank; first within parts, so no task gets all rows of an item."""
    best_first = [F.desc("score"), F.asc_nulls_last("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    within = Window.partitionBy("item_id", part).orderBy(*best_first)
    some = rows.withColumn("rank", F.row_number().over(within)).filter(F.col("rank") <= k)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*best_first))).filter(F.col("rank") <= k)


def _search(docs: DataFrame, items: list[tuple], item_kind: pa.DataType, k: int) -> DataFrame:
    """Results of a few items over all documents."""
    terms = np.unique(np.concatenate([np.array(t, np.int64) for _, t in items])).view(np.uint64)
    terms.sort()
    stored = scratch_dir(docs.sparkSession, "term-counts")
    _counted(docs, terms).write.parquet(stored)
    counted = docs.sparkSession.read.parquet(stored)
    documents, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights, row = np.zeros(len(terms), np.int64), np.zeros(len(terms), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each term of the items
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    wanted = [np.searchsorted(terms, np.array(t, np.int64).view(np.uint64)) for _, t in items]
    # Rows go by the first item that has the term, so terms that occur together stand together.
    flat = np.concatenate(wanted)
    seen, first = np.unique(flat, return_index=True)
    row[seen[np.argsort(first)]] = np.arange(len(seen))
    ids = pa.array([i for i, _ in items], item_kind)
    shared = docs.sparkSession.sparkContext.broadcast((weights, row, wanted, ids))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, row, wanted, ids = shared.value
        best: list[list[tuple]] = [[] for _ in wanted]
        doc_kind = None
        for block in _blocks(batches):
            name = block.column("doc_id").combine_chunks()
            doc_kind = name.type
            lists = block.column("terms").combine_chunks()
            term, tf = lists.flatten().to_numpy(), block.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
            if not len(term):
                continue
            doc = np.repeat(np.arange(len(block)), lists.value_lengths().to_numpy())
            value = impacts(tf, block.column("n").to_numpy()[doc], documents, length)
            # Documents with the same leading term stand together, which makes the maxima tight.
            share = value * weights[term]
            lead = np.full(len(block), -1)
            strong = np.lexsort([share, doc])
            last = np.flatnonzero(np.append(doc[strong][1:] != doc[strong][:-1], True))
            lead[doc[strong][last]] = row[term[strong][last]]
            at = np.argsort(lead, kind="stable")
            column = np.empty(len(block), np.int64)
            column[at] = np.arange(len(block))
            treap = K2Treap(row[term], column[doc], value)
            order = np.empty(1 << treap.height, np.int64)
            order[column[pc.sort_indices(name).to_numpy()]] = np.arange(len(block))
            names = name.take(pa.array(at)).to_pylist()
            for i, own in enumerate(wanted):
                least = -best[i][-1][0] if len(best[i]) == k else 1
                columns, scores = treap.best_columns(row[own], weights[own], k, least, order)
                if len(columns):
                    new = [(-s, names[c] is None, names[c]) for c, s in zip(columns.tolist(), scores.tolist(), strict=True)]
                    best[i] = heapq.nsmallest(k, best[i] + new, key=lambda x: (x[0], x[1], 0 if x[1] else x[2]))
        found = [(i, x[2], -x[0]) for i, some in enumerate(best) for x in some]
        if found:
            item, doc, score = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(item)), pa.array(doc, doc_kind), pa.array(score, pa.int64())], ["item_id", "doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    item_type = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string"}[item_kind]
    return _best(counted.mapInArrow(search, f"item_id {item_type}, doc_id {kind}, score long"), k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, pass_terms: int = 1_000_000) -> DataFrame:
    """The k best documents for each item: item_id, rank (from 1), doc_id and score.

    A term is a run of ASCII letters, digits and other non-ASCII characters, without case for A-Z.  A document's score sums, over the
    distinct terms of the item, the term's rarity times its impact in the document, which grows with
    its occurrences and falls with the document's length.  Only scores above 0 count; equal scores
    go by doc_id, a missing one last.

    Null and empty texts match nothing and don't count as documents.  Rows that repeat a document are documents of their own.  Texts with one
    item_id are one item.  Other columns are ignored.  Items are searched in passes over all
    documents, each with about ``pass_terms`` terms, so what tasks hold of them is bounded.
    """
    kind = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[items.schema["item_id"].dataType.simpleString()]
    passes: list[DataFrame] = []
    held, size = [], 0
    for item, terms in _item_terms(items).orderBy("item_id").toLocalIterator():
        held.append((item, terms))
        size += len(terms)
        if size >= pass_terms:
            passes.append(_search(docs, held, kind, k))
            held, size = [], 0
    if held or not passes:
        passes.append(_search(docs, held or [(None, [])], kind, k))
    found = passes[0]
    for more in passes[1:]:
        found = found.union(more)
    return found.select("item_id", "rank", "doc_id", "score")
