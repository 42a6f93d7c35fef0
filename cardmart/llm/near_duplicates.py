"""Near-duplicate documents by DartMinHash.

Hashed darts are thrown at the plane of weight and rank above every element.  They
arrive in order of rank, each hits one coordinate of the signature, and those
within an element's weight count.  The earliest dart of each coordinate
stays, so two weighted sets agree on a coordinate with a probability of their weighted
Jaccard similarity.  As only the first k log k darts or so are thrown at a whole set, a
signature costs little more than reading the set.

Signatures are cut into bands.  Documents that share a band are candidates, and their similarity is checked
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import checkpoint_root
from .words import Words, hash_words, mix, shingle_hashes, slices, span_hashes

_NONE = np.uint64(2**64 - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int, size: int) -> np.ndarray:
    """Signatures (n x size) of n weighted sets, given as hashed elements with weights and the set of each.

    A repeated element counts with its largest weight.  An empty set has the largest value everywhere.
    """
    levels = np.ceil(weights).astype(np.int64)
    of = np.repeat(np.arange(len(elements)), levels)
    level = np.arange(len(of)) - np.repeat(np.cumsum(levels) - levels, levels)
    room = weights[of] - level  # how much of the level the element's weight covers; 1 or more is all
    seed, owner = mix(elements[of] + mix(level.astype(np.uint64))), owner[of]
    total = np.bincount(owner, np.minimum(room, 1), n)
    reach = size * (np.log(size) + 2) / np.maximum(total, 1e-9)
    out = np.full(n * size, _NONE)
    open_ = total > 0
    while open_.any():
        now = np.flatnonzero(open_[owner])
        rank = np.zeros(len(now))
        dart = 0
        while len(now):
            dart = (dart + int(_STEP)) % 2**64
            h = mix(seed[now] + np.uint64(dart))
            rank = rank - np.log(((h >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            near = rank < reach[owner[now]]
            now, rank, h = now[near], rank[near], mix(h[near])
            coordinate = ((h & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32)
            value = (rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (mix(h) >> np.uint64(32))
            place = owner[now] * size + coordinate.astype(np.int64)
            if (room[now] < 1).any():
                inside = (h >> np.uint64(32)).astype(np.float64) * 2.0**-32 < room[now]
                place, value = place[inside], value[inside]
            np.minimum.at(out, place, value)
        # Some coordinate without a dart: throw further at those sets.
        open_ &= (out.reshape(n, size) == _NONE).any(axis=1)
        reach[open_] *= 2
    return out.reshape(n, size)


def _shingles(words: Words, size: int, repeats: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles, their weights and their texts."""
    shingles, text = shingle_hashes(words, size)
    if not repeats or not len(text):
        return shingles, np.ones(len(text)), text
    order = np.lexsort([shingles, text])
    shingles, text = shingles[order], text[order]
    new = np.flatnonzero(np.concatenate([[True], (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])]))
    return shingles[new], np.diff(np.append(new, len(text))).astype(float), text[new]


def _elements(docs: DataFrame, ids: DataFrame, size: int, repeats: bool) -> DataFrame:
    """doc_id and the distinct hashed shingles of the documents among the ids; with repeats, each occurrence is one."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            shingles, weights, text = _shingles(hash_words(texts), size, repeats)
            count = weights.astype(np.int64)
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            text, each = np.repeat(text, count), np.repeat(shingles, count) + _STEP * nth.astype(np.uint64)
            # 32 bits are enough within two texts, and halve what is shuffled.
            both = np.unique((text.astype(np.uint64) << np.uint64(32)) | (each >> np.uint64(32)))
            offsets = np.searchsorted(both >> np.uint64(32), np.arange(len(texts) + 1, dtype=np.uint64))
            elements = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(both.astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), elements], ["doc_id", "elements"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").mapInArrow(sets, f"doc_id {kind}, elements array<int>").dropDuplicates(["doc_id"])


def _similar(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """pairs (a, b) with their exact ``similarity``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for x, y in zip(batch.column("a_elements"), batch.column("b_elements"), strict=True):
                both = len(np.intersect1d(x.values.to_numpy(), y.values.to_numpy(), assume_unique=True))
                out.append(both / (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(out, pa.float64())], ["a", "b", "similarity"])

    kind = pairs.schema["a"].dataType.simpleString()
    side = lambda x: elements.select(F.col("doc_id").alias(x), F.col("elements").alias(f"{x}_elements"))
    return pairs.join(side("b"), "b").join(side("a"), "a").mapInArrow(compare, f"a {kind}, b {kind}, similarity double")


def _pairs_across(elements: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """All pairs (a, b) of documents in different classes that can reach the threshold, and few others.

    Shingles are ranked from rare to common.  Sets as similar as the threshold share one of
    their rarest shingles, of which each set needs only as many as it may lack.  Variants of one
    text that differ too much begin with shingles of their own, so they form no pairs.
    """
    each = elements.select("doc_id", F.explode("elements").alias("element"))
    common = each.groupBy("element").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    ranked = each.join(common, "element").groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("n", "element"))).alias("ranked"))
    # Shingles of one text alone come first and match nothing, so they only use up places.
    size, own = F.size("elements"), F.size("elements") - F.size("ranked")
    places = (size - F.ceil(size * threshold - 1e-9) + 1 - own).cast("int")
    rare = elements.join(ranked, "doc_id").filter(places > 0).select("doc_id", size.alias("size"), own.alias("own"), F.posexplode(F.slice("ranked", F.lit(1), places)["element"]).alias("place", "element"))
    label = F.coalesce("component", "doc_id").alias("class")
    left = (F.col("size") - F.col("own") - F.col("place")).alias("left")  # shingles from this one on
    named = rare.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("element", "doc_id", label, "size", left).checkpoint()

    def can_match(a: str, b: str) -> Column:
        """Whether enough shingles are left, if the one that two sets share is the first they share."""
        least = threshold / (1 + threshold) * (F.col(f"{a}_size") + F.col(f"{b}_size")) - 1e-6
        return F.least(f"{a}_left", f"{b}_left") >= least

    # Classes are paired before documents, so members of one class never meet.
    held = named.groupBy("element", "class").agg(F.min("size").alias("size"), F.max("left").alias("left"))
    rename = lambda rows, names: rows.select("element", *(F.col(c).alias(n) for c, n in names.items()))
    group = lambda x: rename(held, {"class": f"{x}_class", "size": f"{x}s_size", "left": f"{x}s_left"})
    side = lambda x: rename(named, {"class": f"{x}_class", "doc_id": x, "size": f"{x}_size", "left": f"{x}_left"})
    met = group("a").join(group("b"), "element").filter((F.col("a_class") < F.col("b_class")) & can_match("as", "bs"))
    half = met.join(side("a"), ["element", "a_class"]).filter(can_match("a", "bs"))
    return half.join(side("b"), ["element", "b_class"]).filter(can_match("a", "b")).select("a", "b").distinct()


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5, bands: int = 24, rows: int = 5, repeats: bool = False) -> DataFrame:
    """Per row: doc_id and class_id, the least doc_id among the documents it is linked to, directly or through others.

    Two documents are linked when the Jaccard similarity of their word shingles is ``threshold`` or more; with
    ``repeats`` a shingle weighs as much as it occurs.  At 0.8, a pair misses all
    24 bands of 5 rows with a probability below 0.0001.

    Texts with the same words are one class from the start, and their first document stands for them.  In a
    band, every document is compared to the first one.  Where this leaves a document unlinked, the band's documents are
    joined by their rarest shingles across the classes found so far, so large groups need no pairs of all their members.

    Texts shorter than a shingle are one shingle.  Null, empty and wordless texts are
    alone in their class, as are rows without doc_id.  Repeated rows of one doc_id share its class.
    """
    checkpoint_root(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            words = hash_words(texts)
            shingles, weights, text = _shingles(words, shingle_words, repeats)
            signature = dart_signatures(shingles, weights, text, len(texts), bands * rows).reshape(-1)
            starts = np.arange(0, len(signature), rows)
            keys = span_hashes(signature, starts, starts + rows) + np.tile(np.arange(bands, dtype=np.uint64), len(texts))
            same = [span_hashes(h, words.first[:-1], words.first[1:]).view(np.int64) for h in (words.hash, mix(words.hash))]
            empty = np.diff(words.first) == 0
            offsets = pa.array(np.arange(0, len(keys) + 1, bands), pa.int32())
            arrays = [batch.column("doc_id"), *map(pa.array, same), pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64))), pa.array(empty)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "same", "same2", "keys", "empty"])

    all_rows = docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, same long, same2 long, keys array<long>, empty boolean").checkpoint()
    sketches = all_rows.filter("doc_id IS NOT NULL AND NOT empty").drop("empty")
    firsts = sketches.groupBy("same", "same2").agg(F.min("doc_id").alias("doc"))
    members = sketches.select("doc_id", "same", "same2").join(firsts, ["same", "same2"]).select("doc_id", "doc")
    banded = sketches.join(firsts.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi").select(F.col("doc_id").alias("doc"), F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.min("doc").alias("leader"), F.max("doc").alias("last")).filter("leader < last").drop("last")
    in_bands = banded.join(shared, "key").filter("doc > leader").checkpoint()

    first_pairs = in_bands.select(F.col("leader").alias("a"), F.col("doc").alias("b")).distinct()
    ids = first_pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    elements = _elements(docs, ids, shingle_words, repeats).checkpoint()
    checked = _similar(first_pairs, elements).checkpoint()
    links = checked.filter(F.col("similarity") >= threshold).select("a", "b")
    failed = checked.filter(F.col("similarity") < threshold).select(F.col("a").alias("leader"), F.col("b").alias("doc"))
    classes = connected_components(links).checkpoint()

    open_bands = in_bands.join(failed, ["leader", "doc"], "left_semi").select("key").distinct()
    open_docs = in_bands.join(open_bands, "key", "left_semi").select(F.col("doc").alias("doc_id")).distinct()
    more_pairs = _pairs_across(elements.join(open_docs, "doc_id", "left_semi"), classes, threshold)
    more = _similar(more_pairs, elements).filter(F.col("similarity") >= threshold).select("a", "b").checkpoint()
    if not more.isEmpty():
        classes = connected_components(classes.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    found = members.join(classes, members["doc"] == classes["node"], "left").select("doc_id", F.coalesce("component", "doc").alias("class_id"))
    alone = all_rows.filter("doc_id IS NULL OR empty").select("doc_id", F.col("doc_id").alias("class_id"))
    return found.union(alone)
