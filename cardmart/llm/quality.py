"""Quality selection by importance resampling.

Two generative models over hashed n-grams, one of texts labelled good and one of
all texts, give each document an importance weight: how much likelier the good model makes it.  Gumbel
top-k then samples documents without replacement in proportion to a
power of that weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .words import WORDS_AND_MARKS, hash_words, slices, span_hashes

BUCKETS = 1 << 14


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all single tokens and pairs of tokens, and the text of each.

    Punctuation and case count.  All pairs of twice the same token are one n-gram.
    """
    words = hash_words(texts, WORDS_AND_MARKS, fold=False)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    pair = np.flatnonzero(text[1:] == text[:-1])
    pairs = span_hashes(words.hash, pair, pair + 2)
    pairs[words.hash[pair] == words.hash[pair + 1]] = 0
    return (np.concatenate([words.hash, pairs]) >> np.uint64(50)).astype(np.int64), np.concatenate([text, text[pair]])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bucket: n-grams in all texts and in good texts of one partition."""
    total = np.zeros((2, BUCKETS), np.int64)
    for batch, texts in slices(batches):
        good = batch.column("good").fill_null(0).to_numpy(zero_copy_only=False) == 1
        bucket, text = _grams(texts)
        total[0] += np.bincount(bucket, minlength=BUCKETS)
        total[1] += np.bincount(bucket[good[text]], minlength=BUCKETS)
    found = np.flatnonzero(total[0])
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[0, found]), pa.array(total[1, found])], ["bucket", "raw", "target"])


def labelled_sample(labels: DataFrame, label: str, size: int) -> DataFrame:
    """At most ``size`` rows (doc_id, label) with a 0 or 1, spread by a hash of the id; contradicting labels of one id drop out."""
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(label).cast("int").alias(label), F.max(label).alias("_other"))
    return known.filter(F.col(label) == F.col("_other")).drop("_other").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def log_ratios(docs: DataFrame, sample: DataFrame) -> np.ndarray:
    """Per bucket, the log of its probability in good texts over that in all texts."""
    good = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left").select("text", F.col("quality").alias("good"))
    found = good.mapInArrow(_counts, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    counts = np.zeros((2, BUCKETS))
    for bucket, raw, target in found.collect():  # one row for each bucket at most
        counts[:, bucket] = raw, target
    if not counts[1].sum():
        return np.zeros(BUCKETS)
    p = (counts + 1) / (counts.sum(axis=1, keepdims=True) + BUCKETS)
    return np.log(p[1] / p[0])


def importance_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Per document: doc_id, the log of its importance weight and its number of n-grams."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            bucket, text = _grams(texts)
            total = np.bincount(text, ratios[bucket], len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total), pa.array(np.bincount(text, minlength=len(texts)))], ["doc_id", "log_weight", "n_grams"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, log_weight double, n_grams long")


def least_good_mean(weights: DataFrame, sample: DataFrame) -> float:
    """The log weight per n-gram that best parts good from bad documents of the sample; minus infinity without both."""
    rows = weights.filter("n_grams > 0").join(F.broadcast(sample), "doc_id").select(F.col("log_weight") / F.col("n_grams"), "quality").collect()
    if len({q for _, q in rows}) < 2:
        return -np.inf
    mean, good = np.array(rows).T
    order = np.argsort(mean)
    mean, good = mean[order], good[order]
    # Errors of a cut in front of each value: the share of good ones below and of bad ones above.
    errors = np.concatenate([[0], np.cumsum(good)]) / good.sum() + 1 - np.concatenate([[0], np.cumsum(1 - good)]) / (1 - good).sum()
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    edges = np.concatenate([[mean[0] - 1], (mean[1:] + mean[:-1]) / 2, [mean[-1] + 1]])
    return float(edges[best[0]])


def top_k(rows: DataFrame, key: str, k: int, small: int = 10_000) -> DataFrame:
    """The ``k`` rows with the largest keys.

    Counts over ever finer ranges find the key of the last row, so no task sorts all rows.
    Rows that tie with the last one all stay.
    """
    low, high, n = rows.agg(F.min(key), F.max(key), F.count(key)).first()
    if k >= n:
        return rows
    if k <= 0:
        return rows.limit(0)
    left, within = k, F.lit(True)
    while n > small and low < high:
        step = (high - low) / 4096
        place = F.least(F.lit(4095), F.floor((F.col(key) - low) / step))
        counts = dict(rows.filter(within).groupBy(place).count().collect())
        for at in sorted(counts, reverse=True):
            if counts[at] >= left:
                break
            left -= counts[at]
        within = within & (place == at)
        bounds = rows.filter(within).agg(F.min(key), F.max(key)).first()
        if n == counts[at]:
            break
        (low, high), n = bounds, counts[at]
    last = rows.filter(within).select(key).orderBy(F.desc(key)).limit(left).agg(F.min(key)).first()[0] if low < high else low
    return rows.filter(F.col(key) >= last)


def judged(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> tuple[DataFrame, DataFrame]:
    """Per document: doc_id and log_weight; and the labelled sample.

    Fits on ``labels`` (doc_id, quality 0 or 1), of which ``sample_rows`` are used at most, and
    on the n-grams of all documents.  log_weight is per n-gram and over the value that best parts good from
    bad labelled documents.  Null and empty texts weigh 0, as nothing speaks against them; without labels of both kinds all do or more.
    """
    checkpoint_root(docs.sparkSession)
    sample = labelled_sample(labels, "quality", sample_rows).checkpoint()
    weights = importance_weights(docs, log_ratios(docs, sample)).checkpoint()
    least = least_good_mean(weights, sample)
    mean = F.col("log_weight") / F.col("n_grams")
    weight = F.when(F.col("n_grams") > 0, mean - least if np.isfinite(least) else F.lit(0.0)).otherwise(0.0)
    return weights.select("doc_id", weight.alias("log_weight")), sample


def accept_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """doc_id and log_weight of all documents that weigh 0 or more, as a filter needs them; nothing is left to chance."""
    return judged(docs, labels, sample_rows)[0].filter("log_weight >= 0")


def select_quality(docs: DataFrame, labels: DataFrame, k: int | None = None, share: float = 0.95, sharpness: float = 10.0, sample_rows: int = 20_000, seed: int = 0) -> DataFrame:
    """A sample of documents that follows the good texts: doc_id, log_weight and sample_key of each chosen one.

    ``k`` documents are drawn without replacement, each with a chance in proportion to its weight: e to the power of
    ``sharpness`` n-grams' log_weight.  By default k is ``share`` of the documents that the labels let expect to be good, or all
    without labels of both kinds.  Other seeds draw other documents.  Weights are those of :func:`judged`; repeated rows are chosen together.
    """
    weights, sample = judged(docs, labels, sample_rows)
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = weights.withColumn("sample_key", sharpness * F.col("log_weight") - F.log(-F.log(uniform)))
    if k is None:
        good, both = sample.agg(F.avg("quality"), F.count_distinct("quality") == 2).first()
        k = keyed.count() if not both else round(share * good * keyed.count())
    return top_k(keyed, "sample_key", k)
