"""Toxicity scores from a linear classifier over character n-grams.

Features are the distinct n-grams of a text, each scaled by its naive Bayes log-count
ratio: how much commoner it is in toxic than in other labelled texts.  A
logistic regression over the scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .quality import labelled_sample
from .words import slices

BITS = 20
SIZES = (3, 4, 5)


class Model(NamedTuple):
    """Weights of n-gram buckets, already scaled by their log-count ratios, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def text_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, bucket) of all character n-grams without case."""
    lower = [t.decode().lower() for t in texts]
    codes = np.frombuffer(("\n" * max(SIZES)).join(["", *lower, ""]).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, lower), np.int64, len(lower)) + max(SIZES)
    hashes = []
    for size in SIZES:
        h = np.full(len(codes) - size + 1, size, np.uint32)
        for i in range(size):
            h = (h ^ codes[i : len(codes) - size + 1 + i]) * np.uint32(0x01000193)
            h ^= h >> np.uint32(15)
        hashes.append(h >> np.uint32(32 - BITS))
    found, last = [np.zeros(0, np.uint32)], np.empty(1 << BITS, np.int64)
    # The gap in front of a text belongs to it, so a word at its start looks like one behind a line break.
    for end, length in zip(np.cumsum(lengths).tolist(), lengths.tolist(), strict=True):
        own = np.concatenate([h[end - length : end] for h in hashes])
        place = np.arange(len(own))
        last[own] = place
        found.append(own[last[own] == place])  # each bucket once, where it stands last
    return np.repeat(np.arange(len(texts)), [len(x) for x in found[1:]]), np.concatenate(found).astype(np.int64)


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bucket: toxic and other texts of one partition that hold it."""
    total = np.zeros((2, 1 << BITS), np.int32)
    for batch, texts in slices(batches):
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False) == 1
        text, bucket = text_grams(texts)
        total[0] += np.bincount(bucket[toxic[text]], minlength=1 << BITS).astype(np.int32)
        total[1] += np.bincount(bucket[~toxic[text]], minlength=1 << BITS).astype(np.int32)
    found = np.flatnonzero(total.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[0, found], pa.int64()), pa.array(total[1, found], pa.int64())], ["bucket", "toxic", "other"])


def fit_logistic(columns: np.ndarray, bounds: np.ndarray, scale: np.ndarray, y: np.ndarray, steps: int, start: tuple[np.ndarray, float] | None = None, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights of scaled features and intercept of a logistic regression, by accelerated gradient descent.

    Row i has the features ``columns[bounds[i]:bounds[i + 1]]``, each with its value in ``scale``.
    """
    sizes = np.diff(bounds)
    w, b = start or (np.zeros(len(scale)), 0.0)
    w0, b0 = w, b
    square = scale**2
    total = lambda values: np.diff(np.concatenate([[0.0], np.cumsum(values[columns])])[bounds])
    rate = 4.0 / (total(square).mean() + 1)
    for step in range(steps):
        pull = step / (step + 3)
        v, c = w + pull * (w - w0), b + pull * (b - b0)
        error = 1 / (1 + np.exp(-np.clip(total(v * scale) + c, -30, 30))) - y
        w0, b0 = w, b
        slope = scale * np.bincount(columns, np.repeat(error, sizes), len(scale)) / len(y)
        w = v - rate * (slope + penalty * v)
        b = c - rate * error.mean()
    return w, b


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, first: int = 4096) -> Model:
    """Fits on at most ``sample_rows`` labelled documents; every n-gram bucket they hold gets a weight.

    The ``first`` n-grams that tell most are fitted alone, which takes many cheap steps; a few steps over all n-grams follow from there.

    Without labels of both kinds the score is the share of toxic labels, or 0.
    """
    checkpoint_root(docs.sparkSession)
    sample = labelled_sample(labels, "toxic", sample_rows)
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic").checkpoint()
    n = dict(known.groupBy("toxic").count().collect())
    if len(n) < 2:
        return Model(np.zeros(0, np.int64), np.zeros(0), -20.0 if 1 not in n else 20.0)
    counted = known.mapInArrow(_class_counts, "bucket long, toxic long, other long").groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).toArrow()
    buckets, toxic, other = (counted.column(c).to_numpy() for c in ("bucket", "toxic", "other"))  # one row for each bucket at most
    ratios = np.zeros(1 << BITS)
    ratios[buckets] = np.log((toxic + 1) / (n[1] + 2)) - np.log((other + 1) / (n[0] + 2))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            text, bucket = text_grams(texts)
            bounds = np.searchsorted(text, np.arange(len(texts) + 1))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(bucket, pa.int32()))], ["toxic", "columns"])

    rows = known.mapInArrow(vectors, "toxic int, columns array<int>").toArrow().combine_chunks()  # of the sample only
    lists = rows.column("columns").combine_chunks()
    columns, bounds, y = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py(), rows.column("toxic").to_numpy().astype(float)
    # Weighed by the texts that hold it, as chance makes large ratios of rare n-grams.
    told = np.abs(ratios[buckets]) * np.sqrt(toxic / n[1] + other / n[0])
    best = np.sort(buckets[np.argsort(-told, kind="stable")[:first]])
    place = np.full(1 << BITS, -1, np.int32)
    place[best] = np.arange(len(best))
    known_first = place[columns] >= 0
    weights = np.zeros(1 << BITS)
    weights[best], intercept = fit_logistic(place[columns[known_first]], np.concatenate([[0], np.cumsum(known_first)])[bounds], ratios[best], y, 300)
    weights, intercept = fit_logistic(columns, bounds, ratios, y, 10, (weights, intercept))
    return Model(buckets, (weights * ratios)[buckets], intercept)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Per document: doc_id and score, the probability from 0 to 1 that its whole text is toxic.

    Null and empty texts get the score of a text without known n-grams; repeated
    rows give repeated results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a row a bucket

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weights = np.zeros(1 << BITS)
        weights[model.buckets] = model.weights
        for batch, texts in slices(batches):
            text, bucket = text_grams(texts)
            margin = np.bincount(text, weights[bucket], len(texts)) + model.intercept
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
