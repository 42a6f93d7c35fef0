"""Languages of texts, also of texts that mix several.

The script of a word narrows the languages it can be in.  Each of these scores
the word by its character n-grams, and a Viterbi search over a text's words finds the best
sequence of languages, where every switch costs as much as several words speak for another language.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import slices

#: Ranges of code points by script.  Letters elsewhere are a script of their own.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}
BITS = 17
SIZES = (1, 2, 3, 4)
UNKNOWN = "und"
#: Units of a score in one unit of log probability.
UNIT = 1024
_NEVER = -(1 << 40)
_SLICE = 1 << 21


class LanguageModel(NamedTuple):
    """Languages, a score of each n-gram bucket for each of them, and which scripts each is written in."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


class ScriptWords(NamedTuple):
    """Code points of joined texts (0 where no letter is), words as runs of one script, and the first word of each text."""

    codes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    first: np.ndarray
    offset: np.ndarray


@lru_cache(maxsize=1)
def _script_table() -> np.ndarray:
    """The script of each code point, from 1; 0 for what is neither a letter nor a mark on one."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    table[[c for c in range(0x323B0) if unicodedata.category(chr(c))[0] in "LM"]] = len(SCRIPTS) + 1
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for low, high in ranges:
            part = table[low : high + 1]
            part[part > 0] = number
    return table


def script_words(texts: list[bytes]) -> ScriptWords:
    """Cuts texts into words without case."""
    lower = pc.utf8_lower(pa.array(texts, pa.binary()).cast(pa.string())).to_pylist()
    codes = np.frombuffer("\n".join(["", *lower, ""]).encode("utf-32-le"), np.uint32)
    kind = _script_table()[codes]
    edges = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    starts, ends = edges[:-1], edges[1:]
    inner = kind[starts] > 0
    offset = np.cumsum([1, *(len(t) + 1 for t in lower)])
    start = starts[inner]
    return ScriptWords(np.where(kind > 0, codes, 0).astype(np.uint32), start, ends[inner], kind[start], np.searchsorted(start, offset), offset)


def _buckets(codes: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the n-gram at each place."""
    h = np.full(len(codes) - size + 1, size, np.uint32)
    for i in range(size):
        h = (h ^ codes[i : len(codes) - size + 1 + i]) * np.uint32(0x01000193)
        h ^= h >> np.uint32(15)
    return h >> np.uint32(32 - BITS)


def _gram_range(words: ScriptWords, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last (exclusive) n-gram of each word; longer ones than 1 include a boundary on either side."""
    first = words.start - (size > 1)
    return first, np.maximum(first, words.end + (size > 1) - size + 1)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language: n-grams of each bucket, and behind the buckets the words of each script."""
    total: dict[str, np.ndarray] = {}
    for batch, texts in slices(batches):
        words, languages = script_words(texts), batch.column("lang").dictionary_encode()
        number = np.repeat(languages.indices.to_numpy(), np.diff(words.first))
        for i, language in enumerate(languages.dictionary.to_pylist()):
            own = number == i
            counts = total.setdefault(language, np.zeros((1 << BITS) + len(SCRIPTS) + 2, np.int64))
            counts[1 << BITS :] += np.bincount(words.script[own], minlength=len(SCRIPTS) + 2)
            for size in SIZES:
                first, last = (x[own] for x in _gram_range(words, size))
                within = np.zeros(len(words.codes) + 1, np.int64)
                np.add.at(within, first, 1)
                np.add.at(within, last, -1)
                bucket = _buckets(words.codes, size)
                counts[: 1 << BITS] += np.bincount(bucket, np.cumsum(within)[: len(bucket)], 1 << BITS).astype(np.int64)
    for language, counts in total.items():
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(found)), pa.array(found), pa.array(counts[found])], ["lang", "bucket", "n"])


def fit_languages(docs: DataFrame, texts_per_language: int = 4000, prior: float = 3000.0, least_script_share: float = 0.02) -> LanguageModel:
    """Learns from ``docs`` (doc_id, text, lang), of each language from at most ``texts_per_language`` texts.

    These are chosen by a hash of their doc_id.  Rows without doc_id, text or language teach nothing.  An n-gram that a
    language rarely shows is scored towards its share in all languages, by ``prior`` n-grams.  A language uses the scripts that make up
    ``least_script_share`` of its words.
    """
    known = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").distinct().withColumn("place", F.row_number().over(order)).filter(F.col("place") <= texts_per_language)
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(chosen.drop("place")), ["doc_id", "lang"], "left_semi")
    counted = sample.select("lang", "text").mapInArrow(_gram_counts, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counted.column("lang").to_pylist()))
    counts = np.zeros((len(languages), (1 << BITS) + len(SCRIPTS) + 2))
    if languages:
        row = pc.index_in(counted.column("lang"), pa.array(languages)).to_numpy()
        counts[row, counted.column("bucket").to_numpy()] = counted.column("n").to_numpy()
    grams, scripts = counts[:, : 1 << BITS], counts[:, 1 << BITS :]
    pooled = (grams / np.maximum(grams.sum(axis=1, keepdims=True), 1)).mean(axis=0) if languages else np.zeros(1 << BITS)
    pooled = (pooled + 1e-9) / (pooled + 1e-9).sum()
    ratio = np.log((grams + prior * pooled) / (grams.sum(axis=1, keepdims=True) + prior) / pooled)
    return LanguageModel(languages, np.rint(ratio * UNIT / len(SIZES)).astype(np.int32), scripts >= least_script_share * np.maximum(scripts.sum(axis=1, keepdims=True), 1))


def word_scores(words: ScriptWords, model: LanguageModel) -> np.ndarray:
    """For each word and language, how much the word speaks for it; all 0 where no language uses the script."""
    out = np.zeros((len(words.start), len(model.languages)), np.int64)
    for size in SIZES if len(words.start) else ():
        bucket, (first, last) = _buckets(words.codes, size), _gram_range(words, size)
        for i, scores in enumerate(model.scores):
            total = np.zeros(len(bucket) + 1, np.int64)
            np.cumsum(scores[bucket], out=total[1:])
            out[:, i] += total[last] - total[first]
    can = model.scripts.T[words.script]
    out[~can] = _NEVER
    out[~can.any(axis=1)] = 0
    return out


def best_path(scores: np.ndarray, first: np.ndarray, switch_cost: int) -> np.ndarray:
    """For each word, its language on the sequence with the largest sum of scores less ``switch_cost`` a switch.

    All texts advance together by one word a step.
    """
    sizes = np.diff(first)
    longest_first = np.argsort(-sizes, kind="stable")
    start, sizes = first[:-1][longest_first], sizes[longest_first]
    running = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")  # texts with more words than that
    state = np.zeros((len(start), scores.shape[1]), np.int64)
    leader, stays = np.zeros(len(scores), np.int64), np.zeros(scores.shape, bool)
    for step, n in enumerate(running.tolist()):
        now, at = state[:n], start[:n] + step
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - switch_cost
        leader[at], stays[at] = top, now >= switched
        state[:n] = np.maximum(now, switched) + scores[at]
    path, label = np.zeros(len(scores), np.int64), state.argmax(axis=1)
    for step in range(len(running) - 1, -1, -1):
        n = running[step]
        at = start[:n] + step
        path[at] = label[:n]
        label[:n] = np.where(stays[at, label[:n]], label[:n], leader[at])
    return path


def label_languages(docs: DataFrame, model: LanguageModel, switch_cost: float = 8.0) -> DataFrame:
    """Per document: doc_id, lang, share and ``spans``, an array of (lang, start, end) in code points.

    ``lang`` has most letters in its spans, and ``share`` is its part of all letters; of equal ones the first by name is
    taken.  A text that is null or has no letter, and any text if the model knows no language, is "und" with
    share 0 and without spans.  Repeated rows give repeated results; other columns are ignored.
    """
    cost = round(switch_cost * UNIT)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # buckets times languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*model.languages, UNKNOWN], pa.string())
        for batch, texts in slices(batches, limit=_SLICE):
            words = script_words(texts)
            if not model.languages:
                words = words._replace(start=words.start[:0], end=words.end[:0], script=words.script[:0], first=np.zeros_like(words.first))
            path = best_path(word_scores(words, model), words.first, cost) if len(words.start) else np.zeros(0, np.int64)
            text = np.repeat(np.arange(len(texts)), np.diff(words.first))
            letters = np.zeros((len(texts), len(names)))
            np.add.at(letters, (text, path), words.end - words.start)
            total = letters.sum(axis=1)
            main = np.where(total > 0, letters.argmax(axis=1), len(names) - 1)
            share = letters[np.arange(len(texts)), main] / np.maximum(total, 1)
            opens = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (text[1:] != text[:-1])])) if len(path) else np.zeros(0, np.int64)
            closes = np.append(opens[1:], len(path))[: len(opens)] - 1
            shift = words.offset[text[opens]]
            spans = pa.StructArray.from_arrays([names.take(pa.array(path[opens])), pa.array((words.start[opens] - shift).astype(np.int32)), pa.array((words.end[closes] - shift).astype(np.int32))], ["lang", "start", "end"])
            bounds = np.searchsorted(text[opens], np.arange(len(texts) + 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), names.take(pa.array(main)), pa.array(share), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)], ["doc_id", "lang", "share", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang string, share double, spans array<struct<lang: string, start: int, end: int>>")
