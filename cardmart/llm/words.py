"""Vectorised word hashing over slices of an Arrow text column.

Functions that run inside Spark tasks read their texts through :func:`slices`,
which bounds how many bytes are expanded into numpy arrays at once, and cut
them into words with :func:`hash_words`.  A word is a run of ASCII letters,
digits and non-ASCII characters; case is ignored for A-Z.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_LETTERS = [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]

#: Classes of bytes: 0 separates, equal other numbers belong together.
WORDS = np.zeros(256, np.uint8)
WORDS[[*_LETTERS, *range(ord("0"), ord("9") + 1), *range(128, 256)]] = 1
#: As WORDS, and runs of punctuation are tokens too.
WORDS_AND_MARKS = WORDS.copy()
WORDS_AND_MARKS[[c for c in range(33, 127) if not WORDS[c]]] = 2


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    """base ** i modulo 2 ** 64, for i below 2 ** bits."""
    out = np.ones(1, np.uint64)
    step = base
    for _ in range(bits):
        out = np.concatenate([out, out * np.uint64(step)])
        step = step * step % 2**64
    return out


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span of values, dependent on their order, not on where the span stands."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    bits = max(12, int(len(values)).bit_length())
    up, down = _powers(_BASE, bits), _powers(pow(_BASE, -1, 2**64), bits)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Each batch in slices of about ``limit`` text bytes, with the texts in UTF-8; a null text is empty."""
    for batch in batches:
        column = batch.column(text)
        sizes = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(column):
            end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + limit, "right")))
            yield batch.slice(at, end - at), column.slice(at, end - at).cast(pa.binary()).fill_null(b"").to_pylist()
            at = end


class Words(NamedTuple):
    """Words of several texts: their hashes, first bytes in the joined texts, and the first word of each text (and one past the last)."""

    hash: np.ndarray
    start: np.ndarray
    first: np.ndarray


def hash_words(texts: list[bytes], classes: np.ndarray = WORDS, fold: bool = True, joint: bytes = b"\n") -> Words:
    """Cuts texts into words and hashes them; texts are joined by one separating byte."""
    data = np.frombuffer(joint.join(texts), np.uint8)
    codes = _FOLDED if fold else _EXACT
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        while end < len(data) and classes[data[end - 1]]:  # a piece ends behind a separator
            rest = np.flatnonzero(classes[data[end : end + PIECE_BYTES]] == 0)
            end = end + int(rest[0]) + 1 if len(rest) else min(end + PIECE_BYTES, len(data))
        piece = data[at:end]
        kind = np.zeros(len(piece) + 2, np.uint8)
        kind[1:-1] = classes[piece]
        change = kind[1:] != kind[:-1]
        first = np.flatnonzero(change & (kind[1:] > 0))
        last = np.flatnonzero(change & (kind[:-1] > 0))
        hashes.append(span_hashes(codes[piece], first, last))
        starts.append(first + at)
        at = end
    start = np.concatenate(starts)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + len(joint)
    first = np.searchsorted(start, np.concatenate([[0], np.cumsum(lengths)]))
    return Words(np.concatenate(hashes), start, first)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the text of each.  A shorter text is one run."""
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), runs)
    start = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + words.first[text]
    return span_hashes(words.hash, start, np.minimum(start + size, words.first[text + 1])), text
