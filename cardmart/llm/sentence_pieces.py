"""SentencePiece encoding and decoding by a table of distinct words.

No piece of the model holds a white-space marker behind another character, so a text
splits in front of its markers into marked words that are segmented
independently.  Each distinct marked word is segmented and decoded once; ids
and texts are then joined back by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .words import slices

MARK = "▁"
_MARKED = re.compile(f"{MARK}+[^{MARK}]*")
#: Distinct marked words that a worker remembers.
REMEMBERED = 150_000


class PieceTable:
    """Ids and decoded text of marked words.

    A word is named by its text without the one marker that the library puts in front;
    the empty name is a single marker with nothing behind it.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        crossing = next((p for p in map(self.model.id_to_piece, range(self.model.get_piece_size())) if MARK in p.lstrip(MARK)), None)
        if crossing:
            raise ValueError(f"the piece {crossing!r} crosses a white-space marker")
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {"": 0}
        self.ids: list[list[int]] = [[self.model.piece_to_id(MARK)]]
        self.texts: list[str] = [""]

    def look_up(self, words: list[str]) -> tuple[pa.ListArray, pa.StringArray]:
        """Ids and decoded text of each word."""
        new = [w for w in dict.fromkeys(words) if w not in self.rows]
        if len(self.rows) + len(new) > REMEMBERED:
            self.clear()
            new = [w for w in dict.fromkeys(words) if w]
        if new:
            ids = self.model.encode(new, num_threads=1)
            self.rows.update(zip(new, range(len(self.ids), len(self.ids) + len(new)), strict=True))
            self.ids += ids
            self.texts += self.model.decode(ids, num_threads=1)
        rows = list(map(self.rows.__getitem__, words))
        return pa.array([self.ids[r] for r in rows], pa.list_(pa.int32())), pa.array([self.texts[r] for r in rows], pa.string())


def marked_words(text: str) -> list[str]:
    """The names of a text's marked words, in order."""
    return [w[1:].replace(MARK, " ") for w in _MARKED.findall(MARK + text.replace(" ", MARK))] if text else []


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document: doc_id, the ids of its whole text with the end id, and the text decoded from them.

    A null text is empty: it has the end id only and decodes to an empty text.
    Repeated rows give repeated results; other columns are ignored.
    ``model_file`` must be readable on every worker.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(model_file)
        end = np.array([table.model.eos_id()], np.int32)
        for batch, texts in slices(batches):
            column = pa.array(texts, pa.binary()).cast(pa.string())
            # Texts with runs of markers, or markers at an end, are cut one by one.
            hard = np.flatnonzero(pc.match_substring_regex(column, f"^ |  | $|{MARK}").to_numpy(zero_copy_only=False))
            parts = pc.split_pattern(column, " ")
            words, offsets = parts.flatten(), parts.offsets.to_numpy().astype(np.int64)
            empty = np.flatnonzero(pc.equal(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
            if len(hard) or len(empty):
                lists: list[pa.Array] = []
                sizes = np.diff(offsets)
                at = 0
                for i in sorted({*hard.tolist(), *empty.tolist()}):
                    own = marked_words(column[i].as_py())
                    lists += [words.slice(offsets[at], offsets[i] - offsets[at]), pa.array(own, pa.string())]
                    sizes[i] = len(own)
                    at = i + 1
                words = pa.concat_arrays([*lists, words.slice(offsets[at])])
                offsets = np.concatenate([[0], np.cumsum(sizes)])
            distinct = words.dictionary_encode()
            ids, decoded = table.look_up(distinct.dictionary.to_pylist())
            placed = ids.take(distinct.indices)
            flat, bounds = placed.flatten().to_numpy(), placed.offsets.to_numpy().astype(np.int64)
            ends = bounds[offsets[1:]] - bounds[0]
            with_end = np.insert(flat, ends, end)
            starts = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), decoded.take(distinct.indices)), " ")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(with_end, pa.int32())), joined], ["doc_id", "ids", "decoded"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")
