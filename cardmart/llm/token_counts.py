"""Exact token counts of texts of any length, in bounded memory.

A huge text is encoded in chunks that overlap.  A chunk may begin or end inside
a word, where its tokens are wrong, so neighbours are joined at a boundary
that both encodings share and that white space on its left makes stable: no
token of the tokenizer spans white space.  Where the overlap holds no such boundary, it is
widened until one is found or the text ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import slices

#: White space that no token spans.
SPACES = "\t\n\v\f\r "
#: Encoded words that a worker remembers.
REMEMBERED = 600_000


class WordEncoder:
    """Token counts of words, by a ``tokenizers`` file whose tokens never span white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {"": 0}

    def counts(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word."""
        known = self.known
        new = [w for w in dict.fromkeys(words) if w not in known]
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            known[""] = 0
            new = [w for w in dict.fromkeys(words) if w]
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            encoding = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            known.update(zip(part, np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(part)).tolist(), strict=True))
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def chunk(self, text: str, start: int, end: int) -> np.ndarray:
        """Where in the text the tokens of text[start:end] begin, as the chunk alone is encoded."""
        offsets = self.tokenizer.encode(text[start:end], add_special_tokens=False).offsets
        return np.fromiter((start + a for a, _ in offsets), np.int64, len(offsets))


def count_in_chunks(text: str, encoder: WordEncoder, size: int, overlap: int) -> int:
    """Tokens of a text, from overlapping chunks of about ``size`` characters.

    A boundary is stable where both chunks begin a token right behind white space.
    """
    total, begin, wider = 0, 0, overlap
    end = min(size, len(text))
    tokens = encoder.chunk(text, 0, end)
    behind_space = lambda starts, first: [a for a in starts[starts > first].tolist() if text[a - 1] in SPACES]
    while end < len(text):
        following = max(end - overlap, begin + 1)
        reach = min(following + size, len(text))
        next_tokens = encoder.chunk(text, following, reach)
        while True:
            stable = sorted(set(behind_space(tokens, max(begin, following))).intersection(behind_space(next_tokens, following)))
            if stable or end == len(text):
                break
            # No common boundary: widen the overlap.
            end, wider = min(end + wider, len(text)), 2 * wider
            tokens = encoder.chunk(text, begin, end)
            if end >= reach:
                reach = min(end + size, len(text))
                next_tokens = encoder.chunk(text, following, reach)
        if not stable:
            break  # this chunk reaches the end of the text
        begin, wider = stable[0], overlap
        total += int((tokens < begin).sum())
        tokens, end = next_tokens[next_tokens >= begin], reach
    return total + len(tokens)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048, chunk_chars: int = 32_768, overlap_chars: int = 512) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens and whether n_tokens exceeds ``limit``.

    Counts are those of the whole text without added special tokens.  A null
    text is empty and has 0 tokens; repeated rows give repeated results; other
    columns are ignored.  ``tokenizer_file`` must be readable on every worker.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        for batch, texts in slices(batches):
            column = pa.array(texts, pa.binary()).cast(pa.string())
            huge = [i for i, x in enumerate(texts) if len(x) > chunk_chars]
            short = pc.if_else(pc.greater(pc.binary_length(column), chunk_chars), "", column)
            split = pc.ascii_split_whitespace(short)
            words = split.flatten().dictionary_encode()
            counts = encoder.counts(words.dictionary.to_pylist())[words.indices.to_numpy()]
            totals = np.diff(np.concatenate([[0], np.cumsum(counts)])[split.offsets.to_numpy()])
            for i in huge:
                totals[i] = count_in_chunks(column[i].as_py(), encoder, chunk_chars, overlap_chars)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(list(map(len, texts)), pa.int64()), pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
