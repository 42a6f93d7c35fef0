"""Token counts and SentencePiece ids against the tokenizer libraries themselves."""

import os
import random

import pytest

from cardmart.llm.sentence_pieces import encode_documents
from cardmart.llm.token_counts import WordEncoder, count_in_chunks, count_tokens

# Texts made up for the test: odd spaces, markers, special strings, accents, emoji and unbroken runs.
ODD = [
    None, "", " ", "  ", "a", " a", "a ", "  a  b ", "a\n\nb\tc\r\n", "x▁y ▁ z▁", "▁", "it's THE I'll 12,345.6 <|endoftext|>x <|startoftext|>", "</s> <s> <unk> <0x0A>",
    "é ́a ﬁ ǅ İstanbul ΣΑΣ 漢字かな交じり 👍🏽     \u0085 x", "\x00a\x0bb\x0cc\x1cd", "q" * 3000, "漢" * 900 + " " + "字" * 900,
]


def texts() -> list:
    rng = random.Random(3)
    parts = ["the", "ing", " ", "  ", "\n", "é", "!", "1", "▁", "漢", "'s", "Zz", "\t", "<|endoftext|>", "👍"]
    return [*ODD, *("".join(rng.choices(parts, k=rng.randrange(1, 400))) for _ in range(150)), "word and more 123 " * 6000]


@pytest.fixture(scope="module")
def tokenizers() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_counts_equal_the_library(spark, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/word_bpe_49k.json"
    library, rows = Tokenizer.from_file(path), list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, n_tokens string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, path, chunk_chars=700, overlap_chars=20).collect()}
    for i, t in rows:
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        assert got[i] == (len((t or "").encode()), n, n > 2048), repr(t)[:80]


def test_overlaps_widen_over_unbroken_text(tokenizers):
    encoder = WordEncoder(f"{tokenizers}/word_bpe_49k.json")
    for text in ("ab " * 50 + "x" * 1000 + " cd" * 50, "x" * 500, "a b" * 300 + "y" * 90, "a " * 400):
        whole = int(encoder.counts(text.split()).sum())
        assert {count_in_chunks(text, encoder, size, overlap) for size in (7, 50, 333, 5000) for overlap in (1, 5, 40)} == {whole}


def test_pieces_equal_the_library(spark, tokenizers):
    from sentencepiece import SentencePieceProcessor

    path = f"{tokenizers}/piece_bpe_32k.model"
    library, rows = SentencePieceProcessor(model_file=path), list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, ids int").repartition(3)
    got = {r.doc_id: (r.ids, r.decoded) for r in encode_documents(docs, path).collect()}
    for i, t in rows:
        ids = library.encode(t or "", add_eos=True)
        assert got[i] == (ids, library.decode(ids)), repr(t)[:80]


def test_empty_tables(spark, tokenizers):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(none, f"{tokenizers}/word_bpe_49k.json").collect() == []
    assert encode_documents(none, f"{tokenizers}/piece_bpe_32k.model").collect() == []
