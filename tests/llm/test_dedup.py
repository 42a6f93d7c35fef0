"""Exact, near and line duplicates against brute force over small corpora made up for the test."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from cardmart.llm.exact_dedup import find_exact_copies
from cardmart.llm.line_dedup import drop_repeated_lines
from cardmart.llm.near_duplicates import dart_signatures, near_duplicate_classes
from cardmart.llm.words import WORDS, hash_words, mix

from .made_up import edited, prose

DOCS = "doc_id long, text string"


def plain_words(text: str | None) -> list[str]:
    data = bytes(c if WORDS[c] else 32 for c in (text or "").encode())
    return data.lower().decode().split()


def test_word_hashes_do_not_depend_on_place(monkeypatch):
    monkeypatch.setattr("cardmart.llm.words.PIECE_BYTES", 64)
    rng = random.Random(1)
    texts = [prose(rng, rng.randrange(40)) for _ in range(40)] + ["", "x" * 500, "É é A a"]
    words, seen = hash_words([t.encode() for t in texts]), {}
    for i, t in enumerate(texts):
        own = words.hash[words.first[i] : words.first[i + 1]].tolist()
        assert len(own) == len(plain_words(t))
        for w, h in zip(plain_words(t), own, strict=True):
            assert seen.setdefault(w, h) == h
    assert len(set(seen.values())) == len(seen)


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_copies(spark, partitions):
    rng = random.Random(2)
    texts = [None, "", "A", "a", "É", "é", *(prose(rng, 30) for _ in range(20)), "same start " * 9 + "x", "same start " * 9 + "y"]
    rows = [(i, rng.choice(texts)) for i in range(300)] + [(i, "Hot copy") for i in range(300, 700)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS + ", size string").repartition(5)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = find_exact_copies(docs).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    groups = defaultdict(list)
    for i, t in rows:
        groups[(t or "").encode().lower()].append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    assert len(got) == len(rows) and set(map(tuple, got)) == want


def test_darts_agree_as_weighted_jaccard():
    rng = np.random.default_rng(3)
    elements = mix(np.arange(200, dtype=np.uint64))
    a, b = rng.uniform(0, 3, 200), rng.uniform(0, 3, 200)
    b[:150] = a[:150]
    first, second = dart_signatures(np.tile(elements, 2), np.concatenate([a, b]), np.repeat([0, 1], 200), 2, 4096)
    assert abs((first == second).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03
    alone = dart_signatures(elements, a, np.zeros(200, np.int64), 1, 4096)
    assert (alone[0] == first).all()


def jaccard(a: str, b: str) -> float:
    def shingles(text):
        words = plain_words(text)
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    x, y = shingles(a), shingles(b)
    return len(x & y) / len(x | y) if x and y else 0.0


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    bases = [prose(rng, n) for n in (3, 60, 100, 300, 2000)]
    texts = [None, "", "...", *bases, *(prose(rng, 80) for _ in range(30))]
    for base in bases[1:]:
        texts += [edited(rng, base, rng.randrange(0, 5)) for _ in range(25)] + [base.upper()]
    chain = prose(rng, 200).split(" ")
    texts += [" ".join(chain[i : i + 120]) for i in range(0, 60, 6)]  # each resembles its neighbours only
    rng.shuffle(texts)
    parent = list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(texts)):
        for j in range(i):
            if jaccard(texts[i], texts[j]) >= 0.8:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS + ", class_id int").repartition(4)
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert got == {i: root(i) for i in range(len(texts))}
    counted = {r.doc_id: r.class_id for r in near_duplicate_classes(docs, repeats=True).collect()}
    assert len(counted) == len(texts) and len(set(counted.values())) < len(texts)


def test_repeated_and_missing_ids(spark):
    rows = [(5, "one two three four five six"), (5, "one two three four five six"), (None, "one two three four five six"), (9, "One two three four five six!")]
    got = near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0) for r in got) == [(0, 0), (5, 5), (5, 5), (9, 5)]
    assert near_duplicate_classes(spark.createDataFrame([], DOCS)).collect() == []


def test_repeated_passages_go_and_first_copies_stay(spark):
    rng = random.Random(6)
    passages = [prose(rng, n, line) for n, line in ((60, 60), (80, 9), (55, 5), (200, 20))]
    short = prose(rng, 20)
    rows = []
    for i in range(60):
        parts = [prose(rng, rng.randrange(10, 80)) for _ in range(3)]
        parts.insert(rng.randrange(3), short)
        if i % 3 == 0:
            parts.insert(rng.randrange(4), rng.choice(passages))
        rows.append((i, "\n".join(parts)))
    rows += [(100, rows[7][1]), (101, None), (102, ""), (103, "\n\n"), (104, passages[1] + "\n" + passages[1]), (105, "a b c\n" * 400)]
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in rows], DOCS + ", row string, removed_lines int").repartition(5)
    got = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert len(got) == len(rows) and {r.row for r in got.values()} == {"kept"}
    for passage in passages:
        holders = [i for i, t in rows if t and passage in t]
        assert [i for i in holders if passage in got[i].text] == holders[:1]
    for i, t in rows[:60]:
        assert short in got[i].text or i % 3 == 0  # a short run goes only as part of a longer one
        assert got[i].removed_lines or got[i].text == t
    before = {tuple(plain_words(x)) for _, t in rows for x in (t or "").split("\n")}
    assert before == {tuple(plain_words(x)) for r in got.values() for x in (r.text or "").split("\n")} | {()}
    assert got[100].text == "" and got[101].text is None and got[103].text == "\n\n" and got[104].text == ""
    assert got[105].text.count("a b c") < 20
    assert drop_repeated_lines(docs.limit(0)).collect() == []


def test_passages_within_lines_go(spark):
    rng = random.Random(12)
    passage = prose(rng, 53, 53)
    texts = [f"{prose(rng, 30, 30)} {passage} {prose(rng, 30, 30)}" for _ in range(3)]
    got = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert got[0].text == texts[0] and got[0].removed_lines == 0
    for i in (1, 2):
        assert got[i].text == texts[i].replace(passage + " ", "") and got[i].removed_lines == 1


def test_a_passage_goes_in_full_when_parts_of_it_stand_earlier(spark):
    rng = random.Random(13)
    a, g, b = prose(rng, 45, 45), prose(rng, 25, 25), prose(rng, 45, 45)
    own = [prose(rng, 30, 30) for _ in range(4)]
    texts = [f"{own[0]}\n{g}", f"{own[1]}\n{a}\n{g}\n{b}", f"{own[2]}\n{a}\n{g}\n{b}", f"{own[3]}\n{g}\n{b}"]
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: own[2], 3: own[3]}


def test_runs_equal_brute_force(spark):
    rng = random.Random(14)
    parts = [prose(rng, n, n) for n in (20, 30, 35, 45, 60)]
    texts = [" ".join(rng.choice(parts) if rng.random() < 0.7 else prose(rng, 9) for _ in range(8)) for _ in range(60)]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words, gone = plain_words(text), set()
        for at in range(len(words) - 49):
            run = tuple(words[at : at + 50])
            if run in seen:
                gone.update(range(at, at + 50))
            seen.add(run)
        want[i] = [w for at, w in enumerate(words) if at not in gone]
    got = drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(5)).collect()
    assert {r.doc_id: plain_words(r.text) for r in got} == want
