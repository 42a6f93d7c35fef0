"""Held-out results of the learned operators on texts made up for the test."""

import random
from collections import Counter

import pytest

from cardmart.llm.quality import accept_quality, select_quality, top_k
from cardmart.llm.toxicity import fit_toxicity, score_toxicity

from .made_up import prose

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def rows():
    rng, rows = random.Random(8), []
    for i in range(600):
        text, toxic, good = prose(rng, rng.randrange(5, 120)), i % 4 == 0, i % 5 != 0
        if toxic:
            words = text.split(" ")
            words.insert(rng.randrange(len(words)), rng.choice(["idiot", "Moronic", "scumbag"]))
            text = " ".join(words)
        if not good:
            text = rng.choice([text.upper().replace(" ", "!! "), text.replace(" ", " | "), "spam " * 40 + text[:30]])
        rows.append((i, text, int(good), int(toxic)))
    return rows


def test_toxicity_of_held_out_texts(spark, rows):
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], DOCS)
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows if r[0] % 3] + [(7, None), (None, 1)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    held = [r for r in rows if r[0] % 3 == 0]
    assert sum((scores[r[0]] >= 0.5) == r[3] for r in held) > 0.97 * len(held)
    assert scores[1000] == scores[1001] < 0.5
    none = score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).collect()
    assert len(none) == 602 and all(0 <= r.score < 0.01 for r in none)


def test_quality_keeps_good_held_out_texts(spark, rows):
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], DOCS)
    labels = spark.createDataFrame([r[:1] + r[2:3] for r in rows if r[0] % 3], "doc_id long, quality int")
    chosen = {r.doc_id for r in accept_quality(docs, labels).collect()}
    held = [r for r in rows if r[0] % 3 == 0]
    assert {1000, 1001} <= chosen
    assert sum((r[0] in chosen) for r in held if r[2]) >= 0.99 * sum(r[2] for r in held)
    assert sum((r[0] in chosen) for r in held if not r[2]) <= 0.05 * len(held)
    assert accept_quality(docs, labels.limit(0)).count() == select_quality(docs, labels.limit(0)).count() == 602
    assert accept_quality(docs.limit(0), labels).collect() == select_quality(docs.limit(0), labels).collect() == []


def test_samples_follow_the_good_texts_and_differ_by_seed(spark, rows):
    docs = spark.createDataFrame([r[:2] for r in rows], DOCS)
    labels = spark.createDataFrame([r[:1] + r[2:3] for r in rows if r[0] % 3], "doc_id long, quality int")
    good = {r[0] for r in rows if r[2]}
    words = lambda ids: Counter(w for r in rows if r[0] in ids for w in r[1].lower().replace(".", "").split())
    want, samples = words(good), []
    for seed in (1, 2):
        chosen = {r.doc_id for r in select_quality(docs, labels, k=240, seed=seed).collect()}
        assert len(chosen) == 240 and len(chosen - good) <= 5
        got = words(chosen)
        common = [w for w, n in want.most_common(15)]
        assert all(0.7 < (got[w] / got.total()) / (want[w] / want.total()) < 1.4 for w in common)
        samples.append(chosen)
    assert len(samples[0] - samples[1]) > 60
    assert select_quality(docs, labels).count() == round(0.95 * 480 / 600 * 600)


@pytest.mark.parametrize("k", [0, 1, 7, 500, 1999, 2000, 9999])
def test_top_k_equals_a_sort(spark, k):
    rng = random.Random(9)
    keys = [rng.gauss(0, 1) ** 5 for _ in range(1990)] + [3.0] * 10
    got = sorted((r.key for r in top_k(spark.createDataFrame([(x,) for x in keys], "key double"), "key", k, small=20).collect()), reverse=True)
    want = sorted(keys, reverse=True)
    assert got[:k] == want[:k] and (len(got) == min(k, 2000) or got[-1] == 3.0)
