"""Clusters and ranked search against plain versions of both."""

import hashlib
import math
import random
import re

import numpy as np

from cardmart.llm import ranked_search
from cardmart.llm.centroids import cluster_vectors
from cardmart.llm.ranked_search import K2Treap, rank_documents

from .made_up import prose


def plain_clusters(vectors: dict, k: int, rounds: int) -> dict:
    x = {i: [math.floor(1024 * c) for c in v] for i, v in vectors.items()}
    centers = [x[i] for i in sorted(x, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]]
    far = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b, strict=True))
    nearest = lambda v: min((far(v, c), j) for j, c in enumerate(centers))
    for _ in range(rounds):
        own = {i: nearest(v)[1] for i, v in x.items()}
        for j in range(len(centers)):
            some = [x[i] for i in x if own[i] == j]
            if some:
                centers[j] = [sum(c) // len(some) for c in zip(*some, strict=True)]
    return {i: (nearest(v)[1], nearest(v)[0], tuple(centers[nearest(v)[1]])) for i, v in x.items()}


def test_clusters_equal_a_plain_version(spark):
    rng = random.Random(20)
    vectors = {i: [rng.gauss(i % 5, 0.7) for _ in range(6)] for i in range(300)} | {i: [0.5] * 6 for i in range(300, 420)}
    odd = [(900, None, 0), (901, [1.0] * 5, 0), (902, [1.0] * 5 + [None], 0), (903, [1.0] * 5 + [math.nan], 0), (904, [math.inf] + [1.0] * 5, 0)]
    rows = [(i, v, 0) for i, v in vectors.items()]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster int").repartition(5)
    for k, rounds in ((8, 10), (3, 0), (1, 2)):
        got = {r.vec_id: (r.cluster, r.distance, tuple(r.centroid)) for r in cluster_vectors(table, k, rounds, 6).collect()}
        assert got == plain_clusters(vectors, k, rounds)
    assert cluster_vectors(table.limit(0), components=6).collect() == []
    few = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [9.0, 9.0])], "vec_id long, embedding array<float>")
    assert sorted((r.vec_id or 0, r.distance) for r in cluster_vectors(few, components=2).collect()) == [(0, 0), (1, 0), (1, 0)]


def test_treap_search_equals_a_full_scan():
    rng = np.random.default_rng(21)
    for rows, columns, cells in ((1, 1, 1), (40, 300, 2000), (700, 50, 5000), (16, 2000, 20000)):
        at = rng.choice(rows * columns, min(cells, rows * columns), replace=False)
        value = rng.integers(1, 9, len(at)) ** 3
        treap = K2Treap(at // columns, at % columns, value)
        grid = np.zeros((rows, columns), np.int64)
        grid[at // columns, at % columns] = value
        order = rng.permutation(1 << treap.height)
        for _ in range(20):
            own = rng.choice(rows, rng.integers(1, min(rows, 12) + 1), replace=False)
            weights, least = rng.integers(0, 5, len(own)), int(rng.integers(1, 50))
            sums = weights @ grid[own]
            want = sorted((c for c in range(columns) if sums[c] >= least), key=lambda c: (-sums[c], order[c]))[:10]
            got, scores = treap.best_columns(own, weights, 10, least, order)
            assert got.tolist() == want and scores.tolist() == sums[want].tolist()


def plain_ranking(docs: list, items: list, k: int) -> set:
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words = [(i, cut(t)) for i, t in docs]
    n, total = sum(bool(w) for _, w in words), sum(len(w) for _, w in words)
    out = set()
    for item in {i for i, _ in items}:
        scores = []
        for doc, own in words:
            score = 0
            for term in {w for i, t in items if i == item for w in cut(t)}:
                df, tf = sum(term in w for _, w in words), own.count(term)
                if tf:
                    m = 10 + 90 * len(own) * n // total
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_ranking_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_CELLS", 300)
    monkeypatch.setattr(ranked_search, "OPENED", 4)
    rng = random.Random(22)
    docs = [(i, prose(rng, rng.randrange(1, 90))) for i in range(150)] + [(200, None), (201, ""), (202, "...")]
    docs += [(300 + i, docs[7][1]) for i in range(30)] + [(400, docs[3][1] + " É é x1 " * 900)]
    items = [(i, prose(rng, 25)) for i in range(12)] + [(20, docs[7][1]), (21, None), (22, "É X1 x1"), (23, "nowhere"), (0, "ba ce"), (0, "ba ce")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(4)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = plain_ranking(docs, items, 10)
    assert {tuple(r) for r in rank_documents(table, benchmark).collect()} == want
    assert {tuple(r) for r in rank_documents(table, benchmark, pass_terms=40).collect()} == want
    assert rank_documents(table.limit(0), benchmark).collect() == rank_documents(table, benchmark.limit(0)).collect() == []
