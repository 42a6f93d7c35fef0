"""Benchmark leaks, and the whole pipeline over documents made up for the test."""

import importlib.util
import os
import random

import pytest

from cardmart.llm.decontamination import find_leaks

from .made_up import edited, prose

ITEM = "In the village Anna has 12 apples and buys 7 more, then she walks 3 km to Berta with 12 apples for a party. How many does Anna have left?"


def test_leaks(spark):
    rng = random.Random(10)
    items = [(0, ITEM), (1, prose(rng, 40)), (2, None), (3, "Short one"), (4, "..."), (1, "repeated id")]
    swapped = ITEM.replace("Anna", "Clara").replace("Berta", "Dora").replace("12", "95").replace("7", "8").replace("km", "miles")
    mixed = ITEM.replace("12", "95", 1)  # the same number has two values
    docs = [
        (10, f"{prose(rng, 50)} {ITEM} {prose(rng, 9)}"), (11, f"{prose(rng, 300)}\n{swapped}"), (12, f"x {mixed}"), (13, items[1][1].upper()), (14, edited(rng, f"{items[1][1]} {prose(rng, 20)}", 1)),
        (15, prose(rng, 500)), (16, None), (17, ""), (18, "short, one"), (19, "A short one more"), (20, f"{ITEM} " * 50), (20, f"{ITEM} " * 50), (None, ITEM),
        (21, ITEM.replace("then she", "then 5 days later Emil or she")),
    ]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, words string").repartition(3)
    benchmark = spark.createDataFrame(items[:5], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.slots, r.changed_slots) for r in find_leaks(table, benchmark).collect()}
    assert {d for d, _ in found} >= {10, 11, 12, 14, 18, 19, 20, 21} and not {d for d, _ in found} & {15, 16, 17, None}
    assert found[10, 0][1] == 0 and found[11, 0][1] == found[11, 0][0] - 1  # all but the 3
    assert find_leaks(table.limit(0), benchmark).collect() == find_leaks(table, benchmark.limit(0)).collect() == []


def test_leaks_with_longer_names_and_numbers_and_short_items(spark):
    items = [(0, "Tom has 4 red apples in a bag. Tom gives 2 of them to a friend. How many are left?"), (1, "What is the capital of France?")]
    swapped = items[0][1].replace("Tom", "Anna Lee").replace("4", "1,200").replace("2 of", "3.5 of")
    docs = [(1, f"some words first. {swapped} and more"), (2, f"we asked them: {items[1][1]} nobody knew it then"), (3, "we asked them: What is the capital of Spain? nobody knew"), (4, items[0][1].lower())]
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 0), (2, 1), (4, 0)}


def test_plan_has_no_python(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    plan = find_leaks(docs, docs.withColumnRenamed("doc_id", "item_id"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "CartesianProduct" not in plan


def test_repeated_rows_stay_once(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rng = random.Random(15)
    rows = [(i, prose(rng, 60)) for i in range(5)]
    docs = spark.createDataFrame([*rows, *rows, (None, "a b"), (None, "c d")], "doc_id long, text string").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()]
    assert sorted(r for r in got if r[0] is not None) == rows and len(got) == 7


def test_pipeline(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ or importlib.util.find_spec("corpus_pipeline") is None:
        pytest.skip("needs TOKENIZER_DIR and corpus_pipeline on the path")
    import corpus_pipeline

    rng = random.Random(11)
    item, passage = prose(rng, 40, 40), prose(rng, 70, 70)
    rows = [(i, prose(rng, 150)) for i in range(80)]
    rows += [(100 + i, prose(rng, 60).upper().replace(" ", "!! ")) for i in range(20)]  # bad
    rows += [(200, rows[3][1]), (201, edited(rng, rows[4][1].replace("\n", " "), 2)), (202, prose(rng, 30) + "\n" + item), (203, prose(rng, 30) + "\n" + passage), (204, prose(rng, 30) + "\n" + passage), (205, None)]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 80), 0) for i in (*range(80), *range(100, 120))], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) == {*range(80), 203, 204, 205}
    assert passage in out[203].decoded and passage not in out[204].decoded
    assert out[5].decoded == rows[5][1] and out[205].ids == [2]


def test_no_near_copy_survives_as_a_remnant(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rng = random.Random(16)
    first = [(i, prose(rng, rng.randrange(110, 300))) for i in range(30)]
    copies = [(100 + i, edited(rng, t.replace("\n", " "), 2)) for i, t in first]
    docs = spark.createDataFrame([(*r, 0, 0) for r in first + copies], "doc_id long, text string, id int, own int").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    cut = corpus_pipeline.drop_repeats(spark, docs, str(tmp_path))
    kept = corpus_pipeline.drop_near_duplicates(spark, cut, str(tmp_path))
    assert kept.columns == docs.columns and sorted((r.doc_id, r.text) for r in kept.collect()) == first
    empty = docs.limit(0)
    assert corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.drop_repeats(spark, empty, str(tmp_path)), str(tmp_path)).collect() == []
