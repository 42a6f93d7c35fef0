"""Published builds, stored checks, domains, records, lineages and cohorts on small invented rows."""

import datetime as dt

from cardmart.operators import quality as qa
from cardmart.plans import build

from .fixture_rows import raw_tables


def test_stored_checks_and_current_build(spark, tmp_path):
    info, results = raw_tables(spark)
    first = build.write_warehouse(spark, info, results, str(tmp_path))
    assert build.current_folder(spark, str(tmp_path)) == first
    extra = [("Nothing (1991)", "1", "Ann defeated Bo", "Singles match", "1:00")]  # an event without an infobox
    second = build.write_warehouse(spark, info, raw_tables(spark, extra)[1], str(tmp_path))
    failed = {f: {(r.model, r.column_name): r.failures for r in spark.read.parquet(f"{f}/check_results").collect() if not r.passed}
              for f in (first, second)}
    assert failed[first] == {("fact_event_metrics", "dim_event_key"): 1}
    assert failed[second] == failed[first] | {("fact_match_metrics", "dim_event_key"): 1}
    build.write_warehouse(spark, info, results, str(tmp_path), models=["dim_title"])  # a part is never current
    assert build.current_folder(spark, str(tmp_path)) == second
    assert build.current_warehouse(spark, str(tmp_path)).report_match_metrics.count() >= 7


def test_broken_keys_are_counted(spark):
    rows = spark.createDataFrame([(1, "a"), (1, None), (None, "b"), (None, None), (2, "c")], "k int, v string")
    got = {(r.column_name, r["check"]): r.failures for r in qa.count_failures(rows, ["k", "v"], "k").collect()}
    assert got == {("k", "not_null"): 2, ("v", "not_null"): 2, ("k", "unique"): 1}
    empty = {r.failures for r in qa.count_failures(rows.limit(0), ["k", "v"], "k").collect()}
    assert empty == {0}
    parent = spark.createDataFrame([(2,), (3,)], "k int")
    ref = qa.referential_checks({"child": rows, "parent": parent}, [("child", "k", "parent")]).first()
    assert (ref.failures, ref.null_rows) == (2, 2)


def test_domain_checks(spark):
    stage = spark.createDataFrame(
        [("Singles", "Ann", "Bo", False, None, None), ("Unknown", None, "Bo", False, None, None), (None, " ", None, False, None, None),
         (" ", None, None, True, "Ann", None), ("singles", "Ann (c)", "Ann", False, None, None), ("Singles", "Ann", None, False, None, None)],
        "match_type string, match_winner string, match_loser string, is_draw boolean, draw_participant_1 string, draw_participant_2 string")
    labels = spark.createDataFrame([("Singles",)], "match_type string")
    bridge = spark.createDataFrame([("winner",), ("referee",), ("draw_participant_2",)], "participant_role string")
    got = {r["check"]: r.failures for r in qa.domain_checks(stage, labels, bridge).collect()}
    assert got == {"loser_without_winner": 1, "outcome_missing": 1, "draw_side_missing": 1, "winner_is_loser": 1,
                   "match_type_accepted": 1, "role_accepted": 1}


def test_referential_checks_copy_no_dimension(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 1), (None, 1), ("b", None)], "k string, n bigint")
    tables = {"child": rows, "parent": spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "k string, n bigint"), "none": rows.limit(0)}
    found = qa.referential_checks(tables, [("child", "k", "parent"), ("child", "n", "parent"), ("child", "n", "none"), ("none", "k", "parent")])
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1  # names of checks to their counts
    got = sorted((r.model, r.column_name, r.parent, r.failures, r.null_rows) for r in found.collect())
    assert got == [("child", "k", "parent", 2, 1), ("child", "n", "none", 3, 1), ("child", "n", "parent", 0, 1), ("none", "k", "parent", 0, 0)]
