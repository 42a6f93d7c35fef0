import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardmart.operators import analytics as an
from cardmart.operators import quality as qa
from cardmart.operators.weighted import expand, weighted_result_metrics
from cardmart.plans.warehouse import Warehouse

from .fixture_rows import raw_tables


@pytest.fixture(scope="module")
def wh(spark):
    info, res = raw_tables(spark)
    return Warehouse(spark, info, res)


def weighted(w):
    return weighted_result_metrics(w.fact_match_metrics, w.bridge_match_wrestler, w.dim_event, w.dim_match_type,
                                   w.dim_title, w.dim_wrestler)


def test_stage_infobox_values(wh):
    rows = {r.event_year: r for r in wh.stage_raw_infobox.collect()}
    assert sorted(rows) == ["1990", "1992", "2020", "2030"]
    e1 = rows["1990"]
    assert (e1.event_name, e1.event_date, e1.event_city, e1.event_state, e1.event_country) == (
        "Gala", dt.date(1990, 8, 20), "Dayton", "Ohio", "United States")
    assert (e1.event_venue, e1.event_buy_rate, e1.event_attendance, e1.promotion) == (
        "North Hall", 400000, 12500, "WWF")
    e2 = rows["1992"]
    assert (e2.event_date, e2.event_state, e2.event_country, e2.event_buy_rate, e2.event_attendance,
            e2.promotion) == (dt.date(1992, 8, 22), None, "England", None, 70000, "WWE")
    e3 = rows["2020"]
    assert (e3.event_state, e3.event_country, e3.event_attendance) == ("Saskatchewan", "Canada", 0)
    e4 = rows["2030"]
    assert (e4.event_date, e4.event_city, e4.event_country, e4.event_venue) == (None, "Paris", "United States", None)


def test_stage_results_values(wh):
    rows = {(r.event_year, r.match_number): r for r in wh.stage_raw_results.collect()}
    assert len(rows) == 7
    r1 = rows[(1990, 1)]
    assert (r1.match_winner, r1.match_loser, r1.result_type, r1.is_draw, r1.match_type, r1.title,
            r1.match_duration_seconds, r1.is_championship_match) == (
        "Ann (c) (with Max)", "Bo", "pinfall", False, "singles", "World", 630, True)
    r2 = rows[(1990, 2)]
    assert (r2.match_winner, r2.match_loser, r2.result_type, r2.match_type, r2.match_duration_seconds) == (
        "The Owls (Cy, Di, and Ed)", "Ann and Bo", None, "six-man tag team", 300)
    r3 = rows[(1992, 1)]
    assert (r3.is_draw, r3.result_type, r3.draw_participant_1, r3.draw_participant_2, r3.match_type,
            r3.is_special_guest_referee) == (True, "draw", "Ann", "Cy", "ladder", True)
    r4 = rows[(1992, 2)]
    assert (r4.match_winner, r4.match_loser, r4.match_type, r4.match_duration_seconds) == (
        "Bo", None, "battle royal", 62)
    r5 = rows[(2020, 1)]
    assert (r5.match_type, r5.title, r5.match_duration_seconds) == (
        '"last word" match for the open championship', "Open", 0)
    r6 = rows[(2020, 2)]
    assert (r6.is_draw, r6.match_winner, r6.draw_participant_1, r6.match_type, r6.match_duration_seconds) == (
        True, None, None, "tables, ladders, and chairs", None)
    r7 = rows[(2030, 1)]
    assert (r7.is_draw, r7.draw_participant_1, r7.draw_participant_2) == (True, "Ann", "Bo")


def test_model_row_counts(wh):
    counts = {name: df.count() for name, df in wh.build().items()}
    assert counts["dim_event"] == 4
    assert counts["dim_location"] == 4
    assert counts["dim_venue"] == 3
    assert counts["dim_promotion"] == 2
    assert counts["dim_title"] == 2
    assert counts["dim_match_type"] == 6
    assert counts["dim_wrestler"] == 7
    assert counts["bridge_match_wrestler"] == 11
    assert counts["fact_event_metrics"] == 4
    assert counts["report_event_metrics"] == 4
    assert counts["fact_match_metrics"] == 7
    assert counts["report_match_metrics"] == 7
    assert counts["report_result_metrics"] == 9
    assert counts["dim_date"] == 17532


def test_weighted_result_report_expands_exactly(wh):
    w = weighted(wh)
    direct = sorted(map(tuple, wh.report_result_metrics.collect()), key=str)
    expanded = sorted(map(tuple, expand(w).select(*wh.report_result_metrics.columns).collect()), key=str)
    assert direct == expanded


@pytest.mark.parametrize("columns", [(), ("wrestler_name",), ("title", "participant_role"), ("match_number", "match_type"),
                                     ("event_name", "match_duration_seconds", "wrestler_name")])
def test_columns_of_the_weighted_result_report_expand_exactly(wh, columns):
    w = weighted_result_metrics(wh.fact_match_metrics, wh.bridge_match_wrestler, wh.dim_event, wh.dim_match_type,
                                wh.dim_title, wh.dim_wrestler, columns=columns)
    assert w.columns == [*columns, "n"]
    direct = sorted(map(str, wh.report_result_metrics.select(*columns).collect()))
    assert direct == sorted(map(str, expand(w.select("*", F.lit(0).alias("_one"))).select(*columns).collect()))


def test_participants_are_not_paired_with_variants_of_a_match(spark):
    # Made up: one match, fetched fifty times with another length and another loser each time.
    fact = spark.range(50).selectExpr("'e' dim_event_key", "1L match_number", "'t' dim_match_type_key", "'b' dim_title_key",
                                      "true is_championship_match", "id match_duration_seconds")
    bridge = spark.range(50).selectExpr("'e' dim_event_key", "1L match_number", "'loser' participant_role", "string(id) dim_wrestler_key")
    event = spark.sql("select 'e' dim_event_key, 'Gala' event_name, '1990' event_year")
    kind, belt = spark.sql("select 't' dim_match_type_key, 'Cage' match_type"), spark.sql("select 'b' dim_title_key, 'Belt' title")
    names = spark.range(50).selectExpr("string(id) dim_wrestler_key", "concat('Ann ', id) wrestler_name")
    rows = weighted_result_metrics(fact, bridge, event, kind, belt, names, columns=("event_name", "wrestler_name")).collect()
    assert len(rows) == 50 and all(r.n == 50 for r in rows)


def test_exactly_one_check_fails(wh):
    checks = qa.run_checks(wh.build()).collect()
    assert len(checks) == 26
    failed = [(r.model, r.column_name, r.check, r.failures) for r in checks if not r.passed]
    assert failed == [("fact_event_metrics", "dim_event_key", "not_null", 1)]


def test_match_type_labels(wh):
    labels = sorted(r.match_type for r in wh.dim_match_type.collect())
    assert "Six-Man Tag Team" in labels
    assert '"last Word" Match' in labels or '"Last Word" Match' in labels


def test_overview(wh):
    r = an.dataset_overview(wh.report_match_metrics, wh.report_event_metrics).first()
    assert (r.n_years, r.first_year, r.avg_attendance, r.avg_matches_per_event, r.avg_duration_seconds) == (
        4, 1990, 27500, 2, 439)


def test_event_history(wh):
    rows = {r.event_year: r for r in an.event_history(wh.report_match_metrics, wh.report_event_metrics).collect()}
    assert sorted(rows) == ["1990", "1992", "2020"]
    assert all(r.matches == 2 for r in rows.values())
    assert rows["1990"].mean_seconds == 465.0
    assert rows["1992"].mean_seconds == 631.5
    assert rows["2020"].mean_seconds == 0.0


def test_match_type_summary(wh):
    rows = {r.match_type: r.matches for r in an.match_type_summary(wh.report_match_metrics).collect()}
    assert len(rows) == 5
    assert rows["Singles"] == 2


def test_attendance_by_year(wh):
    rows = {r.event_year: r.total_attendance for r in an.attendance_by_year(wh.report_event_metrics).collect()}
    assert rows == {"1990": 12500, "1992": 70000, "2020": 0}


def test_duration_by_year_and_title(wh):
    rows = {r.event_year: (r.title_minutes, r.non_title_minutes)
            for r in an.duration_by_year_and_title(wh.report_match_metrics).collect()}
    assert rows["1990"] == (10.5, 5.0)
    assert rows["1992"][0] is None and rows["1992"][1] == pytest.approx(631.5 / 60)
    assert rows["2020"] == (0.0, None)


def test_histogram(wh):
    rows = an.duration_histogram(wh.report_match_metrics).orderBy("bin").collect()
    assert len(rows) == 20
    assert rows[0].high_seconds - rows[0].low_seconds == pytest.approx(60.05)
    filled = [r.bin for r in rows if r.n]
    assert filled == [1, 2, 5, 11, 20]
    assert all(r.pct == 20.0 for r in rows if r.n)


def test_extremes(wh):
    ext = {r.kind: r for r in an.attendance_extremes(wh.report_event_metrics, wh.report_match_metrics,
                                                     weighted(wh)).collect()}
    big, small = ext["largest"], ext["smallest"]
    assert (big.event_year, big.winners, big.losers, big.length) == ("1992", "Bo", "", "1:02")
    assert (small.event_year, small.winners, small.losers, small.length) == ("2020", "", "", "")
    dur = {r.kind: r for r in an.duration_extremes(wh.report_match_metrics, weighted(wh)).collect()}
    assert (dur["longest"].event_year, dur["longest"].match_number, dur["longest"].winners) == ("1992", 1, "")
    assert (dur["shortest"].event_year, dur["shortest"].match_number) == ("1992", 2)


def test_debuts(wh):
    d = {r.phrase: (r.event_year, r.match_number)
         for r in an.match_type_debuts(wh.report_match_metrics, weighted(wh)).collect()}
    assert d == {"ladder": ("1992", 1), "tables ladders and chairs": ("2020", 2)}


def test_fan_out_variant(spark):
    info, res = raw_tables(spark, extra_results=[("Gala (1992)", "3", "Cy defeated Ed", "Six man tag team match",
                                                 "4:00")])
    w = Warehouse(spark, info, res)
    assert w.dim_match_type.count() == 7
    assert w.fact_match_metrics.count() == 10
