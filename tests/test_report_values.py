"""Analyses against plain versions of them, worked out row by row from the collected reports."""

import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardmart.functions import text
from cardmart.operators import analytics as an
from cardmart.operators import  quality
from cardmart.operators import staging as st
from cardmart.operators.weighted import weighted_result_metrics
from cardmart.plans import jobs
from cardmart.plans.warehouse import Warehouse

from .fixture_rows import raw_tables


class Reports:
    """The reports of one warehouse, as DataFrames and as collected rows."""

    def __init__(self, w: Warehouse):
        self.w = w
        self.matches, self.events = w.report_match_metrics.cache(), w.report_event_metrics.cache()
        self.weighted = weighted_result_metrics(w.fact_match_metrics, w.bridge_match_wrestler, w.dim_event, w.dim_match_type, w.dim_title, w.dim_wrestler).cache()
        self.m, self.e, self.r = self.matches.collect(), self.events.collect(), self.weighted.collect()


@pytest.fixture(scope="module", params=["few", "stored"])
def reports(spark, request):
    if request.param == "stored":
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR is not set")
        return Reports(Warehouse.from_dir(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))
    more = [("Gala (1992)", "3", "Cy defeated Ed", "Six man tag team match for the World Championship", "4:00"), ("Gala (1992)", "3", "Cy defeated Ed", None, None), ("Elsewhere (1991)", "1", "Ann defeated Bo", "Singles match", "1:00")]
    return Reports(Warehouse(spark, *raw_tables(spark, extra_results=more)))


def mean(values) -> float | None:
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def total(values) -> int | None:
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def groups(rows, *keys) -> dict:
    out = defaultdict(list)
    for r in rows:
        out[tuple(r[k] for k in keys)].append(r)
    return out


def same(df, want) -> None:
    """Whether a DataFrame holds exactly these rows, means up to rounding."""
    norm = lambda row: tuple(round(v, 6) if isinstance(v, float) else tuple(v) if isinstance(v, list) else v for v in row)
    got, want = Counter(map(norm, df.collect())), Counter(map(norm, want))
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def distinct(rows, *keys) -> int:
    return len({tuple(r[k] for k in keys) for r in rows if all(r[k] is not None for k in keys)})


def mmss(s) -> str:
    return "" if s is None else f"{int(s) // 60}:{int(s) % 60:02d}"


def test_figures_by_year_and_place(reports):
    m, e = reports.m, reports.e
    dated = [r for r in m if r.event_date and r.event_year]
    means = {y: mean(r.match_duration_seconds for r in rows) for (y,), rows in groups(dated, "event_year").items()}
    same(an.duration_by_year(reports.matches), [(y, s, s and s / 60) if s is not None else (y, None, None) for y, s in means.items()])
    same(an.weekday_attendance(reports.events), [(d, len(x), mean(r.event_attendance for r in x)) for (d,), x in groups(e, "event_day_name").items() if d])
    same(an.location_attendance(reports.events), [(*k, len(x), total(r.event_attendance for r in x) or 0, mean(r.event_attendance for r in x)) for k, x in groups(e, "event_country", "event_state").items()])
    venues = groups([r for r in e if r.event_venue is not None], "event_venue", "event_city", "event_state", "event_country")
    known = lambda x: [r.event_attendance for r in x if r.event_attendance is not None]
    years = lambda x: [int(r.event_year) for r in x if r.event_year is not None]
    same(an.venue_history(reports.events), [(*k, len(x), min(years(x), default=None), max(years(x), default=None), total(known(x)), max(known(x), default=None)) for k, x in venues.items()])
    split = an.duration_by_year_and_title(reports.matches).collect()
    latest = {s: max((int(r.event_year), r[c]) for r in split if r[c] is not None) for s, c in (("title", "title_minutes"), ("non_title", "non_title_minutes"))}
    same(an.title_duration_landmarks(an.duration_by_year_and_title(reports.matches)), [(s, str(y), v) for s, (y, v) in latest.items()])


def test_figures_of_cards(reports):
    m = [r for r in reports.m if r.event_name is not None and r.event_year is not None]
    champion = lambda rows: [r for r in rows if r.is_championship_match]
    same(an.event_card_counts(reports.matches), [(*k, distinct(x, "match_number"), distinct(champion(x), "match_number"), distinct(champion(x), "title")) for k, x in groups(m, "event_name", "event_year").items()])
    promoted = groups([r for r in reports.m if r.promotion is not None and r.event_year is not None], "promotion", "event_year")
    same(an.promotion_year_summary(reports.matches), [(*k, distinct(x, "event_name"), len(x), len(champion(x)), mean(r.match_duration_seconds for r in x)) for k, x in promoted.items()])
    sides = defaultdict(set)
    for r in reports.r:
        sides[r.event_name, r.event_year, r.match_number, r.participant_role].add(r.wrestler_name)
    side = lambda r, role: ", ".join(sorted(sides.get((r.event_name, r.event_year, r.match_number, role), ()), key=str.encode))
    cards = [(r.event_name, r.event_year, r.match_number, r.match_type, side(r, "winner"), side(r, "loser"), mmss(r.match_duration_seconds), r.title or "" if r.is_championship_match else "") for r in m if r.match_number is not None]
    same(an.match_cards(reports.matches, reports.weighted), cards)
    of = groups([r for r in reports.e if r.event_name is not None and r.event_year is not None], "event_name", "event_year")
    match = lambda r: (r.event_name, r.event_year, r.match_number, r.match_type, r.title, r.match_duration_seconds, r.is_championship_match)
    place = lambda r: (r.event_attendance, r.event_venue, r.event_city, r.event_state, r.event_country)
    joined = [(*match(r), *(place(x) if x else (None,) * 5)) for r in reports.m for x in of.get((r.event_name, r.event_year), [None])]
    same(an.matches_with_event_context(reports.matches, reports.events), joined)


def test_most_common_types(reports):
    types = {t: x for (t,), x in groups(reports.m, "match_type").items() if t is not None}
    best = sorted(types, key=lambda t: (-len(types[t]), t.encode()))[:15]
    lengths = lambda t: [r.match_duration_seconds for r in types[t] if r.match_duration_seconds is not None]
    want = [(i, t, len(types[t]), f"{len(types[t]):,}", mmss(min(lengths(t), default=None)), mmss(max(lengths(t), default=None)), mmss(mean(lengths(t))), sum(bool(r.is_championship_match) for r in types[t])) for i, t in enumerate(best, 1)]
    same(an.top_match_types(reports.matches), want)


def folded(name: str) -> str:
    plain = "".join(c for c in unicodedata.normalize("NFD", unicodedata.normalize("NFKC", name)) if not unicodedata.combining(c)).lower()
    return " ".join("".join(c for c in plain if c.isalnum() or c.isspace()).split())


def test_rejected_and_orphan_rows(spark):
    info, results = raw_tables(spark, extra_results=[("Elsewhere (1991)", "1", "Ann defeated Bo", None, None), ("Elsewhere (1991)", "2", "x", None, None), ("Gala (1990)", " NO. ", "x", None, None), (None, "1", "x", None, None)])
    got = Counter((r.source, r.reason, r.event) for r in st.staging_rejects(info, results).collect())
    assert got == {("raw_infobox", "year_range", "Gala (1979)"): 1, ("raw_infobox", "no_year", "Gala (video game)"): 1, ("raw_results", "header", "Event"): 1, ("raw_results", "header", "Gala (1990)"): 1, ("raw_results", "null_filter", "Gala (1990)"): 1}
    w = Warehouse(spark, info, results)
    same(quality.orphan_matches(w.stage_raw_results, w.dim_event, results), [("Elsewhere (1991)", "Elsewhere", 1991, 2, 2), (None, None, None, 1, 1)])


def test_date_key_of_events_without_event_key(spark):
    rows = [("Gala (2001)", "August 5, 2001", "Leeds, England", None, None, None, None, 1, None), ("Gala (2002)", "August 4, 2002", None, None, None, None, "WWE", 2, None)]
    info = spark.createDataFrame(rows, raw_tables(spark)[0].schema)
    got = {(r.dim_date_key, r.dim_event_key is None) for r in Warehouse(spark, info, raw_tables(spark)[1]).fact_event_metrics.collect()}
    assert got == {(20010805, True), (20020804, False)}


def test_display_texts(spark):
    row = spark.createDataFrame([(1234567.9, None, " Leeds ", " ", "England")], "n double, none double, city string, state string, country string")
    got = row.select(text.format_count("n"), text.format_count("none"), text.location_label("city", "state", "country"), text.location_label("state", "state", F.lit(None)), text.format_mmss("n"))
    assert tuple(got.first()) == ("1,234,567", "", "Leeds, England", "", "20576:07")


def test_raw_tables_are_parsed_once_where_models_share_them(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    scans = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("raw_results.parquet") + df._jdf.queryExecution().executedPlan().toString().count("sf0.001/raw_")
    assert scans(jobs.report_match_metrics(spark, folder)) == 0  # it reads what was staged
    assert scans(jobs.dim_title(spark, folder)) == 1  # and this writes nothing
