"""Learned jobs: how well they do on stored matches, and what they give for small made-up inputs."""

import os
import random
from collections import Counter, defaultdict

import pytest
from cardmart.operators.resolution import participant_name_resolution
from cardmart.plans import jobs
from cardmart.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def stored(spark, data_root):
    return Warehouse.from_dir(spark, os.path.join(data_root, "sf0.01"))


def test_spellings_of_one_name_meet(spark):
    names = ["Zoé X."] * 3 + ["Zoe X"] + ["The Owls (Cy, Di, and Ed)"] * 2 + ["The Owls"] + ["the owls"] * 4 + ["Bo", "!!"]  # made up
    got = participant_name_resolution(spark.createDataFrame([(n,) for n in names], "wrestler_name string")).collect()
    owls, zoe = ("the owls", 3), ("Zoé X.", 2)
    want = {"Zoé X.": zoe, "Zoe X": zoe, "The Owls (Cy, Di, and Ed)": owls, "The Owls": owls, "the owls": owls, "Bo": ("Bo", 1), "!!": ("!!", 1)}
    assert {r.wrestler_name: (r.resolved_name, r.n_names) for r in got} == want
    assert {r.wrestler_name: r.n_rows for r in got} == Counter(names)


def test_analytics_report_repeats_its_parts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    parts = defaultdict(set)
    for section, *rest in jobs.event_analytics_report(spark, folder).collect():
        parts[section].add(tuple(str(x) for x in rest))
    best = jobs.top_performers(spark, folder).collect()
    assert parts["top_performers"] == {(str(r["rank"]), r.credited_name, f"{r.appearances} | {r.wins} | {r.losses} | {r.draws}") for r in best}
    years = jobs.attendance_by_year(spark, folder).collect()
    assert parts["attendance_by_year"] == {(str(int(r.event_year)), r.event_year, str(r.total_attendance)) for r in years}
    overview = jobs.dataset_overview(spark, folder).first().asDict()
    assert {item for _, item, _ in parts["overview"]} == overview.keys()
    assert len(parts) == 12
