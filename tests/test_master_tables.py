"""Master tables of scraped pages and files in order (all pages are invented)."""

import csv
import glob
import os
import random

import pytest

from cardmart.plans import build, jobs

from .fixture_rows import T0, raw_tables
from .test_pages import SCHEMA, SITE

RESULTS = '<table class="wikitable sortable"><tr><th>No.</th><th>{}</th></tr><tr><td>1</td><td>Ann defeated Bo</td></tr><tr><td>x</td><td>-</td></tr></table>'
HEADED = '<table class="wikitable"><tr><th>No.</th><th>Results</th></tr><tr><td>4</td><td>Cy defeated Di</td></tr></table>'
CATEGORY = '<div class="mw-category">' + "".join(f'<a href="/wiki/Fest_(1990{x})" title="Fest (1990{x})">x</a>' for x in ("", "a", "b", "c", "d")) + '<a href="/wiki/Fest_(1991)" title="Fest (1991)">x</a></div>'


def stored(spark, htmls: dict):
    rows = [(1, SITE + "Category:Fest_events", T0, 200, CATEGORY)]
    return spark.createDataFrame(rows + [(i, SITE + name, T0, 200, html) for i, (name, html) in enumerate(htmls.items(), 2)], SCHEMA)


def box(**pairs: str) -> str:
    return '<table class="infobox">' + "".join(f"<tr><th>{k.replace('_', ' ')}</th><td>{v}</td></tr>" for k, v in pairs.items()) + "</table>"


def test_analyses_read_stored_reports(spark, tmp_path):
    info, results = raw_tables(spark)
    info.write.parquet(f"{tmp_path}/raw_infobox.parquet")
    results.write.parquet(f"{tmp_path}/raw_results.parquet")
    for job in (build.event_analytics_report, jobs.attendance_extremes):
        files = job(spark, str(tmp_path)).inputFiles()
        assert files and not any("/stage_raw_" in f for f in files)
