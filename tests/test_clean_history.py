"""The clean history and what is built on it: small invented rows with known results, and laws on the stored tables."""

import datetime as dt
import os

import pytest
from cardmart.operators import standards
from cardmart.operators.staging import stage_raw_infobox

from .fixture_rows import INFOBOX_SCHEMA, RESULTS_SCHEMA

DAY = [dt.datetime(2025, 1, d, 12, tzinfo=dt.timezone.utc) for d in range(1, 9)]


def tables(spark, infobox, results):
    return spark.createDataFrame(infobox, INFOBOX_SCHEMA), spark.createDataFrame(results, RESULTS_SCHEMA)


def info(event, page, day, date=None, city=None, venue=None, attendance=None, buy_rate=None, promotion=None):
    return (event, date, city, venue, attendance, buy_rate, promotion, page, DAY[day])


def test_standardization_checks_count_offending_rows(spark):
    one = lambda name, *values: spark.createDataFrame([(v,) for v in values], f"{name} string")
    place = "event_venue string, event_city string, event_state string, event_country string"
    venues = spark.createDataFrame([("North Hall", "A", None, "B"), ("north hall!", "A", None, "B"), ("North Hall", "A", "C", "B")], place)
    places = spark.createDataFrame([(None, "A", "d.c.", "USA"), (None, "A", "Ohio", "United States"), (None, "A", "Ohio", None), (None, "A", None, "B")], place)
    aliases = spark.createDataFrame([("Red", "Red", 1), ("Red (R)", "Red", 1)], "promotion string, label string, n_events bigint")
    names = one("wrestler_name", "The Owls", "The Owls (Cy and Di)", "The Owls(Cy)", "Cy", "Rooks (Ed)", "Di ()", "Di")
    got = standards.standardization_checks(one("title", "World", "WORLD!", "Open"), one("promotion", "Red", "Red (R)"), venues, places, names, aliases)
    assert {(r.model, r.failures, r.passed) for r in got.collect()} == {
        ("dim_title", 2, False), ("dim_promotion", 1, False), ("dim_venue", 2, False), ("dim_location", 2, False), ("dim_wrestler", 1, False)}
