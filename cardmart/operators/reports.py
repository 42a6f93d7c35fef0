"""The three published reports: events, matches, and match participants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .facts import growing


def report_event_metrics(fact_event: DataFrame, dim_event: DataFrame, dim_location: DataFrame,
                         dim_venue: DataFrame, dim_promotion: DataFrame) -> DataFrame:
    """Each event fact row with its event, date, location, venue and promotion attributes.

    The calendar attributes (month, day name) derive from the event's date
    directly: the date key is NULL exactly when the calendar has no such day.
    """
    f = fact_event
    e = dim_event.select("dim_event_key", "event_name", "event_year", "event_date")
    loc = dim_location.select("dim_location_key", "event_city", "event_state", "event_country")
    ven = dim_venue.select("dim_venue_key", "event_venue")
    pro = dim_promotion.select("dim_promotion_key", "promotion")
    j = (
        f.join(growing(e), "dim_event_key", "left")
        .join(growing(loc), "dim_location_key", "left")
        .join(growing(ven), "dim_venue_key", "left")
        .join(growing(pro), "dim_promotion_key", "left")
    )
    has_day = F.col("dim_date_key").isNotNull()
    # The calendar row for a key is the day the key spells out.
    day = F.to_date(F.col("dim_date_key").cast("string"), "yyyyMMdd")
    return j.select(
        "event_attendance",
        "event_buy_rate",
        "event_name",
        "event_year",
        "event_date",
        F.when(has_day, F.month(day).cast("bigint")).alias("event_month"),
        F.when(has_day, F.date_format(day, "EEEE")).alias("event_day_name"),
        "event_city",
        "event_state",
        "event_country",
        "event_venue",
        "promotion",
    )


def report_match_metrics(fact_match: DataFrame, dim_event: DataFrame, dim_promotion: DataFrame,
                         dim_title: DataFrame, dim_match_type: DataFrame) -> DataFrame:
    """Each match fact row with its event, promotion, title and match-type labels."""
    e = dim_event.select("dim_event_key", "event_name", "event_year", "event_date")
    pro = dim_promotion.select("dim_promotion_key", "promotion")
    tit = dim_title.select("dim_title_key", "title")
    typ = dim_match_type.select("dim_match_type_key", "match_type")
    j = (
        fact_match.join(growing(e), "dim_event_key", "left")
        .join(pro, "dim_promotion_key", "left")
        .join(tit, "dim_title_key", "left")
        .join(typ, "dim_match_type_key", "left")
    )
    return j.select(
        "event_name",
        "event_year",
        "event_date",
        "promotion",
        "title",
        "match_type",
        "match_number",
        "match_duration_seconds",
        "is_draw",
        "is_championship_match",
        "is_special_guest_referee",
    )


def report_result_metrics(fact_match: DataFrame, bridge: DataFrame, dim_event: DataFrame,
                          dim_match_type: DataFrame, dim_title: DataFrame, dim_wrestler: DataFrame) -> DataFrame:
    """One row per match fact row and participant role; every join multiplies rows as it matches."""
    e = dim_event.select("dim_event_key", "event_name", "event_year")
    typ = dim_match_type.select("dim_match_type_key", "match_type")
    tit = dim_title.select("dim_title_key", "title")
    br = bridge.select("dim_event_key", "match_number", "participant_role", "dim_wrestler_key")
    wr = dim_wrestler.select("dim_wrestler_key", "wrestler_name")
    f = fact_match.select(
        "dim_event_key", "dim_match_type_key", "dim_title_key", "match_number", "is_championship_match",
        "match_duration_seconds",
    )
    j = (
        f.join(growing(e), "dim_event_key", "inner")
        .join(typ, "dim_match_type_key", "inner")
        .join(tit, "dim_title_key", "left")
        .join(growing(br), ["dim_event_key", "match_number"], "inner")
        .join(growing(wr), "dim_wrestler_key", "inner")
    )
    return j.select(
        "match_number",
        "event_name",
        "event_year",
        "match_type",
        "title",
        "is_championship_match",
        "match_duration_seconds",
        "participant_role",
        "wrestler_name",
    )
