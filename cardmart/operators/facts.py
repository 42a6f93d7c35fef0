"""Fact tables and the match-participant bridge.

Joins use precomputed key columns so each is a plain equi-join.  Events, places and
participants grow with the history and are joined by sorting, as are the promotions of events;
titles and match types, looked up for every match, Spark may broadcast if they are small, checked at run time by adaptive execution.  The
calendar lookup is an expression, not a join: the calendar holds every
day of its span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import parse
from ..functions.text import surrogate_key, ws_trim
from .dimensions import calendar_date_key, cleaned_participants

EVENT_COLS = ["event_name", "event_year", "event_date", "promotion"]


def growing(table: DataFrame) -> DataFrame:
    """A table that grows with the history, to be joined by sorting both sides.

    Copying it whole to every machine would take the driver's memory for each join of a job.
    """
    return table.hint("merge")


def _null_as_empty(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(""))


def fact_event_metrics(stage_infobox: DataFrame, dim_event: DataFrame, dim_location: DataFrame,
                       dim_venue: DataFrame, dim_promotion: DataFrame) -> DataFrame:
    """One row per distinct staged event with its dimension keys.

    Event: plain equality on name, year, date and promotion, so a NULL in
    any of them finds no row.  Location and venue compare state, country
    (and city for venues) reading NULL as ''.  Exact repeats are removed.
    """
    s = stage_infobox.select(
        *EVENT_COLS,
        "event_city",
        "event_venue",
        _null_as_empty("event_city").alias("_city0"),
        _null_as_empty("event_state").alias("_state0"),
        _null_as_empty("event_country").alias("_country0"),
        "event_attendance",
        "event_buy_rate",
    )
    ev = dim_event.select(
        *[F.col(c).alias(f"_e_{c}") for c in EVENT_COLS], "dim_event_key"
    )
    cond_ev = [s[c] == ev[f"_e_{c}"] for c in EVENT_COLS]
    loc = dim_location.select(
        F.col("event_city").alias("_l_city"),
        _null_as_empty("event_state").alias("_l_state0"),
        _null_as_empty("event_country").alias("_l_country0"),
        "dim_location_key",
    )
    ven = dim_venue.select(
        F.col("event_venue").alias("_v_venue"),
        _null_as_empty("event_city").alias("_v_city0"),
        _null_as_empty("event_state").alias("_v_state0"),
        _null_as_empty("event_country").alias("_v_country0"),
        "dim_venue_key",
    )
    pro = dim_promotion.select(F.col("promotion").alias("_p_promotion"), "dim_promotion_key")
    j = (
        s.join(growing(ev), cond_ev, "left")
        .join(
            growing(loc),
            (s["event_city"] == loc["_l_city"]) & (s["_state0"] == loc["_l_state0"]) & (s["_country0"] == loc["_l_country0"]),
            "left",
        )
        .join(
            growing(ven),
            (s["event_venue"] == ven["_v_venue"])
            & (s["_city0"] == ven["_v_city0"])
            & (s["_state0"] == ven["_v_state0"])
            & (s["_country0"] == ven["_v_country0"]),
            "left",
        )
        .join(growing(pro), s["promotion"] == pro["_p_promotion"], "left")
    )
    return j.select(
        surrogate_key(*[s[c] for c in EVENT_COLS]).alias("fact_event_metrics_key"),
        "dim_event_key",
        calendar_date_key(s["event_date"]).alias("dim_date_key"),
        "dim_location_key",
        "dim_venue_key",
        "dim_promotion_key",
        "event_attendance",
        "event_buy_rate",
    ).distinct()


def _promotion_join_form(c) -> F.Column:
    return F.lower(ws_trim(c))


def fact_match_metrics(stage_results: DataFrame, dim_event: DataFrame, dim_promotion: DataFrame,
                       dim_title: DataFrame, dim_match_type: DataFrame) -> DataFrame:
    """One row per staged match and matching dimension row.

    Event by name and year; date and promotion from that event; title by
    exact text; match type by join form on both sides.  Every multiple
    match multiplies rows, and no match leaves a NULL key.
    """
    s = stage_results.select(
        "event_name",
        "event_year",
        "match_number",
        "is_draw",
        "is_championship_match",
        "is_special_guest_referee",
        "match_duration_seconds",
        "title",
        parse.match_type_join_key("match_type").alias("_type_form"),
    )
    ev = dim_event.select(
        F.col("event_name").alias("_e_name"),
        F.col("event_year").try_cast("bigint").alias("_e_year"),
        "dim_event_key",
        calendar_date_key("event_date").alias("dim_date_key"),
        _promotion_join_form(parse.canonical_promotion("promotion")).alias("_e_promo"),
    )
    pro = dim_promotion.select(_promotion_join_form("promotion").alias("_p_form"), "dim_promotion_key")
    tit = dim_title.select(F.col("title").alias("_t_title"), "dim_title_key")
    typ = dim_match_type.select(parse.match_type_join_key("match_type").alias("_m_form"), "dim_match_type_key")
    # Promotions are looked up once an event, not once a match.
    ev = ev.join(growing(pro), F.col("_e_promo") == pro["_p_form"], "left")
    j = (
        s.join(growing(ev), (s["event_name"] == ev["_e_name"]) & (s["event_year"] == ev["_e_year"]), "left")
        .join(tit, s["title"] == tit["_t_title"], "left")
        .join(typ, s["_type_form"] == typ["_m_form"], "left")
    )
    return j.select(
        surrogate_key("event_name", "event_year", "match_number").alias("fact_result_metrics_key"),
        "dim_event_key",
        "dim_date_key",
        "dim_promotion_key",
        "dim_title_key",
        "dim_match_type_key",
        "match_number",
        "is_draw",
        "is_championship_match",
        "is_special_guest_referee",
        "match_duration_seconds",
    )


def bridge_match_wrestler(stage_results: DataFrame, dim_event: DataFrame, dim_wrestler: DataFrame) -> DataFrame:
    """Each staged match's participants by role, for events in the event dimension."""
    parts = cleaned_participants(stage_results)
    ev = dim_event.select(F.col("event_name").alias("_e_name"), F.col("event_year").alias("_e_year"), "dim_event_key")
    wr = dim_wrestler.select(F.col("wrestler_name").alias("_w_name"), "dim_wrestler_key")
    j = parts.join(
        growing(ev), (parts["event_name"] == ev["_e_name"]) & (parts["event_year"].cast("string") == ev["_e_year"]), "inner"
    ).join(growing(wr), parts["wrestler_name"] == wr["_w_name"], "inner")
    return j.select("dim_event_key", "match_number", "participant_role", "dim_wrestler_key", "wrestler_name")
