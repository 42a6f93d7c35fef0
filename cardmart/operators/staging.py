"""Staging: typed event and match rows parsed from the raw string tables.

Staging is one narrow projection per table (no shuffle), so it runs at the
speed of the scan.  Rows are never de-duplicated here: repeats from
repeated fetches stay, and later models decide how to count them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import parse
from ..functions.text import clean_text, non_blank, strip_footnotes, ws_trim

YEAR_MIN = 1980
YEAR_MAX = 2100


def is_header_row(results: Column | str = "results", no: Column | str = "no") -> Column:
    """True for header rows loaded as data; NULL when results or no is NULL."""
    r = F.lower(ws_trim(F.col(results) if isinstance(results, str) else results))
    n = F.lower(ws_trim(F.col(no) if isinstance(no, str) else no))
    return (r == "results") | n.isin("no", "no.")


def drop_header_rows(raw_results: DataFrame) -> DataFrame:
    """Keep rows that are not header rows; a NULL results or no also drops the row."""
    return raw_results.filter(~is_header_row())


def _cleaned_results(raw_results: DataFrame) -> DataFrame:
    """Header filter, then footnote-free, trimmed outcome, stipulation and time text."""
    return drop_header_rows(raw_results).select(
        "*",
        clean_text("results").alias("_r"),
        clean_text("stipulations").alias("_s"),
        clean_text("times").alias("_t"),
    )


def stage_raw_results(raw_results: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One typed match row per kept raw result row, with the other columns to keep."""
    df = _cleaned_results(raw_results).select(
        *keep,
        "event",
        parse.event_name("event").alias("event_name"),
        parse.event_year("event").alias("event_year"),
        parse.parse_match_number("no").alias("match_number"),
        F.col("_r").alias("results"),
        parse.parse_outcome("_r").alias("_o"),
        parse.parse_draw_sides("_r").alias("_d"),
        F.col("_s").alias("stipulations"),
        parse.stipulation_flags("_s").alias("_f"),
        parse.parse_match_type("_s").alias("match_type"),
        parse.parse_title("_s").alias("title"),
        parse.parse_duration("_t").alias("match_duration_seconds"),
    )
    return df.select(
        *keep,
        "event",
        "event_name",
        "event_year",
        "match_number",
        "results",
        "_o.match_winner",
        "_o.match_loser",
        "_o.result_type",
        "_o.is_draw",
        "stipulations",
        "_f.is_championship_match",
        "_f.is_special_guest_referee",
        "match_type",
        "title",
        "match_duration_seconds",
        "_d.draw_participant_1",
        "_d.draw_participant_2",
    )


def _infobox_fields(raw_infobox: DataFrame) -> DataFrame:
    return raw_infobox.select(
        "*",
        parse.event_name("event").alias("_name"),
        parse.event_year_text("event").alias("_year"),
    )


def valid_event(name: Column | str = "_name", year: Column | str = "_year",
                year_min: int = YEAR_MIN, year_max: int = YEAR_MAX) -> Column:
    """Year within the valid span and a non-blank name."""
    y = (F.col(year) if isinstance(year, str) else year).try_cast("bigint")
    return y.between(year_min, year_max) & non_blank(name)


def stage_raw_infobox(raw_infobox: DataFrame, year_min: int = YEAR_MIN, year_max: int = YEAR_MAX,
                      keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One typed event row per valid raw infobox row, with the raw columns to keep; repeats stay."""
    df = _infobox_fields(raw_infobox).filter(valid_event(year_min=year_min, year_max=year_max))
    df = df.select(
        *keep,
        F.col("_name").alias("event_name"),
        F.col("_year").alias("event_year"),
        parse.parse_event_date("date").alias("event_date"),
        parse.parse_location("city").alias("_loc"),
        ws_trim(strip_footnotes("venue")).alias("event_venue"),
        parse.parse_buy_rate("buy_rate").alias("event_buy_rate"),
        parse.parse_attendance("attendance").alias("event_attendance"),
        parse.canonical_promotion("promotion").alias("promotion"),
    )
    return df.select(
        *keep,
        "event_name",
        "event_year",
        "event_date",
        "_loc.event_city",
        "_loc.event_state",
        "_loc.event_country",
        "event_venue",
        "event_buy_rate",
        "event_attendance",
        "promotion",
    )


# ------------------------------------------------ single-parser views


def parse_event_locations(raw_infobox: DataFrame) -> DataFrame:
    """Each raw city string with its parsed city, state and country."""
    return raw_infobox.select("city", parse.parse_location("city").alias("_l")).select(
        "city", "_l.event_city", "_l.event_state", "_l.event_country"
    )


def parse_match_outcomes(raw_results: DataFrame) -> DataFrame:
    """Each kept raw result with its winner, loser, result type and draw flag."""
    return _cleaned_results(raw_results).select(
        "event", "no", F.col("_r").alias("results"), parse.parse_outcome("_r").alias("_o")
    ).select("event", "no", "results", "_o.match_winner", "_o.match_loser", "_o.result_type", "_o.is_draw")


def parse_draw_sides(raw_results: DataFrame) -> DataFrame:
    """Each kept raw result with its draw flag and the two sides of a draw."""
    return _cleaned_results(raw_results).select(
        "event",
        "no",
        F.col("_r").alias("results"),
        parse.is_draw("_r").alias("is_draw"),
        parse.parse_draw_sides("_r").alias("_d"),
    ).select("event", "no", "results", "is_draw", "_d.draw_participant_1", "_d.draw_participant_2")


def parse_stipulations(raw_results: DataFrame) -> DataFrame:
    """Each kept raw stipulation with its match type, title and flags."""
    return _cleaned_results(raw_results).select(
        "event",
        "no",
        F.col("_s").alias("stipulations"),
        parse.stipulation_flags("_s").alias("_f"),
        parse.parse_match_type("_s").alias("match_type"),
        parse.parse_title("_s").alias("title"),
    ).select(
        "event", "no", "stipulations", "_f.is_championship_match", "_f.is_special_guest_referee", "match_type", "title"
    )


def parse_match_durations(raw_results: DataFrame) -> DataFrame:
    """Each kept raw time with its duration in whole seconds."""
    return _cleaned_results(raw_results).select(
        "event", "no", F.col("_t").alias("times"), parse.parse_duration("_t").alias("match_duration_seconds")
    )


def result_reject_reason() -> Column:
    """Why staging drops a raw result row; NULL for a kept one.  A header text in one column wins over a NULL in the other."""
    return F.when(F.coalesce(is_header_row(), F.lit(False)), F.lit("header")).when(
        F.col("results").isNull() | F.col("no").isNull(), F.lit("null_filter"))


def staging_rejects(raw_infobox: DataFrame, raw_results: DataFrame,
                    year_min: int = YEAR_MIN, year_max: int = YEAR_MAX) -> DataFrame:
    """Raw rows that staging drops, each with the first reason it fails."""
    info = _infobox_fields(raw_infobox)
    year = F.col("_year").try_cast("bigint")
    info_reason = (
        F.when(F.col("_year").isNull(), F.lit("no_year"))
        .when(~year.between(year_min, year_max), F.lit("year_range"))
        .when(~non_blank("_name"), F.lit("no_name"))
    )
    info = info.select(
        F.lit("raw_infobox").alias("source"),
        info_reason.alias("reason"),
        "event",
        F.lit(None).cast("string").alias("no"),
        F.lit(None).cast("string").alias("results"),
        "page_id",
        "scraped_at",
    ).filter(F.col("reason").isNotNull())
    res = raw_results.select(
        F.lit("raw_results").alias("source"),
        result_reject_reason().alias("reason"),
        "event",
        "no",
        "results",
        "page_id",
        "scraped_at",
    ).filter(F.col("reason").isNotNull())
    return info.unionByName(res)
