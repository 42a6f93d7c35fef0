"""Checks that dimensions write each thing in one way."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import DEFAULT_COUNTRY, is_us_state
from ..functions.text import ws_trim
from .names import fold

# A name that ends with its members in parentheses.
_WITH_MEMBERS = r"(?d)^(.+)\([^()]+\)\z"


def _sharing(df: DataFrame, *keys) -> DataFrame:
    """Number of rows that share the keys with another row."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("failures"))


def standardization_checks(dim_title: DataFrame, dim_promotion: DataFrame, dim_venue: DataFrame, dim_location: DataFrame,
                           dim_wrestler: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per check with its number of offending dimension rows.

    Titles, and venues of one place, that differ only in case, accents, punctuation or spacing; promotions that
    differ from their label; US states outside the United States; teams that also occur with their members.
    """
    labels = aliases.select("promotion", "label")
    names = dim_wrestler.select("wrestler_name")
    with_members = F.when(F.col("wrestler_name").rlike(_WITH_MEMBERS), ws_trim(F.regexp_extract("wrestler_name", _WITH_MEMBERS, 1)))
    teams = names.select(with_members.alias("wrestler_name")).filter(F.col("wrestler_name").isNotNull())
    abroad = is_us_state("event_state") & ~F.col("event_country").eqNullSafe(DEFAULT_COUNTRY)
    count = F.count(F.lit(1)).alias("failures")
    found = {
        ("dim_title", "title_spelling"): _sharing(dim_title, fold("title")),
        ("dim_promotion", "promotion_spelling"): dim_promotion.join(labels, "promotion").filter("promotion <> label").agg(count),
        ("dim_venue", "venue_spelling"): _sharing(dim_venue, "event_city", "event_state", "event_country", fold("event_venue")),
        ("dim_location", "country_spelling"): dim_location.filter(abroad).agg(count),
        ("dim_wrestler", "team_without_members"): names.join(teams, "wrestler_name", "left_semi").agg(count),
    }
    rows = [df.select(F.lit(model).alias("model"), F.lit(check).alias("check"), "failures") for (model, check), df in found.items()]
    return reduce(DataFrame.union, rows).select("*", (F.col("failures") == 0).alias("passed"))
