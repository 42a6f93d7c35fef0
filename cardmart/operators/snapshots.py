"""The history of each event's details, as successive fetches showed them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordered import in_ranges, with_neighbour, with_position
from .staging import stage_raw_infobox

KEYS = ["event_name", "event_year"]
ORDER = ["scraped_at", "page_id"]
DETAILS = ["event_date", "event_city", "event_state", "event_country", "event_venue", "event_buy_rate",
           "event_attendance", "promotion"]


def event_snapshots(raw_infobox: DataFrame) -> DataFrame:
    """Every version of an event's details with its period of validity.

    A version starts where a detail differs from the fetch before; a return to
    earlier details is a new version.  The last one has no end.  Of rows that
    one fetch gives for one event, the least by the details counts.
    """
    # Repeats go first, which also parses each text once, before its details are compared.
    staged = stage_raw_infobox(raw_infobox, keep=ORDER).distinct()
    nulls_last = F.struct(*[c for d in DETAILS for c in (F.col(d).isNull().alias(f"no_{d}"), F.col(d))])
    fetches = staged.groupBy(*KEYS, *ORDER).agg(F.min(nulls_last).alias("d"))
    ranged = with_neighbour(in_ranges(fetches, KEYS, ORDER), KEYS, ORDER, F.col("d"), "_before")
    starts = ranged.filter(~F.col("d").eqNullSafe(F.col("_before"))).drop("_before")
    numbered = with_position(starts, KEYS, ORDER, "version")
    dated = with_neighbour(numbered, KEYS, ORDER, F.col("scraped_at"), "valid_to", following=True)
    return dated.select(*KEYS, F.col("version").cast("bigint").alias("version"), *[f"d.{d}" for d in DETAILS],
                        F.col("scraped_at").alias("valid_from"), "valid_to")
