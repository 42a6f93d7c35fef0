"""Ordered neighbours and positions within a key, also when one key holds most rows.

A window over a key sorts all its rows in one task.  Here rows are first cut
into ranges by key and order; windows stay within a range, and only one row a
range passes on what its neighbours need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def in_ranges(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The rows with ``_range``, the number of their range; ranges ascend by keys, then order.

    The ranges come from a sample, so they are checkpointed: a second reading would cut elsewhere.
    """
    checkpoint_root(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, *keys, *order).withColumn("_range", F.spark_partition_id()).checkpoint()


def with_neighbour(ranged: DataFrame, keys: list[str], order: list[str], value: Column, name: str,
                   following: bool = False) -> DataFrame:
    """Adds the value of the row before (or following) within the keys; NULL at the end.

    Wrap a value that may be NULL in a struct to tell it from no neighbour.
    """
    shift, edge = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    edges = ranged.groupBy(*keys, "_range").agg(edge(value, F.struct(*order)).alias("_edge"))
    carried = edges.select(*keys, "_range", shift("_edge").over(Window.partitionBy(*keys).orderBy("_range")).alias("_carried"))
    near = ranged.withColumn(name, shift(value).over(Window.partitionBy(*keys, "_range").orderBy(*order)))
    return near.join(carried, [*keys, "_range"]).withColumn(name, F.coalesce(name, "_carried")).drop("_carried")


def with_position(ranged: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Adds the position of each row within its keys, from 1."""
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(*keys, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(*order))
    return ranged.withColumn(name, own).join(before, [*keys, "_range"]).withColumn(name, F.col(name) + F.col("_before")).drop("_before")
