"""Readers for the raw scraped tables and the stored pages.

Raw tables hold strings only, as scraped.  A data folder holds one Parquet
dataset per table (``<name>.parquet``); every reader takes the folder as an
argument so the same jobs run over any copy of the data.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns the staging models read from each raw table.
RAW_INFOBOX_COLUMNS = ("event", "date", "city", "venue", "attendance", "buy_rate", "promotion")
RAW_RESULTS_COLUMNS = ("event", "no", "results", "stipulations", "times")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def normalise_header(name: str) -> str:
    """Column name as the models expect it: lower-cased, dots dropped, spaces as ``_``.

    ``No.`` becomes ``no`` and ``Buy rate`` becomes ``buy_rate``.
    """
    return re.sub(r"\s+", "_", name.strip().replace(".", "").lower())


def normalise_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised header."""
    return df.toDF(*[normalise_header(c) for c in df.columns])


def read_raw(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Scan a raw table (``raw_infobox`` or ``raw_results``) with normalised headers."""
    return normalise_columns(read_table(spark, data_dir, source))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the stored page fetches (``event_pages``)."""
    return read_table(spark, data_dir, "event_pages")


def empty_to_null(df: DataFrame, columns=None) -> DataFrame:
    """Read empty strings as missing, as a CSV loader does."""
    columns = df.columns if columns is None else columns
    return df.select(
        *[
            F.when(F.col(c) != "", F.col(c)).alias(c) if c in columns and dict(df.dtypes)[c] == "string" else F.col(c)
            for c in df.columns
        ]
    )
