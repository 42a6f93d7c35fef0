"""Structured Streaming jobs over scraped rows and stored pages.

Each job keeps its progress in one folder below the shared checkpoint
folder, named by job and input.  A later run goes on where the last one
stopped and reads only new files.  Spark's file sink appends what a job needs
of each row exactly once to a plain table, in whatever order batches arrive;
current rows, counts and first sightings are aggregates of that table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parse
from ..functions.text import clean_text
from ..operators.batches import current_infobox, current_results
from ..operators.extraction import quarantine_reason
from ..operators.staging import is_header_row
from ..session import job_dir, source_status


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet dataset (a folder of files, or one file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not source_status(spark, path).isDirectory():
        # A stream source lists a folder; a single stored file is read as a
        # one-file glob of its folder.
        path = path[:-1] + f"[{path[-1]}]"
    return reader.parquet(path)


def run_to_end(writer, checkpoint: str):
    """Start a stream on everything available now and wait for it to finish."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# --------------------------------------------------------------- upserts


def append_stream(stream: DataFrame, work_dir: str) -> DataFrame:
    """Append the stream's new rows to a plain table below ``work_dir``, each exactly once, and return that table."""
    run_to_end(stream.writeStream.format("parquet").option("path", f"{work_dir}/rows"), f"{work_dir}/checkpoint")
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{work_dir}/rows")


def written(table: DataFrame, work_dir: str) -> DataFrame:
    """The table, stored in a new folder below ``work_dir``."""
    folder = f"{work_dir}/current-{uuid.uuid4().hex[:12]}"
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def stream_results_upsert(spark: SparkSession, raw_results_path: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Current card of each event from result rows read as a stream of fetch batches."""
    work_dir = work_dir or job_dir(spark, "result-rows", raw_results_path)
    schema = spark.read.parquet(raw_results_path).schema
    stream = stream_source(spark, raw_results_path, schema, max_files_per_trigger)
    return written(current_results(append_stream(stream, work_dir)), work_dir)


def latest_infobox(rows: DataFrame) -> DataFrame:
    """One row per event: the greatest (scraped_at, page_id), ties broken by the
    least (attendance, date, city, venue, promotion, buy_rate), NULLs last."""
    tie = [c for name in ("attendance", "date", "city", "venue", "promotion", "buy_rate")
           for c in (F.col(name).isNull(), F.col(name))]
    key = F.struct(-F.unix_micros("scraped_at"), -F.col("page_id"), *tie)
    latest = rows.filter(F.col("event").isNotNull()).groupBy("event").agg(F.min_by(F.struct(*rows.columns), key).alias("r"))
    return latest.select("r.*")


def stream_infobox_upsert(spark: SparkSession, raw_infobox_path: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest infobox row per event label from infobox rows read as a stream."""
    work_dir = work_dir or job_dir(spark, "infobox-rows", raw_infobox_path)
    schema = spark.read.parquet(raw_infobox_path).schema
    stream = stream_source(spark, raw_infobox_path, schema, max_files_per_trigger)
    return written(latest_infobox(append_stream(stream, work_dir)), work_dir)


def merge_scrape_batches(spark: SparkSession, raw_infobox_path: str, raw_results_path: str,
                         work_dir: str | None = None) -> list[DataFrame]:
    """Merge the files that no earlier run has seen into the current infobox and results tables.

    Both tables keep, per event, the rows of its latest fetch.
    """
    merged = []
    for name, path, current in (("infobox", raw_infobox_path, current_infobox), ("results", raw_results_path, current_results)):
        stream = stream_source(spark, path, spark.read.parquet(path).schema)
        folder = f"{work_dir}/{name}" if work_dir else job_dir(spark, f"{name}-batches", path)
        merged.append(written(current(append_stream(stream, folder)), folder))
    return merged


# ------------------------------------------------- counts and first sightings


def stream_match_type_counts(spark: SparkSession, raw_results_path: str, work_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of staged matches per parsed match type."""
    work_dir = work_dir or job_dir(spark, "match-types", raw_results_path)
    schema = spark.read.parquet(raw_results_path).schema
    stream = stream_source(spark, raw_results_path, schema, max_files_per_trigger)
    typed = stream.filter(~is_header_row()).select(parse.parse_match_type(clean_text("stipulations")).alias("match_type"))
    return append_stream(typed, work_dir).groupBy("match_type").agg(F.count(F.lit(1)).alias("n"))


def stream_first_appearances(spark: SparkSession, raw_results_path: str, work_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """When each participant name was first seen, and in how many rows."""
    from ..functions.parse import clean_participant

    work_dir = work_dir or job_dir(spark, "named-rows", raw_results_path)
    schema = spark.read.parquet(raw_results_path).schema
    stream = stream_source(spark, raw_results_path, schema, max_files_per_trigger)
    kept = stream.filter(~is_header_row())
    staged = kept.select(
        "event", "page_id", "scraped_at",
        parse.parse_outcome(clean_text("results")).alias("_o"),
        parse.parse_draw_sides(clean_text("results")).alias("_d"),
    )
    names = F.array(
        clean_participant(F.col("_o.match_winner")), clean_participant(F.col("_o.match_loser")),
        clean_participant(F.col("_d.draw_participant_1")), clean_participant(F.col("_d.draw_participant_2")),
    )
    named = staged.select(
        "event", "page_id", "scraped_at",
        F.explode(F.array_distinct(F.filter(names, lambda n: n.isNotNull() & (n != "")))).alias("wrestler_name"),
    )
    first = append_stream(named, work_dir).groupBy("wrestler_name").agg(
        F.min(F.struct("scraped_at", "page_id", "event")).alias("f"), F.count(F.lit(1)).alias("n_rows")
    )
    return first.select("wrestler_name", F.col("f.scraped_at").alias("first_seen"), F.col("f.event").alias("first_event"),
                        F.col("f.page_id").alias("first_page_id"), "n_rows")


# ------------------------------------------------------------------ pages


def stream_page_quarantine(spark: SparkSession, pages_path: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Quarantine failed fetches as pages stream in; good pages go on to extraction.

    Two exactly-once file sinks: ``quarantine`` (page_id, url, status,
    reason) and ``good`` (the usable page rows).
    """
    work_dir = work_dir or job_dir(spark, "page-quarantine", pages_path)
    schema = spark.read.parquet(pages_path).schema
    stream = stream_source(spark, pages_path, schema, max_files_per_trigger)
    tagged = stream.select("*", quarantine_reason().alias("reason"))
    bad = tagged.filter(F.col("reason").isNotNull()).select("page_id", "url", "status", "reason")
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    run_to_end(bad.writeStream.format("parquet").option("path", f"{work_dir}/quarantine"), f"{work_dir}/ck-bad")
    run_to_end(good.writeStream.format("parquet").option("path", f"{work_dir}/good"), f"{work_dir}/ck-good")
    return spark.read.schema("page_id bigint, url string, status int, reason string").parquet(
        f"{work_dir}/quarantine"
    )
