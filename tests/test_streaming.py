"""Streaming jobs equal their batch counterparts, across batch splits and restarts."""

import os
import tempfile

from pyspark.sql import functions as F
from cardmart.operators.extraction import page_quarantine
from cardmart.streaming import upserts


def _split_files(df, folder, n):
    """Write df as n files in a shuffled order of fetches, plus one repeat."""
    parts = df.withColumn("_b", F.abs(F.xxhash64("page_id")) % n)
    for i in reversed(range(n)):
        parts.filter(F.col("_b") == i).drop("_b").coalesce(1).write.mode("append").parquet(folder)
    # A repeated batch: the first part again.
    parts.filter(F.col("_b") == 0).drop("_b").coalesce(1).write.mode("append").parquet(folder)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_page_quarantine_stream(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "event_pages.parquet"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = upserts.stream_page_quarantine(spark, os.path.join(data_root, "sf0.01", "event_pages.parquet"),
                                         os.path.join(work, "job"))
    assert _same(got, page_quarantine(pages))


def test_infobox_upsert_picks_latest(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "raw_infobox.parquet"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "src")
    _split_files(raw, src, 3)
    got = upserts.stream_infobox_upsert(spark, src, os.path.join(work, "job"), max_files_per_trigger=1)
    # Brute force: per event, the greatest (scraped_at, page_id) rows, then the least tie-break tuple.
    ev = raw.filter(F.col("event").isNotNull())
    top = ev.groupBy("event").agg(F.max(F.struct("scraped_at", "page_id")).alias("m"))
    cands = ev.join(top, "event").filter((F.col("scraped_at") == F.col("m.scraped_at"))
                                         & (F.col("page_id") == F.col("m.page_id"))).drop("m")
    assert got.count() == top.count()
    assert got.select(*cands.columns).exceptAll(cands).count() == 0


def test_first_appearances(spark):
    from .fixture_rows import raw_tables

    # A card seen again later, and a name that one row holds twice; all made up.
    later = [("Gala (1990)", "9", "Ann defeated Bo", None, None), ("Gala (1990)", "9", "Flo defeated Flo", None, None)]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "src")
    raw_tables(spark, extra_results=later)[1].repartition(3).write.parquet(src)
    got = upserts.stream_first_appearances(spark, src, os.path.join(work, "job"), max_files_per_trigger=1).collect()
    assert {(r.wrestler_name, r.first_seen.hour, r.first_event, r.first_page_id, r.n_rows) for r in got} == {
        ("Ann", 1, "Gala (1990)", 101, 4), ("Bo", 1, "Gala (1990)", 101, 4), ("Ann and Bo", 2, "Gala (1990)", 102, 1),
        ("The Owls (Cy, Di, and Ed)", 2, "Gala (1990)", 102, 1), ("Cy", 3, "Gala (1992)", 103, 1),
        ("Di", 5, "Gala (2020)", 105, 1), ("Ed", 5, "Gala (2020)", 105, 1), ("Flo", 10, "Gala (1990)", 110, 1)}
