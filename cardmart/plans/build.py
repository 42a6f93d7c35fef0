"""Whole-warehouse builds, report exports, scraped-file loads and the
analytics report.

Each run writes into a new folder of its own below the given root (or
the shared checkpoint folder), so nothing a caller points at is ever
deleted; the list of published builds names the current warehouse.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import format_mmss
from ..operators import analytics as an
from ..operators import credits as cr
from ..operators import quality as qa
from ..operators.batches import current_infobox, current_results
from ..operators.weighted import expand, weighted_result_metrics
from ..session import checkpoint_root
from ..sources import csvfiles, ordered_files
from ..sources.raw import RAW_RESULTS_COLUMNS, read_raw
from .warehouse import MODELS, Warehouse, with_parents

# List of complete builds below a root; the newest is the current warehouse.
PUBLISHED = "published_warehouses"
PUBLISHED_SCHEMA = "published_at timestamp, folder string"


def run_folder(spark: SparkSession, root: str | None, name: str) -> str:
    """A new folder for one run: ``<root>/<name>-<utc time>-<id>``."""
    shared = checkpoint_root(spark)  # also set up for jobs that checkpoint
    root = (root or shared).rstrip("/")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def write_warehouse(spark: SparkSession, raw_infobox: DataFrame, raw_results: DataFrame, root: str | None = None,
                    models=None) -> str:
    """Build the warehouse (all models, or the named ones and their parents) in a new folder, and return it.

    Tables are written once as Parquet and read back by their children;
    views are published as temporary views.  The folder also gets
    ``model_sizes`` and ``check_results``; failed checks don't stop a build.  A
    complete build then becomes the current one, by one row added to the
    list of published builds, so readers never see half a build.
    """
    folder = run_folder(spark, root, "warehouse")
    w = Warehouse(spark, raw_infobox, raw_results, materialize_dir=folder)
    built = w.build(models)
    counts = {}
    for name, df in built.items():
        if name == "report_result_metrics":
            weighted = weighted_result_metrics(w.fact_match_metrics, w.bridge_match_wrestler, w.dim_event,
                                               w.dim_match_type, w.dim_title, w.dim_wrestler, columns=())
            counts[name] = weighted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        else:
            counts[name] = df.count()
    sizes = spark.createDataFrame(
        [(n, int(counts[n]), MODELS[n]) for n in MODELS if n in counts],
        "model string, n_rows bigint, materialized string",
    )
    sizes.coalesce(1).write.parquet(f"{folder}/model_sizes")
    checks = qa.run_checks(built, [c for c in qa.DECLARED_CHECKS if c[0] in built])
    checks.coalesce(1).write.parquet(f"{folder}/check_results")
    if models is None:
        published = spark.createDataFrame([(dt.datetime.now(dt.timezone.utc), folder)], PUBLISHED_SCHEMA)
        published.coalesce(1).write.mode("append").parquet(f"{folder.rsplit('/', 1)[0]}/{PUBLISHED}")
    return folder


def current_folder(spark: SparkSession, root: str | None = None) -> str:
    """Folder of the build that was published last below ``root``."""
    root = (root or checkpoint_root(spark)).rstrip("/")
    published = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{root}/{PUBLISHED}")
    return published.agg(F.max(F.struct("published_at", "folder"))["folder"]).first()[0]


def current_warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    """The current warehouse, for readers who don't know which build made it."""
    return Warehouse.opened(spark, current_folder(spark, root))


def build_event_warehouse(spark: SparkSession, data_dir: str, out_root: str | None = None,
                          models=None) -> tuple[DataFrame, DataFrame]:
    """Build and publish the warehouse from all stored fetches.

    Returns one row per built model (name, rows, how it is published) and
    the results of the data checks, both as stored with the build.
    """
    raw = [read_raw(spark, data_dir, name) for name in ("raw_infobox", "raw_results")]
    folder = write_warehouse(spark, *raw, out_root, models)
    return spark.read.parquet(f"{folder}/model_sizes"), spark.read.parquet(f"{folder}/check_results")


def publish_current_warehouse(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Build and publish the warehouse from each event's latest fetch only.

    Returns, from the warehouse that is current then, one row per model: its rows, its
    declared checks, and how many of them failed.
    """
    infobox = current_infobox(read_raw(spark, data_dir, "raw_infobox"))
    write_warehouse(spark, infobox, current_results(read_raw(spark, data_dir, "raw_results")), out_root)
    folder = current_folder(spark, out_root)
    checks = spark.read.parquet(f"{folder}/check_results").groupBy("model").agg(
        F.count(F.lit(1)).alias("n_checks"), F.count_if(~F.col("passed")).alias("n_failed"))
    sizes = spark.read.parquet(f"{folder}/model_sizes").join(checks, "model", "left")
    return sizes.select("model", "n_rows", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_checks", "n_failed")])


def _stored_reports(w: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The match, event and weighted result reports, each computed once for all that read them."""
    checkpoint_root(w.spark)
    w.share(with_parents("report_result_metrics"))
    w.store("fact_match_metrics")
    w.store("report_match_metrics", "report_event_metrics")
    weighted = weighted_result_metrics(w.fact_match_metrics, w.bridge_match_wrestler, w.dim_event, w.dim_match_type, w.dim_title,
                                       w.dim_wrestler)
    return w.report_match_metrics, w.report_event_metrics, weighted.checkpoint(eager=True)


def export_reports_csv(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the three reports as CSV folders and read the match report back."""
    folder = run_folder(spark, out_root, "reports")
    matches, events, weighted = _stored_reports(Warehouse.from_dir(spark, data_dir))
    csvfiles.write_csv(events, f"{folder}/report_event_metrics", events.columns)
    csvfiles.write_csv(matches, f"{folder}/report_match_metrics", matches.columns)
    # Equal rows stand next to each other, so compression keeps the largest report small.
    results = expand(weighted)
    csvfiles.write_csv(results, f"{folder}/report_result_metrics", results.columns, compression="gzip")
    return csvfiles.read_csv(spark, f"{folder}/report_match_metrics", matches.schema)


# How each model that is presented in order is sorted.
PRESENTED = {
    "dim_title": ["title"],
    "dim_match_type": ["match_type"],
    "dim_wrestler": ["wrestler_name"],
    "fact_match_metrics": ["dim_event_key", "match_number"],
    "bridge_match_wrestler": ["dim_event_key", "match_number", "participant_role", "wrestler_name"],
    "report_match_metrics": ["event_year", "event_name", "match_number"],
}


def export_sorted_models(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the presented models as files that give sorted rows when read by name, and read the match report back so."""
    folder = run_folder(spark, out_root, "sorted")
    w = Warehouse.from_dir(spark, data_dir)
    w.share(with_parents("report_result_metrics"))
    w.store("fact_match_metrics", "bridge_match_wrestler")
    for name, order in PRESENTED.items():
        ordered_files.write_in_order(w.model(name), f"{folder}/{name}", order)
    results = weighted_result_metrics(w.fact_match_metrics, w.bridge_match_wrestler, w.dim_event, w.dim_match_type, w.dim_title,
                                      w.dim_wrestler, keep=("dim_event_key",))
    ordered_files.write_in_order(results, f"{folder}/report_result_metrics", ["dim_event_key", "match_number", "participant_role"],
                                 weight="n", drop=("dim_event_key",))
    return ordered_files.read_in_order(spark, f"{folder}/report_match_metrics")


# Header names the scraper writes.
RESULTS_HEADER = ["Event", "No.", "Results", "Stipulations", "Times"]
INFOBOX_HEADER = ["Event", "Tagline", "brand", "buy_rate", "attendance", "city", "date", "promotion", "venue"]


def load_scraped_files(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Scrape stored pages to CSV folders, then load them as all-string raw tables.

    Headers are normalised (``No.`` to ``no``) and a required column that
    is missing fails the load.  Returns the loaded results table.
    """
    from ..operators import extraction as ex
    from ..sources.pages import page_elements
    from ..sources.raw import read_pages

    folder = run_folder(spark, out_root, "scrape")
    pages = read_pages(spark, data_dir)
    elements = page_elements(pages).checkpoint(eager=True)
    fetches = ex.linked_fetches(pages, ex.event_links(pages, elements))
    info = ex.extract_infobox_table(elements, fetches)
    res = ex.extract_results_table(elements, fetches)
    csvfiles.write_csv(info, f"{folder}/raw_infobox_csv", ex.INFOBOX_COLUMNS, INFOBOX_HEADER)
    csvfiles.write_csv(res, f"{folder}/raw_results_csv", ["event", "no", "results", "stipulations", "times"],
                       RESULTS_HEADER)
    loaded_info = csvfiles.require_columns(csvfiles.read_csv(spark, f"{folder}/raw_infobox_csv"), ["event"])
    loaded_res = csvfiles.require_columns(csvfiles.read_csv(spark, f"{folder}/raw_results_csv"),
                                          RAW_RESULTS_COLUMNS)
    loaded_info.write.mode("errorifexists").parquet(f"{folder}/raw_infobox.parquet")
    loaded_res.write.mode("errorifexists").parquet(f"{folder}/raw_results.parquet")
    return read_raw(spark, folder, "raw_results").select(*RAW_RESULTS_COLUMNS)


def _section(df: DataFrame, section: str, rank, item, value) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        rank.cast("int").alias("rank"),
        item.cast("string").alias("item"),
        value.cast("string").alias("value"),
    )


def event_analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytics report as one long table of (section, rank, item, value)."""
    m, e, weighted = _stored_reports(Warehouse.from_dir(spark, data_dir))
    credits = cr.weighted_participant_credits(weighted)
    overview = an.dataset_overview(m, e)
    ov = overview.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in overview.columns
    ])).alias("x"))
    by_year_att = an.attendance_by_year(e)
    by_year_dur = an.duration_by_year(m)
    sections = [
        _section(ov, "overview", F.lit(None), F.col("x.k"), F.col("x.v")),
        _section(an.event_history(m, e), "event_history", F.lit(None), F.concat_ws(" | ", "event_year", "location", "event_attendance"),
                 F.concat_ws(" | ", "matches", format_mmss("shortest_seconds"), format_mmss("longest_seconds"),
                             format_mmss("mean_seconds"), "championship_matches")),
        _section(an.top_match_types(m), "top_match_types", F.col("rank"), F.col("match_type"),
                 F.concat_ws(" | ", "matches_text", "shortest", "longest", "mean")),
        _section(cr.top_by_appearances(cr.career_stats(credits), 20), "top_performers", F.col("rank"),
                 F.col("credited_name"), F.concat_ws(" | ", "appearances", "wins", "losses", "draws")),
        _section(cr.top_by_appearances(cr.career_stats(cr.weighted_team_credits(weighted)), 10), "top_teams",
                 F.col("rank"), F.col("credited_name"), F.concat_ws(" | ", "appearances", "wins", "losses", "draws")),
        _section(by_year_att, "attendance_by_year", F.col("event_year"), F.col("event_year"),
                 F.col("total_attendance")),
        _section(by_year_dur, "duration_by_year", F.col("event_year"), F.col("event_year"),
                 format_mmss("mean_seconds")),
        _section(an.attendance_extremes(e, m, weighted), "attendance_extremes", F.lit(None), F.col("kind"),
                 F.concat_ws(" | ", "event_name", "event_year", "event_attendance", "location", "winners")),
        _section(an.duration_extremes(m, weighted), "duration_extremes", F.lit(None), F.col("kind"),
                 F.concat_ws(" | ", "event_name", "event_year", "match_number", "length", "winners", "losers")),
        _section(an.match_type_debuts(m, weighted), "match_type_debuts", F.lit(None), F.col("phrase"),
                 F.concat_ws(" | ", "event_name", "event_year", "match_number", "match_type", "winners")),
        _section(an.attendance_landmarks(by_year_att).filter("is_latest or is_highest or is_lowest"),
                 "attendance_landmarks", F.lit(None), F.col("event_year"),
                 F.concat_ws(",", F.when(F.col("is_latest"), F.lit("latest")),
                             F.when(F.col("is_highest"), F.lit("highest")), F.when(F.col("is_lowest"), F.lit("lowest")))),
        _section(an.duration_landmarks(by_year_dur).filter(F.col("label").isNotNull()), "duration_landmarks",
                 F.lit(None), F.col("event_year"), F.col("label")),
    ]
    return reduce(DataFrame.unionByName, sections)
