"""The event warehouse: staging, eight dimensions, the bridge, two facts and
three reports, built from the two raw tables.

``Warehouse`` wires the model functions together, parents before
children.  Each model is built lazily on first use and memoised, so a job
that needs one report plans only that report and its parents.

A job whose only reader of a raw table is one model scans and parses just what
that model needs, and writes nothing.  Where several models read the same
staged rows, these are parsed once and stored for them; ``store`` does so for any model.  With ``materialize_dir``, as
in a build, staging and every table model are written and read back by their children.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..operators import dimensions as dims
from ..operators import facts, reports, staging
from ..session import scratch_dir
from ..sources.raw import read_raw

# Models in build order, with how each is published.
MODELS = {
    "stage_raw_infobox": "view",
    "stage_raw_results": "view",
    "dim_date": "table",
    "dim_event": "table",
    "dim_location": "table",
    "dim_venue": "table",
    "dim_promotion": "table",
    "dim_title": "table",
    "dim_match_type": "table",
    "dim_wrestler": "table",
    "bridge_match_wrestler": "table",
    "fact_event_metrics": "table",
    "fact_match_metrics": "table",
    "report_event_metrics": "table",
    "report_match_metrics": "view",
    "report_result_metrics": "view",
}

# Each model's parents (other models), used to build one model alone.
PARENTS = {
    "stage_raw_infobox": [],
    "stage_raw_results": [],
    "dim_date": [],
    "dim_event": ["stage_raw_infobox"],
    "dim_location": ["stage_raw_infobox"],
    "dim_venue": ["stage_raw_infobox"],
    "dim_promotion": ["stage_raw_infobox"],
    "dim_title": ["stage_raw_results"],
    "dim_match_type": ["stage_raw_results"],
    "dim_wrestler": ["stage_raw_results"],
    "bridge_match_wrestler": ["stage_raw_results", "dim_event", "dim_wrestler"],
    "fact_event_metrics": ["stage_raw_infobox", "dim_event", "dim_location", "dim_venue", "dim_promotion"],
    "fact_match_metrics": ["stage_raw_results", "dim_event", "dim_promotion", "dim_title", "dim_match_type"],
    "report_event_metrics": ["fact_event_metrics", "dim_event", "dim_location", "dim_venue", "dim_promotion"],
    "report_match_metrics": ["fact_match_metrics", "dim_event", "dim_promotion", "dim_title", "dim_match_type"],
    "report_result_metrics": [
        "fact_match_metrics", "bridge_match_wrestler", "dim_event", "dim_match_type", "dim_title", "dim_wrestler",
    ],
}


# Staged columns that only the models of participants read.
PARTICIPANTS = ("match_winner", "match_loser", "draw_participant_1", "draw_participant_2")
# Staged columns that no model reads; analyses take them from staging itself.
UNREAD = ("event", "results", "result_type", "stipulations")


def with_parents(name: str) -> set[str]:
    """The model and all models behind it."""
    return {name}.union(*map(with_parents, PARENTS[name]))


class Warehouse:
    """Lazily built, memoised warehouse models over two raw tables."""

    def __init__(self, spark: SparkSession, raw_infobox: DataFrame, raw_results: DataFrame,
                 materialize_dir: str | None = None):
        self.spark = spark
        self.raw_infobox = raw_infobox
        self.raw_results = raw_results
        self.materialize_dir = materialize_dir
        self._models: dict[str, DataFrame] = {}
        self._shared: dict[str, DataFrame] = {}
        self._stored: set[str] = set()

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, materialize_dir: str | None = None) -> "Warehouse":
        """A warehouse over the raw tables stored in ``data_dir``."""
        return cls(spark, read_raw(spark, data_dir, "raw_infobox"), read_raw(spark, data_dir, "raw_results"),
                   materialize_dir)

    @classmethod
    def opened(cls, spark: SparkSession, folder: str) -> "Warehouse":
        """A warehouse that an earlier build wrote to ``folder``; its report views are planned over the stored tables."""
        w = cls(spark, None, None)
        stored = [n for n, kind in MODELS.items() if kind == "table" or n.startswith("stage_")]
        w._models = {n: spark.read.parquet(os.path.join(folder, n)) for n in stored}
        return w

    # ------------------------------------------------------------ plumbing

    def _get(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._models:
            self.share(with_parents(name))
            df = build()
            if self.materialize_dir is not None and name.startswith("stage_"):
                # Every other model of a build reads these.
                path = os.path.join(self.materialize_dir, name)
                df.write.mode("errorifexists").parquet(path)
                df = self.spark.read.parquet(path)
                df.createOrReplaceTempView(name)
            elif self.materialize_dir is not None:
                path = os.path.join(self.materialize_dir, name)
                if MODELS[name] == "table":
                    df.write.mode("overwrite").parquet(path)
                    df = self.spark.read.parquet(path)
                else:
                    df.createOrReplaceTempView(name)
            self._models[name] = df
        return self._models[name]

    def share(self, names: set[str]) -> None:
        """Parse and store the staged rows that several of these models read."""
        if self.materialize_dir is not None or self.raw_results is None:
            return
        for stage in ("stage_raw_infobox", "stage_raw_results"):
            if sum(stage in PARENTS[n] for n in names) > 1:
                unread = UNREAD if "dim_wrestler" in names else UNREAD + PARTICIPANTS
                columns = [c for c in getattr(self, stage).columns if c not in unread]
                if stage not in self._shared or not set(columns) <= set(self._shared[stage].columns):
                    folder = scratch_dir(self.spark, stage)
                    getattr(self, stage).select(columns).write.parquet(folder)
                    self._shared[stage] = self.spark.read.parquet(folder)

    def store(self, *names: str) -> None:
        """Write these models to the shared folder once, in build order, for jobs that read them several times."""
        self.share(set().union(*map(with_parents, names)))
        for name in MODELS:
            if name in names and name not in self._stored:
                folder = scratch_dir(self.spark, name)
                self.model(name).write.parquet(folder)
                self._models[name] = self.spark.read.parquet(folder)
                self._stored.add(name)

    def staged(self, name: str) -> DataFrame:
        """Staged rows as models read them: stored if several do."""
        return self._shared[name] if name in self._shared else getattr(self, name)

    def model(self, name: str) -> DataFrame:
        """The named model, building its parents first."""
        if name not in MODELS:
            raise KeyError(f"unknown model {name!r}")
        return getattr(self, name)

    def build(self, names=None) -> dict[str, DataFrame]:
        """Build the named models (default: all), parents before children."""
        wanted = list(MODELS) if names is None else list(names)
        order: list[str] = []

        def visit(n: str) -> None:
            for p in PARENTS[n]:
                visit(p)
            if n not in order:
                order.append(n)

        for n in wanted:
            visit(n)
        self.share(set(order))
        return {n: self.model(n) for n in order}

    # -------------------------------------------------------------- models

    @property
    def stage_raw_infobox(self) -> DataFrame:
        return self._get("stage_raw_infobox", lambda: staging.stage_raw_infobox(self.raw_infobox))

    @property
    def stage_raw_results(self) -> DataFrame:
        return self._get("stage_raw_results", lambda: staging.stage_raw_results(self.raw_results))

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: dims.dim_date(self.spark))

    @property
    def dim_event(self) -> DataFrame:
        return self._get("dim_event", lambda: dims.dim_event(self.staged("stage_raw_infobox")))

    @property
    def dim_location(self) -> DataFrame:
        return self._get("dim_location", lambda: dims.dim_location(self.staged("stage_raw_infobox")))

    @property
    def dim_venue(self) -> DataFrame:
        return self._get("dim_venue", lambda: dims.dim_venue(self.staged("stage_raw_infobox")))

    @property
    def dim_promotion(self) -> DataFrame:
        return self._get("dim_promotion", lambda: dims.dim_promotion(self.staged("stage_raw_infobox")))

    @property
    def dim_title(self) -> DataFrame:
        return self._get("dim_title", lambda: dims.dim_title(self.staged("stage_raw_results")))

    @property
    def dim_match_type(self) -> DataFrame:
        return self._get("dim_match_type", lambda: dims.dim_match_type(self.staged("stage_raw_results")))

    @property
    def dim_wrestler(self) -> DataFrame:
        return self._get("dim_wrestler", lambda: dims.dim_wrestler(self.staged("stage_raw_results")))

    @property
    def bridge_match_wrestler(self) -> DataFrame:
        return self._get(
            "bridge_match_wrestler",
            lambda: facts.bridge_match_wrestler(self.staged("stage_raw_results"), self.dim_event, self.dim_wrestler),
        )

    @property
    def fact_event_metrics(self) -> DataFrame:
        return self._get(
            "fact_event_metrics",
            lambda: facts.fact_event_metrics(
                self.staged("stage_raw_infobox"), self.dim_event, self.dim_location, self.dim_venue, self.dim_promotion
            ),
        )

    @property
    def fact_match_metrics(self) -> DataFrame:
        return self._get(
            "fact_match_metrics",
            lambda: facts.fact_match_metrics(
                self.staged("stage_raw_results"), self.dim_event, self.dim_promotion, self.dim_title, self.dim_match_type
            ),
        )

    @property
    def report_event_metrics(self) -> DataFrame:
        return self._get(
            "report_event_metrics",
            lambda: reports.report_event_metrics(
                self.fact_event_metrics, self.dim_event, self.dim_location, self.dim_venue, self.dim_promotion
            ),
        )

    @property
    def report_match_metrics(self) -> DataFrame:
        return self._get(
            "report_match_metrics",
            lambda: reports.report_match_metrics(
                self.fact_match_metrics, self.dim_event, self.dim_promotion, self.dim_title, self.dim_match_type
            ),
        )

    @property
    def report_result_metrics(self) -> DataFrame:
        return self._get(
            "report_result_metrics",
            lambda: reports.report_result_metrics(
                self.fact_match_metrics, self.bridge_match_wrestler, self.dim_event, self.dim_match_type,
                self.dim_title, self.dim_wrestler,
            ),
        )
