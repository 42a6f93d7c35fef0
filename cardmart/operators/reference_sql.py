"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file beside the operators is one SELECT over the stored
tables registered as views under their names.  The test suite runs them in
DuckDB and compares the results with the DataFrame jobs.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))
JOBS_WITH_SQL = (
    "dim_date",
    "fetch_history",
    "page_quarantine",
    "merge_scrape_batches",
)


def reference_sql(job: str) -> str:
    """The SQL text for one job."""
    with open(os.path.join(HERE, f"{job}.sql"), encoding="utf-8") as f:
        return f.read()


def all_reference_sql() -> dict[str, str]:
    return {job: reference_sql(job) for job in JOBS_WITH_SQL}
