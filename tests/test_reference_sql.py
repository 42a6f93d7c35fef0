"""The DataFrame jobs against independent DuckDB SQL over the stored tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from cardmart.operators.reference_sql import JOBS_WITH_SQL, reference_sql
from cardmart.plans import jobs

TABLES = ("raw_infobox", "raw_results", "event_pages")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(records):
    return Counter(tuple(_norm(v) for v in r) for r in records)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql(spark, data_root, job, scale):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    rel = con.execute(reference_sql(job))
    cols = [d[0] for d in rel.description]
    want = _rows(rel.fetchall())
    df = getattr(jobs, job)(spark, folder)
    assert df.columns == cols
    got = _rows(df.collect())
    missing, extra = want - got, got - want
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])
