"""Jobs that have reference SQL must return the same rows as DuckDB running it."""

import math
import os

import duckdb
import pytest

from hirescope import jobs
from hirescope.reference_sql import DUCKDB_SQL

TABLES = ("raw_postings", "load_schedule", "seeker_profiles")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    expected = con.execute(DUCKDB_SQL[name]).fetchall()
    got = getattr(jobs, name)(spark, data_dir).collect()
    assert len(got) == len(expected)
    assert _rows(got) == _rows(expected)
