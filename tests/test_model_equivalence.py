"""The Spark jobs against the row-by-row Python model, on real and on odd rows."""

import os
from decimal import Decimal

import pandas as pd
import pytest
from hirescope import jobs
from hirescope.plans.warehouse import skill_links


def _schedule(data_dir):
    df = pd.read_parquet(os.path.join(data_dir, "load_schedule.parquet"))
    return [{**r, "run_timestamp": r["run_timestamp"].to_pydatetime()} for r in df.to_dict("records")]


def _norm(v):
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def _as_set(rows, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in rows), key=repr)


def _spark_rows(df):
    cols = df.columns
    return [dict(zip(cols, r)) for r in df.collect()], cols


def test_skill_links_equal_the_warehouse(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    w = jobs.warehouse(spark, data_dir)
    links, skills = skill_links(jobs.raw(spark, data_dir), jobs.schedule(spark, data_dir))
    for got, expected in ((links, w.posting_skills), (skills, w.skills)):
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
