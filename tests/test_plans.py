"""Physical plans: no Python evaluation, no Cartesian products, and scans that read only
the columns a report needs."""

import os
import re

import pytest

from hirescope import jobs

FORBIDDEN = ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(df):
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", df._jdf.queryExecution().toString())


@pytest.mark.parametrize(
    "name",
    [
        "clean_postings",
        "top_skills",
        "skill_cooccurrence",
        "salary_by_skill",
        "demand_by_location",
        "monthly_demand",
        "duplicate_conflicts",
        "cross_batch_duplicates",
        "skill_monthly_demand",
        "frequent_skill_sets",
        "postings_matching_seeker",
        "next_skill_per_seeker",
    ],
)
def test_no_python_or_cartesian(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan


def test_scans_are_pruned(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    audit = " ".join(_read_schemas(jobs.quality_audit(spark, d)))
    assert "company" not in audit and "location" not in audit and "posted_date" not in audit
    demand = " ".join(_read_schemas(jobs.top_skills(spark, d)))
    for unused in ("company", "location", "posted_date", "salary_range", "source", "scraped_at"):
        assert unused not in demand
