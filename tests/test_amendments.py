"""Withdrawn batches, backfilled skills and recommendations against the row-by-row model."""

import os
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hirescope import schemas
from hirescope.plans import loader
from hirescope.plans.recommendations import recommend_postings
from hirescope.vocab import SKILL_CATALOG

NEW_NAMES = ("C++", "Jira", "Kafka", "SAS", "SPSS", "Salesforce", "Spark")


def _state(tables, columns=None):
    """The four tables with names in place of ids; `tables` maps names to lists of dicts."""
    companies = {r["company_id"]: r["company_name"] for r in tables["companies"]}
    skills = {r["skill_id"]: r["skill_name"] for r in tables["skills"]}
    assert len(companies) == len(tables["companies"]) and len(skills) == len(tables["skills"])
    postings = {r["posting_id"]: tuple(companies.get(v) if c == "company_id" else v for c, v in r.items()) for r in tables["postings"]}
    assert len(postings) == len(tables["postings"])
    links = [(r["posting_id"], skills[r["skill_id"]]) for r in tables["posting_skills"]]
    assert len(links) == len(set(links))
    return set(companies.values()), set(skills.values()), postings, set(links)


def _opened(spark, path):
    return {name: [r.asDict() for r in df.collect()] for name, df in loader.open_warehouse(spark, path).items()}


def plain_recommendations(seekers, postings, k):
    best = {}
    for seeker, skills in seekers.items():
        scored = []
        for posting, (date, needed) in postings.items():
            if both := len(set(skills) & needed):
                scored.append((-Fraction(both, len(set(skills) | needed)), date is None, -date.toordinal() if date else 0, posting))
        for rank, (score, *_, posting) in enumerate(sorted(scored)[:k], 1):
            best[seeker, rank] = posting, float(-score)
    return best


def test_recommendations(spark):
    """Made-up seekers and postings with many ties, unknown skills and one posting that asks for all 29 skills."""
    import datetime as dt

    draw, names = np.random.default_rng(2), [*sorted(SKILL_CATALOG)]
    postings = {f"J{i:03}": (None if i % 7 == 0 else dt.date(2025, 1, 1 + i % 5), set(draw.choice(names[:6], i % 5, replace=False).tolist())) for i in range(300)}
    postings["J999"] = dt.date(2025, 1, 1), set(names)
    seekers = {i: sorted({*draw.choice(names[:8], i % 6, replace=False).tolist(), *(["Sewing"] if i % 3 == 0 else [])}) for i in range(60)} | {98: names, 99: []}
    schema = "posting_id string, posted_date date"
    ids = {name: i for i, name in enumerate(names)}
    found = recommend_postings(
        spark.createDataFrame(list(seekers.items()), "seeker_id long, skills array<string>"),
        spark.createDataFrame([(p, date) for p, (date, _) in postings.items()], schema),
        spark.createDataFrame([(p, ids[s]) for p, (_, needed) in postings.items() for s in needed], schemas.POSTING_SKILLS),
        spark.createDataFrame([(i, n, "") for n, i in ids.items()], schemas.SKILLS),
    ).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == plain_recommendations(seekers, postings, 10)
