"""The KPI cube and posting history against plain Python over the row-by-row model."""

import os
from collections import defaultdict
from itertools import combinations

import pandas as pd
import pytest
from hirescope import schemas
from hirescope.plans.kpi_cube import kpi_cube

NAMES = ("company", "location", "month", "skill")


def plain_cube(tables, filters):
    companies = {c["company_id"]: c["company_name"] for c in tables["companies"]}
    skills, held = {s["skill_id"]: s["skill_name"] for s in tables["skills"]}, defaultdict(set)
    for link in tables["posting_skills"]:
        held[link["posting_id"]].add(skills[link["skill_id"]])
    groups = defaultdict(list)
    for p in tables["postings"]:
        day = p["posted_date"]
        values = {"company": {companies.get(p["company_id"])}, "location": {p["location_clean"]}, "month": {day and day.replace(day=1)}, "skill": held[p["posting_id"]] or {None}}
        values = {d: v & set(filters[d]) if d in filters else v for d, v in values.items()}
        if all(values.values()):
            for by in [g for n in range(3) for g in combinations(NAMES, n)]:
                keys = [{d: None for d in NAMES}]
                for d in by:
                    keys = [{**k, d: v} for k in keys for v in values[d]]
                for key in keys:
                    groups["+".join(by) or "total", *key.values()].append(p["salary_max_lpa"])
    cube = {}
    for key, pay in groups.items():
        known = [x for x in pay if x is not None]
        cube[key] = len(pay), float(sum(known)) / len(known) if known else None, len(known) / len(pay)
    return cube


def _check(rows, expected):
    found = {tuple(r)[:5]: tuple(r)[5:] for r in rows}
    assert len(found) == len(rows)
    assert found.keys() == expected.keys()
    for key, (n, mean, rate) in expected.items():
        assert found[key] == (n, mean if mean is None else pytest.approx(mean), pytest.approx(rate)), key


def test_unknown_filter(spark):
    empty = {t: spark.createDataFrame([], s) for t, s in schemas.WAREHOUSE_TABLES.items()}
    with pytest.raises(ValueError, match="salary"):
        kpi_cube(empty["postings"], empty["posting_skills"], empty["skills"], empty["companies"], {"salary": [1]})


def test_history_returns_to_earlier_values(spark):
    """Made-up scrapes: the pay changes and changes back, with another board and a late line in between."""
    import datetime as dt

    from hirescope.plans.history import posting_history

    def line(seq, day, pay, source="a", posting_id="J1"):
        return (seq, 1, dt.datetime(2025, 1, day), posting_id, "Analyst", None, "pune", None, "2025-01-01", pay, source)

    rows = [line(1, 1, "5-7 LPA"), line(2, 9, "5-7 LPA"), line(3, 5, "6-8 LPA"), line(4, 2, "₹5L - ₹7L PA", "b"), line(5, 5, "6-8 LPA"), line(6, 1, "1 LPA", posting_id=None)]
    found = posting_history(spark.createDataFrame(rows, schemas.RAW_POSTINGS)).orderBy("version").collect()
    assert [(r["version"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["scrapes"], r["salary_max_lpa"]) for r in found] == [
        (1, 1, 5, 2, 7.0), (2, 5, 9, 2, 8.0), (3, 9, None, 1, 7.0)]
