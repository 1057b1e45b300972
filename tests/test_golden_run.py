"""A hand-computed two-load run: cleaning, loading, the reports and the dashboard measures.

The rows are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirescope.operators.cleaning import quality_audit
from hirescope.plans import analytics, loader, measures
from hirescope.plans.warehouse import warehouse_state
from hirescope.sources.feed import null_na_tokens

FEED = [
    (1, 1, "J1", "Acme", "bengaluru", "Python, SQL and PBI", "2024-01-15", "₹5L - ₹7L PA"),
    (1, 2, "J2", "Beta", "Mumbai, MH", "SQL, Power BI", "20/01/2024", "4-6 LPA"),
    (1, 3, "J1", "Acme", "bengaluru", "Looker", "2024-01-15", "9-12 LPA"),
    (1, 4, "J3", "Acme", "Bangalore", "SQL and Excel/VBA", "Feb 2024", "INR 4,00,000 - 6,00,000"),
    (1, 5, "J4", None, None, None, "03-Apr-2024", "Rs 8L to 9L per annum"),
    (1, 6, "J5", "Gamma", "navi-mumbai", "Advanced Excel", "last week", None),
    (1, 7, "J6", "Beta", "mumbai", "postgres, python", "10 April, 2024", "Competitive"),
    (1, 8, "J7", "Gamma", "Mumbai", "Python, SQL", "2024-04-30", "5.5 LPA"),
    (2, 9, "J1", "Delta", "Pune", "Tableau", "2024-05-01", "9-12 LPA"),
    (2, 10, "J8", "Acme", "Pune", "AWS", "2024-05-02", None),
]
T1, T2 = dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1)


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        (seq, batch, dt.datetime(2024, 5, 1), pid, "Analyst", company, loc, desc, date, pay, "board_a")
        for batch, seq, pid, company, loc, desc, date, pay in FEED
    ]
    schema = (
        "ingest_seq long, batch_id long, scraped_at timestamp_ntz, posting_id string, title string, company string, "
        "location string, description string, posted_date string, salary_range string, source string"
    )
    return null_na_tokens(spark.createDataFrame(rows, schema))


def _schedule(spark, runs):
    rows = [(1, 1, T1, "committed", "f1"), (2, 2, T2, "committed", "f2")][:runs]
    return spark.createDataFrame(rows, "run_id long, batch_id long, run_timestamp timestamp_ntz, outcome string, feed_file string")


def _pairs(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


@pytest.fixture(scope="module")
def load1(spark, raw):
    return warehouse_state(raw, _schedule(spark, 1))


def test_audit_of_load_one(raw):
    batch = raw.where("batch_id = 1")
    assert quality_audit(batch).first().asDict() == {
        "rows_in_raw": 8,
        "rows_after_dedup": 7,
        "duplicates_removed": 1,
        "rows_missing_salary": 1,
        "rows_missing_description": 1,
    }


def test_dimensions_of_load_one(load1):
    assert sorted(_pairs(load1.companies, "company_name", "company_id")) == [("Acme", 1), ("Beta", 2), ("Gamma", 3)]
    assert sorted(_pairs(load1.skills, "skill_name", "skill_id")) == [
        ("Advanced Excel", 1),
        ("Excel", 2),
        ("PostgreSQL", 3),
        ("Power BI", 4),
        ("Python", 5),
        ("SQL", 6),
    ]
    assert load1.posting_skills.count() == 12


def test_reports_of_load_one(load1):
    b, s, p = load1.posting_skills, load1.skills, load1.postings
    assert _pairs(analytics.top_skills(b, s), "skill_name", "postings_mentioning") == [
        ("SQL", 4),
        ("Python", 3),
        ("Power BI", 2),
        ("Advanced Excel", 1),
        ("Excel", 1),
        ("PostgreSQL", 1),
    ]
    assert _pairs(analytics.skill_cooccurrence(b, s, min_count=2), "skill_a", "skill_b", "postings_with_both") == [
        ("Power BI", "SQL", 2),
        ("Python", "SQL", 2),
    ]
    assert analytics.skill_cooccurrence(b, s).count() == 0
    assert _pairs(analytics.monthly_demand(p), "month", "postings_count") == [
        (dt.date(2024, 1, 1), 2),
        (dt.date(2024, 2, 1), 1),
        (dt.date(2024, 4, 1), 3),
    ]
    got = _pairs(analytics.salary_by_skill(p, b, s, min_postings=2), "skill_name", "postings_with_salary", "avg_min_lpa", "avg_max_lpa")
    assert sorted(got) == [("Power BI", 2, 4.5, 6.5), ("Python", 2, 5.3, 6.3), ("SQL", 4, 4.6, 6.1)]
    combo = analytics.salary_by_skill_combo(analytics.posting_skill_flags(p, b, s))
    assert sorted(_pairs(combo, "skill_combo", "postings", "avg_max_salary_lpa", "salary_rank")) == [
        ("Python + SQL", 2, 6.3, 1),
        ("SQL + Power BI", 1, 6.0, 2),
        ("SQL only", 1, 6.0, 2),
    ]
    assert sorted(_pairs(analytics.demand_by_location(p), "location_clean", "postings_count", "avg_max_salary_lpa")) == [
        ("Bangalore", 2, 6.5),
        ("Mumbai", 3, 5.8),
        ("Navi-Mumbai", 1, None),
        ("Unknown", 1, 9.0),
    ]
    gaps = dict(_pairs(analytics.skill_gap(b, s), "skill_name", "status"))
    assert {k for k, v in gaps.items() if v.startswith("GAP")} == {"Advanced Excel", "PostgreSQL"}
    assert len(gaps) == 6
    assert _pairs(analytics.load_quality(load1.load_log), "dupe_pct") == [(12.5,)]


def test_measures_of_load_one(load1):
    b, s, p = load1.posting_skills, load1.skills, load1.postings
    kpi = measures.headline_kpis(p).first()
    assert kpi["total_postings"] == 7
    assert kpi["avg_max_salary"] == pytest.approx(6.7)
    assert kpi["salary_disclosure_rate"] == pytest.approx(5 / 7)
    ranks = dict(_pairs(measures.skill_demand_rank(b, s), "skill_name", "demand_rank"))
    assert ranks == {"SQL": 1, "Python": 2, "Power BI": 3, "Advanced Excel": 4, "Excel": 4, "PostgreSQL": 4}
    growth = _pairs(measures.mom_posting_growth(p), "month", "growth")
    assert growth == [
        (dt.date(2024, 1, 1), None),
        (dt.date(2024, 2, 1), -0.5),
        (dt.date(2024, 3, 1), -1.0),
        (dt.date(2024, 4, 1), None),
    ]


def _check_after_two_loads(tables):
    postings = {r["posting_id"]: r for r in tables["postings"].collect()}
    assert len(postings) == 8
    assert tables["posting_skills"].count() == 14
    assert postings["J1"]["description"] == "Python, SQL and PBI"
    assert postings["J1"]["loaded_at"] == T1
    companies = dict(_pairs(tables["companies"], "company_name", "company_id"))
    assert companies["Delta"] == 4
    skills = dict(_pairs(tables["skills"], "skill_name", "skill_id"))
    assert skills["AWS"] == 7 and skills["Tableau"] == 8
    j1 = {r["skill_id"] for r in tables["posting_skills"].where(F.col("posting_id") == "J1").collect()}
    assert skills["Tableau"] in j1
    log = sorted(tables["load_log"].collect(), key=lambda r: r["load_id"])
    assert [log[1][c] for c in ("rows_in_raw", "rows_after_dedup", "duplicates_removed", "rows_missing_salary", "rows_missing_description")] == [2, 2, 0, 1, 0]
    looker = tables["skills"].where(F.col("skill_name") == "Looker").count()
    assert looker == 0


def test_state_after_two_loads(spark, raw):
    _check_after_two_loads(warehouse_state(raw, _schedule(spark, 2)).tables())


def test_loader_after_two_loads_and_replay(spark, raw, workdir):
    tables = loader.load_warehouse(spark, raw, _schedule(spark, 2), workdir)
    _check_after_two_loads(tables)
    again = loader.load_warehouse(spark, raw, _schedule(spark, 2), workdir)
    assert again["load_log"].count() == 2
