"""Feed validation, load delays, pay trends and market fit against plain Python."""

import os
from collections import Counter, defaultdict

import pytest

from hirescope import jobs


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_load_latency(spark, odd):
    lines = defaultdict(list)
    for r in jobs.raw(spark, odd).select("batch_id", "scraped_at").collect():
        lines[r.batch_id].append(r.scraped_at)
    runs = {r.run_id: r for r in jobs.schedule(spark, odd).collect() if r.outcome == "committed"}
    found = jobs.load_latency_report(spark, odd).collect()
    assert sorted(r.run_id for r in found) == sorted(runs)
    for r in found:
        days = [(runs[r.run_id].run_timestamp - t).total_seconds() / 86400 for t in lines[r.batch_id]]
        assert r.feed_rows == len(days)
        expected = [min(days), sum(days) / len(days), max(days)] if days else [None] * 3
        assert [r.min_latency_days, r.avg_latency_days, r.max_latency_days] == (pytest.approx(expected) if days else expected)


def test_feed_validation(spark, odd):
    pay = {r.ingest_seq: r for r in jobs.parse_salaries(spark, odd).collect()}
    dates = {r.ingest_seq: r.posted_date_parsed for r in jobs.parse_dates(spark, odd).collect()}
    checked, failed, seen = Counter(), Counter(), set()

    def check(row, name, ok):
        checked[row.batch_id, name] += 1
        failed[row.batch_id, name] += not ok

    filled = lambda text: bool((text or "").strip())
    rows = jobs.raw(spark, odd).collect()
    for r in rows:
        check(r, "posting_id not null", r.posting_id is not None)
        check(r, "title not null", r.title is not None)
        check(r, "salary present", filled(r.salary_range))
        check(r, "description present", filled(r.description))
        if r.posting_id is not None:
            check(r, "posting_id unique", (r.batch_id, r.posting_id) not in seen)
            seen.add((r.batch_id, r.posting_id))
        if filled(r.posted_date):
            check(r, "posted_date readable", dates[r.ingest_seq] is not None)
        if filled(r.salary_range):
            bounds = pay[r.ingest_seq].salary_min_lpa, pay[r.ingest_seq].salary_max_lpa
            check(r, "salary fits numeric(5,2)", max(b or 0 for b in bounds) <= 999.99)
    found = {(r.batch_id, r.expectation): (r.rows_checked, r.rows_failed, r.passed) for r in jobs.validate_feed(spark, odd).collect()}
    assert len(found) == 7 * len({r.batch_id for r in rows})
    assert found == {k: (checked[k], failed[k], failed[k] == 0) for k in found}


def test_pay_trend_and_market_fit(spark, odd):
    w = jobs.warehouse(spark, odd, stage=True)
    names = {r.skill_id: r.skill_name for r in w.skills.collect()}
    links = [(r.posting_id, names[r.skill_id]) for r in w.posting_skills.collect()]
    postings = {r.posting_id: r for r in w.postings.select("posting_id", "posted_date", "salary_max_lpa").collect()}
    pays = defaultdict(list)
    for posting_id, name in links:
        p = postings[posting_id]
        if p.posted_date and p.salary_max_lpa is not None:
            pays[name, p.posted_date.replace(day=1)].append(float(p.salary_max_lpa))
    found = {(r.skill_name, r.month): (r.postings_with_salary, r.avg_max_lpa) for r in jobs.skill_salary_trend_by_month(spark, odd).collect()}
    assert found == {k: (len(v), pytest.approx(sum(v) / len(v))) for k, v in pays.items()}

    demand = Counter(name for _, name in links)
    market = set(sorted(demand, key=lambda name: (-demand[name], name))[:15])
    seekers = [len(market & set(r.skills)) for r in jobs.latest_seeker_profiles(spark, odd).collect()]
    fit = {r.skills_held: (r.fraction_held, r.seekers, r.share) for r in jobs.seeker_market_fit_distribution(spark, odd).collect()}
    expected = {k: (k / len(market), n, n / len(seekers)) for k, n in Counter(seekers).items()}
    assert fit == {k: pytest.approx(v) for k, v in expected.items()}
