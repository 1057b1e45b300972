"""Jobs read and parse the feed once, however many runs, batches or tables they handle."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hirescope import jobs, schemas
from hirescope.functions import extract_skills, parse_posted_date
from hirescope.functions.skills import mentions_skill, skill_pattern
from hirescope.operators.cleaning import first_rows
from hirescope.operators.warehouse import bridge_firsts
from hirescope.plans import loader, measures, reports, warehouse
from hirescope.sources.tables import replace_partitions
from hirescope.streaming import jobs as streams


@pytest.fixture()
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def passes(monkeypatch):
    """The lists of runs that are loaded together."""
    seen, clean = [], loader.clean_kept
    monkeypatch.setattr(loader, "clean_kept", lambda *args: seen.append(1) or clean(*args))
    return seen


def _load(spark, data_dir, path, **kwargs):
    return loader.load_warehouse(spark, jobs.raw(spark, data_dir), jobs.schedule(spark, data_dir), path, **kwargs)


def test_all_runs_are_loaded_in_one_pass(spark, data_dir, workdir, passes):
    assert _load(spark, data_dir, workdir)["load_log"].count() == 19
    assert len(passes) == 1


def test_resumed_load_takes_the_remaining_runs_together(spark, data_dir, workdir, passes):
    with pytest.raises(loader.RunInterrupted):
        _load(spark, data_dir, workdir, interrupt=(13, "companies"))
    assert _load(spark, data_dir, workdir)["load_log"].count() == 19
    assert len(passes) == 3


def test_failed_run_splits_the_load_in_two(spark, data_dir, workdir, passes):
    loader.load_with_failures(spark, jobs.raw(spark, data_dir), jobs.schedule(spark, data_dir), workdir)
    visible = reports.visible_loads(loader.open_warehouse(spark, workdir, keep_run_id=True))
    assert visible.count() == 19 and len(passes) == 3


def test_runs_loaded_together_keep_their_own_rows(spark, data_dir, workdir, passes):
    _load(spark, data_dir, f"{workdir}/together")
    for run in range(1, 5):
        _load(spark, data_dir, f"{workdir}/singly", upto_run=run)
    assert len(passes) == 5
    for name in loader.DATA_TABLES:
        together, singly = (loader.open_warehouse(spark, f"{workdir}/{p}", upto_run=4, keep_run_id=True)[name] for p in ("together", "singly"))
        assert together.exceptAll(singly).isEmpty() and singly.exceptAll(together).isEmpty(), name


def test_replaced_partitions_lose_earlier_rows(spark, workdir):
    rows = lambda *values: spark.createDataFrame(values, "n long, part long")
    replace_partitions(rows((1, 1), (2, 2), (3, 3)), f"{workdir}/t", "part", [1, 2, 3])
    replace_partitions(rows((4, 3)), f"{workdir}/t", "part", [2, 3])
    assert sorted(map(tuple, spark.read.parquet(f"{workdir}/t").collect())) == [(1, 1), (4, 3)]


def _feed_rows(spark, n):
    t = dt.datetime(2025, 3, 10, 12)
    rows = [(i, i, t, f"P{i}", "Analyst", "Acme", "Pune", "SQL", "2025-01-01", "5 LPA", "board") for i in range(n)]
    return spark.createDataFrame(rows, schemas.RAW_POSTINGS)


def test_complete_batches_are_handled_together(spark, workdir):
    _feed_rows(spark, 6).write.parquet(f"{workdir}/landing/feed")
    calls = []
    streams.for_complete_batches(spark, f"{workdir}/landing/*", f"{workdir}/state", f"{workdir}/checkpoint", lambda rows, new: calls.append((rows.count(), new)))
    assert calls == [(5, [0, 1, 2, 3, 4]), (6, [5])]


def test_few_tasks_keep_the_window_counts(spark, workdir):
    _feed_rows(spark, 2).write.parquet(f"{workdir}/landing/feed")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    out = streams.windowed_scrape_counts(spark, f"{workdir}/landing/*", f"{workdir}/sink", f"{workdir}/checkpoint")
    assert [r.lines for r in out.collect()] == [2]
    assert len([d for d in os.listdir(f"{workdir}/checkpoint/state/0") if d.isdigit()]) <= streams.STATE_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def _reads_feed(df):
    return any("raw_postings" in f for f in df.inputFiles())


def test_salary_by_skill_parses_the_feed_once(spark, data_dir):
    assert not _reads_feed(jobs.salary_by_skill(spark, data_dir))


def test_one_load_tables_share_the_parsed_rows(spark, data_dir):
    tables = jobs.one_load(spark, data_dir, stage=True).tables()
    assert not any(map(_reads_feed, tables.values()))
    for name, df in jobs.one_load(spark, data_dir).tables().items():
        assert df.exceptAll(tables[name]).isEmpty() and tables[name].exceptAll(df).isEmpty(), name


def test_parsed_rows_are_kept_by_column(spark, data_dir):
    assert jobs.warehouse(spark, data_dir, stage=True).postings.inputFiles()


def test_skill_pairs_are_counted_once(spark, data_dir):
    links, skills = jobs.skill_links(jobs.raw(spark, data_dir), jobs.schedule(spark, data_dir))
    assert links.inputFiles() and not jobs._pair_edges(links, skills, 1).inputFiles()


def test_skills_are_found_whatever_the_letters(spark):
    # Made-up texts: a long s and a Kelvin sign equal s and k when case is ignored.
    texts = ["SQL,python", "ſQL SQL", "KafKa", "kafka/C++ Excel", "xSQL SQLx", "A/B testingé R", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    names = ["C++", "Kafka"]
    got = df.select(extract_skills(F.col("t")).alias("skills"), mentions_skill(F.col("t"), names).alias("new"), F.col("t").rlike(skill_pattern({n.lower(): n for n in names})).alias("same"))
    rows = got.collect()
    assert [r.skills for r in rows] == [["Python", "SQL"], ["SQL"], [], ["Excel"], [], ["A/B Testing", "R"], []]
    assert [r.new for r in rows] == [r.same for r in rows] == [False, False, True, True, False, False, None]


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_one_load_looks_for_first_postings_once(spark, data_dir):
    assert "min_by" not in _plan(jobs.one_load(spark, data_dir, stage=True).postings)


def test_one_load_links_are_not_grouped(spark, data_dir):
    links = jobs.one_load(spark, data_dir, stage=True).posting_skills
    assert "Aggregate [posting_id" not in _plan(links)
    assert links.count() == links.distinct().count()


def test_dashboard_counts_skill_pairs_once(spark, data_dir, monkeypatch):
    given, matrix = [], measures.cooccurrence_matrix
    monkeypatch.setattr(measures, "cooccurrence_matrix", lambda pairs: given.append(pairs) or matrix(pairs))
    jobs.dashboard_refresh(spark, data_dir)
    assert "Aggregate" not in _plan(given[0])


def test_numeric_dates_are_put_in_order_at_once(spark):
    texts = ["2025-3-09", "9/3/2025", "31/02/2025", "0000-01-01", "01/01/0000", "2025-13-01"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_posted_date(F.col("t")).alias("d"))
    assert [r.d for r in got.collect()] == [dt.date(2025, 3, 9)] * 2 + [None] * 4
    assert "regexp_replace" in _plan(got)


def test_found_skills_are_sorted_without_a_function(spark):
    assert "array_sort" not in _plan(spark.range(1).select(extract_skills(F.col("id").cast("string"))))


def test_whole_first_rows_are_compared_as_one(spark):
    rows = [(2, "P1", None, "b"), (1, "P1", "x", None), (3, None, "y", "c"), (4, None, "z", "d")]
    df = spark.createDataFrame(rows, "ingest_seq long, posting_id string, title string, company string")
    whole, by_column = first_rows(df, count_as="copies", whole=True), first_rows(df, count_as="copies")
    assert "min_by" not in _plan(whole) and whole.schema.simpleString() == by_column.schema.simpleString()
    assert sorted(map(str, whole.collect())) == sorted(map(str, by_column.collect()))


def test_links_are_found_without_grouping_pairs(spark):
    rows = [("P1", 1, ["R", "SQL"]), ("P1", 3, ["Excel", "R"]), ("P1", 4, ["Excel", "SQL"]), ("P2", 2, []), ("P2", 4, ["R"])]
    links = bridge_firsts(spark.createDataFrame(rows, "posting_id string, load_id long, skills_found array<string>"))
    assert "Aggregate" not in _plan(links)
    assert sorted(map(tuple, links.collect())) == [("P1", "Excel", 3), ("P1", "R", 1), ("P1", "SQL", 1), ("P2", "R", 4)]


def test_skill_stream_stores_no_descriptions(spark, data_dir, workdir):
    landing = f"{data_dir}/raw_postings.parque[t]"
    counts = streams.stream_skill_demand(spark, landing, f"{workdir}/sink", f"{workdir}/checkpoint")
    assert counts.count() > 0
    for stored in (f"{workdir}/checkpoint-state/arrived", f"{workdir}/sink/first_rows"):
        assert "description" not in spark.read.parquet(stored).columns


def test_single_load_takes_first_rows_whole(spark, data_dir, monkeypatch):
    asked, take = [], warehouse.first_rows
    monkeypatch.setattr(warehouse, "first_rows", lambda *args, **kwargs: asked.append(kwargs.get("whole")) or take(*args, **kwargs))
    jobs.one_load(spark, data_dir, stage=True)
    assert asked == [True]


def test_skill_search_lists_the_characters_of_words(spark):
    plan = _plan(spark.range(1).select(mentions_skill(F.col("id").cast("string"), ["Kafka"])))
    assert "[^abcdefghijklmnopqrstuvwxyz0123456789]" in plan


def test_skill_links_keep_first_rows_whole(spark, data_dir, monkeypatch):
    asked, take = [], warehouse.first_rows
    monkeypatch.setattr(warehouse, "first_rows", lambda *args, **kwargs: asked.append(kwargs.get("whole")) or take(*args, **kwargs))
    jobs.skill_links(jobs.raw(spark, data_dir), jobs.schedule(spark, data_dir))
    assert asked == [True]
