"""Streaming jobs over a landing folder of small feed files built by the test.

The feed rows are made up for the test.
"""

import datetime as dt
import os

import pytest

from hirescope import schemas
from hirescope.plans import loader
from hirescope.sources.feed import null_na_tokens
from hirescope.streaming import jobs as streams


def _row(seq, batch, ts, pid, source="jb_north", desc="SQL and Python"):
    return (seq, batch, ts, pid, "Analyst", "Acme", "Pune", desc, "2025-01-01", "5-7 LPA", source)


def _land(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.RAW_POSTINGS).coalesce(1).write.parquet(os.path.join(folder, f"feed_batch_{i:02d}"))


def test_watermark_drops_late_lines(spark, workdir):
    day = dt.datetime(2025, 3, 10, 12)
    _land(
        spark,
        os.path.join(workdir, "landing"),
        [
            [_row(1, 1, day, "A"), _row(2, 1, day, "B", "jb_south")],
            [_row(3, 2, day + dt.timedelta(days=5), "C")],
            [_row(6, 3, day + dt.timedelta(days=5, hours=1), "F")],
            # Scraped on the first day but delivered two micro-batches after the watermark
            # passed that day: Spark drops it.
            [_row(4, 4, day, "D"), _row(5, 4, day + dt.timedelta(days=6), "E")],
        ],
    )
    out = streams.windowed_scrape_counts(
        spark, os.path.join(workdir, "landing", "*"), os.path.join(workdir, "sink"), os.path.join(workdir, "ckpt")
    )
    got = {(r["window_start"].date(), r["source"]): r["lines"] for r in out.collect()}
    assert got[(dt.date(2025, 3, 10), "jb_north")] == 1
    assert got[(dt.date(2025, 3, 10), "jb_south")] == 1
    assert got[(dt.date(2025, 3, 15), "jb_north")] == 2
    assert got[(dt.date(2025, 3, 16), "jb_north")] == 1  # the newest window, still open when the input ends


def test_dedup_stream_keeps_first_rows_and_resumes(spark, workdir):
    landing = os.path.join(workdir, "landing")
    t = dt.datetime(2025, 1, 5)
    _land(spark, landing, [[_row(1, 1, t, "A", desc="first"), _row(2, 1, t, None), _row(3, 1, t, "A", desc="copy")]])
    sink, ckpt = os.path.join(workdir, "sink"), os.path.join(workdir, "ckpt")
    first = streams.stream_dedup_feed(spark, os.path.join(landing, "*"), sink, ckpt)
    assert sorted((r["posting_id"] or "", r["description"]) for r in first.collect()) == [("", "SQL and Python"), ("A", "first")]
    spark.createDataFrame([_row(4, 2, t, "A", desc="late copy"), _row(5, 2, t, None), _row(6, 2, t, "B")], schemas.RAW_POSTINGS).coalesce(
        1
    ).write.parquet(os.path.join(landing, "feed_batch_09"))
    again = streams.stream_dedup_feed(spark, os.path.join(landing, "*"), sink, ckpt)
    assert sorted((r["posting_id"] or "", r["ingest_seq"]) for r in again.collect()) == [("", 2), ("A", 1), ("B", 6)]


def test_batches_in_several_files_are_loaded_whole(spark, workdir, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    feed = spark.read.schema(schemas.RAW_POSTINGS).parquet(f"{data_dir}/raw_postings.parquet").where("batch_id <= 3")
    schedule = spark.read.parquet(f"{data_dir}/load_schedule.parquet").where("batch_id <= 3")
    landing, audits = os.path.join(workdir, "landing"), None

    def land(batch, part):
        rows = feed.where(f"batch_id = {batch} and ingest_seq % 3 = {part}")
        rows.coalesce(1).write.parquet(os.path.join(landing, f"feed_{batch}_{part}"))

    def run(ended):
        tables = streams.stream_load_warehouse(
            spark, landing + "/*", schedule, os.path.join(workdir, "warehouse"), os.path.join(workdir, "load"), input_ended=ended
        )
        return tables, streams.stream_batch_audit(
            spark, landing + "/*", os.path.join(workdir, "audit"), os.path.join(workdir, "audits"), input_ended=ended
        )

    for part in range(3):
        land(1, part)
    land(2, 0)
    tables, audits = run(ended=False)  # stops between two files of batch 2
    assert [r.batch_id for r in audits.collect()] == [1] and tables["load_log"].count() == 1
    for batch, part in ((2, 1), (2, 2), (3, 0), (3, 1), (3, 2)):
        land(batch, part)
    tables, audits = run(ended=True)
    expected = loader.load_warehouse(spark, null_na_tokens(feed), schedule, os.path.join(workdir, "batch"))
    for name, table in expected.items():
        assert sorted(map(str, table.collect())) == sorted(map(str, tables[name].collect())), name
    assert [r.batch_id for r in audits.collect()] == [1, 2, 3]
    assert [r.rows_in_raw for r in audits.collect()] == [r.rows_in_raw for r in expected["load_log"].orderBy("load_id").collect()]


def test_rows_of_a_finished_batch_are_not_lost_unseen(spark, workdir):
    day, landing = dt.datetime(2025, 3, 10), os.path.join(workdir, "landing")
    run = lambda: streams.stream_dedup_feed(spark, f"{landing}/*", f"{workdir}/sink", f"{workdir}/checkpoint")
    _land(spark, landing, [[_row(1, 1, day, "A")]])
    assert [r.posting_id for r in run().collect()] == ["A"]
    spark.createDataFrame([_row(2, 1, day, "B")], schemas.RAW_POSTINGS).write.parquet(os.path.join(landing, "late"))
    for _ in range(2):
        with pytest.raises(Exception, match="finished batches"):
            run()


def test_waiting_files_arrive_together(spark, workdir):
    day, landing = dt.datetime(2025, 3, 10), os.path.join(workdir, "landing")
    _land(spark, landing, [[_row(i, 1 + i // 3, day, f"P{i}")] for i in range(6)])
    got = streams.stream_dedup_feed(spark, f"{landing}/*", f"{workdir}/sink", f"{workdir}/checkpoint")
    assert sorted(r.posting_id for r in got.collect()) == [f"P{i}" for i in range(6)]
    assert len([f for f in os.listdir(f"{workdir}/checkpoint-state/arrived") if f.startswith("epoch=")]) == 1


def test_windows_count_a_delivery_of_many_files_at_once(spark, workdir):
    day, landing = dt.datetime(2025, 3, 10, 12), os.path.join(workdir, "landing")
    for number, days in enumerate([(0, 9, 0), (9, 0, 9)]):
        rows = [[_row(10 * number + i, number, day + dt.timedelta(days=d), f"P{number}{i}")] for i, d in enumerate(days)]
        _land(spark, os.path.join(landing, f"delivery_{number}"), rows)
        out = streams.windowed_scrape_counts(
            spark, f"{landing}/*/*", f"{workdir}/sink", f"{workdir}/checkpoint", max_files_per_trigger=None
        )
    # The first delivery's old lines count although a newer one came between; the second's is late.
    assert {(r.window_start.date().day, r.lines) for r in out.collect()} == {(10, 2), (19, 3)}
