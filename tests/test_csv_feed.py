"""Feed files in CSV form, read in splits that are smaller than a file."""

import os

import pytest
from pyspark.sql import functions as F

from hirescope.sources.csv_feed import MissingColumns, read_feed_csv
from hirescope.vocab import FEED_COLUMNS


def _write(path, header, rows):
    quoted = lambda v: '"' + v.replace('"', '""') + '"' if any(c in v for c in ',"\n') else v
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(",".join(map(quoted, r)) for r in [header, *rows]) + "\n")


def test_records_across_splits(spark, workdir):
    # Made-up postings for the test, with line breaks, blank lines and quotes inside fields.
    texts = ["plain", 'one\n\n"two", three', "a\nb\nc,d\n", 'ends with "quotes"', "\n" * 5 + "x"]
    rows = [[f"P{i}", "Analyst", "N/A", "", texts[i % 5] * (i % 7 + 1), "2025-01-01", "5-6 LPA", "böard"] for i in range(600)]
    _write(f"{workdir}/b.csv", FEED_COLUMNS, rows[400:])
    backwards = [r[::-1] + ["more"] for r in rows[:400]]
    _write(f"{workdir}/a.csv", [*FEED_COLUMNS[::-1], "other"], backwards)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        got = read_feed_csv(spark, [f"{workdir}/b.csv", f"{workdir}/a.csv"])
        largest = max(got.groupBy(F.spark_partition_id().alias("task")).count().collect(), key=lambda r: r["count"])["count"]
        found = [tuple(r) for r in got.orderBy("seq").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == [(i + 1, *[None if v in ("", "N/A") else v for v in r]) for i, r in enumerate(rows)]
    assert largest < 400


def test_missing_header(spark, workdir):
    _write(f"{workdir}/a.csv", FEED_COLUMNS[1:], [])
    with pytest.raises(MissingColumns):
        read_feed_csv(spark, [os.path.join(workdir, "a.csv")])
