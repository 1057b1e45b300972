"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirescope.session import scratch_path


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1000


def saved(table: DataFrame, name: str) -> DataFrame:
    """Write a table under spark.checkpoint.dir and return a plan that reads the copy.

    Later steps neither recompute it nor depend on the executors that made it. While it is made, Python
    gets fewer rows at a time than usual: both sides hold a batch of texts several times over.
    """
    path = scratch_path(table.sparkSession, name)
    conf = table.sparkSession.conf
    before = conf.get(BATCH_ROWS)
    conf.set(BATCH_ROWS, min(int(before), TEXTS_PER_BATCH) if int(before) > 0 else TEXTS_PER_BATCH)
    try:
        table.write.parquet(path)
    finally:
        conf.set(BATCH_ROWS, before)
    return table.sparkSession.read.schema(table.schema).parquet(path)
