"""Streaming jobs over the landing folder.

The feed delivers one monthly batch after the other, each in any number of files. A batch is
complete once a row of a later batch has arrived, or when the caller says that the input has
ended. Rows wait in an `arrived` table until then; a job therefore always sees a batch whole.

All batches that have become complete are handled together, so that the work grows with their rows
and not with their number. Every micro-batch and every batch has a partition of its own, and what is
replayed after a failure replaces its earlier attempt. The query's checkpoint and the list of
finished batches let a restart resume where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import takewhile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from hirescope import schemas
from hirescope.functions import extract_skills
from hirescope.operators.cleaning import audit_counts, first_rows
from hirescope.plans import loader
from hirescope.sources.tables import replace_partitions
from hirescope.streaming.feed import epoch_partition, read_epochs, read_feed_stream

# What the running skill count keeps of a feed line.
SKILL_ROWS = StructType(
    [*[f for f in schemas.RAW_POSTINGS.fields if f.name in ("ingest_seq", "batch_id", "posting_id")], StructField("skills_found", ArrayType(StringType()))]
)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class LateRows(RuntimeError):
    """Rows of a batch arrived after it had been handled as complete. They are kept, but no result has them."""


def for_complete_batches(
    spark: SparkSession,
    landing: str,
    state: str,
    checkpoint: str,
    handle: Callable[[DataFrame, list[int]], None],
    input_ended: bool = True,
    max_files_per_trigger: int | None = None,
    keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    kept: StructType = schemas.RAW_POSTINGS,
) -> None:
    """Call handle(rows, new) when batches have become complete: `new` lists them, `rows` has all complete batches.

    A micro-batch takes all files that wait, so their number does not matter. `state` holds the arrived rows and the finished batches. With input_ended, the latest batch is
    complete when all files there are have been read; otherwise it waits for the next call. A batch is new
    once, unless handle() failed. Rows that arrive for a finished batch raise LateRows, now and in every
    later call, so none is lost unseen. `keep` turns feed lines into the rows to store until then, of schema
    `kept`, so that a job stores and reads no more than it needs.
    """
    # Arrived rows lie in one folder per batch, so that handling a batch reads no other.
    arrived_schema = StructType([*kept.fields, StructField("arrived_batch", LongType())])
    arrived_path, done_path = f"{state}/arrived", f"{state}/finished"

    def finish(session: SparkSession, before: int | None, with_latest: bool) -> None:
        arrived = read_epochs(session, arrived_path, arrived_schema, before=before).drop("epoch")
        # One row per monthly batch, hence a short list.
        sizes = dict(sorted(map(tuple, arrived.groupBy("arrived_batch").count().collect())))
        try:
            done = dict(map(tuple, session.read.schema("batch_id long, n_rows long").parquet(done_path).select("batch_id", "n_rows").collect()))
        except AnalysisException:
            done = {}
        new = [b for b in (list(sizes) if with_latest else list(sizes)[:-1]) if b not in done]
        if new:
            handle(arrived.where(F.col("arrived_batch").isin([*done, *new])), new)
            finished = session.createDataFrame([(b, b, sizes[b]) for b in new], "batch long, batch_id long, n_rows long")
            replace_partitions(finished.coalesce(1), done_path, "batch", new)
        if late := {b: sizes[b] - n for b, n in done.items() if sizes.get(b, 0) > n}:
            raise LateRows(f"rows arrived for finished batches (batch: rows): {late}")

    def arrive(rows: DataFrame, epoch: int) -> None:
        tagged = keep(rows).withColumn("arrived_batch", F.col("batch_id"))
        tagged.write.mode("overwrite").partitionBy("arrived_batch").parquet(epoch_partition(arrived_path, epoch))
        finish(rows.sparkSession, epoch + 1, with_latest=False)

    _run(read_feed_stream(spark, landing, max_files_per_trigger), arrive, checkpoint)
    if input_ended:
        finish(spark, None, with_latest=True)


def write_first_rows(rows: DataFrame, new: list[int], sink: str, kept: StructType = schemas.RAW_POSTINGS) -> None:
    """Add the first rows of posting_ids that only the new batches have (null ids are one key)."""
    spark = rows.sparkSession
    columns = kept.fieldNames()
    arrivals = rows.where(F.col("arrived_batch").isin(new)).select(*columns, F.struct("batch_id", "ingest_seq").alias("arrival"))
    firsts = first_rows(arrivals, order="arrival", whole=True).select(*columns, F.col("batch_id").alias("epoch"))
    seen = read_epochs(spark, sink, kept).where(~F.col("epoch").isin(new)).select(F.col("posting_id").alias("seen_id"))
    replace_partitions(firsts.join(seen, firsts["posting_id"].eqNullSafe(seen["seen_id"]), "left_anti"), sink, "epoch", new)


def stream_dedup_feed(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None, input_ended: bool = True
) -> DataFrame:
    """Emit every posting_id once, with its first row; returns the emitted rows.

    Copies arriving months later are recognised against the sink, which has a partition per batch.
    """

    def handle(rows: DataFrame, new: list[int]) -> None:
        write_first_rows(rows, new, sink)

    for_complete_batches(spark, landing, f"{checkpoint}-state", checkpoint, handle, input_ended, max_files_per_trigger)
    return read_epochs(spark, sink, schemas.RAW_POSTINGS).drop("epoch")


def stream_skill_demand(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None, input_ended: bool = True
) -> DataFrame:
    """Running count of postings per skill: each batch adds the skills of posting_ids seen for
    the first time. Returns the totals so far.

    Descriptions are searched as they arrive, and only the skills found are stored.
    """
    firsts_sink, counts_sink = f"{sink}/first_rows", f"{sink}/skill_counts"
    counts_schema = "skill_name string, postings long"

    def find_skills(lines: DataFrame) -> DataFrame:
        return lines.select("ingest_seq", "batch_id", "posting_id", extract_skills(F.col("description")).alias("skills_found"))

    def handle(rows: DataFrame, new: list[int]) -> None:
        write_first_rows(rows, new, firsts_sink, SKILL_ROWS)
        written = read_epochs(rows.sparkSession, firsts_sink, SKILL_ROWS).where(F.col("epoch").isin(new))
        counts = (
            written.select("epoch", F.explode("skills_found").alias("skill_name"))
            .groupBy("epoch", "skill_name")
            .agg(F.count(F.lit(1)).alias("postings"))
        )
        replace_partitions(counts, counts_sink, "epoch", new)

    for_complete_batches(
        spark, landing, f"{checkpoint}-state", checkpoint, handle, input_ended, max_files_per_trigger, keep=find_skills, kept=SKILL_ROWS
    )
    try:
        deltas = spark.read.schema(counts_schema + ", epoch long").parquet(counts_sink)
    except AnalysisException:
        return spark.createDataFrame([], counts_schema)
    return deltas.groupBy("skill_name").agg(F.sum("postings").cast("long").alias("postings")).orderBy("skill_name")


AUDIT_SCHEMA = (
    "batch_id long, rows_in_raw long, rows_after_dedup long, duplicates_removed long, "
    "rows_missing_salary long, rows_missing_description long"
)


def stream_batch_audit(spark: SparkSession, landing: str, sink: str, checkpoint: str, input_ended: bool = True) -> DataFrame:
    """quality_audit's counters for each monthly batch, written once, when the batch is complete."""

    def handle(rows: DataFrame, new: list[int]) -> None:
        fields = rows.where(F.col("arrived_batch").isin(new)).select("ingest_seq", "batch_id", "posting_id", "salary_range", "description")
        audits = audit_counts(first_rows(fields, keys=("batch_id", "posting_id"), count_as="copies"), group_by=["batch_id"])
        replace_partitions(audits.withColumn("epoch", F.col("batch_id")), sink, "epoch", new)

    for_complete_batches(spark, landing, f"{checkpoint}-state", checkpoint, handle, input_ended)
    try:
        audits = spark.read.schema(AUDIT_SCHEMA + ", epoch long").parquet(sink)
    except AnalysisException:
        return spark.createDataFrame([], AUDIT_SCHEMA)
    return audits.drop("epoch").orderBy("batch_id")


def stream_load_warehouse(
    spark: SparkSession, landing: str, schedule: DataFrame, warehouse: str, checkpoint: str, input_ended: bool = True
) -> dict[str, DataFrame]:
    """Load batches into the warehouse as they become complete, in schedule order.

    Whenever batches are complete, every committed run that is not yet logged is applied with the
    batch loader, up to the first run whose batch is still missing. The warehouse's load_log
    is the progress record, so a restart repeats and loses no load.
    """
    committed, _ = loader.schedule_runs(schedule)

    def handle(rows: DataFrame, new: list[int]) -> None:
        present = {r[0] for r in rows.select("arrived_batch").distinct().collect()}
        ready = list(takewhile(lambda run: run.batch_id in present, committed))
        wanted = F.col("arrived_batch").isin(sorted({run.batch_id for run in ready}))
        loader.apply_runs(rows.sparkSession, warehouse, rows.where(wanted), ready)

    for_complete_batches(spark, landing, f"{checkpoint}-state", checkpoint, handle, input_ended)
    return loader.open_warehouse(spark, warehouse)


# Tasks that keep the counts of open windows.
STATE_PARTITIONS = 4


def windowed_scrape_counts(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                           window: str = "1 day", watermark: str = "2 days", max_files_per_trigger: int | None = 1) -> DataFrame:
    """Feed lines per job board in event-time windows of scraped_at, the newest windows included.

    Lines arriving behind the watermark are dropped. The watermark moves between micro-batches; when
    a delivery has many files, call this after each one with max_files_per_trigger=None. Every micro-batch writes the windows whose
    count it raised; the highest count of a window is its latest.
    """
    stream = read_feed_stream(spark, landing, max_files_per_trigger).withColumn("event_time", F.col("scraped_at").cast("timestamp"))
    counts = (
        stream.withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", window).alias("w"), "source")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "source", "lines")
    )

    def handle(updated: DataFrame, epoch: int) -> None:
        updated.write.mode("overwrite").parquet(epoch_partition(sink, epoch))

    # The state has a few rows per day and board however long the feed is, so few tasks keep it.
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(min(int(partitions), STATE_PARTITIONS)))
    try:
        query = (
            counts.writeStream.outputMode("update").foreachBatch(handle)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    query.awaitTermination()
    written = spark.read.schema("window_start timestamp, window_end timestamp, source string, lines long").parquet(sink)
    return written.groupBy("window_start", "window_end", "source").agg(F.max("lines").alias("lines")).orderBy("window_start", "source")
