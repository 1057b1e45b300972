"""The insert-only monthly loader: applies the runs of the schedule that are not loaded yet.

Layout under the warehouse folder: every table is Parquet partitioned by `run_id`, the run
that wrote its rows. A run writes companies, skills, postings, posting_skills and its
quarantine, and writes its load_log partition last. Readers keep only runs that have a
load_log partition, so a run is visible entirely or not at all. A retry overwrites the run's
partitions, so partial output of an interrupted attempt never survives and never shows.

Later corrections (`hirescope.plans.amendments`) never touch these files. An amendment adds rows in a
folder of its own, names runs whose earlier rows no longer count, and takes effect with the
row it writes last to the amendment log. The cleaned rows of every run stay, too: corrections read
them instead of cleaning the feed again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hirescope import schemas
from hirescope.operators.cleaning import CLEANED_COLUMNS, audit_counts, clean_kept, first_rows
from hirescope.operators.warehouse import (
    bridge_firsts,
    company_firsts,
    first_postings,
    link_skills,
    load_log_rows,
    loadable,
    number_companies,
    number_skills,
    shape_postings,
    skill_firsts,
)
from hirescope.sources.tables import replace_partitions
from hirescope.vocab import FEED_COLUMNS, SKILL_CATALOG

DATA_TABLES = ("companies", "skills", "postings", "posting_skills")
QUARANTINE = "quarantine"
LOG = "load_log"
CLEANED = "cleaned_rows"
AMENDMENTS = "amendments"
AMENDMENT_LOG = "amendment_log"

QUARANTINE_SCHEMA = "ingest_seq long, reason string, posting_id string, title string, batch_id long"

CLEANED_SCHEMA = (
    f"ingest_seq long, batch_id long, {', '.join(f'{c} string' for c in FEED_COLUMNS)}, copies long, posted_date_parsed date, "
    "salary_min_lpa double, salary_max_lpa double, location_clean string, skills_found array<string>, load_id long, run_id long"
)


class RunInterrupted(RuntimeError):
    """Raised by a drill that stops a run after writing part of its output."""


@dataclass(frozen=True)
class Run:
    run_id: int
    batch_id: int
    run_timestamp: object
    load_id: int


@dataclass(frozen=True)
class Amendment:
    """A correction: rows written earlier for the withdrawn runs no longer count."""

    number: int
    withdrawn: tuple[int, ...]


def committed_run_ids(spark: SparkSession, path: str) -> list[int]:
    """Runs whose load_log partition exists, in run_id order. The log holds one row per
    run, so it is small enough to read on the driver."""
    tagged = StructType([*schemas.LOAD_LOG.fields, StructField("run_id", LongType())])
    try:
        log = spark.read.schema(tagged).parquet(f"{path}/{LOG}")
    except AnalysisException:
        return []
    return sorted(r[0] for r in log.select("run_id").distinct().collect())


def open_warehouse(
    spark: SparkSession,
    path: str,
    upto_run: int | None = None,
    keep_run_id: bool = False,
    runs: list[int] | None = None,
) -> dict[str, DataFrame]:
    """The five tables as readers see them: rows of committed runs only.

    Partitions of other runs are pruned, so uncommitted output is never scanned.
    With `upto_run`, the warehouse as it was after that run.
    """
    if runs is None:
        runs = committed_run_ids(spark, path)
    runs = [r for r in runs if upto_run is None or r <= upto_run]
    changes = committed_amendments(spark, path)
    out = {}
    for table in (*DATA_TABLES, LOG):
        schema = schemas.WAREHOUSE_TABLES[table]
        if not runs:
            df = spark.createDataFrame([], schema)
            out[table] = df.withColumn("run_id", F.lit(None).cast("long")) if keep_run_id else df
            continue
        withdrawn = {r for a in changes for r in a.withdrawn} if table != LOG else set()
        df = _run_rows(spark, f"{path}/{table}", schema, set(runs) - withdrawn)
        for a in changes if table != LOG else []:
            later = {r for other in changes if other.number > a.number for r in other.withdrawn}
            df = df.unionByName(_run_rows(spark, f"{path}/{AMENDMENTS}/{a.number}/{table}", schema, set(runs) - later))
        out[table] = df if keep_run_id else df.drop("run_id")
    return out


def _run_rows(spark: SparkSession, folder: str, schema: StructType, runs: set[int]) -> DataFrame:
    """The rows of these runs in a table partitioned by run_id."""
    tagged = StructType([*schema.fields, StructField("run_id", LongType())])
    return spark.read.schema(tagged).parquet(folder).where(F.col("run_id").isin(sorted(runs)))


def committed_amendments(spark: SparkSession, path: str) -> list[Amendment]:
    """Corrections made after loading, in order. The log has one short row for each."""
    try:
        log = spark.read.schema("number long, withdrawn array<long>").parquet(f"{path}/{AMENDMENT_LOG}")
    except AnalysisException:
        return []
    return [Amendment(r["number"], tuple(r["withdrawn"])) for r in log.orderBy("number").collect()]


def _max_ids(companies: DataFrame, skills: DataFrame) -> tuple[int, int]:
    """The largest company_id and skill_id so far, read in one small job."""
    both = companies.agg(F.max("company_id").alias("m")).unionByName(skills.agg(F.max("skill_id").alias("m")))
    c, s = [r["m"] or 0 for r in both.collect()]
    return int(c), int(s)


def apply_runs(
    spark: SparkSession,
    path: str,
    raw: DataFrame,
    runs: list[Run],
    catalog: dict[str, str] = SKILL_CATALOG,
    fail_after: str | None = None,
    committed: list[int] | None = None,
) -> list[int]:
    """Load the feed rows of these runs insert-only, in one pass. Returns the runs that were not loaded before.

    The tables get the rows, run by run, that loading one run after the other leaves; a run that repeats
    the batch of an earlier one only adds its load_log row. `committed` is the list of committed
    runs when the caller already holds it. `fail_after` names a table after whose write the load stops
    with RunInterrupted; it exists to rehearse recovery.
    """
    if committed is None:
        committed = committed_run_ids(spark, path)
    runs = [r for r in runs if r.run_id not in committed]
    if not runs:
        return []
    run_ids = [r.run_id for r in runs]
    existing = open_warehouse(spark, path, runs=committed)
    loads = spark.createDataFrame(
        [(r.load_id, r.batch_id, r.run_id, r.run_timestamp) for r in runs], "load_id long, batch_id long, run_id long, run_timestamp timestamp_ntz"
    )
    run_of_load = F.broadcast(loads.select("load_id", "run_id"))  # one row per run

    def write(df: DataFrame, table: str, schema: StructType | None = None) -> None:
        tagged = df.join(run_of_load, "load_id")
        tagged = tagged if schema is None else tagged.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], "run_id")
        replace_partitions(tagged, f"{path}/{table}", "run_id", run_ids)
        if fail_after == table:
            raise RunInterrupted(f"runs {run_ids} stopped after writing {table}")

    first_loads = loads.groupBy("batch_id").agg(F.min("load_id").alias("load_id"))
    batches = raw.select(*CLEANED_COLUMNS).where(F.col("batch_id").isin(sorted({r.batch_id for r in runs})))
    kept = first_rows(batches, keys=("batch_id", "posting_id"), count_as="copies", whole=True)
    # Parse once: every table reads this copy, and so do later corrections.
    write(clean_kept(kept.join(F.broadcast(first_loads), "batch_id"), catalog), CLEANED)
    staged = cleaned_rows(spark, path).where(F.col("run_id").isin(run_ids))
    loaded = staged.where(loadable(staged)).drop("run_id")

    max_company, max_skill = _max_ids(existing["companies"], existing["skills"])
    names = company_firsts(loaded).join(existing["companies"].select("company_name"), "company_name", "left_anti")
    first_seen = names.select("company_name", F.col("first.load_id").alias("load_id"))
    write(number_companies(names, start=max_company).join(first_seen, "company_name"), "companies", schemas.COMPANIES)
    names = skill_firsts(loaded).join(existing["skills"].select("skill_name"), "skill_name", "left_anti")
    new_skills = number_skills(names, start=max_skill, catalog=catalog)
    write(new_skills.join(names.withColumnRenamed("first_load", "load_id"), "skill_name"), "skills", schemas.SKILLS)

    # The other tables take the ids just written.
    companies, skills = (
        existing[t].unionByName(_run_rows(spark, f"{path}/{t}", schemas.WAREHOUSE_TABLES[t], set(run_ids)).drop("run_id")) for t in ("companies", "skills")
    )
    new_rows, links = loaded, link_skills(bridge_firsts(loaded), skills)
    if committed:
        new_rows = loaded.join(existing["postings"].select("posting_id"), "posting_id", "left_anti")
        links = links.join(existing["posting_skills"], ["posting_id", "skill_id"], "left_anti")
    write(shape_postings(first_postings(new_rows, whole=True), companies, loads), "postings", schemas.POSTINGS)
    write(links, "posting_skills", schemas.POSTING_SKILLS)
    write(rejected_rows(staged, "load_id"), QUARANTINE, StructType.fromDDL(QUARANTINE_SCHEMA))
    # The runs become visible with this last write.
    write(load_log_rows(audit_counts(staged, group_by=["batch_id"]), loads).coalesce(1), LOG, schemas.LOAD_LOG)
    return run_ids


def load_at_once(spark: SparkSession, raw: DataFrame, schedule: DataFrame, path: str, catalog: dict[str, str] = SKILL_CATALOG) -> None:
    """Load all committed runs that the warehouse lacks, in one pass."""
    apply_runs(spark, path, raw, schedule_runs(schedule)[0], catalog)


def cleaned_rows(spark: SparkSession, path: str) -> DataFrame:
    """The deduplicated and parsed feed rows of every run, with its load_id and run_id."""
    return spark.read.schema(CLEANED_SCHEMA).parquet(f"{path}/{CLEANED}")


def rejected_rows(cleaned: DataFrame, *others: str) -> DataFrame:
    """One row per kept row and reason it cannot be loaded: a null posting_id or title."""
    reasons = F.filter(
        F.array(
            F.when(F.col("posting_id").isNull(), F.lit("posting_id null")),
            F.when(F.col("title").isNull(), F.lit("title null")),
        ),
        lambda r: r.isNotNull(),
    )
    return cleaned.where(~loadable(cleaned)).select(
        "ingest_seq", F.explode(reasons).alias("reason"), "posting_id", "title", "batch_id", *others
    )


def schedule_runs(schedule: DataFrame) -> tuple[list[Run], list[Run]]:
    """(committed runs with load ids, failed runs), in run_id order.

    The schedule has one row per run and does not grow with the feed; it is read on the
    driver to drive the sequence of runs.
    """
    rows = schedule.orderBy("run_id").collect()
    committed, failed = [], []
    for r in rows:
        if r["outcome"] == "committed":
            committed.append(Run(r["run_id"], r["batch_id"], r["run_timestamp"], len(committed) + 1))
        else:
            failed.append(Run(r["run_id"], r["batch_id"], r["run_timestamp"], 0))
    return committed, failed


def load_warehouse(
    spark: SparkSession,
    raw: DataFrame,
    schedule: DataFrame,
    path: str,
    upto_run: int | None = None,
    interrupt: tuple[int, str] | None = None,
    catalog: dict[str, str] = SKILL_CATALOG,
) -> dict[str, DataFrame]:
    """Apply every committed run not yet loaded, in run_id order; returns the tables.

    Restartable: runs already logged are skipped, and an unfinished run is redone from
    scratch. All runs are applied in one pass, since a pass for each would read the feed and the
    loaded keys again every time. `interrupt=(run_id, table)` stops that run after writing the table.
    """
    committed, _ = schedule_runs(schedule)
    runs = [r for r in committed if upto_run is None or r.run_id <= upto_run]
    done = committed_run_ids(spark, path)
    stopped = next((r for r in runs if interrupt and r.run_id == interrupt[0] and r.run_id not in done), None)
    if stopped:
        done += apply_runs(spark, path, raw, [r for r in runs if r.run_id < stopped.run_id], catalog, committed=done)
        apply_runs(spark, path, raw, [stopped], catalog, interrupt[1], committed=done)
    done += apply_runs(spark, path, raw, runs, catalog, committed=done)
    return open_warehouse(spark, path, runs=sorted(done))


def rehearse_failed_run(spark: SparkSession, raw: DataFrame, run: Run, path: str, fail_after: str = "postings") -> None:
    """Replay a run the schedule records as failed: it writes part of its output and stops
    before its load_log row, as the real attempt did. Readers never see its rows."""
    try:
        apply_runs(spark, path, raw, [run], fail_after=fail_after)
    except RunInterrupted:
        pass


def load_with_failures(spark: SparkSession, raw: DataFrame, schedule: DataFrame, path: str) -> dict[str, DataFrame]:
    """Run the schedule as it happened: failed attempts write partial output and stop,
    committed runs load. Returns the tables readers see."""
    committed, failed = schedule_runs(schedule)
    for stopped in failed:
        apply_runs(spark, path, raw, [r for r in committed if r.run_id < stopped.run_id])
        rehearse_failed_run(spark, raw, Run(stopped.run_id, stopped.batch_id, stopped.run_timestamp, -stopped.run_id), path)
    apply_runs(spark, path, raw, committed)
    return open_warehouse(spark, path)
