"""The warehouse that the monthly loads leave, computed as one declarative plan.

Replaying the committed runs of the schedule one by one (see `hirescope.plans.loader`) is how
production keeps the warehouse current. Its end state is a pure function of the feed and the
schedule, so backfills, dashboards and reports compute it directly: each batch is
deduplicated once, every posting keeps the row of the first run that loaded it, and ids are
numbered in the order the runs would have assigned them. One pass of shuffles replaces a
chain of per-run jobs, and the loader's tests check both give the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions import extract_skills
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
    skill_pairs,
)
from hirescope.session import staged
from hirescope.vocab import SKILL_CATALOG


@dataclass
class Warehouse:
    """The five tables. The *_by_load frames carry the load_id that inserted each row."""

    companies: DataFrame
    skills: DataFrame
    postings: DataFrame
    posting_skills: DataFrame
    load_log: DataFrame
    postings_by_load: DataFrame | None = None
    bridge_by_load: DataFrame | None = None
    loads: DataFrame | None = None
    rejected: DataFrame | None = None
    cleaned: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {
            "companies": self.companies,
            "skills": self.skills,
            "postings": self.postings,
            "posting_skills": self.posting_skills,
            "load_log": self.load_log,
        }


def committed_runs(schedule: DataFrame) -> DataFrame:
    """Committed runs with their load_id: 1, 2, ... in run_id order.

    The schedule holds one row per run and does not grow with the feed, so ordering it in
    one window is cheap.
    """
    committed = schedule.where(F.col("outcome") == "committed")
    return committed.select(
        "run_id",
        "batch_id",
        "run_timestamp",
        F.row_number().over(Window.orderBy("run_id")).cast("long").alias("load_id"),
    )


def _assemble(loaded: DataFrame, audits: DataFrame, loads: DataFrame, catalog: dict[str, str], one_load: bool = False) -> Warehouse:
    """The tables from loaded rows. In one load every posting_id has one row, so no first row or link is looked for."""
    companies = number_companies(company_firsts(loaded))
    skills = number_skills(skill_firsts(loaded), catalog=catalog)
    firsts = loaded if one_load else first_postings(loaded)
    pairs = skill_pairs(loaded) if one_load else bridge_firsts(loaded)
    postings_by_load = shape_postings(firsts, companies, loads)
    postings = postings_by_load.drop("load_id")
    bridge_by_load = link_skills(pairs, skills).select("posting_id", "skill_id", "load_id")
    return Warehouse(
        companies=companies,
        skills=skills,
        postings=postings,
        posting_skills=bridge_by_load.drop("load_id"),
        load_log=load_log_rows(audits, loads),
        postings_by_load=postings_by_load,
        bridge_by_load=bridge_by_load,
        loads=loads,
    )


def warehouse_state(
    raw: DataFrame, schedule: DataFrame, catalog: dict[str, str] = SKILL_CATALOG, stage: bool = False
) -> Warehouse:
    """The tables left by applying every committed run of `schedule` in run_id order.

    A run loads all feed rows of its batch as one feed: first row per posting_id, rows
    without id or title left out, insert-only. A failed run leaves nothing; re-running a
    batch adds only its load_log row.

    With `stage`, the deduplicated and parsed rows are written once to the session's
    checkpoint folder, so jobs that write or read several tables derive them all from that
    copy instead of recomputing the feed for each.
    """
    loads = committed_runs(schedule)
    batch_first = loads.groupBy("batch_id").agg(F.min("load_id").alias("load_id"))
    kept = first_rows(raw.select(*CLEANED_COLUMNS), keys=("batch_id", "posting_id"), count_as="copies", whole=stage)
    audits = audit_counts(kept, group_by=["batch_id"])
    # The schedule is small and fixed, so the batch-to-load map is broadcast.
    tagged = kept.join(F.broadcast(batch_first), "batch_id")
    if stage:
        tagged = staged(clean_kept(tagged, catalog), "cleaned")
        audits = audit_counts(tagged, group_by=["batch_id"])
        loaded = tagged.where(loadable(tagged)).drop("copies")
    else:
        loaded = clean_kept(tagged.where(loadable(tagged)).drop("copies"), catalog)
    wh = _assemble(loaded, audits, loads, catalog)
    wh.rejected = tagged.where(~loadable(tagged)).drop("copies")
    return wh


def skill_links(raw: DataFrame, schedule: DataFrame, catalog: dict[str, str] = SKILL_CATALOG) -> tuple[DataFrame, DataFrame]:
    """(posting_skills, skills) of the warehouse, for jobs that need no other table.

    Descriptions are searched once, before rows are shuffled, and only the skills found are kept
    and written, so the texts themselves are neither shuffled nor written.
    """
    batch_first = committed_runs(schedule).groupBy("batch_id").agg(F.min("load_id").alias("load_id"))
    found = raw.join(F.broadcast(batch_first), "batch_id").select(
        "ingest_seq", "load_id", "posting_id", F.col("title").isNotNull().alias("titled"), extract_skills(F.col("description"), catalog).alias("skills_found")
    )
    kept = first_rows(found.where(F.col("posting_id").isNotNull()), keys=("load_id", "posting_id"), whole=True)
    loaded = staged(kept.where("titled").select("posting_id", "load_id", "skills_found"), "skills-found")
    skills = number_skills(skill_firsts(loaded), catalog=catalog)
    return link_skills(bridge_firsts(loaded), skills).select("posting_id", "skill_id"), skills


def single_load_warehouse(feed: DataFrame, run_timestamp: str, catalog: dict[str, str] = SKILL_CATALOG, stage: bool = False) -> Warehouse:
    """The tables of one load of `feed` into empty tables, stamped `run_timestamp`.

    With `stage`, the deduplicated and parsed rows are written once, as in warehouse_state.
    """
    spark = feed.sparkSession
    loads = spark.createDataFrame([(1, 0, 1)], "load_id long, batch_id long, run_id long").withColumn(
        "run_timestamp", F.to_timestamp_ntz(F.lit(run_timestamp))
    )
    kept = first_rows(feed.select(*CLEANED_COLUMNS), count_as="copies", whole=stage).withColumn("load_id", F.lit(1).cast("long"))
    if stage:
        kept = staged(clean_kept(kept, catalog), "cleaned")
    loaded = kept.where(loadable(kept)).drop("copies")
    audits = audit_counts(kept).withColumn("batch_id", F.lit(0).cast("long"))
    wh = _assemble(loaded if stage else clean_kept(loaded, catalog), audits, loads, catalog, one_load=True)
    wh.rejected = kept.where(~loadable(kept)).drop("copies")
    wh.cleaned = kept if stage else None
    return wh


def _load_log_sql() -> str:
    from hirescope.functions.text import sql_feed, sql_is_blank

    return f"""
WITH feed AS ({sql_feed()}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY batch_id, posting_id ORDER BY ingest_seq) AS rn FROM feed),
audit AS (
  SELECT batch_id, count(*) AS rows_in_raw, count(*) FILTER (WHERE rn = 1) AS rows_after_dedup,
         count(*) FILTER (WHERE rn = 1 AND {sql_is_blank('salary_range')}) AS rows_missing_salary,
         count(*) FILTER (WHERE rn = 1 AND {sql_is_blank('description')}) AS rows_missing_description
  FROM ranked GROUP BY batch_id),
runs AS (SELECT batch_id, run_timestamp, row_number() OVER (ORDER BY run_id) AS load_id
         FROM load_schedule WHERE outcome = 'committed')
SELECT CAST(load_id AS BIGINT) AS load_id, run_timestamp,
       CAST(coalesce(rows_in_raw, 0) AS BIGINT) AS rows_in_raw,
       CAST(coalesce(rows_after_dedup, 0) AS BIGINT) AS rows_after_dedup,
       CAST(coalesce(rows_in_raw, 0) - coalesce(rows_after_dedup, 0) AS BIGINT) AS duplicates_removed,
       CAST(coalesce(rows_missing_salary, 0) AS BIGINT) AS rows_missing_salary,
       CAST(coalesce(rows_missing_description, 0) AS BIGINT) AS rows_missing_description,
       'Automated ETL run' AS notes
FROM runs LEFT JOIN audit USING (batch_id)
"""


def _pct_sql(part: str, total: str) -> str:
    """100 * part / total rounded half away from zero to two places, in integer arithmetic."""
    return f"CASE WHEN {total} > 0 THEN ((20000 * {part} + {total}) // (2 * {total})) / 100.0 END"


# One audit row per committed run, as reference SQL.
LOAD_LOG_SQL = _load_log_sql()
# The audit history with the duplicate percentage.
LOAD_QUALITY_SQL = f"""
SELECT run_timestamp, rows_in_raw, duplicates_removed, {_pct_sql('duplicates_removed', 'rows_in_raw')} AS dupe_pct,
       rows_missing_salary, rows_missing_description
FROM ({LOAD_LOG_SQL})
"""
# Per run: duplicates removed and the shares of kept rows missing pay or description.
MISSING_RATE_TREND_SQL = f"""
SELECT run_timestamp, duplicates_removed,
       {_pct_sql('rows_missing_salary', 'rows_after_dedup')} AS missing_salary_pct,
       {_pct_sql('rows_missing_description', 'rows_after_dedup')} AS missing_description_pct
FROM ({LOAD_LOG_SQL})
"""
