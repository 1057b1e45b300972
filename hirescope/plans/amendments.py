"""Corrections of a loaded warehouse: withdraw a faulty batch, or link newly listed skills.

A correction is written beside the loaded tables, each row under the run that delivered it. One log row,
written last, makes it visible entirely or not at all. Its cost follows what it changes: withdrawing
a batch looks up only the rows that this batch inserted.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.functions.skills import extract_skills, mentions_skill, skill_category
from hirescope.operators.warehouse import first_postings, link_skills, loadable, shape_postings
from hirescope.plans import loader
from hirescope.vocab import SKILL_ALIASES, SKILL_CATALOG


def _commit(spark: SparkSession, path: str, tables: dict[str, DataFrame], withdrawn: Iterable[int], fail_after: str | None) -> None:
    """Write a correction's rows, then its log row. An interrupted attempt is overwritten by the next one."""
    number = max((a.number for a in loader.committed_amendments(spark, path)), default=0) + 1
    for name in loader.DATA_TABLES:
        schema = schemas.WAREHOUSE_TABLES[name]
        rows = tables[name] if name in tables else spark.createDataFrame([], schema).withColumn("run_id", F.lit(0).cast("long"))
        rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], "run_id")
        rows.write.mode("overwrite").partitionBy("run_id").parquet(f"{path}/{loader.AMENDMENTS}/{number}/{name}")
        if fail_after == name:
            raise loader.RunInterrupted(f"correction {number} stopped after writing {name}")
    log = spark.createDataFrame([(number, sorted(withdrawn))], "number long, withdrawn array<long>")
    log.coalesce(1).write.mode("overwrite").parquet(f"{path}/{loader.AMENDMENT_LOG}/amendment={number}")


def _valid_rows(spark: SparkSession, path: str, without: Iterable[int] = ()) -> DataFrame:
    """The loaded feed rows of all runs that still count, but for those in `without`."""
    gone = {r for a in loader.committed_amendments(spark, path) for r in a.withdrawn} | set(without)
    runs = set(loader.committed_run_ids(spark, path)) - gone
    rows = loader.cleaned_rows(spark, path).where(F.col("run_id").isin(sorted(runs)))
    return rows.where(loadable(rows))


def _new_names_found(names: list[str], catalog: dict[str, str]) -> Column:
    """Which of the names a description has, searched with the whole vocabulary, since the longest term wins.

    Only texts that have one of their spellings at all are searched.
    """
    larger = catalog | {n: catalog.get(n, "Other") for n in names}
    found = F.filter(extract_skills(F.col("description"), larger, SKILL_ALIASES), lambda n: n.isin(names))
    return F.when(mentions_skill(F.col("description"), names), found).otherwise(F.array().cast("array<string>"))


def withdraw_batch(spark: SparkSession, path: str, schedule: DataFrame, batch_id: int, fail_after: str | None = None) -> bool:
    """Leave the warehouse as if the batch had never been loaded. False when there is nothing to withdraw.

    A posting, link, company or skill that the batch inserted and a later run delivered again stays, a posting
    with all its values from the first such run. The others disappear. Companies and skills keep their ids,
    and load_log keeps its rows, so the loader doesn't load the batch again by itself.
    """
    committed, _ = loader.schedule_runs(schedule)
    known = set(loader.committed_run_ids(spark, path)) - {r for a in loader.committed_amendments(spark, path) for r in a.withdrawn}
    gone = [r.run_id for r in committed if r.batch_id == batch_id and r.run_id in known]
    if not gone:
        return False
    now = loader.open_warehouse(spark, path, keep_run_id=True)
    lost = {name: now[name].where(F.col("run_id").isin(gone)).drop("run_id") for name in loader.DATA_TABLES}
    others = _valid_rows(spark, path, without=gone)

    names = others.groupBy(F.col("company").alias("company_name")).agg(F.min("run_id").alias("run_id"))
    companies = lost["companies"].join(names, "company_name")
    # Names that joined the vocabulary after a run are not among the skills that its rows were given then.
    new_names = [r[0] for r in now["skills"].select("skill_name").collect() if r[0] not in SKILL_CATALOG]
    all_found = F.array_union("skills_found", _new_names_found(new_names, SKILL_CATALOG)) if new_names else F.col("skills_found")
    found = others.select("posting_id", "run_id", F.explode(all_found).alias("skill_name"))
    skills = lost["skills"].join(found.groupBy("skill_name").agg(F.min("run_id").alias("run_id")), "skill_name")

    again = others.join(lost["postings"].select("posting_id"), "posting_id", "left_semi")
    left = now["companies"].where(~F.col("run_id").isin(gone)).unionByName(companies).drop("run_id")
    loads = spark.createDataFrame([(r.load_id, r.run_id, r.run_timestamp) for r in committed], "load_id long, run_id long, run_timestamp timestamp_ntz")
    postings = shape_postings(first_postings(again), left, loads).join(F.broadcast(loads.select("load_id", "run_id")), "load_id")

    pairs = link_skills(found.join(lost["posting_skills"].select("posting_id").distinct(), "posting_id", "left_semi"), now["skills"])
    links = pairs.join(lost["posting_skills"], ["posting_id", "skill_id"], "left_semi").groupBy("posting_id", "skill_id").agg(F.min("run_id").alias("run_id"))
    _commit(spark, path, {"companies": companies, "skills": skills, "postings": postings, "posting_skills": links}, gone, fail_after)
    return True


def link_new_skills(
    spark: SparkSession, path: str, names: Iterable[str], catalog: dict[str, str] = SKILL_CATALOG, fail_after: str | None = None
) -> DataFrame:
    """Link skills that join the vocabulary to postings already loaded; returns (posting_id, skill_id, skill_name) of new links.

    Names found get the next free ids in code-point order. Rows that are already there stay as they are,
    and another call adds nothing. Give later loads the larger catalog, so that they find the new
    names by themselves.
    """
    names = sorted(names)
    found = _valid_rows(spark, path).select("posting_id", "run_id", F.explode(_new_names_found(names, catalog)).alias("skill_name"))
    found = found.groupBy("posting_id", "skill_name").agg(F.min("run_id").alias("run_id"))
    found = found.checkpoint()

    now = loader.open_warehouse(spark, path)
    known = {r["skill_name"]: r["skill_id"] for r in now["skills"].collect()}  # bounded by the vocabulary
    firsts = {r[0]: r[1] for r in found.groupBy("skill_name").agg(F.min("run_id")).collect()}
    added = [(max(known.values(), default=0) + i, n, firsts[n]) for i, n in enumerate(sorted(set(firsts) - set(known)), 1)]
    skills = spark.createDataFrame(added, "skill_id long, skill_name string, run_id long")
    skills = skills.withColumn("skill_category", skill_category(F.col("skill_name"), catalog))
    links = link_skills(found, now["skills"].unionByName(skills.drop("run_id")))
    links = links.join(now["posting_skills"], ["posting_id", "skill_id"], "left_anti").select("posting_id", "skill_id", "skill_name", "run_id").checkpoint()
    if not links.isEmpty():
        _commit(spark, path, {"skills": skills, "posting_skills": links}, (), fail_after)
    return links.drop("run_id")
