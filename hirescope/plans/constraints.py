"""Warehouse rules as reports, and deletes that cascade to the bridge table.

Parquet tables cannot declare keys, so the rules of the warehouse (primary and unique keys,
not-null names, foreign keys, the numeric(5,2) pay range) are checked by jobs that emit one
(table_name, rule, key) row per violation instead of failing a load.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.vocab import MAX_PAY_LPA


def _row(table: str, rule: str, key: F.Column) -> list[F.Column]:
    return [F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), key.cast("string").alias("key")]


def _repeated(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    key = F.concat_ws(",", *[F.col(c).cast("string") for c in cols])
    dups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return dups.select(*_row(table, f"{'+'.join(cols)} unique", key))


def _null(df: DataFrame, table: str, col: str, key_col: str) -> DataFrame:
    return df.where(F.col(col).isNull()).select(*_row(table, f"{col} not null", F.col(key_col)))


def _orphans(child: DataFrame, parent: DataFrame, table: str, col: str, key_cols: list[str]) -> DataFrame:
    refs = child.where(F.col(col).isNotNull())
    missing = refs.join(parent.select(col).distinct(), col, "left_anti")
    key = F.concat_ws(",", *[F.col(c).cast("string") for c in key_cols])
    return missing.select(*_row(table, f"{col} references parent", key))


def violations(tables: dict[str, DataFrame], cleaned: DataFrame) -> DataFrame:
    """Every rule broken by the cleaned feed or by the written tables."""
    seq_key = F.concat(F.lit("ingest_seq="), F.col("ingest_seq").cast("string"))
    rejected = [
        cleaned.where(F.col("posting_id").isNull()).select(*_row("postings", "posting_id not null", seq_key)),
        cleaned.where(F.col("title").isNull()).select(*_row("postings", "title not null", seq_key)),
    ]
    loadable = cleaned.where(F.col("posting_id").isNotNull() & F.col("title").isNotNull())
    over = (F.col("salary_min_lpa") > MAX_PAY_LPA) | (F.col("salary_max_lpa") > MAX_PAY_LPA)
    overflow = [loadable.where(over).select(*_row("postings", "salary fits numeric(5,2)", F.col("posting_id")))]
    c, s, p, b, log = (tables[t] for t in ("companies", "skills", "postings", "posting_skills", "load_log"))
    keys = [
        _repeated(c, "companies", ["company_id"]),
        _repeated(c, "companies", ["company_name"]),
        _repeated(s, "skills", ["skill_id"]),
        _repeated(s, "skills", ["skill_name"]),
        _repeated(p, "postings", ["posting_id"]),
        _repeated(b, "posting_skills", ["posting_id", "skill_id"]),
        _repeated(log, "load_log", ["load_id"]),
        _null(c, "companies", "company_name", "company_id"),
        _null(s, "skills", "skill_name", "skill_id"),
        _null(p, "postings", "title", "posting_id"),
        _orphans(p, c, "postings", "company_id", ["posting_id"]),
        _orphans(b, p, "posting_skills", "posting_id", ["posting_id", "skill_id"]),
        _orphans(b, s, "posting_skills", "skill_id", ["posting_id", "skill_id"]),
    ]
    out = rejected[0]
    for part in rejected[1:] + overflow + keys:
        out = out.unionByName(part)
    return out


def cascade_delete(
    tables: dict[str, DataFrame], skills: Iterable[str] = (), titles: Iterable[str] = ()
) -> dict[str, DataFrame]:
    """Remove the named skills and every posting with one of the titles; their
    posting_skills rows go with them. Nothing else changes and no id is reassigned."""
    skill_names, title_list = list(skills), list(titles)
    gone_postings = tables["postings"].where(F.col("title").isin(title_list)).select("posting_id")
    gone_skills = tables["skills"].where(F.col("skill_name").isin(skill_names)).select("skill_id")
    postings = tables["postings"].join(gone_postings, "posting_id", "left_anti")
    kept_skills = tables["skills"].join(gone_skills, "skill_id", "left_anti")
    bridge = (
        tables["posting_skills"]
        .join(gone_postings, "posting_id", "left_anti")
        .join(F.broadcast(gone_skills), "skill_id", "left_anti")
        .select("posting_id", "skill_id")
    )
    return {**tables, "postings": postings, "skills": kept_skills, "posting_skills": bridge}
