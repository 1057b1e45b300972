"""Deduplication, the load audit and the cleaning job.

"First" always means the smallest ingest_seq. Deduplication is a grouped min rather than a
window, so Spark pre-aggregates on the map side and a hot key (for example a flood of rows
with a null posting_id) shrinks to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions import (
    extract_skills,
    is_blank,
    normalize_location,
    parse_posted_date,
    parse_salary,
)
from hirescope.vocab import FEED_COLUMNS, SKILL_CATALOG

AUDIT_COLUMNS = (
    "rows_in_raw",
    "rows_after_dedup",
    "duplicates_removed",
    "rows_missing_salary",
    "rows_missing_description",
)


def first_rows(
    df: DataFrame,
    keys: Sequence[str] = ("posting_id",),
    order: str = "ingest_seq",
    count_as: str | None = None,
    whole: bool = False,
) -> DataFrame:
    """The row with the smallest `order` for each distinct key; null keys form one group.

    Each column is its own min_by(column, order) aggregate: Spark combines them on the map
    side, so a hot key costs one partial row per task, and columns a report never uses are
    dropped from the aggregate and from the scan. With `count_as`, each kept row also carries
    the number of rows of its key.

    With `whole`, rows are compared and kept as one struct. That is quicker where all columns are
    needed, but none can be dropped.
    """
    if whole:
        others = [c for c in df.columns if c not in keys and c != order]
        counted = [F.count(F.lit(1)).alias(count_as)] if count_as else []
        # Spark sorts by the keys here. The hash goes first, since comparing it mostly settles the order.
        groups = df.groupBy(F.xxhash64(*keys).alias("key_hash"), *keys).agg(F.min(F.struct(order, *others)).alias("first"), *counted)
        return groups.select(*[c if c in keys else F.col("first")[c].alias(c) for c in df.columns], *([count_as] if count_as else []))
    aggs = [F.min(c).alias(c) if c == order else F.min_by(c, order).alias(c) for c in df.columns if c not in keys]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs).select(*df.columns, *([count_as] if count_as else []))


def dedup_keep_first(feed: DataFrame, keys: Sequence[str] = ("posting_id",)) -> DataFrame:
    """Keep the earliest feed row of every posting_id, with all its columns.

    posting_id compares exactly, so case or trailing-space variants are different keys.
    """
    return first_rows(feed, keys)


def audit_counts(kept: DataFrame, group_by: Sequence[str] = (), copies: str = "copies") -> DataFrame:
    """quality_audit's five counters from first rows carrying their copy counts."""
    return kept.groupBy(*group_by).agg(
        F.sum(copies).cast("long").alias("rows_in_raw"),
        F.count(F.lit(1)).alias("rows_after_dedup"),
        (F.sum(copies) - F.count(F.lit(1))).cast("long").alias("duplicates_removed"),
        F.count_if(is_blank(F.col("salary_range"))).alias("rows_missing_salary"),
        F.count_if(is_blank(F.col("description"))).alias("rows_missing_description"),
    )


def quality_audit(feed: DataFrame) -> DataFrame:
    """One row of counters for one load: raw, kept and duplicate rows, and kept rows whose
    pay or description is blank (null or white space only). 'Competitive' is not blank."""
    narrow = feed.select("ingest_seq", "posting_id", "salary_range", "description")
    kept = first_rows(narrow, count_as="copies")
    audit = audit_counts(kept)
    # An empty feed still gives one row of zeros.
    return audit.select([F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in AUDIT_COLUMNS])


def parsed_columns(prefix: str = "", catalog: dict[str, str] = SKILL_CATALOG) -> dict[str, Column]:
    """The five derived columns of a cleaned posting."""
    pay = parse_salary(F.col(prefix + "salary_range"))
    return {
        "posted_date_parsed": parse_posted_date(F.col(prefix + "posted_date")),
        "salary_min_lpa": pay["salary_min_lpa"],
        "salary_max_lpa": pay["salary_max_lpa"],
        "location_clean": normalize_location(F.col(prefix + "location")),
        "skills_found": extract_skills(F.col(prefix + "description"), catalog),
    }


CLEANED_COLUMNS = ("ingest_seq", "batch_id", *FEED_COLUMNS)


def clean_kept(kept: DataFrame, catalog: dict[str, str] = SKILL_CATALOG) -> DataFrame:
    """Add parsed dates, pay, places and skills to already deduplicated rows."""
    return kept.withColumns(parsed_columns(catalog=catalog))


def clean_postings(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run deduplication and all parsers as one job over one feed.

    Returns (cleaned postings, quality_audit counters). Parsing runs only on kept rows, and
    rows with a null posting_id or title are kept; only loads leave them out.
    """
    kept = first_rows(feed.select(*CLEANED_COLUMNS), count_as="copies")
    cleaned = clean_kept(kept.drop("copies")).select(*CLEANED_COLUMNS, *parsed_columns())
    audit = audit_counts(kept).select([F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in AUDIT_COLUMNS])
    return cleaned, audit


def _feed_sql() -> str:
    from hirescope.functions.text import sql_na_null

    fields = ",\n       ".join(f"{sql_na_null(c)} AS {c}" for c in FEED_COLUMNS)
    return f"SELECT ingest_seq, batch_id, scraped_at,\n       {fields}\nFROM raw_postings"


# The NA-nulled feed, as reference SQL.
FEED_SQL = _feed_sql()

# The first row of every posting_id, null ids forming one group.
FIRST_ROW_PER_POSTING_SQL = f"""
WITH feed AS ({FEED_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY ingest_seq) AS rn FROM feed)
SELECT ingest_seq, batch_id, scraped_at, posting_id, title, company, location, description,
       posted_date, salary_range, source
FROM ranked WHERE rn = 1
"""


def _audit_sql() -> str:
    from hirescope.functions.text import sql_is_blank

    return f"""
WITH feed AS ({FEED_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY ingest_seq) AS rn FROM feed)
SELECT CAST(count(*) AS BIGINT) AS rows_in_raw,
       CAST(count(*) FILTER (WHERE rn = 1) AS BIGINT) AS rows_after_dedup,
       CAST(count(*) - count(*) FILTER (WHERE rn = 1) AS BIGINT) AS duplicates_removed,
       CAST(count(*) FILTER (WHERE rn = 1 AND {sql_is_blank('salary_range')}) AS BIGINT) AS rows_missing_salary,
       CAST(count(*) FILTER (WHERE rn = 1 AND {sql_is_blank('description')}) AS BIGINT) AS rows_missing_description
FROM ranked
"""


# quality_audit's counters over the whole feed.
QUALITY_AUDIT_SQL = _audit_sql()
