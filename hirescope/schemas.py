"""Fixed schemas of the feed, the warehouse tables and the flat extract."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PAY = DecimalType(5, 2)

RAW_POSTINGS = StructType(
    [
        StructField("ingest_seq", LongType()),
        StructField("batch_id", LongType()),
        StructField("scraped_at", TimestampNTZType()),
        StructField("posting_id", StringType()),
        StructField("title", StringType()),
        StructField("company", StringType()),
        StructField("location", StringType()),
        StructField("description", StringType()),
        StructField("posted_date", StringType()),
        StructField("salary_range", StringType()),
        StructField("source", StringType()),
    ]
)

LOAD_SCHEDULE = StructType(
    [
        StructField("run_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("run_timestamp", TimestampNTZType()),
        StructField("outcome", StringType()),
        StructField("feed_file", StringType()),
    ]
)

SEEKER_PROFILES = StructType(
    [
        StructField("seeker_id", LongType()),
        StructField("updated_at", TimestampNTZType()),
        StructField("skills", ArrayType(StringType())),
    ]
)

COMPANIES = StructType([StructField("company_id", LongType()), StructField("company_name", StringType())])

SKILLS = StructType(
    [
        StructField("skill_id", LongType()),
        StructField("skill_name", StringType()),
        StructField("skill_category", StringType()),
    ]
)

POSTINGS = StructType(
    [
        StructField("posting_id", StringType()),
        StructField("title", StringType()),
        StructField("company_id", LongType()),
        StructField("location_raw", StringType()),
        StructField("location_clean", StringType()),
        StructField("posted_date", DateType()),
        StructField("salary_min_lpa", PAY),
        StructField("salary_max_lpa", PAY),
        StructField("source", StringType()),
        StructField("description", StringType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

POSTING_SKILLS = StructType([StructField("posting_id", StringType()), StructField("skill_id", LongType())])

LOAD_LOG = StructType(
    [
        StructField("load_id", LongType()),
        StructField("run_timestamp", TimestampNTZType()),
        StructField("rows_in_raw", LongType()),
        StructField("rows_after_dedup", LongType()),
        StructField("duplicates_removed", LongType()),
        StructField("rows_missing_salary", LongType()),
        StructField("rows_missing_description", LongType()),
        StructField("notes", StringType()),
    ]
)

WAREHOUSE_TABLES: dict[str, StructType] = {
    "companies": COMPANIES,
    "skills": SKILLS,
    "postings": POSTINGS,
    "posting_skills": POSTING_SKILLS,
    "load_log": LOAD_LOG,
}

FLAT_POSTINGS = StructType(
    [
        StructField("posting_id", StringType()),
        StructField("title", StringType()),
        StructField("company", StringType()),
        StructField("location_clean", StringType()),
        StructField("posted_date", DateType()),
        StructField("salary_min_lpa", DoubleType()),
        StructField("salary_max_lpa", DoubleType()),
        StructField("source", StringType()),
    ]
)

FLAT_SKILLS = StructType(
    [
        StructField("posting_id", StringType()),
        StructField("skill_name", StringType()),
        StructField("skill_category", StringType()),
    ]
)
