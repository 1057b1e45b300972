"""Reading the raw feed, the run schedule and the seeker profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope import schemas
from hirescope.functions.text import na_null
from hirescope.vocab import FEED_COLUMNS, NA_TOKENS


def null_na_tokens(df: DataFrame, columns=FEED_COLUMNS, tokens=NA_TOKENS) -> DataFrame:
    """Replace empty fields and exact NA tokens by null in the feed's string columns."""
    return df.withColumns({c: na_null(df[c], tokens) for c in columns if c in df.columns})


def read_raw_postings(spark: SparkSession, path: str) -> DataFrame:
    """The scraped feed as stored, one row per feed line, feed fields NA-nulled."""
    return null_na_tokens(spark.read.schema(schemas.RAW_POSTINGS).parquet(path))


def read_load_schedule(spark: SparkSession, path: str) -> DataFrame:
    """The run history of the monthly loads."""
    return spark.read.schema(schemas.LOAD_SCHEDULE).parquet(path)


def read_seeker_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Job seekers' skill-list snapshots."""
    return spark.read.schema(schemas.SEEKER_PROFILES).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of one Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
