"""Writing and reading the five warehouse tables and the flat extract with fixed schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hirescope import schemas
from hirescope.functions import skill_category
from hirescope.vocab import SKILL_CATALOG


def conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast the columns of `schema`, in its order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_tables(tables: dict[str, DataFrame], path: str, table_schemas=schemas.WAREHOUSE_TABLES) -> None:
    """Write each table as Parquet under path/<name>, replacing any earlier copy."""
    for name, df in tables.items():
        conform(df, table_schemas[name]).write.mode("overwrite").parquet(f"{path}/{name}")


def replace_partitions(df: DataFrame, folder: str, column: str, values: Iterable[int]) -> None:
    """Write df's rows to `folder`, partitioned by `column`, in place of all that the partitions of `values` hold.

    `values` must have every value of the column in df. The other partitions stay, and df may read them.
    """
    spark, values = df.sparkSession, sorted(values)
    rows = StructType([f for f in df.schema.fields if f.name != column])
    try:
        stored = spark.read.schema(StructType([*rows.fields, StructField(column, LongType())])).parquet(folder)
        left = [r[0] for r in stored.where(F.col(column).isin(values)).select(column).distinct().collect()]
    except AnalysisException:
        left = []
    # Only an interrupted attempt leaves any.
    for value in left:
        spark.createDataFrame([], rows).write.mode("overwrite").parquet(f"{folder}/{column}={value}")
    df.write.mode("append").partitionBy(column).parquet(folder)


def read_tables(spark: SparkSession, path: str, table_schemas=schemas.WAREHOUSE_TABLES) -> dict[str, DataFrame]:
    """Read the tables back with their fixed schemas."""
    return {name: spark.read.schema(s).parquet(f"{path}/{name}") for name, s in table_schemas.items()}


def table_summary(tables: dict[str, DataFrame], table_schemas=schemas.WAREHOUSE_TABLES) -> DataFrame:
    """One row per table: table_name, row_count, columns (names in schema order)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(",".join(table_schemas[name].fieldNames())).alias("columns"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flat_tables(cleaned: DataFrame, catalog: dict[str, str] = SKILL_CATALOG) -> dict[str, DataFrame]:
    """The denormalised extract: flat postings (one per kept row) and flat skills.

    No key rules apply: rows with a null posting_id stay, and pay stays as parsed.
    """
    flat_postings = cleaned.select(
        "posting_id",
        "title",
        "company",
        "location_clean",
        F.col("posted_date_parsed").alias("posted_date"),
        "salary_min_lpa",
        "salary_max_lpa",
        "source",
    )
    flat_skills = cleaned.select("posting_id", F.explode("skills_found").alias("skill_name")).select(
        "posting_id", "skill_name", skill_category(F.col("skill_name"), catalog).alias("skill_category")
    )
    return {"flat_postings": flat_postings, "flat_skills": flat_skills}


FLAT_SCHEMAS = {"flat_postings": schemas.FLAT_POSTINGS, "flat_skills": schemas.FLAT_SKILLS}


def write_flat_extract(cleaned: DataFrame, path: str, catalog: dict[str, str] = SKILL_CATALOG) -> dict[str, DataFrame]:
    """Write flat postings and flat skills under `path`, replacing earlier copies, and
    return both read back."""
    write_tables(flat_tables(cleaned, catalog), path, FLAT_SCHEMAS)
    return read_tables(cleaned.sparkSession, path, FLAT_SCHEMAS)
