"""Exposing the warehouse tables to ad hoc Spark SQL by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import schemas

PAY_IN_SQL = "decimal(22,16)"

# Demand and mean disclosed maximum pay per location, written against the table names.
LOCATION_PAY_SQL = """
SELECT location_clean,
       COUNT(*) AS postings_count,
       ROUND(AVG(salary_max_lpa), 1) AS avg_max_salary_lpa
FROM postings
GROUP BY location_clean
"""


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register every table as a temporary view under its own name.

    Pay has more decimals there than in storage. AVG keeps four places more than its input, so a
    mean is exact enough to be rounded like the true one, however many rows a group has.
    """
    for name, df in tables.items():
        df = df.withColumns({f.name: F.col(f.name).cast(PAY_IN_SQL) for f in df.schema if f.dataType == schemas.PAY})
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Register the tables and answer `query` through them."""
    register_views(tables)
    return spark.sql(query)


def location_pay(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """LOCATION_PAY_SQL over the registered tables, the mean returned as a double."""
    df = run_sql(spark, tables, LOCATION_PAY_SQL)
    return df.selectExpr("location_clean", "postings_count", "CAST(avg_max_salary_lpa AS DOUBLE) AS avg_max_salary_lpa")
