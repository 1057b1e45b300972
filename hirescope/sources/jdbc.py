"""Publishing the warehouse tables to a relational database for BI tools over JDBC.

Keys are declared with DDL sent over one driver-side JDBC connection (no rows pass through
it); Spark's JDBC writer then inserts the rows from the executors in parallel batches, and
the tables are read back over the same URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope import schemas

# Column types and keys of the five tables. TEXT holds strings of any length.
TABLE_DDL = {
    "companies": "company_id BIGINT NOT NULL PRIMARY KEY, company_name TEXT NOT NULL",
    "skills": "skill_id BIGINT NOT NULL PRIMARY KEY, skill_name TEXT NOT NULL, skill_category TEXT",
    "postings": (
        "posting_id TEXT NOT NULL PRIMARY KEY, title TEXT NOT NULL, company_id BIGINT, "
        "location_raw TEXT, location_clean TEXT, posted_date DATE, "
        "salary_min_lpa DECIMAL(5,2), salary_max_lpa DECIMAL(5,2), source TEXT, "
        "description TEXT, loaded_at TIMESTAMP"
    ),
    "posting_skills": "posting_id TEXT NOT NULL, skill_id BIGINT NOT NULL, PRIMARY KEY (posting_id, skill_id)",
    "load_log": (
        "load_id BIGINT NOT NULL PRIMARY KEY, run_timestamp TIMESTAMP, rows_in_raw BIGINT, rows_after_dedup BIGINT, "
        "duplicates_removed BIGINT, rows_missing_salary BIGINT, rows_missing_description BIGINT, notes TEXT"
    ),
}


def _execute(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        for sql in statements:
            try:
                stmt.execute(sql)
            except Exception:
                if not sql.startswith("DROP"):
                    raise
    finally:
        conn.close()


def publish_tables(
    spark: SparkSession, tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None, batchsize: int = 10000
) -> dict[str, DataFrame]:
    """Replace the five tables in the database, with keys, and return them read back."""
    props = dict(properties or {})
    _execute(spark, url, props, [f"DROP TABLE {t}" for t in reversed(list(TABLE_DDL))] + [f"CREATE TABLE {t} ({ddl})" for t, ddl in TABLE_DDL.items()])
    for name, df in tables.items():
        df.write.option("batchsize", batchsize).jdbc(url, name, mode="append", properties=props)
    read_props = {**props, "preferTimestampNTZ": "true"}
    return {
        name: spark.read.jdbc(url, name, properties=read_props).select(*schemas.WAREHOUSE_TABLES[name].fieldNames())
        for name in tables
    }
