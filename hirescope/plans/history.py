"""How postings changed between scrapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.operators.cleaning import parsed_columns

VERSION_VALUES = ("title", "company", "location_clean", "posted_date", "salary_min_lpa", "salary_max_lpa", "description")


def posting_history(feed: DataFrame) -> DataFrame:
    """Every version of every posting: runs of consecutive scrapes with equal values.

    Rows are ordered by scraped_at and then ingest_seq, whichever batch delivered them. A return to
    earlier values is a new version; another job board or spelling of the same value is not. A
    version is valid until the next one starts, and the last one has no end. Rows without
    posting_id are left out. One shuffle by posting_id serves all steps; it carries parsed values.
    """
    parsed = parsed_columns()
    parsed = {"location_clean": parsed["location_clean"], "posted_date": parsed["posted_date_parsed"]} | {c: parsed[c] for c in ("salary_min_lpa", "salary_max_lpa")}
    values = [parsed.get(c, F.col(c)).alias(c) for c in VERSION_VALUES]
    rows = feed.where("posting_id is not null").select("posting_id", "scraped_at", "ingest_seq", F.struct(*values).alias("values"))

    in_order = Window.partitionBy("posting_id").orderBy("scraped_at", "ingest_seq")
    place, before = F.row_number().over(in_order), F.lag("values").over(in_order)
    starts = rows.withColumn("starts", (place == 1) | ~before.eqNullSafe(F.col("values")))
    numbered = starts.withColumn("version", F.count_if("starts").over(in_order).cast("int"))
    versions = numbered.groupBy("posting_id", "version").agg(
        F.min("scraped_at").alias("valid_from"), F.count(F.lit(1)).alias("scrapes"), F.any_value("values").alias("values")
    )
    next_from = F.lead("valid_from").over(Window.partitionBy("posting_id").orderBy("version"))
    return versions.select("posting_id", "version", "valid_from", next_from.alias("valid_to"), "scrapes", "values.*")
