"""Load summaries and data-quality reports over the feed and the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.functions import collapse_ws, is_blank, parse_posted_date, parse_salary, pay_numbers, strip_ws
from hirescope.operators.cleaning import first_rows
from hirescope.plans.loader import DATA_TABLES, rejected_rows
from hirescope.vocab import FEED_COLUMNS, MAX_PAY_LPA, NA_TOKENS

# Loads.


def visible_loads(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per visible load: load_id, run_id and the postings and bridge rows it added.

    `tables` carry the run_id that wrote each row, as open_warehouse(keep_run_id=True) gives.
    """
    log = tables["load_log"].select("load_id", "run_id")
    counts = [
        tables[name].groupBy("run_id").agg(F.count(F.lit(1)).alias(alias))
        for name, alias in (("postings", "postings_rows"), ("posting_skills", "bridge_rows"))
    ]
    out = log
    for c in counts:
        out = out.join(c, "run_id", "left")
    return out.select(
        "load_id",
        "run_id",
        F.coalesce("postings_rows", F.lit(0)).cast("long").alias("postings_rows"),
        F.coalesce("bridge_rows", F.lit(0)).cast("long").alias("bridge_rows"),
    ).orderBy("load_id")


def rows_per_run(spark: SparkSession, tables: dict[str, DataFrame], run_ids: list[int]) -> DataFrame:
    """Per committed run and data table: rows inserted by the run and rows in total after it.

    The grid of runs and tables is built from the schedule, which is small and fixed.
    """
    grid = spark.createDataFrame([(r, t) for r in run_ids for t in DATA_TABLES], "run_id long, table_name string")
    counts = None
    for t in DATA_TABLES:
        c = tables[t].groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_inserted")).withColumn("table_name", F.lit(t))
        counts = c if counts is None else counts.unionByName(c)
    joined = grid.join(counts, ["run_id", "table_name"], "left").withColumn(
        "rows_inserted", F.coalesce("rows_inserted", F.lit(0)).cast("long")
    )
    running = Window.partitionBy("table_name").orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "run_id", "table_name", "rows_inserted", F.sum("rows_inserted").over(running).cast("long").alias("rows_total")
    ).orderBy("run_id", "table_name")


def compare_tables(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows before and after, and whether the rows are exactly the same."""
    rows = []
    for name in before:
        b, a = before[name], after[name]
        same = a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
        rows.append((name, b.count(), a.count(), same))
    spark = next(iter(before.values())).sparkSession
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long, unchanged boolean")


# The feed.


def source_board_mix(raw: DataFrame) -> DataFrame:
    """Per job board: feed lines, distinct postings, lines kept as first copies, repeats."""
    lines = raw.groupBy("source").agg(
        F.count(F.lit(1)).alias("feed_rows"), F.count_distinct("posting_id").alias("distinct_postings")
    )
    kept = first_rows(raw.select("ingest_seq", "posting_id", "source")).groupBy("source").agg(
        F.count(F.lit(1)).alias("kept_rows")
    )
    joined = lines.join(kept, lines["source"].eqNullSafe(kept["source"]), "left").select(
        lines["source"], "feed_rows", "distinct_postings", F.coalesce("kept_rows", F.lit(0)).alias("kept_rows")
    )
    return joined.select(
        "source",
        "feed_rows",
        "distinct_postings",
        F.col("kept_rows").cast("long"),
        (F.col("feed_rows") - F.col("kept_rows")).cast("long").alias("repeat_rows"),
    ).orderBy("source")


DIFF_FIELDS = ("title", "company", "location", "description", "posted_date", "salary_range", "source")


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Per posting_id scraped more than once: copies, batches, and which fields differ.

    A field differs when two non-null values differ (min and max disagree) or when nulls and
    values are mixed; both tests are plain aggregates, so no value list is collected.
    """
    copies = F.count(F.lit(1))
    aggs = [copies.alias("copies"), F.count_distinct("batch_id").alias("batches")]
    for f in DIFF_FIELDS:
        c = F.col(f)
        mixed_nulls = (F.count(c) > 0) & (F.count(c) < copies)
        aggs.append((F.coalesce(F.min(c) != F.max(c), F.lit(False)) | mixed_nulls).alias(f"{f}_differs"))
    return raw.where(F.col("posting_id").isNotNull()).groupBy("posting_id").agg(*aggs).where(F.col("copies") > 1)


def cross_batch_duplicates(raw: DataFrame) -> DataFrame:
    """Per batch: feed lines split into new postings, repeats within the batch, repeats of
    an earlier batch and lines without an id.

    Rows are first counted per (posting_id, batch_id); the later steps run over those counts,
    so a posting resent many times never becomes a large group.
    """
    with_id = raw.where(F.col("posting_id").isNotNull())
    per_batch = with_id.groupBy("posting_id", "batch_id").agg(F.count(F.lit(1)).alias("n"))
    first_batch = F.min("batch_id").over(Window.partitionBy("posting_id"))
    classed = per_batch.select("batch_id", "n", (F.col("batch_id") > first_batch).alias("later"))
    id_counts = classed.groupBy("batch_id").agg(
        F.sum(F.when(~F.col("later"), 1).otherwise(0)).alias("new_postings"),
        F.sum(F.when(~F.col("later"), F.col("n") - 1).otherwise(0)).alias("repeats_within"),
        F.sum(F.when(F.col("later"), F.col("n")).otherwise(0)).alias("repeats_of_earlier"),
    )
    lines = raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("feed_rows"), F.count_if(F.col("posting_id").isNull()).alias("null_id_rows")
    )
    out = lines.join(id_counts, "batch_id", "left")
    return out.select(
        "batch_id",
        "feed_rows",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("new_postings", "repeats_within", "repeats_of_earlier")],
        F.col("null_id_rows").cast("long"),
    ).orderBy("batch_id")


def late_arrivals(raw: DataFrame, first_batch_month: str = "2025-01-01") -> DataFrame:
    """Per batch: lines scraped in a month before the batch's own month, and the largest lag.

    Batch b covers the b-th calendar month counted from `first_batch_month`.
    """
    batch_month = F.add_months(F.to_date(F.lit(first_batch_month)), (F.col("batch_id") - 1).cast("int"))
    scraped_month = F.trunc(F.to_date("scraped_at"), "month")
    lateness = F.months_between(batch_month, scraped_month).cast("int")
    lines = raw.select("batch_id", lateness.alias("lateness"))
    return (
        lines.groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("feed_rows"),
            F.count_if(F.col("lateness") > 0).alias("late_rows"),
            F.coalesce(F.max(F.when(F.col("lateness") > 0, F.col("lateness"))), F.lit(0)).cast("int").alias("max_lateness_months"),
        )
        .orderBy("batch_id")
    )


def _micros(time: Column) -> Column:
    """Microseconds since 1970 of a timestamp without zone, whatever the session's zone."""
    since = time - F.lit("1970-01-01").cast("timestamp_ntz")
    part = lambda field: F.extract(F.lit(field), since)
    seconds = part("DAY").cast("long") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60
    return seconds * 1_000_000 + (part("SECOND") * 1_000_000).cast("long")


def load_latency_report(raw: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per committed run: its feed lines and the days between scraping them and the run.

    Lines are counted once per batch; a batch loaded twice is measured against each run's time.
    """
    scraped = raw.select("batch_id", _micros(F.col("scraped_at")).alias("at"))
    batches = scraped.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"), F.sum(F.col("at").cast("decimal(20,0)")).alias("total")
    )
    runs = schedule.where("outcome = 'committed'").withColumn("started", _micros(F.col("run_timestamp")))
    day = F.lit(86_400_000_000.0)
    spent = F.col("started").cast("decimal(20,0)") * F.col("n").cast("decimal(18,0)") - F.col("total")
    return runs.join(batches, "batch_id", "left").select(
        "run_id",
        "batch_id",
        "run_timestamp",
        F.coalesce("n", F.lit(0)).cast("long").alias("feed_rows"),
        ((F.col("started") - F.col("last")) / day).alias("min_latency_days"),
        (spent.cast("double") / F.col("n") / day).alias("avg_latency_days"),
        ((F.col("started") - F.col("first")) / day).alias("max_latency_days"),
    )


def validate_feed(raw: DataFrame) -> DataFrame:
    """Check every batch against seven expectations before it is loaded.

    Rows are counted per (batch, posting_id) first, so one pass also finds repeated ids and a
    flood of null ids stays small.
    """
    pay = parse_salary(F.col("salary_range"))
    too_high = (pay["salary_min_lpa"] > MAX_PAY_LPA) | (pay["salary_max_lpa"] > MAX_PAY_LPA)
    dated, paid = ~is_blank(F.col("posted_date")), ~is_blank(F.col("salary_range"))
    per_id = raw.groupBy("batch_id", "posting_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("title").isNull()).alias("untitled"),
        F.count_if(dated).alias("dated"),
        F.count_if(dated & parse_posted_date(F.col("posted_date")).isNull()).alias("unreadable"),
        F.count_if(paid).alias("paid"),
        F.count_if(paid & too_high).alias("too_high"),
        F.count_if(is_blank(F.col("description"))).alias("undescribed"),
    )
    total = lambda count: F.coalesce(F.sum(count), F.lit(0)).cast("long")
    has_id = F.col("posting_id").isNotNull()
    rows = total("n")
    expectations = {  # name: rows checked, rows failed
        "posting_id not null": (rows, total(F.when(~has_id, F.col("n")))),
        "title not null": (rows, total("untitled")),
        "salary present": (rows, rows - total("paid")),
        "description present": (rows, total("undescribed")),
        "posting_id unique": (total(F.when(has_id, F.col("n"))), total(F.when(has_id, F.col("n") - 1))),
        "posted_date readable": (total("dated"), total("unreadable")),
        "salary fits numeric(5,2)": (total("paid"), total("too_high")),
    }
    checks = [
        F.struct(F.lit(name).alias("expectation"), checked.alias("rows_checked"), failed.alias("rows_failed"))
        for name, (checked, failed) in expectations.items()
    ]
    batches = per_id.groupBy("batch_id").agg(F.array(*checks).alias("checks"))
    return batches.select("batch_id", F.inline("checks")).withColumn("passed", F.col("rows_failed") == 0)


def unparsed_value_census(raw: DataFrame) -> DataFrame:
    """Distinct non-blank date and pay texts the parsers cannot read, with their counts."""
    dates = raw.where(~is_blank(F.col("posted_date")) & parse_posted_date(F.col("posted_date")).isNull()).select(
        F.lit("posted_date").alias("field"), F.col("posted_date").alias("raw_value")
    )
    pays = raw.where(~is_blank(F.col("salary_range")) & (F.size(pay_numbers(F.col("salary_range"))) == 0)).select(
        F.lit("salary_range").alias("field"), F.col("salary_range").alias("raw_value")
    )
    return (
        dates.unionByName(pays)
        .groupBy("field", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("field", F.desc("rows"), "raw_value")
    )


def quarantine_bad_rows(cleaned: DataFrame) -> DataFrame:
    """Kept rows a load cannot insert, one row per reason (posting_id null, title null)."""
    return rejected_rows(cleaned)


def salary_overflow_report(cleaned: DataFrame) -> DataFrame:
    """Kept rows whose parsed pay exceeds numeric(5,2); loads store their bounds as null."""
    over = (F.col("salary_min_lpa") > MAX_PAY_LPA) | (F.col("salary_max_lpa") > MAX_PAY_LPA)
    return cleaned.where(over).select("ingest_seq", "posting_id", "salary_range", "salary_min_lpa", "salary_max_lpa")


def raw_column_profile(raw_unnulled: DataFrame, columns=FEED_COLUMNS, tokens=NA_TOKENS) -> DataFrame:
    """Per feed column: rows, NA-like nulls, blanks, distinct values and longest value.

    Expects the feed as stored, before NA tokens are nulled. The columns are stacked into
    (column_name, value) rows so one aggregation profiles them all.
    """
    stacked = raw_unnulled.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("kv")
    ).select("kv.column_name", "kv.value")
    is_null = F.col("value").isNull() | F.col("value").isin(list(tokens))
    kept_value = F.when(~is_null, F.col("value"))
    return (
        stacked.groupBy("column_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(is_null).alias("nulls"),
            F.count_if(~is_null & (strip_ws(F.col("value")) == "")).alias("blanks"),
            F.count_distinct(kept_value).alias("distinct_values"),
            F.max(F.length(kept_value)).cast("int").alias("max_chars"),
        )
        .orderBy("column_name")
    )


def company_name_variants(companies: DataFrame, postings: DataFrame) -> DataFrame:
    """Folded employer names (lower case, white space collapsed) shared by two or more
    stored names, with those names and their postings."""
    folded = companies.select("company_id", "company_name", F.lower(collapse_ws(F.col("company_name"))).alias("folded_name"))
    groups = folded.groupBy("folded_name").agg(
        F.array_sort(F.collect_set("company_name")).alias("names"), F.count(F.lit(1)).alias("n_names")
    ).where(F.col("n_names") >= 2)
    members = folded.join(groups.select("folded_name"), "folded_name")
    per_company = postings.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(F.count(F.lit(1)).alias("p"))
    posts = members.join(per_company, "company_id", "left").groupBy("folded_name").agg(
        F.coalesce(F.sum("p"), F.lit(0)).cast("long").alias("postings")
    )
    return groups.join(posts, "folded_name").select("folded_name", "names", "postings").orderBy("folded_name")


def _reference_sql() -> dict[str, str]:
    from hirescope.operators.cleaning import FEED_SQL

    mix = f"""
WITH feed AS ({FEED_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY ingest_seq) AS rn FROM feed)
SELECT source,
       CAST(count(*) AS BIGINT) AS feed_rows,
       CAST(count(DISTINCT posting_id) AS BIGINT) AS distinct_postings,
       CAST(count(*) FILTER (WHERE rn = 1) AS BIGINT) AS kept_rows,
       CAST(count(*) - count(*) FILTER (WHERE rn = 1) AS BIGINT) AS repeat_rows
FROM ranked GROUP BY source
"""
    cross = f"""
WITH feed AS ({FEED_SQL}),
tagged AS (
  SELECT batch_id, posting_id,
         min(batch_id) OVER (PARTITION BY posting_id) AS first_batch,
         row_number() OVER (PARTITION BY posting_id, batch_id ORDER BY ingest_seq) AS rn
  FROM feed)
SELECT batch_id,
       CAST(count(*) AS BIGINT) AS feed_rows,
       CAST(count(*) FILTER (WHERE posting_id IS NOT NULL AND batch_id = first_batch AND rn = 1) AS BIGINT) AS new_postings,
       CAST(count(*) FILTER (WHERE posting_id IS NOT NULL AND batch_id = first_batch AND rn > 1) AS BIGINT) AS repeats_within,
       CAST(count(*) FILTER (WHERE posting_id IS NOT NULL AND batch_id > first_batch) AS BIGINT) AS repeats_of_earlier,
       CAST(count(*) FILTER (WHERE posting_id IS NULL) AS BIGINT) AS null_id_rows
FROM tagged GROUP BY batch_id
"""
    late = """
WITH lines AS (
  SELECT batch_id,
         date_diff('month', date_trunc('month', CAST(scraped_at AS DATE)),
                   CAST(DATE '2025-01-01' + to_months(CAST(batch_id - 1 AS INTEGER)) AS DATE)) AS lateness
  FROM raw_postings)
SELECT batch_id,
       CAST(count(*) AS BIGINT) AS feed_rows,
       CAST(count(*) FILTER (WHERE lateness > 0) AS BIGINT) AS late_rows,
       CAST(coalesce(max(lateness) FILTER (WHERE lateness > 0), 0) AS INTEGER) AS max_lateness_months
FROM lines GROUP BY batch_id
"""
    return {"mix": mix, "cross": cross, "late": late}


_SQL = _reference_sql()
# Per job board: lines, distinct postings, first copies and repeats.
SOURCE_BOARD_MIX_SQL = _SQL["mix"]
# Per batch: new postings, repeats within the batch, repeats of earlier batches, null ids.
CROSS_BATCH_DUPLICATES_SQL = _SQL["cross"]
# Per batch: lines scraped before the batch's month and the largest lag in months.
LATE_ARRIVALS_SQL = _SQL["late"]


def _more_reference_sql() -> dict[str, str]:
    from hirescope.functions.text import SQL_WS
    from hirescope.operators.cleaning import FEED_SQL
    from hirescope.vocab import FEED_COLUMNS, NA_TOKENS

    differs = ",\n       ".join(
        f"(count(DISTINCT {f}) > 1 OR (count({f}) > 0 AND count({f}) < count(*))) AS {f}_differs" for f in DIFF_FIELDS
    )
    conflicts = f"""
WITH feed AS ({FEED_SQL})
SELECT posting_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT batch_id) AS BIGINT) AS batches,
       {differs}
FROM feed WHERE posting_id IS NOT NULL GROUP BY posting_id HAVING count(*) > 1
"""
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
    parts = []
    for c in FEED_COLUMNS:
        is_null = f"({c} IS NULL OR {c} IN ({tokens}))"
        parts.append(
            f"""SELECT '{c}' AS column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {is_null}) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE NOT {is_null} AND regexp_replace({c}, '^{SQL_WS}+|{SQL_WS}+$', '', 'g') = '') AS BIGINT) AS blanks,
       CAST(count(DISTINCT CASE WHEN NOT {is_null} THEN {c} END) AS BIGINT) AS distinct_values,
       CAST(max(CASE WHEN NOT {is_null} THEN length({c}) END) AS INTEGER) AS max_chars
FROM raw_postings"""
        )
    profile = "\nUNION ALL\n".join(parts)
    return {"conflicts": conflicts, "profile": profile}


_MORE_SQL = _more_reference_sql()
# Per posting scraped more than once: copies, batches and which fields differ.
DUPLICATE_CONFLICTS_SQL = _MORE_SQL["conflicts"]
# Per feed column: rows, NA-like nulls, blanks, distinct values and longest value.
RAW_COLUMN_PROFILE_SQL = _MORE_SQL["profile"]


def _kept_row_sql() -> dict[str, str]:
    from hirescope.functions.salary import PARSE_SALARIES_SQL
    from hirescope.operators.cleaning import FIRST_ROW_PER_POSTING_SQL

    quarantine = f"""
WITH kept AS ({FIRST_ROW_PER_POSTING_SQL})
SELECT ingest_seq, 'posting_id null' AS reason, posting_id, title, batch_id FROM kept WHERE posting_id IS NULL
UNION ALL
SELECT ingest_seq, 'title null' AS reason, posting_id, title, batch_id FROM kept WHERE title IS NULL
"""
    overflow = f"""
WITH kept AS ({FIRST_ROW_PER_POSTING_SQL}), pay AS ({PARSE_SALARIES_SQL})
SELECT kept.ingest_seq, kept.posting_id, kept.salary_range, pay.salary_min_lpa, pay.salary_max_lpa
FROM kept JOIN pay USING (ingest_seq)
WHERE pay.salary_min_lpa > {MAX_PAY_LPA} OR pay.salary_max_lpa > {MAX_PAY_LPA}
"""
    return {"quarantine": quarantine, "overflow": overflow}


_KEPT_SQL = _kept_row_sql()
# Kept feed rows a load cannot insert, one row per reason.
QUARANTINE_SQL = _KEPT_SQL["quarantine"]
# Kept feed rows whose parsed pay exceeds numeric(5,2).
SALARY_OVERFLOW_SQL = _KEPT_SQL["overflow"]
