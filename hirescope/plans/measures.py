"""Dashboard measures and datasets over the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions import pct_half_up, units
from hirescope.plans.analytics import skill_demand


def _pay_sum(col: str = "salary_max_lpa") -> F.Column:
    return F.sum(units(F.col(col), 2))


def _kpis() -> list[F.Column]:
    """Total postings, unrounded mean disclosed maximum pay, disclosure rate."""
    n_all = F.count(F.lit(1))
    n_paid = F.count("salary_max_lpa")
    return [
        n_all.alias("total_postings"),
        F.try_divide(_pay_sum().cast("double"), (n_paid * 100).cast("double")).alias("avg_max_salary"),
        F.try_divide(n_paid.cast("double"), n_all.cast("double")).alias("salary_disclosure_rate"),
    ]


def headline_kpis(postings: DataFrame) -> DataFrame:
    """One row: total_postings, avg_max_salary, salary_disclosure_rate."""
    return postings.agg(*_kpis())


def total_postings(postings: DataFrame) -> DataFrame:
    return headline_kpis(postings).select("total_postings")


def avg_max_salary(postings: DataFrame) -> DataFrame:
    return headline_kpis(postings).select("avg_max_salary")


def salary_disclosure_rate(postings: DataFrame) -> DataFrame:
    return headline_kpis(postings).select("salary_disclosure_rate")


def sliced_kpis(postings: DataFrame) -> DataFrame:
    """The three KPIs per cleaned location and posting month (null dates: month null)."""
    month = F.trunc("posted_date", "month").alias("month")
    return postings.groupBy("location_clean", month).agg(*_kpis()).orderBy("location_clean", "month")


def skill_demand_rank(posting_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Every skill with its demand (0 without bridge rows) and rank; ties share a rank.

    The skills table is bounded by the vocabulary, so one ordered window over it is cheap.
    """
    demand = skill_demand(posting_skills, skills).select("skill_id", "demand")
    every = skills.join(demand, "skill_id", "left").select("skill_name", F.coalesce("demand", F.lit(0)).cast("long").alias("demand"))
    return every.select(
        "skill_name", "demand", F.rank().over(Window.orderBy(F.desc("demand"))).cast("long").alias("demand_rank")
    ).orderBy("demand_rank", "skill_name")


def month_calendar(postings: DataFrame) -> DataFrame:
    """Every month from the earliest to the latest posted_date; empty when none is known."""
    bounds = postings.agg(
        F.trunc(F.min("posted_date"), "month").alias("lo"), F.trunc(F.max("posted_date"), "month").alias("hi")
    )
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )


def calendar_bounds(postings: DataFrame):
    """(first month, last month) of posted_date as two scalars, or (None, None)."""
    row = postings.agg(
        F.trunc(F.min("posted_date"), "month").alias("lo"), F.trunc(F.max("posted_date"), "month").alias("hi")
    ).first()
    return row["lo"], row["hi"]


def monthly_counts_on_calendar(postings: DataFrame) -> DataFrame:
    """(month, postings_count) for every calendar month, 0 for empty months."""
    counts = (
        postings.where(F.col("posted_date").isNotNull())
        .groupBy(F.trunc("posted_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("postings_count"))
    )
    return month_calendar(postings).join(counts, "month", "left").select(
        "month", F.coalesce("postings_count", F.lit(0)).cast("long").alias("postings_count")
    )


def growth(current: F.Column, previous: F.Column) -> F.Column:
    """(current - previous) / previous; null without a previous month or when it is 0."""
    return F.when(previous > 0, (current - previous).cast("double") / previous.cast("double"))


def mom_posting_growth(postings: DataFrame) -> DataFrame:
    """Month-over-month growth of posting counts over the gap-free calendar.

    The calendar has one row per month, so the window over it stays small.
    """
    cal = monthly_counts_on_calendar(postings)
    prev = F.lag("postings_count").over(Window.orderBy("month"))
    return cal.select("month", "postings_count", growth(F.col("postings_count"), prev).alias("growth")).orderBy("month")


def skill_category_demand(posting_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Mentions per (category, skill), per category and in total, for a treemap."""
    named = posting_skills.join(F.broadcast(skills), "skill_id")
    return (
        named.rollup("skill_category", "skill_name")
        .agg(F.count(F.lit(1)).alias("mentions"))
        .orderBy(F.col("skill_category").asc_nulls_last(), F.col("skill_name").asc_nulls_first())
    )


def cooccurrence_matrix(pairs: DataFrame) -> DataFrame:
    """Long form of the pair matrix: every (skill_a, skill_b) of the top pairs' values, the
    count where the pair is among them and null elsewhere.

    The pivot and unpivot run over the top-pairs rows only, which a limit bounds.
    """
    wide = pairs.groupBy("skill_a").pivot("skill_b").agg(F.first("postings_with_both"))
    b_cols = [c for c in wide.columns if c != "skill_a"]
    if not b_cols:
        return pairs.select("skill_a", "skill_b", "postings_with_both").limit(0)
    long = wide.unpivot(["skill_a"], b_cols, "skill_b", "postings_with_both")
    return long.select("skill_a", "skill_b", F.col("postings_with_both").cast("long")).orderBy("skill_a", "skill_b")


def missing_rate_trend(load_log: DataFrame) -> DataFrame:
    """Per load: duplicates removed and the shares of kept rows missing pay or description."""
    return load_log.select(
        "run_timestamp",
        "duplicates_removed",
        pct_half_up(F.col("rows_missing_salary"), F.col("rows_after_dedup")).alias("missing_salary_pct"),
        pct_half_up(F.col("rows_missing_description"), F.col("rows_after_dedup")).alias("missing_description_pct"),
    ).orderBy("run_timestamp")


def _kpi_sql() -> dict[str, str]:
    from hirescope.functions.salary import NUMBER, PAY_NOISE
    from hirescope.functions.text import sql_feed
    from hirescope.vocab import MAX_PAY_LPA

    cleaned = "salary_range"
    for noise in PAY_NOISE:
        cleaned = f"replace({cleaned}, '{noise}', '')"
    postings = f"""
WITH feed AS ({sql_feed()}),
runs AS (SELECT batch_id, min(run_id) AS first_run FROM load_schedule WHERE outcome = 'committed' GROUP BY batch_id),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, posting_id ORDER BY ingest_seq) AS rn FROM feed)
         WHERE rn = 1 AND posting_id IS NOT NULL AND title IS NOT NULL),
loaded AS (SELECT kept.*, runs.first_run FROM kept JOIN runs USING (batch_id)),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY first_run) AS k FROM loaded) WHERE k = 1),
pay AS (SELECT posting_id, regexp_extract_all({cleaned}, '{NUMBER}') AS n FROM firsts),
bounds AS (SELECT posting_id, least(CAST(n[1] AS DOUBLE), CAST(coalesce(n[2], n[1]) AS DOUBLE)) AS lo,
                  greatest(CAST(n[1] AS DOUBLE), CAST(coalesce(n[2], n[1]) AS DOUBLE)) AS hi FROM pay)"""
    disclosed = f"count(*) FILTER (WHERE hi IS NOT NULL AND hi <= {MAX_PAY_LPA} AND lo <= {MAX_PAY_LPA})"
    return {
        "total": f"{postings}\nSELECT CAST(count(*) AS BIGINT) AS total_postings FROM bounds",
        "rate": f"{postings}\nSELECT CASE WHEN count(*) > 0 THEN {disclosed} / count(*) END AS salary_disclosure_rate FROM bounds",
    }


_KPI_SQL = _kpi_sql()
# Postings in the loaded warehouse.
TOTAL_POSTINGS_SQL = _KPI_SQL["total"]
# Share of warehouse postings with a maximum pay that fits numeric(5,2).
SALARY_DISCLOSURE_RATE_SQL = _KPI_SQL["rate"]
