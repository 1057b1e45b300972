"""Demand and pay over time, by place and by employer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions import mean_half_up, units
from hirescope.plans.measures import calendar_bounds, growth


def _named(posting_skills: DataFrame, skills: DataFrame) -> DataFrame:
    return posting_skills.join(F.broadcast(skills.select("skill_id", "skill_name")), "skill_id")


def skill_monthly_demand(postings: DataFrame, posting_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Postings per posting month and skill."""
    dated = postings.where(F.col("posted_date").isNotNull()).select(
        "posting_id", F.trunc("posted_date", "month").alias("month")
    )
    return (
        dated.join(_named(posting_skills, skills), "posting_id")
        .groupBy("month", "skill_name")
        .agg(F.count(F.lit(1)).alias("postings"))
        .orderBy("month", "skill_name")
    )


def skill_mom_growth(postings: DataFrame, posting_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Month-over-month demand growth of every skill over the gap-free calendar.

    The grid is skills (bounded by the vocabulary) times calendar months (bounded by the
    date range); each skill's months form one small window partition.
    """
    monthly = skill_monthly_demand(postings, posting_skills, skills)
    lo, hi = calendar_bounds(postings)
    if lo is None:
        return monthly.select("skill_name", "month", "postings", F.lit(None).cast("double").alias("growth")).limit(0)
    months = F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 MONTH"))
    grid = skills.select("skill_name", F.explode(months).alias("month"))
    counted = grid.join(monthly, ["skill_name", "month"], "left").withColumn(
        "postings", F.coalesce("postings", F.lit(0)).cast("long")
    )
    prev = F.lag("postings").over(Window.partitionBy("skill_name").orderBy("month"))
    return counted.select("skill_name", "month", "postings", growth(F.col("postings"), prev).alias("growth")).orderBy(
        "skill_name", "month"
    )


def skill_salary_trend_by_month(postings: DataFrame, posting_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Mean disclosed maximum pay per skill and posting month, whatever the number of postings."""
    paid = postings.where(F.col("posted_date").isNotNull() & F.col("salary_max_lpa").isNotNull()).select(
        "posting_id", F.trunc("posted_date", "month").alias("month"), "salary_max_lpa"
    )
    n = F.count(F.lit(1))
    return (
        paid.join(_named(posting_skills, skills), "posting_id")
        .groupBy("skill_name", "month")
        .agg(n.alias("postings_with_salary"), (F.sum("salary_max_lpa").cast("double") / n).alias("avg_max_lpa"))
    )


def salary_by_location_skill(
    postings: DataFrame, posting_skills: DataFrame, skills: DataFrame, min_postings: int = 10
) -> DataFrame:
    """Exact mean disclosed maximum pay per (location, skill) with enough postings."""
    paid = postings.where(F.col("salary_max_lpa").isNotNull()).select("posting_id", "location_clean", "salary_max_lpa")
    agg = (
        paid.join(_named(posting_skills, skills), "posting_id")
        .groupBy("location_clean", "skill_name")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(units(F.col("salary_max_lpa"), 2)).alias("s"))
    )
    return (
        agg.where(F.col("n") >= min_postings)
        .select(
            "location_clean", "skill_name", F.col("n").alias("postings_with_salary"),
            mean_half_up(F.col("s"), F.col("n"), 2, 1).alias("avg_max_lpa"),
        )
        .orderBy("location_clean", "skill_name")
    )


def _top_per_group(counts: DataFrame, group: str, k: int) -> DataFrame:
    """Top k skills per group by postings, ties by name; groups hold at most one row per
    skill of the vocabulary, so each window partition is small."""
    w = Window.partitionBy(group).orderBy(F.desc("postings"), "skill_name")
    return counts.withColumn("skill_rank", F.row_number().over(w).cast("int")).where(F.col("skill_rank") <= k)


def company_skill_mix(
    postings: DataFrame, posting_skills: DataFrame, skills: DataFrame, companies: DataFrame, min_postings: int = 50, k: int = 3
) -> DataFrame:
    """The k skills on most postings of every employer with at least `min_postings`."""
    with_company = postings.where(F.col("company_id").isNotNull()).select("posting_id", "company_id")
    sizes = with_company.groupBy("company_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_postings)
    large = with_company.join(sizes.select("company_id"), "company_id")
    counts = large.join(_named(posting_skills, skills), "posting_id").groupBy("company_id", "skill_name").agg(
        F.count(F.lit(1)).alias("postings")
    )
    top = _top_per_group(counts, "company_id", k)
    return top.join(companies, "company_id").select("company_name", "skill_rank", "skill_name", "postings").orderBy(
        "company_name", "skill_rank"
    )


def location_top_skills(postings: DataFrame, posting_skills: DataFrame, skills: DataFrame, k: int = 5) -> DataFrame:
    """The k skills on most postings of every location."""
    counts = (
        postings.select("posting_id", "location_clean")
        .join(_named(posting_skills, skills), "posting_id")
        .groupBy("location_clean", "skill_name")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    return _top_per_group(counts, "location_clean", k).select("location_clean", "skill_rank", "skill_name", "postings").orderBy(
        "location_clean", "skill_rank"
    )


def company_hiring_leaderboard(postings: DataFrame, companies: DataFrame, limit: int = 25) -> DataFrame:
    """The employers with most postings, their share of all postings and their locations."""
    all_postings = postings.count()
    per = (
        postings.where(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("postings"), F.count_distinct("location_clean").alias("locations"))
    )
    named = per.join(companies, "company_id")
    top = named.orderBy(F.desc("postings"), "company_name").limit(limit)
    return (
        top.select(
            "company_name", "postings", (F.col("postings") / F.lit(float(all_postings))).alias("share"),
            F.col("locations").cast("long"),
        )
        .orderBy(F.desc("postings"), "company_name")
    )


def monthly_salary_trend(postings: DataFrame) -> DataFrame:
    """Per posting month: disclosed postings, unrounded mean and exact median maximum pay.

    The exact median keeps a count per distinct value of the group; pay has at most
    100,000 distinct values, so the state is bounded whatever the row count.
    """
    paid = postings.where(F.col("posted_date").isNotNull() & F.col("salary_max_lpa").isNotNull())
    return (
        paid.groupBy(F.trunc("posted_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("postings_with_salary"),
            (F.sum(units(F.col("salary_max_lpa"), 2)).cast("double") / (F.count(F.lit(1)) * 100).cast("double")).alias("mean_max_lpa"),
            F.median(F.col("salary_max_lpa").cast("double")).alias("median_max_lpa"),
        )
        .orderBy("month")
    )


def salary_band_histogram(postings: DataFrame) -> DataFrame:
    """Disclosed maximum pay in one-lakh bands with each band's share."""
    paid = postings.where(F.col("salary_max_lpa").isNotNull())
    bands = paid.groupBy(F.floor("salary_max_lpa").cast("long").alias("band_lpa")).agg(F.count(F.lit(1)).alias("postings"))
    # One row per band (at most 1,000), so the window over all bands is small.
    total = F.sum("postings").over(Window.partitionBy())
    return bands.select("band_lpa", "postings", (F.col("postings") / total).alias("share")).orderBy("band_lpa")
