"""The headline KPIs by company, location, month and skill, alone and crossed in pairs.

Postings are first reduced to one row per combination of all dimensions, with counts and a pay sum.
The eleven groupings are then taken from that small table, so no grouping reads the postings again.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions import units

# What a dashboard can slice by, and the column that shows it.
DIMENSIONS = {"company": "company_name", "location": "location_clean", "month": "month", "skill": "skill_name"}


def _among(column: str, values: Collection) -> Column:
    """The column holds one of the values; None stands for null."""
    named = F.col(column).isin([v for v in values if v is not None])
    return F.coalesce(named, F.lit(False)) | (F.col(column).isNull() if None in values else F.lit(False))


def _grouped(facts: DataFrame, dimensions: list[str], groupings: list[tuple[str, ...]]) -> DataFrame:
    """KPI sums of each grouping; sliced_by joins the names of its dimensions."""
    words = [F.when(F.grouping(DIMENSIONS[d]) == 0, F.lit(d)) for d in dimensions]
    cube = facts.groupingSets([[F.col(DIMENSIONS[d]) for d in g] for g in groupings], *[DIMENSIONS[d] for d in dimensions])
    return cube.agg(F.concat_ws("+", *words).alias("sliced_by"), *[F.sum(c).alias(c) for c in ("postings", "paid", "pay")])


def kpi_cube(
    postings: DataFrame, posting_skills: DataFrame, skills: DataFrame, companies: DataFrame, filters: Mapping[str, Collection] | None = None
) -> DataFrame:
    """total_postings, avg_max_salary and salary_disclosure_rate per grouping and combination of values.

    `filters` maps dimensions to the values to keep, for example {"skill": ["SQL", "R"], "company":
    [None]}; None keeps postings without a value. A posting with several of the filtered skills
    counts once in every group that is not by skill. Groups by skill then show only filtered skills.
    Columns outside a grouping are null.
    """
    filters = dict(filters or {})
    if unknown := set(filters) - set(DIMENSIONS):
        raise ValueError(f"cannot filter by {sorted(unknown)}")
    names = skills.select("skill_id", "skill_name")
    postings = postings.join(companies, "company_id", "left").withColumn("month", F.trunc("posted_date", "month"))
    for dimension in filters.keys() - {"skill"}:
        postings = postings.where(_among(DIMENSIONS[dimension], filters[dimension]))
    postings = postings.select("posting_id", "company_name", "location_clean", "month", "salary_max_lpa")
    # skills is bounded by the vocabulary.
    linked = postings.join(posting_skills.join(F.broadcast(names), "skill_id"), "posting_id", "left")
    if "skill" in filters:
        linked = linked.where(_among("skill_name", filters["skill"]))
        postings = postings.join(linked.select("posting_id"), "posting_id", "left_semi")

    sums = [F.count(F.lit(1)).alias("postings"), F.count("salary_max_lpa").alias("paid"), F.sum(units(F.col("salary_max_lpa"), 2)).alias("pay")]
    own = ["company", "location", "month"]
    by_own = [g for n in range(3) for g in combinations(own, n)]
    by_skill = [("skill",), *((d, "skill") for d in own)]
    facts = postings.groupBy(*[DIMENSIONS[d] for d in own]).agg(*sums)
    skill_facts = linked.groupBy(*DIMENSIONS.values()).agg(*sums)
    cube = _grouped(facts, own, by_own).withColumn("skill_name", F.lit(None).cast("string"))
    cube = cube.unionByName(_grouped(skill_facts, [*own, "skill"], by_skill))
    return cube.select(
        F.when(F.col("sliced_by") == "", "total").otherwise(F.col("sliced_by")).alias("sliced_by"),
        *DIMENSIONS.values(),
        F.col("postings").alias("total_postings"),
        F.try_divide(F.col("pay").cast("double"), (F.col("paid") * 100).cast("double")).alias("avg_max_salary"),
        (F.col("paid") / F.col("postings")).alias("salary_disclosure_rate"),
    )
