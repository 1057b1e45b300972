"""Skill combinations: best-paid pairs, frequent skill sets and pair lift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions import mean_half_up, units
from hirescope.operators.pairs import pair_counts, skill_sets, sorted_pairs, sorted_triples


def top_paying_skill_pairs(
    postings: DataFrame, posting_skills: DataFrame, skills: DataFrame, min_postings: int = 10, limit: int = 3
) -> DataFrame:
    """The `limit` skill pairs with the highest unrounded mean disclosed maximum pay."""
    paid = postings.where(F.col("salary_max_lpa").isNotNull()).select("posting_id", units(F.col("salary_max_lpa"), 2).alias("u"))
    sets = skill_sets(posting_skills, skills).join(paid, "posting_id")
    pairs = pair_counts(sets, (F.sum("u").alias("s"),)).where(F.col("postings_with_both") >= min_postings)
    exact_mean = F.col("s").cast("double") / F.col("postings_with_both").cast("double")
    return (
        pairs.orderBy(exact_mean.desc(), "skill_a", "skill_b")
        .limit(limit)
        .select(
            "skill_a",
            "skill_b",
            F.col("postings_with_both").alias("postings_with_salary"),
            mean_half_up(F.col("s"), F.col("postings_with_both"), 2, 1).alias("avg_max_lpa"),
        )
    )


def skill_counts(sets: DataFrame) -> DataFrame:
    """(skill_name, n) postings per skill."""
    return sets.select(F.explode("skill_names").alias("skill_name")).groupBy("skill_name").agg(F.count(F.lit(1)).alias("n"))


def frequent_skill_sets(postings: DataFrame, posting_skills: DataFrame, skills: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Sets of one to three skills held together by at least min_support of all postings.

    Apriori pruning: postings keep only frequent single skills before pairs and triples are
    generated, and every counted set is a plain grouped count.
    """
    n_all = postings.count()
    threshold = min_support * n_all
    sets = skill_sets(posting_skills, skills)
    singles = skill_counts(sets).where(F.col("n") >= threshold)
    # The frequent singles are at most the vocabulary, so they travel as a literal.
    frequent = [r["skill_name"] for r in singles.select("skill_name").collect()]
    keep = F.array(*[F.lit(s) for s in frequent]) if frequent else F.array().cast("array<string>")
    pruned = sets.select(F.array_sort(F.array_intersect("skill_names", keep)).alias("s")).where(F.size("s") >= 2)
    pairs = (
        pruned.select(F.explode(sorted_pairs(F.col("s"))).alias("p"))
        .select(F.array("p.skill_a", "p.skill_b").alias("skills"))
        .groupBy("skills")
        .agg(F.count(F.lit(1)).alias("postings"))
        .where(F.col("postings") >= threshold)
    )
    triples = (
        pruned.where(F.size("s") >= 3)
        .select(F.explode(sorted_triples(F.col("s"))).alias("skills"))
        .groupBy("skills")
        .agg(F.count(F.lit(1)).alias("postings"))
        .where(F.col("postings") >= threshold)
    )
    ones = singles.select(F.array("skill_name").alias("skills"), F.col("n").alias("postings"))
    out = ones.unionByName(pairs).unionByName(triples)
    return out.select("skills", F.size("skills").cast("int").alias("set_size"), "postings").orderBy("set_size", "skills")


def skill_pair_lift(postings: DataFrame, posting_skills: DataFrame, skills: DataFrame, min_count: int = 5) -> DataFrame:
    """Confidence both ways and lift of skill pairs sharing at least min_count postings."""
    n_all = float(postings.count())
    sets = skill_sets(posting_skills, skills)
    singles = skill_counts(sets)
    pairs = pair_counts(sets).where(F.col("postings_with_both") >= min_count)
    na = F.broadcast(singles.select(F.col("skill_name").alias("skill_a"), F.col("n").alias("n_a")))
    nb = F.broadcast(singles.select(F.col("skill_name").alias("skill_b"), F.col("n").alias("n_b")))
    both = F.col("postings_with_both").cast("double")
    return (
        pairs.join(na, "skill_a")
        .join(nb, "skill_b")
        .select(
            "skill_a",
            "skill_b",
            "postings_with_both",
            (both / F.col("n_a")).alias("confidence_a_to_b"),
            (both / F.col("n_b")).alias("confidence_b_to_a"),
            (both * F.lit(n_all) / (F.col("n_a").cast("double") * F.col("n_b").cast("double"))).alias("lift"),
        )
        .orderBy("skill_a", "skill_b")
    )
