"""The analytical reports over the warehouse and over the flat extract.

Every limit has a deterministic tie-break (name ascending). Pay means are exact: sums are
taken in hundredths of a lakh and rounded half away from zero.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions import mean_half_up, pct_half_up, units
from hirescope.operators.pairs import pair_counts, skill_sets
from hirescope.vocab import DEFAULT_PROFILE


def skill_demand(posting_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """(skill_id, skill_name, skill_category, demand) for skills with bridge rows."""
    counts = posting_skills.groupBy("skill_id").agg(F.count(F.lit(1)).alias("demand"))
    return counts.join(F.broadcast(skills), "skill_id")


def top_skills(posting_skills: DataFrame, skills: DataFrame, limit: int = 20) -> DataFrame:
    """The `limit` skills named by most postings."""
    return (
        skill_demand(posting_skills, skills)
        .select("skill_name", "skill_category", F.col("demand").alias("postings_mentioning"))
        .orderBy(F.desc("postings_mentioning"), "skill_name")
        .limit(limit)
    )


def skill_cooccurrence(posting_skills: DataFrame, skills: DataFrame, min_count: int = 5, limit: int = 20) -> DataFrame:
    """The `limit` skill pairs sharing most postings, among pairs with at least min_count."""
    pairs = pair_counts(skill_sets(posting_skills, skills))
    return (
        pairs.where(F.col("postings_with_both") >= min_count)
        .orderBy(F.desc("postings_with_both"), "skill_a", "skill_b")
        .limit(limit)
    )


def monthly_demand(postings: DataFrame) -> DataFrame:
    """Postings per calendar month of posted_date; months without postings are absent."""
    return (
        postings.where(F.col("posted_date").isNotNull())
        .groupBy(F.trunc("posted_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("postings_count"))
        .orderBy("month")
    )


def _pay_units(col: str) -> F.Column:
    return units(F.col(col), 2)


def salary_by_skill(
    postings: DataFrame, posting_skills: DataFrame, skills: DataFrame, min_postings: int = 10
) -> DataFrame:
    """Exact mean minimum and maximum pay per skill over postings that disclose pay."""
    paid = postings.where(F.col("salary_min_lpa").isNotNull()).select("posting_id", "salary_min_lpa", "salary_max_lpa")
    joined = paid.join(posting_skills, "posting_id").join(F.broadcast(skills.select("skill_id", "skill_name")), "skill_id")
    agg = joined.groupBy("skill_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(_pay_units("salary_min_lpa")).alias("s_min"),
        F.sum(_pay_units("salary_max_lpa")).alias("s_max"),
        F.count("salary_max_lpa").alias("n_max"),
    )
    return (
        agg.where(F.col("n") >= min_postings)
        .select(
            "skill_name",
            F.col("n").alias("postings_with_salary"),
            mean_half_up(F.col("s_min"), F.col("n"), 2, 1).alias("avg_min_lpa"),
            mean_half_up(F.col("s_max"), F.col("n_max"), 2, 1).alias("avg_max_lpa"),
        )
        .orderBy(F.desc("avg_max_lpa"), "skill_name")
    )


def posting_skill_flags(postings: DataFrame, posting_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Per posting with disclosed maximum pay and at least one skill: Python, SQL, Power BI flags."""
    paid = postings.where(F.col("salary_max_lpa").isNotNull()).select("posting_id", "salary_max_lpa")
    named = paid.join(posting_skills, "posting_id").join(F.broadcast(skills.select("skill_id", "skill_name")), "skill_id")
    name = F.col("skill_name")
    return named.groupBy("posting_id", "salary_max_lpa").agg(
        F.bool_or(name == "Python").alias("has_python"),
        F.bool_or(name == "SQL").alias("has_sql"),
        F.bool_or(name == "Power BI").alias("has_powerbi"),
    )


def salary_by_skill_combo(flags: DataFrame) -> DataFrame:
    """Pay of fixed skill combinations, ranked by the unrounded mean maximum."""
    bucket = (
        F.when(F.col("has_python") & F.col("has_sql"), "Python + SQL")
        .when(F.col("has_sql") & F.col("has_powerbi"), "SQL + Power BI")
        .when(F.col("has_sql"), "SQL only")
        .otherwise("Other combo")
    )
    agg = flags.groupBy(bucket.alias("skill_combo")).agg(
        F.count(F.lit(1)).alias("postings"), F.sum(_pay_units("salary_max_lpa")).alias("s")
    )
    # At most four buckets, so an unpartitioned window is cheap.
    exact_mean = F.col("s").cast("double") / F.col("postings").cast("double")
    return agg.select(
        "skill_combo",
        "postings",
        mean_half_up(F.col("s"), F.col("postings"), 2, 1).alias("avg_max_salary_lpa"),
        F.rank().over(Window.orderBy(exact_mean.desc())).cast("long").alias("salary_rank"),
    ).orderBy("salary_rank", "skill_combo")


def demand_by_location(postings: DataFrame) -> DataFrame:
    """All postings per cleaned location, with the exact mean disclosed maximum pay."""
    return (
        postings.groupBy("location_clean")
        .agg(
            F.count(F.lit(1)).alias("postings_count"),
            F.sum(_pay_units("salary_max_lpa")).alias("s"),
            F.count("salary_max_lpa").alias("n"),
        )
        .select("location_clean", "postings_count", mean_half_up(F.col("s"), F.col("n"), 2, 1).alias("avg_max_salary_lpa"))
        .orderBy(F.desc("postings_count"), "location_clean")
    )


def _profile_list(profile: Iterable[str]) -> list[str]:
    return sorted(set(profile))


def skill_gap(
    posting_skills: DataFrame,
    skills: DataFrame,
    profile: Iterable[str] = DEFAULT_PROFILE,
    limit: int = 15,
    have: str = "Already have",
    gap: str = "GAP - not yet on resume",
) -> DataFrame:
    """The `limit` most demanded skills, each marked as held by the profile or a gap."""
    top = (
        skill_demand(posting_skills, skills)
        .select("skill_name", F.col("demand").alias("demand_count"))
        .orderBy(F.desc("demand_count"), "skill_name")
        .limit(limit)
    )
    held = F.col("skill_name").isin(_profile_list(profile))
    return top.select("skill_name", "demand_count", F.when(held, have).otherwise(gap).alias("status"))


def load_quality(load_log: DataFrame) -> DataFrame:
    """The audit history, newest first, with the duplicate percentage."""
    return load_log.select(
        "run_timestamp",
        "rows_in_raw",
        "duplicates_removed",
        pct_half_up(F.col("duplicates_removed"), F.col("rows_in_raw")).alias("dupe_pct"),
        "rows_missing_salary",
        "rows_missing_description",
    ).orderBy(F.desc("run_timestamp"))


# Reports over the flat extract (flat postings and flat skills).


def top_skills_flat(flat_skills: DataFrame, limit: int = 10) -> DataFrame:
    """The `limit` skills with most flat-skills rows."""
    return (
        flat_skills.groupBy("skill_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "skill_name")
        .limit(limit)
    )


def top_paying_skills(flat_postings: DataFrame, flat_skills: DataFrame, min_postings: int = 10, limit: int = 10) -> DataFrame:
    """Skills with the highest mean disclosed maximum pay; parsed doubles, overflow kept."""
    paid = flat_postings.where(F.col("salary_max_lpa").isNotNull()).select("posting_id", "salary_max_lpa")
    joined = paid.join(flat_skills.select("posting_id", "skill_name"), "posting_id")
    agg = joined.groupBy("skill_name").agg(
        F.count(F.lit(1)).alias("postings_with_salary"), F.sum(units(F.col("salary_max_lpa"), 6)).alias("s")
    )
    return (
        agg.where(F.col("postings_with_salary") >= min_postings)
        .select("skill_name", "postings_with_salary", mean_half_up(F.col("s"), F.col("postings_with_salary"), 6, 1).alias("avg_max_lpa"))
        .orderBy(F.desc("avg_max_lpa"), "skill_name")
        .limit(limit)
    )


def location_counts(flat_postings: DataFrame) -> DataFrame:
    """Flat postings per cleaned location."""
    return (
        flat_postings.groupBy("location_clean")
        .agg(F.count(F.lit(1)).alias("postings_count"))
        .orderBy(F.desc("postings_count"), "location_clean")
    )


def skill_gap_flat(flat_skills: DataFrame, profile: Iterable[str] = DEFAULT_PROFILE, limit: int = 15) -> DataFrame:
    """The `limit` most mentioned flat skills, each 'Already have' or 'GAP' for the list."""
    top = top_skills_flat(flat_skills, limit).withColumnRenamed("n", "demand_count")
    held = F.col("skill_name").isin(_profile_list(profile))
    return top.select("skill_name", "demand_count", F.when(held, "Already have").otherwise("GAP").alias("status"))


def _skill_sql() -> dict[str, str]:
    from hirescope.functions.text import sql_feed
    from hirescope.vocab import SKILL_CATALOG, skill_terms

    terms = skill_terms()
    # RE2 has no lookbehind: with '_' turned into '#', \b marks exactly an edge of an ASCII
    # letter or digit. Alternatives are longest first, so the longest fitting term wins.
    alternation = "|".join(sorted(terms, key=lambda t: (-len(t), t)))
    pattern = rf"(?i)\b({alternation})\b"
    canon = " ".join(f"WHEN '{t}' THEN '{n}'" for t, n in terms.items())
    cats = " ".join(f"WHEN '{n}' THEN '{c}'" for n, c in SKILL_CATALOG.items())

    def found(rows: str) -> str:
        return f"""SELECT DISTINCT posting_id, CASE lower(m) {canon} END AS skill_name
FROM (SELECT posting_id, unnest(regexp_extract_all(replace(description, '_', '#'), '{pattern}', 1)) AS m FROM {rows})"""

    ranked_kept = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY ingest_seq) AS rn FROM feed) WHERE rn = 1)"""
    top = f"""
WITH feed AS ({sql_feed()}),
runs AS (SELECT DISTINCT batch_id FROM load_schedule WHERE outcome = 'committed'),
kept AS (SELECT * FROM {ranked_kept.format(keys="batch_id, posting_id")} k
         WHERE posting_id IS NOT NULL AND title IS NOT NULL AND batch_id IN (SELECT batch_id FROM runs)),
bridge AS ({found("kept")})
SELECT skill_name, CASE skill_name {cats} ELSE 'Other' END AS skill_category,
       CAST(count(*) AS BIGINT) AS postings_mentioning
FROM bridge GROUP BY skill_name ORDER BY postings_mentioning DESC, skill_name LIMIT 20
"""
    flat = f"""
WITH feed AS ({sql_feed()}),
kept AS {ranked_kept.format(keys="posting_id")},
found AS (SELECT CASE lower(m) {canon} END AS skill_name, ingest_seq
          FROM (SELECT ingest_seq, unnest(regexp_extract_all(replace(description, '_', '#'), '{pattern}', 1)) AS m FROM kept)),
flat_skills AS (SELECT DISTINCT ingest_seq, skill_name FROM found)
SELECT skill_name, CAST(count(*) AS BIGINT) AS n FROM flat_skills
GROUP BY skill_name ORDER BY n DESC, skill_name LIMIT 10
"""
    return {"top": top, "flat": flat}


_SKILL_SQL = _skill_sql()
# The 20 skills on most postings of the loaded warehouse.
TOP_SKILLS_SQL = _SKILL_SQL["top"]
# The 10 skills with most rows in the flat extract.
TOP_SKILLS_FLAT_SQL = _SKILL_SQL["flat"]


def _more_skill_sql() -> dict[str, str]:
    from hirescope.functions.text import sql_feed
    from hirescope.vocab import DEFAULT_PROFILE, SKILL_CATALOG, skill_terms

    terms = skill_terms()
    alternation = "|".join(sorted(terms, key=lambda t: (-len(t), t)))
    pattern = rf"(?i)\b({alternation})\b"
    canon = " ".join(f"WHEN '{t}' THEN '{n}'" for t, n in terms.items())
    cats = " ".join(f"WHEN '{n}' THEN '{c}'" for n, c in SKILL_CATALOG.items())
    matches = f"regexp_extract_all(replace(description, '_', '#'), '{pattern}', 1)"
    profile = ", ".join(f"'{p}'" for p in DEFAULT_PROFILE)
    warehouse_bridge = f"""
WITH feed AS ({sql_feed()}),
runs AS (SELECT DISTINCT batch_id FROM load_schedule WHERE outcome = 'committed'),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, posting_id ORDER BY ingest_seq) AS rn FROM feed)
         WHERE rn = 1 AND posting_id IS NOT NULL AND title IS NOT NULL AND batch_id IN (SELECT batch_id FROM runs)),
bridge AS (SELECT DISTINCT posting_id, CASE lower(m) {canon} END AS skill_name
           FROM (SELECT posting_id, unnest({matches}) AS m FROM kept))"""
    return {
        "extract": f"""
SELECT ingest_seq,
       coalesce(list_sort(list_distinct(list_transform({matches}, lambda m: CASE lower(m) {canon} END))), []::VARCHAR[]) AS skills_found
FROM ({sql_feed()})
""",
        "dim": f"""
WITH feed AS ({sql_feed()}),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY ingest_seq) AS rn FROM feed)
         WHERE rn = 1 AND posting_id IS NOT NULL AND title IS NOT NULL),
names AS (SELECT DISTINCT CASE lower(m) {canon} END AS skill_name FROM (SELECT unnest({matches}) AS m FROM kept))
SELECT CAST(row_number() OVER (ORDER BY skill_name) AS BIGINT) AS skill_id, skill_name,
       CASE skill_name {cats} ELSE 'Other' END AS skill_category
FROM names
""",
        "rank": f"""{warehouse_bridge},
demand AS (SELECT skill_name, CAST(count(*) AS BIGINT) AS demand FROM bridge GROUP BY skill_name)
SELECT skill_name, demand, CAST(rank() OVER (ORDER BY demand DESC) AS BIGINT) AS demand_rank FROM demand
""",
        "gap": f"""{warehouse_bridge},
demand AS (SELECT skill_name, CAST(count(*) AS BIGINT) AS demand_count FROM bridge GROUP BY skill_name
           ORDER BY demand_count DESC, skill_name LIMIT 15)
SELECT skill_name, demand_count,
       CASE WHEN skill_name IN ({profile}) THEN 'Already have' ELSE 'GAP - not yet on resume' END AS status
FROM demand
""",
        "category": f"""{warehouse_bridge}
SELECT CASE skill_name {cats} ELSE 'Other' END AS skill_category, skill_name, CAST(count(*) AS BIGINT) AS mentions
FROM bridge GROUP BY ROLLUP (CASE skill_name {cats} ELSE 'Other' END, skill_name)
""",
    }


_MORE_SKILL_SQL = _more_skill_sql()
# The canonical skills found in every feed row's description.
EXTRACT_SKILLS_SQL = _MORE_SKILL_SQL["extract"]
# The skills of one load of the whole feed, numbered by name.
DIM_SKILLS_SQL = _MORE_SKILL_SQL["dim"]
# Every warehouse skill with its demand and rank; ties share a rank.
SKILL_DEMAND_RANK_SQL = _MORE_SKILL_SQL["rank"]
# The 15 most demanded skills marked against the default profile.
SKILL_GAP_SQL = _MORE_SKILL_SQL["gap"]
# Mentions per skill and category with subtotals and a grand total.
SKILL_CATEGORY_DEMAND_SQL = _MORE_SKILL_SQL["category"]
