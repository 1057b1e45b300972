"""Builders of the five warehouse tables from loaded rows.

A loaded row is a cleaned posting (clean_kept's columns) with a non-null posting_id and
title, tagged with `load_id`, the position of the committed load that brought it. One load
is the special case of a constant load_id. The builders give what inserting the loads in
load_id order, insert-only, leaves behind:

* postings: the first loaded row of each posting_id;
* companies: names numbered by their first load, then first ingest_seq inside that load;
* skills: names numbered by their first load, then by name;
* posting_skills: the union over all loads of each posting's skills.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.functions import skill_category
from hirescope.operators.cleaning import first_rows
from hirescope.operators.numbering import DEFAULT_BUCKET_WIDTH, sequential_ids
from hirescope.vocab import MAX_PAY_LPA, SKILL_CATALOG

NOTES = "Automated ETL run"


def loadable(cleaned: DataFrame) -> Column:
    """Rows a load can insert: a posting needs an id and a title."""
    return F.col("posting_id").isNotNull() & F.col("title").isNotNull()


def company_firsts(loaded: DataFrame) -> DataFrame:
    """Per company name: (first load, first ingest_seq within that load)."""
    return (
        loaded.where(F.col("company").isNotNull())
        .groupBy(F.col("company").alias("company_name"))
        .agg(F.min(F.struct("load_id", "ingest_seq")).alias("first"))
    )


def number_companies(
    firsts: DataFrame, start: Column | int = 0, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """companies rows: ids in order of first load, then first appearance in it."""
    return sequential_ids(
        firsts,
        order=[F.col("first.load_id"), F.col("first.ingest_seq")],
        buckets=[F.col("first.load_id"), F.floor(F.col("first.ingest_seq") / bucket_width)],
        id_col="company_id",
        start=start,
    ).select("company_id", "company_name")


def skill_firsts(loaded: DataFrame) -> DataFrame:
    """Per skill name found: the first load that found it."""
    return (
        loaded.select("load_id", F.explode("skills_found").alias("skill_name"))
        .groupBy("skill_name")
        .agg(F.min("load_id").alias("first_load"))
    )


def number_skills(firsts: DataFrame, start: Column | int = 0, catalog: dict[str, str] = SKILL_CATALOG) -> DataFrame:
    """skills rows: ids by first load, then name. The table is bounded by the vocabulary,
    so one ordered window over it is cheap."""
    start_col = start if isinstance(start, Column) else F.lit(start)
    order = Window.orderBy("first_load", "skill_name")
    return firsts.select(
        (start_col + F.row_number().over(order)).cast("long").alias("skill_id"),
        "skill_name",
        skill_category(F.col("skill_name"), catalog).alias("skill_category"),
    )


def checked_pay(col: Column, other: Column) -> Column:
    """Pay rounded half away from zero to two places as numeric(5,2); null when either
    bound exceeds the largest value the type holds."""
    overflow = (col > MAX_PAY_LPA) | (other > MAX_PAY_LPA)
    return F.when(~overflow, F.round(col, 2).cast(schemas.PAY))


# What shape_postings needs of a loaded row.
POSTING_FIELDS = (
    "posting_id", "title", "company", "location", "description", "source", "location_clean",
    "posted_date_parsed", "salary_min_lpa", "salary_max_lpa", "load_id",
)


def first_postings(loaded: DataFrame, whole: bool = False) -> DataFrame:
    """The first loaded row of each posting_id (one per load at most, so load_id decides).

    With `whole`, for jobs that store the postings, only what shape_postings needs is kept, as in first_rows.
    """
    return first_rows(loaded.select(*POSTING_FIELDS) if whole else loaded, order="load_id", whole=whole)


def shape_postings(firsts: DataFrame, companies: DataFrame, loads: DataFrame) -> DataFrame:
    """postings rows plus load_id: company ids by exact name, checked pay, load timestamp.

    A left join keeps postings without a company; AQE picks broadcast or sort-merge from
    the runtime size of companies and splits the partition of a very large employer.
    """
    stamped = firsts.join(F.broadcast(loads.select("load_id", F.col("run_timestamp").alias("loaded_at"))), "load_id")
    with_ids = stamped.join(companies, stamped["company"] == companies["company_name"], "left")
    return with_ids.select(
        "posting_id",
        "title",
        F.col("company_id").cast("long"),
        F.col("location").alias("location_raw"),
        "location_clean",
        F.col("posted_date_parsed").alias("posted_date"),
        checked_pay(F.col("salary_min_lpa"), F.col("salary_max_lpa")).alias("salary_min_lpa"),
        checked_pay(F.col("salary_max_lpa"), F.col("salary_min_lpa")).alias("salary_max_lpa"),
        "source",
        "description",
        F.col("loaded_at").cast("timestamp_ntz"),
        "load_id",
    )


def skill_pairs(loaded: DataFrame) -> DataFrame:
    """(posting_id, load_id, skill_name) for every skill that a loaded row mentions."""
    return loaded.select("posting_id", "load_id", F.explode("skills_found").alias("skill_name"))


def bridge_firsts(loaded: DataFrame) -> DataFrame:
    """Distinct (posting_id, skill_name) pairs with the first load that linked them.

    A load adds the skills that no earlier row of the posting has. A posting has a row per load at most, so
    comparing these lists moves far fewer rows than grouping the pairs.
    """
    before = Window.partitionBy("posting_id").orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)
    added = F.array_except("skills_found", F.flatten(F.collect_list("skills_found").over(before)))
    rows = loaded.select("posting_id", "load_id", added.alias("added"))
    return rows.select("posting_id", F.explode("added").alias("skill_name"), "load_id")


def link_skills(pairs: DataFrame, skills: DataFrame) -> DataFrame:
    """Replace skill names by ids; skills is bounded by the vocabulary, so it is broadcast."""
    return pairs.join(F.broadcast(skills.select("skill_id", "skill_name")), "skill_name")


def load_log_rows(audits: DataFrame, loads: DataFrame) -> DataFrame:
    """load_log rows: one per load, with the counters of the batch it loaded."""
    return (
        F.broadcast(loads)
        .join(audits, "batch_id", "left")
        .select(
            F.col("load_id").cast("long"),
            F.col("run_timestamp").cast("timestamp_ntz"),
            *[
                F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                for c in (
                    "rows_in_raw",
                    "rows_after_dedup",
                    "duplicates_removed",
                    "rows_missing_salary",
                    "rows_missing_description",
                )
            ],
            F.lit(NOTES).alias("notes"),
        )
    )
