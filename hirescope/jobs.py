"""Runnable jobs: each takes a SparkSession and a data folder holding raw_postings.parquet,
load_schedule.parquet and seeker_profiles.parquet, and returns its result DataFrame.

Jobs that write (extracts, warehouse copies, quarantine, streaming sinks) put their output
in a fresh folder under the session's spark.checkpoint.dir.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators import cleaning
from hirescope.plans import analytics, measures
from hirescope.plans.warehouse import Warehouse, single_load_warehouse, skill_links, warehouse_state
from hirescope.session import scratch_path, staged
from hirescope.sources import tables as table_io
from hirescope.sources import views
from hirescope.sources.feed import read_load_schedule, read_raw_postings, read_seeker_profiles, table_path

# Run time stamped on a single load of the whole feed.
SINGLE_LOAD_TIME = "2026-07-01 00:00:00"


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_postings(spark, table_path(data_dir, "raw_postings"))


def schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_load_schedule(spark, table_path(data_dir, "load_schedule"))


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_seeker_profiles(spark, table_path(data_dir, "seeker_profiles"))


def warehouse(spark: SparkSession, data_dir: str, stage: bool = False) -> Warehouse:
    """The warehouse that loading every committed run of the schedule leaves; with `stage`
    the cleaned rows are written once for jobs that use several tables."""
    return warehouse_state(raw(spark, data_dir), schedule(spark, data_dir), stage=stage)


def one_load(spark: SparkSession, data_dir: str, stage: bool = False) -> Warehouse:
    """The whole feed loaded once into empty tables; `stage` as for warehouse()."""
    return single_load_warehouse(raw(spark, data_dir), SINGLE_LOAD_TIME, stage=stage)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_postings(raw(spark, data_dir))[0]


# Cleaning.


def dedup_keep_first(spark, data_dir):
    return cleaning.dedup_keep_first(raw(spark, data_dir))


def quality_audit(spark, data_dir):
    return cleaning.quality_audit(raw(spark, data_dir))


def parse_dates(spark, data_dir):
    from hirescope.functions import parse_posted_date

    return raw(spark, data_dir).select("ingest_seq", "posted_date", parse_posted_date(F.col("posted_date")).alias("posted_date_parsed"))


def parse_salaries(spark, data_dir):
    from hirescope.functions import parse_salary

    r = raw(spark, data_dir)
    return r.select("ingest_seq", "salary_range", parse_salary(F.col("salary_range")).alias("p")).select(
        "ingest_seq", "salary_range", "p.salary_min_lpa", "p.salary_max_lpa"
    )


def normalize_locations(spark, data_dir):
    from hirescope.functions import normalize_location

    return raw(spark, data_dir).select("ingest_seq", "location", normalize_location(F.col("location")).alias("location_clean"))


def extract_skills(spark, data_dir):
    from hirescope.functions import extract_skills as extract

    return raw(spark, data_dir).select("ingest_seq", extract(F.col("description")).alias("skills_found"))


def categorize_skills(spark, data_dir):
    from hirescope.functions import skill_category

    names = profiles(spark, data_dir).select(F.explode("skills").alias("skill_name")).where(F.col("skill_name").isNotNull())
    return names.distinct().select("skill_name", skill_category(F.col("skill_name")).alias("skill_category"))


def clean_postings(spark, data_dir):
    return cleaned(spark, data_dir)


# The one-load warehouse.


def dim_companies(spark, data_dir):
    return one_load(spark, data_dir).companies


def dim_skills(spark, data_dir):
    return one_load(spark, data_dir).skills


def fact_postings(spark, data_dir):
    return one_load(spark, data_dir).postings


def bridge_posting_skills(spark, data_dir):
    return one_load(spark, data_dir).posting_skills


# Reports over the multi-run warehouse.


def top_skills(spark, data_dir):
    w = warehouse(spark, data_dir)
    return analytics.top_skills(w.posting_skills, w.skills)


def skill_cooccurrence(spark, data_dir):
    return analytics.skill_cooccurrence(*skill_links(raw(spark, data_dir), schedule(spark, data_dir)))


def monthly_demand(spark, data_dir):
    return analytics.monthly_demand(warehouse(spark, data_dir).postings)


def salary_by_skill(spark, data_dir):
    w = warehouse(spark, data_dir, stage=True)
    return analytics.salary_by_skill(w.postings, w.posting_skills, w.skills)


def posting_skill_flags(spark, data_dir):
    w = warehouse(spark, data_dir)
    return analytics.posting_skill_flags(w.postings, w.posting_skills, w.skills)


def salary_by_skill_combo(spark, data_dir):
    w = warehouse(spark, data_dir)
    return analytics.salary_by_skill_combo(analytics.posting_skill_flags(w.postings, w.posting_skills, w.skills))


def demand_by_location(spark, data_dir):
    return analytics.demand_by_location(warehouse(spark, data_dir).postings)


def skill_gap(spark, data_dir):
    w = warehouse(spark, data_dir)
    return analytics.skill_gap(w.posting_skills, w.skills)


def load_quality(spark, data_dir):
    return analytics.load_quality(warehouse(spark, data_dir).load_log)


def load_log(spark, data_dir):
    return warehouse(spark, data_dir).load_log


def total_postings(spark, data_dir):
    return measures.total_postings(warehouse(spark, data_dir).postings)


def avg_max_salary(spark, data_dir):
    return measures.avg_max_salary(warehouse(spark, data_dir).postings)


def salary_disclosure_rate(spark, data_dir):
    return measures.salary_disclosure_rate(warehouse(spark, data_dir).postings)


def sliced_kpis(spark, data_dir):
    return measures.sliced_kpis(warehouse(spark, data_dir).postings)


def kpi_cube(spark, data_dir, filters=None):
    """The KPIs by company, location, month and skill, alone and in pairs; `filters` act like dashboard slicers."""
    from hirescope.plans import kpi_cube as cube

    w = warehouse(spark, data_dir, stage=True)
    return cube.kpi_cube(w.postings, w.posting_skills, w.skills, w.companies, filters)


def skill_demand_rank(spark, data_dir):
    w = warehouse(spark, data_dir)
    return measures.skill_demand_rank(w.posting_skills, w.skills)


def month_calendar(spark, data_dir):
    return measures.month_calendar(warehouse(spark, data_dir).postings)


def mom_posting_growth(spark, data_dir):
    return measures.mom_posting_growth(warehouse(spark, data_dir).postings)


def skill_category_demand(spark, data_dir):
    w = warehouse(spark, data_dir)
    return measures.skill_category_demand(w.posting_skills, w.skills)


def cooccurrence_matrix(spark, data_dir):
    w = warehouse(spark, data_dir, stage=True)
    return measures.cooccurrence_matrix(analytics.skill_cooccurrence(w.posting_skills, w.skills))


def missing_rate_trend(spark, data_dir):
    return measures.missing_rate_trend(warehouse(spark, data_dir).load_log)


def sql_views(spark, data_dir):
    return views.location_pay(spark, warehouse(spark, data_dir).tables())


def warehouse_roundtrip(spark, data_dir):
    """Write the five typed tables to a fresh folder and summarise them as read back."""
    path = scratch_path(spark, "warehouse")
    table_io.write_tables(warehouse(spark, data_dir, stage=True).tables(), path)
    return table_io.table_summary(table_io.read_tables(spark, path))


# The flat extract and the quick-start report.


def _flat(spark, data_dir) -> dict[str, DataFrame]:
    return table_io.write_flat_extract(cleaned(spark, data_dir), scratch_path(spark, "flat"))


def flat_extract(spark, data_dir):
    return _flat(spark, data_dir)["flat_skills"]


def top_skills_flat(spark, data_dir):
    return analytics.top_skills_flat(table_io.flat_tables(cleaned(spark, data_dir))["flat_skills"])


def top_paying_skills(spark, data_dir):
    flat = table_io.flat_tables(cleaned(spark, data_dir))
    return analytics.top_paying_skills(flat["flat_postings"], flat["flat_skills"])


def location_counts(spark, data_dir):
    return analytics.location_counts(table_io.flat_tables(cleaned(spark, data_dir))["flat_postings"])


def skill_gap_flat(spark, data_dir):
    return analytics.skill_gap_flat(table_io.flat_tables(cleaned(spark, data_dir))["flat_skills"])


def quickstart_report(spark, data_dir):
    """Clean the feed, write the flat extract and stack the four demo reports."""
    flat = _flat(spark, data_dir)
    fp, fs = flat["flat_postings"], flat["flat_skills"]

    def shaped(df, report, item, n, avg=None, status=None):
        return df.select(
            F.lit(report).alias("report"),
            F.col(item).alias("item"),
            F.col(n).cast("long").alias("n"),
            (F.col(avg) if avg else F.lit(None)).cast("double").alias("avg_max_lpa"),
            (F.col(status) if status else F.lit(None)).cast("string").alias("status"),
        )

    parts = [
        shaped(analytics.top_skills_flat(fs), "top_skills", "skill_name", "n"),
        shaped(analytics.top_paying_skills(fp, fs), "top_paying_skills", "skill_name", "postings_with_salary", "avg_max_lpa"),
        shaped(analytics.location_counts(fp), "location_counts", "location_clean", "postings_count"),
        shaped(analytics.skill_gap_flat(fs), "skill_gap", "skill_name", "demand_count", status="status"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_refresh(spark, data_dir):
    """Write the warehouse once, rebuild every dashboard dataset from it and return the
    headline KPI card."""
    root = scratch_path(spark, "dashboard")
    table_io.write_tables(warehouse(spark, data_dir, stage=True).tables(), f"{root}/warehouse")
    t = table_io.read_tables(spark, f"{root}/warehouse")
    postings, bridge, skills, log = t["postings"], t["posting_skills"], t["skills"], t["load_log"]
    pairs = staged(analytics.skill_cooccurrence(bridge, skills), "pairs")  # laying out the matrix reads them twice
    datasets = {
        "top_skills": analytics.top_skills(bridge, skills),
        "monthly_demand": analytics.monthly_demand(postings),
        "salary_by_skill": analytics.salary_by_skill(postings, bridge, skills),
        "salary_by_skill_combo": analytics.salary_by_skill_combo(analytics.posting_skill_flags(postings, bridge, skills)),
        "demand_by_location": analytics.demand_by_location(postings),
        "skill_gap": analytics.skill_gap(bridge, skills),
        "load_quality": analytics.load_quality(log),
        "skill_demand_rank": measures.skill_demand_rank(bridge, skills),
        "mom_posting_growth": measures.mom_posting_growth(postings),
        "skill_category_demand": measures.skill_category_demand(bridge, skills),
        "cooccurrence_matrix": measures.cooccurrence_matrix(pairs),
        "missing_rate_trend": measures.missing_rate_trend(log),
    }
    for name, df in datasets.items():
        df.write.mode("overwrite").parquet(f"{root}/datasets/{name}")
    return measures.headline_kpis(postings)


# The incremental loader.


def _loaded(spark, data_dir, name, **kwargs):
    from hirescope.plans import loader

    path = scratch_path(spark, name)
    return path, loader.load_warehouse(spark, raw(spark, data_dir), schedule(spark, data_dir), path, **kwargs)


def load_warehouse(spark, data_dir):
    """Apply every committed run insert-only and return the postings table."""
    return _loaded(spark, data_dir, "load")[1]["postings"]


def resume_failed_load(spark, data_dir, interrupt=(13, "postings")):
    """Stop the load inside a run, start it again, and return the finished postings."""
    from hirescope.plans import loader

    path = scratch_path(spark, "resume")
    r, s = raw(spark, data_dir), schedule(spark, data_dir)
    try:
        loader.load_warehouse(spark, r, s, path, interrupt=interrupt)
    except loader.RunInterrupted:
        pass
    loader.load_warehouse(spark, r, s, path)
    return loader.load_warehouse(spark, r, s, path)["postings"]


def committed_loads(spark, data_dir):
    """Replay the schedule with its failed attempt and count what each visible load added."""
    from hirescope.plans import loader, reports

    path = scratch_path(spark, "committed")
    loader.load_with_failures(spark, raw(spark, data_dir), schedule(spark, data_dir), path)
    return reports.visible_loads(loader.open_warehouse(spark, path, keep_run_id=True))


def incremental_load(spark, data_dir):
    """What every committed run inserted into each table, and the totals after it."""
    from hirescope.plans import loader, reports

    path, _ = _loaded(spark, data_dir, "incremental")
    committed, _ = loader.schedule_runs(schedule(spark, data_dir))
    return reports.rows_per_run(spark, loader.open_warehouse(spark, path, keep_run_id=True), [r.run_id for r in committed])


def replay_batch(spark, data_dir, before_run=13, replay_run=14):
    """Load through `before_run`, apply the replay run, and compare every table."""
    from hirescope.plans import loader, reports

    path, _ = _loaded(spark, data_dir, "replay", upto_run=before_run)
    loader.load_warehouse(spark, raw(spark, data_dir), schedule(spark, data_dir), path, upto_run=replay_run)
    return reports.compare_tables(
        loader.open_warehouse(spark, path, upto_run=before_run), loader.open_warehouse(spark, path, upto_run=replay_run)
    )


def _whole_warehouse(spark, data_dir, name) -> str:
    """The folder of a new warehouse into which all committed runs have been loaded."""
    from hirescope.plans import loader

    path = scratch_path(spark, name)
    loader.load_at_once(spark, raw(spark, data_dir), schedule(spark, data_dir), path)
    return path


def retract_batch(spark, data_dir, batch_id=7):
    """Withdraw a faulty batch from the loaded warehouse; returns the postings left, with company names."""
    from hirescope.plans import amendments, loader

    path = _whole_warehouse(spark, data_dir, "retract")
    amendments.withdraw_batch(spark, path, schedule(spark, data_dir), batch_id)
    left = loader.open_warehouse(spark, path)
    columns = [c if c != "company_id" else "company_name" for c in left["postings"].columns]
    return left["postings"].join(left["companies"], "company_id", "left").select(*columns)


def backfill_new_skills(spark, data_dir, names=("C++", "Jira", "Kafka", "SAS", "SPSS", "Salesforce", "Spark")):
    """Link names that join the skill vocabulary to all postings loaded before; returns the new links."""
    from hirescope.plans import amendments

    return amendments.link_new_skills(spark, _whole_warehouse(spark, data_dir, "backfill"), names)


# Feed and warehouse quality reports.


def posting_history(spark, data_dir):
    """Every version of every posting between scrapes, with its period of validity."""
    from hirescope.plans import history

    return history.posting_history(raw(spark, data_dir))


def source_board_mix(spark, data_dir):
    from hirescope.plans import reports

    return reports.source_board_mix(raw(spark, data_dir))


def duplicate_conflicts(spark, data_dir):
    from hirescope.plans import reports

    return reports.duplicate_conflicts(raw(spark, data_dir))


def cross_batch_duplicates(spark, data_dir):
    from hirescope.plans import reports

    return reports.cross_batch_duplicates(raw(spark, data_dir))


def late_arrivals(spark, data_dir):
    from hirescope.plans import reports

    return reports.late_arrivals(raw(spark, data_dir))


def load_latency_report(spark, data_dir):
    from hirescope.plans import reports

    return reports.load_latency_report(raw(spark, data_dir), schedule(spark, data_dir))


def validate_feed(spark, data_dir):
    from hirescope.plans import reports

    return reports.validate_feed(raw(spark, data_dir))


def unparsed_value_census(spark, data_dir):
    from hirescope.plans import reports

    return reports.unparsed_value_census(raw(spark, data_dir))


def quarantine_bad_rows(spark, data_dir):
    """Set aside kept rows without id or title, written to their own table."""
    from hirescope.plans import reports

    path = scratch_path(spark, "quarantine")
    reports.quarantine_bad_rows(cleaned(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def salary_overflow_report(spark, data_dir):
    from hirescope.plans import reports

    return reports.salary_overflow_report(cleaned(spark, data_dir))


def raw_column_profile(spark, data_dir):
    from hirescope import schemas
    from hirescope.plans import reports

    stored = spark.read.schema(schemas.RAW_POSTINGS).parquet(table_path(data_dir, "raw_postings"))
    return reports.raw_column_profile(stored)


def company_name_variants(spark, data_dir):
    from hirescope.plans import reports

    w = warehouse(spark, data_dir)
    return reports.company_name_variants(w.companies, w.postings)


def constraint_violations(spark, data_dir):
    """Write the one-load warehouse, then report every rule a row breaks."""
    from hirescope.plans import constraints

    wh = one_load(spark, data_dir, stage=True)
    path = scratch_path(spark, "constraints")
    table_io.write_tables(wh.tables(), f"{path}/warehouse")
    written = table_io.read_tables(spark, f"{path}/warehouse")
    report = constraints.violations(written, wh.cleaned)
    report.write.mode("overwrite").parquet(f"{path}/violations")
    return spark.read.parquet(f"{path}/violations")


def cascade_delete(spark, data_dir, skill="VBA", title="MIS Executive"):
    """Delete a skill and the postings with a title from the one-load warehouse."""
    from hirescope.plans import constraints

    wh = one_load(spark, data_dir, stage=True)
    path = scratch_path(spark, "cascade")
    from hirescope import schemas

    out = constraints.cascade_delete(wh.tables(), skills=[skill], titles=[title])
    kept = {k: schemas.WAREHOUSE_TABLES[k] for k in ("postings", "skills", "posting_skills")}
    table_io.write_tables({k: out[k] for k in kept}, path, kept)
    return table_io.read_tables(spark, path, kept)["posting_skills"]


# Trends, places and employers.


def skill_monthly_demand(spark, data_dir):
    from hirescope.plans import trends

    w = warehouse(spark, data_dir)
    return trends.skill_monthly_demand(w.postings, w.posting_skills, w.skills)


def skill_salary_trend_by_month(spark, data_dir):
    from hirescope.plans import trends

    w = warehouse(spark, data_dir)
    return trends.skill_salary_trend_by_month(w.postings, w.posting_skills, w.skills)


def skill_mom_growth(spark, data_dir):
    from hirescope.plans import trends

    w = warehouse(spark, data_dir, stage=True)
    return trends.skill_mom_growth(w.postings, w.posting_skills, w.skills)


def salary_by_location_skill(spark, data_dir):
    from hirescope.plans import trends

    w = warehouse(spark, data_dir)
    return trends.salary_by_location_skill(w.postings, w.posting_skills, w.skills)


def company_skill_mix(spark, data_dir):
    from hirescope.plans import trends

    w = warehouse(spark, data_dir, stage=True)
    return trends.company_skill_mix(w.postings, w.posting_skills, w.skills, w.companies)


def location_top_skills(spark, data_dir):
    from hirescope.plans import trends

    w = warehouse(spark, data_dir)
    return trends.location_top_skills(w.postings, w.posting_skills, w.skills)


def company_hiring_leaderboard(spark, data_dir):
    from hirescope.plans import trends

    w = warehouse(spark, data_dir, stage=True)
    return trends.company_hiring_leaderboard(w.postings, w.companies)


def monthly_salary_trend(spark, data_dir):
    from hirescope.plans import trends

    return trends.monthly_salary_trend(warehouse(spark, data_dir).postings)


def salary_band_histogram(spark, data_dir):
    from hirescope.plans import trends

    return trends.salary_band_histogram(warehouse(spark, data_dir).postings)


# Skill combinations, graphs and models.


def top_paying_skill_pairs(spark, data_dir):
    from hirescope.plans import associations

    w = warehouse(spark, data_dir)
    return associations.top_paying_skill_pairs(w.postings, w.posting_skills, w.skills)


def frequent_skill_sets(spark, data_dir):
    from hirescope.plans import associations

    w = warehouse(spark, data_dir, stage=True)
    return associations.frequent_skill_sets(w.postings, w.posting_skills, w.skills)


def skill_pair_lift(spark, data_dir):
    from hirescope.plans import associations

    w = warehouse(spark, data_dir, stage=True)
    return associations.skill_pair_lift(w.postings, w.posting_skills, w.skills)


def _pair_edges(links, skills, min_count):
    """Skill pairs with their weight, counted once for all steps of a graph algorithm."""
    from hirescope.operators.pairs import pair_counts, skill_sets

    pairs = pair_counts(skill_sets(links, skills)).where(F.col("postings_with_both") >= min_count)
    return pairs.select("skill_a", "skill_b", F.col("postings_with_both").alias("weight")).checkpoint()


def skill_graph_components(spark, data_dir, min_count=5):
    from hirescope.operators import graph

    links, skills = skill_links(raw(spark, data_dir), schedule(spark, data_dir))
    return graph.connected_components(skills.select("skill_name"), _pair_edges(links, skills, min_count))


def skill_pagerank(spark, data_dir):
    from hirescope.operators import graph

    links, skills = skill_links(raw(spark, data_dir), schedule(spark, data_dir))
    return graph.pagerank(skills.select("skill_name"), _pair_edges(links, skills, 1))


def approx_median_salary_by_skill(spark, data_dir):
    from hirescope.plans import models

    w = warehouse(spark, data_dir)
    return models.approx_median_salary_by_skill(w.postings, w.posting_skills, w.skills)


def approx_distinct_companies_by_month(spark, data_dir):
    from hirescope.plans import models

    return models.approx_distinct_companies_by_month(warehouse(spark, data_dir).postings)


def approx_salary_percentiles_by_location(spark, data_dir):
    from hirescope.plans import models

    return models.approx_salary_percentiles_by_location(warehouse(spark, data_dir).postings)


def skill_salary_premium_model(spark, data_dir):
    from hirescope.plans import models

    w = warehouse(spark, data_dir, stage=True)
    return models.skill_salary_premium_model(w.postings, w.posting_skills, w.skills)


def salary_imputation(spark, data_dir):
    from hirescope.plans import models

    w = warehouse(spark, data_dir, stage=True)
    coef = models.skill_salary_premium_model(w.postings, w.posting_skills, w.skills)
    return models.salary_imputation(w.postings, w.posting_skills, w.skills, coef)


# Job seekers.


def latest_seeker_profiles(spark, data_dir):
    from hirescope.plans import seekers

    return seekers.latest_seeker_profiles(profiles(spark, data_dir))


def skill_gap_per_seeker(spark, data_dir):
    from hirescope.plans import seekers

    w = warehouse(spark, data_dir)
    return seekers.skill_gap_per_seeker(seekers.latest_seeker_profiles(profiles(spark, data_dir)), w.posting_skills, w.skills)


def seeker_market_fit_distribution(spark, data_dir):
    from hirescope.plans import seekers

    w = warehouse(spark, data_dir)
    return seekers.market_fit_distribution(seekers.latest_seeker_profiles(profiles(spark, data_dir)), w.posting_skills, w.skills)


def new_gap_skills_per_load(spark, data_dir):
    from hirescope.plans import growth_alerts

    return growth_alerts.new_gap_skills_per_load(warehouse(spark, data_dir))


def postings_matching_seeker(spark, data_dir):
    from hirescope.plans import coverage, seekers

    links, skills = skill_links(raw(spark, data_dir), schedule(spark, data_dir))
    return coverage.postings_matching_seeker(seekers.latest_seeker_profiles(profiles(spark, data_dir)), links, skills)


def next_skill_per_seeker(spark, data_dir):
    from hirescope.plans import coverage, seekers

    links, skills = skill_links(raw(spark, data_dir), schedule(spark, data_dir))
    return coverage.next_skill_per_seeker(seekers.latest_seeker_profiles(profiles(spark, data_dir)), links, skills)


def recommend_postings(spark, data_dir, k=10):
    """The postings whose skills match each job seeker's best."""
    from hirescope.plans import recommendations, seekers

    w = warehouse(spark, data_dir, stage=True)
    return recommendations.recommend_postings(seekers.latest_seeker_profiles(profiles(spark, data_dir)), w.postings, w.posting_skills, w.skills, k)


def near_duplicate_postings(spark, data_dir):
    from hirescope.plans import near_duplicates

    return near_duplicates.near_duplicate_postings(warehouse(spark, data_dir).postings)
