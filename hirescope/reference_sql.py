"""Reference SQL (DuckDB dialect) stating what some jobs return, used as test oracles.

Each statement reads the project's tables registered as views under their own names.
"""

from hirescope.functions.salary import PARSE_SALARIES_SQL
from hirescope.functions.skills import CATEGORIZE_SKILLS_SQL
from hirescope.operators.cleaning import FIRST_ROW_PER_POSTING_SQL, QUALITY_AUDIT_SQL
from hirescope.plans.analytics import (
    DIM_SKILLS_SQL,
    EXTRACT_SKILLS_SQL,
    SKILL_CATEGORY_DEMAND_SQL,
    SKILL_DEMAND_RANK_SQL,
    SKILL_GAP_SQL,
    TOP_SKILLS_FLAT_SQL,
    TOP_SKILLS_SQL,
)
from hirescope.plans.reports import (
    CROSS_BATCH_DUPLICATES_SQL,
    DUPLICATE_CONFLICTS_SQL,
    LATE_ARRIVALS_SQL,
    QUARANTINE_SQL,
    RAW_COLUMN_PROFILE_SQL,
    SALARY_OVERFLOW_SQL,
    SOURCE_BOARD_MIX_SQL,
)
from hirescope.plans.measures import SALARY_DISCLOSURE_RATE_SQL, TOTAL_POSTINGS_SQL
from hirescope.plans.warehouse import LOAD_LOG_SQL, LOAD_QUALITY_SQL, MISSING_RATE_TREND_SQL

DUCKDB_SQL: dict[str, str] = {
    "dedup_keep_first": FIRST_ROW_PER_POSTING_SQL,
    "quality_audit": QUALITY_AUDIT_SQL,
    "source_board_mix": SOURCE_BOARD_MIX_SQL,
    "cross_batch_duplicates": CROSS_BATCH_DUPLICATES_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "duplicate_conflicts": DUPLICATE_CONFLICTS_SQL,
    "raw_column_profile": RAW_COLUMN_PROFILE_SQL,
    "parse_salaries": PARSE_SALARIES_SQL,
    "categorize_skills": CATEGORIZE_SKILLS_SQL,
    "quarantine_bad_rows": QUARANTINE_SQL,
    "salary_overflow_report": SALARY_OVERFLOW_SQL,
    "top_skills": TOP_SKILLS_SQL,
    "top_skills_flat": TOP_SKILLS_FLAT_SQL,
    "extract_skills": EXTRACT_SKILLS_SQL,
    "dim_skills": DIM_SKILLS_SQL,
    "skill_demand_rank": SKILL_DEMAND_RANK_SQL,
    "skill_gap": SKILL_GAP_SQL,
    "skill_category_demand": SKILL_CATEGORY_DEMAND_SQL,
    "load_log": LOAD_LOG_SQL,
    "load_quality": LOAD_QUALITY_SQL,
    "missing_rate_trend": MISSING_RATE_TREND_SQL,
    "total_postings": TOTAL_POSTINGS_SQL,
    "salary_disclosure_rate": SALARY_DISCLOSURE_RATE_SQL,
}
