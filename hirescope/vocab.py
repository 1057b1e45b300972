"""Default vocabularies: skill catalogue, skill aliases, location map, NA tokens, profile.

Every job takes these as parameters; the values below are the defaults.
"""

from __future__ import annotations

# Canonical skill name -> category. 29 skills in 9 categories.
SKILL_CATALOG: dict[str, str] = {
    "Python": "Programming",
    "SQL": "Database",
    "PostgreSQL": "Database",
    "MySQL": "Database",
    "Power BI": "BI Tool",
    "Tableau": "BI Tool",
    "Looker": "BI Tool",
    "Excel": "Office Tool",
    "Advanced Excel": "Office Tool",
    "VBA": "Office Tool",
    "PowerPoint": "Office Tool",
    "Google Sheets": "Office Tool",
    "R": "Programming",
    "Pandas": "Programming",
    "NumPy": "Programming",
    "Statistics": "Analytical",
    "A/B Testing": "Analytical",
    "Machine Learning": "Analytical",
    "AWS": "Cloud",
    "Azure": "Cloud",
    "GCP": "Cloud",
    "ETL": "Data Engineering",
    "Data Warehousing": "Data Engineering",
    "Snowflake": "Data Engineering",
    "dbt": "Data Engineering",
    "Airflow": "Data Engineering",
    "Git": "Engineering",
    "Communication Skills": "Soft Skill",
    "Stakeholder Management": "Soft Skill",
}

# Lower-case alias seen in postings -> canonical skill name.
SKILL_ALIASES: dict[str, str] = {
    "postgres": "PostgreSQL",
    "pbi": "Power BI",
    "power-bi": "Power BI",
    "ms excel": "Excel",
    "excel/vba": "Excel",
    "communication": "Communication Skills",
    "stakeholder mgmt": "Stakeholder Management",
    "ml": "Machine Learning",
}

# Lower-case, stripped location spelling -> standard city name. 17 keys for 9 cities.
LOCATION_MAP: dict[str, str] = {
    "bangalore": "Bangalore",
    "bengaluru": "Bangalore",
    "bengaluru, karnataka": "Bangalore",
    "mumbai": "Mumbai",
    "mumbai, mh": "Mumbai",
    "delhi": "Delhi",
    "new delhi": "Delhi",
    "delhi ncr": "Delhi",
    "gurugram": "Gurugram",
    "gurgaon": "Gurugram",
    "pune": "Pune",
    "hyderabad": "Hyderabad",
    "hyderabad, tg": "Hyderabad",
    "chennai": "Chennai",
    "remote": "Remote",
    "remote - india": "Remote",
    "noida": "Noida",
}

# Field values a CSV reader with pandas' default settings turns into null: the empty
# field and these exact tokens.
NA_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The personal skill profile the skill-gap reports compare against.
DEFAULT_PROFILE: tuple[str, ...] = (
    "Excel",
    "Power BI",
    "SQL",
    "Python",
    "Communication Skills",
    "Stakeholder Management",
    "PowerPoint",
)

# The eight string columns of a raw feed line, in file order.
FEED_COLUMNS: tuple[str, ...] = (
    "posting_id",
    "title",
    "company",
    "location",
    "description",
    "posted_date",
    "salary_range",
    "source",
)

# Largest value a numeric(5,2) pay column can hold.
MAX_PAY_LPA = 999.99


def skill_terms(
    catalog: dict[str, str] = SKILL_CATALOG, aliases: dict[str, str] = SKILL_ALIASES
) -> dict[str, str]:
    """Every search term (lower case) mapped to its canonical skill name."""
    terms = {name.lower(): name for name in catalog}
    terms.update(aliases)
    return terms
