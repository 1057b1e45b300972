"""Free-text pay parsing into lakhs per annum."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency marks and the lakh suffix, deleted case-sensitively in this order before the
# numbers are read.
PAY_NOISE = ("₹", "INR", "Rs", ",00,000", ",")

# A number: a run of ASCII digits, optionally followed by a point and more digits.
NUMBER = r"[0-9]+(?:\.[0-9]+)?"


def pay_numbers(col: Column) -> Column:
    """The numbers of the pay text, left to right, as strings; null for null text."""
    cleaned = col
    for noise in PAY_NOISE:
        cleaned = F.replace(cleaned, F.lit(noise), F.lit(""))
    return F.regexp_extract_all(cleaned, F.lit(NUMBER), 0)


def parse_salary(col: Column) -> Column:
    """Struct (salary_min_lpa, salary_max_lpa) of doubles from free-text pay.

    The first two numbers give the smaller and the larger bound; one number gives both;
    none, null or blank text gives two nulls. Units and further numbers are ignored.
    """
    nums = pay_numbers(col)
    first = F.get(nums, 0).cast("double")
    second = F.coalesce(F.get(nums, 1).cast("double"), first)
    return F.struct(F.least(first, second).alias("salary_min_lpa"), F.greatest(first, second).alias("salary_max_lpa"))


def _sql_pay(col: str) -> str:
    cleaned = col
    for noise in PAY_NOISE:
        cleaned = f"replace({cleaned}, '{noise}', '')"
    return f"regexp_extract_all({cleaned}, '{NUMBER}')"


def _parse_salaries_sql() -> str:
    from hirescope.functions.text import sql_feed

    return f"""
WITH nums AS (SELECT ingest_seq, salary_range, {_sql_pay('salary_range')} AS n FROM ({sql_feed()}))
SELECT ingest_seq, salary_range,
       least(CAST(n[1] AS DOUBLE), CAST(coalesce(n[2], n[1]) AS DOUBLE)) AS salary_min_lpa,
       greatest(CAST(n[1] AS DOUBLE), CAST(coalesce(n[2], n[1]) AS DOUBLE)) AS salary_max_lpa
FROM nums
"""


# The pay bounds of every feed row, as reference SQL.
PARSE_SALARIES_SQL = _parse_salaries_sql()
