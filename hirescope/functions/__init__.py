"""Column expressions: parsers and helpers that run as built-in Spark functions."""

from hirescope.functions.dates import parse_posted_date
from hirescope.functions.location import map_literal, normalize_location
from hirescope.functions.rounding import half_up_ratio, mean_half_up, pct_half_up, units
from hirescope.functions.salary import parse_salary, pay_numbers
from hirescope.functions.skills import extract_skills, skill_category, skill_pattern
from hirescope.functions.text import collapse_ws, is_blank, na_null, strip_ws, title_case

__all__ = [
    "collapse_ws",
    "extract_skills",
    "half_up_ratio",
    "is_blank",
    "map_literal",
    "mean_half_up",
    "na_null",
    "normalize_location",
    "parse_posted_date",
    "parse_salary",
    "pay_numbers",
    "pct_half_up",
    "skill_category",
    "skill_pattern",
    "strip_ws",
    "title_case",
    "units",
]
