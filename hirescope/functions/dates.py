"""Posting-date parsing for the five accepted text formats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.text import WS, strip_ws

# English month names, January to December: three-letter abbreviations and full names.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

_Y = r"([0-9]{4})"
_N = r"([0-9]{1,2})"
_A = r"([A-Za-z]{3})"
_W = r"([A-Za-z]+)"
_S = f"{WS}+"

# The accepted formats in the order they are tried, as (pattern, year, month, day) where
# each part is a capture-group number, or for the day 0 when the format has none.
# month_kind says whether the month group is a number, an abbreviation or a full name.
DATE_FORMATS = (
    (rf"(?U)^{_Y}-{_N}-{_N}$", 1, 2, 3, "number"),  # yyyy-M-d
    (rf"(?U)^{_N}/{_N}/{_Y}$", 3, 2, 1, "number"),  # d/M/yyyy, day first
    (rf"(?U)^{_N}-{_A}-{_Y}$", 3, 2, 1, "abbreviation"),  # d-MMM-yyyy
    (rf"(?U)^{_A}{_S}{_Y}$", 2, 1, 0, "abbreviation"),  # MMM yyyy, day 1
    (rf"(?U)^{_N}{_S}{_W},{_S}{_Y}$", 3, 2, 1, "name"),  # d MMMM, yyyy
)


def _month_number(text: Column, kind: str) -> Column:
    names = MONTH_ABBREVIATIONS if kind == "abbreviation" else MONTH_NAMES
    lookup = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i + 1))])
    return F.try_element_at(lookup, F.lower(text))


def _reading(text: Column, pattern: str, y: int, m: int, d: int, kind: str) -> Column:
    """The date of a text that has this format's shape; null when it is no calendar day."""
    if kind == "number":
        ordered = F.regexp_replace(text, pattern, f"${y}-${m}-${d}")
        return F.when(~ordered.startswith("0000"), ordered.try_cast("date"))
    year = F.regexp_extract(text, pattern, y)
    month = _month_number(F.regexp_extract(text, pattern, m), kind)
    day = F.regexp_extract(text, pattern, d) if d else F.lit("1")
    return F.when(year != "0000", F.concat(year, F.lit("-"), month.cast("string"), F.lit("-"), day).try_cast("date"))


def parse_posted_date(col: Column) -> Column:
    """Date of the first accepted format that reads the stripped text as a real calendar day.

    Years have four ASCII digits and are at least 1, day and month one or two digits, month
    names are English in any case, a space matches any run of white space, and nothing may
    precede or follow. Anything else, null included, gives null.
    """
    text = strip_ws(col)
    # A text has the shape of one format at most, so the others are not read.
    return reduce(lambda later, fmt: F.when(text.rlike(fmt[0]), _reading(text, *fmt)).otherwise(later), reversed(DATE_FORMATS), F.lit(None).cast("date"))
