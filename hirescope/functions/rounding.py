"""Exact decimal rounding of ratios and means, half away from zero.

Spark's avg of a decimal is itself rounded to six places, so rounding it again can be off
by one in the last place; doubles are worse. These helpers work on integer sums instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_ratio(numer: Column, denom: Column, places: int) -> Column:
    """numer / denom rounded half away from zero to `places` decimals, as a double.

    Both arguments are integer-valued and numer is not negative; null when denom is 0 or null.
    """
    n = numer.cast("decimal(38,0)")
    d = denom.cast("decimal(38,0)")
    a = n * F.lit(2 * 10**places) + d
    b = d * F.lit(2)
    quotient = (a - F.pmod(a, b)) / b
    return F.when(d > 0, F.round(quotient.cast("double")) / F.lit(float(10**places)))


def units(col: Column, scale: int) -> Column:
    """A non-negative number as an integer count of 10**-scale units, for exact sums."""
    return F.round(col.cast("decimal(38,6)") * F.lit(10**scale)).cast("decimal(38,0)")


def mean_half_up(unit_sum: Column, count: Column, scale: int, places: int) -> Column:
    """Mean of values summed in 10**-scale units, rounded half away from zero."""
    return half_up_ratio(unit_sum, count * F.lit(10**scale), places)


def pct_half_up(part: Column, total: Column, places: int = 2) -> Column:
    """100 * part / total rounded half away from zero; null when total is 0."""
    return half_up_ratio(part * F.lit(100), total, places)
