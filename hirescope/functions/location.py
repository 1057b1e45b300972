"""Location normalisation to standard city names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.text import strip_ws, title_case
from hirescope.vocab import LOCATION_MAP


def map_literal(mapping: dict[str, str]) -> Column:
    """A Spark map literal; Catalyst folds it into a constant."""
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def normalize_location(col: Column, mapping: dict[str, str] = LOCATION_MAP) -> Column:
    """City for a known spelling, title-cased text for other places, 'Unknown' for null.

    The lookup key is the stripped, lower-cased text. White space alone strips to the empty
    string, which is kept as ''.
    """
    stripped = strip_ws(col)
    known = F.try_element_at(map_literal(mapping), F.lower(stripped))
    return F.when(col.isNull(), F.lit("Unknown")).otherwise(F.coalesce(known, title_case(stripped)))
