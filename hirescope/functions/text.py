"""String helpers that keep the work inside Spark's JVM expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.vocab import NA_TOKENS

# Java regex class for the characters Python's str.strip() removes: Unicode white space
# plus the four ASCII information separators.
WS = r"[\s\x{1c}-\x{1f}]"

# The same characters one by one, for functions that take a set of characters.
WS_CHARS = "".join(
    map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


def na_null(col: Column, tokens: Iterable[str] = NA_TOKENS) -> Column:
    """Null when the value is empty or exactly one of the NA tokens; otherwise unchanged."""
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tab and no-break space included)."""
    return F.btrim(col, F.lit(WS_CHARS))


def is_blank(col: Column) -> Column:
    """True for null or for text that is empty after stripping white space."""
    return col.isNull() | (strip_ws(col) == F.lit(""))


def collapse_ws(col: Column) -> Column:
    """Strip, then turn every inner run of white space into one space."""
    return F.regexp_replace(strip_ws(col), rf"(?U){WS}+", " ")


def title_case(col: Column) -> Column:
    """Upper-case the first letter of every maximal run of letters and lower-case the rest.

    Characters that are not letters stay as they are, so 'navi-mumbai' gives 'Navi-Mumbai'
    and "o'fallon hub" gives "O'Fallon Hub"; accented and full-width letters count as letters.
    """
    runs = F.regexp_extract_all(col, F.lit(r"(?U)\p{L}+|\P{L}+"), 0)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def sql_na_null(col: str, tokens: Iterable[str] = NA_TOKENS) -> str:
    """SQL text of na_null for reference queries."""
    quoted = ", ".join("'" + t.replace("'", "''") + "'" for t in tokens)
    return f"CASE WHEN {col} IN ({quoted}) THEN NULL ELSE {col} END"


# RE2 class of the characters strip_ws removes, for reference queries.
SQL_WS = r"[\t\n\x{0B}\x{0C}\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def sql_is_blank(col: str) -> str:
    """SQL text of is_blank for reference queries."""
    return f"({col} IS NULL OR regexp_replace({col}, '^{SQL_WS}+|{SQL_WS}+$', '', 'g') = '')"


def sql_feed(table: str = "raw_postings") -> str:
    """SQL text of the feed with NA tokens nulled, for reference queries."""
    from hirescope.vocab import FEED_COLUMNS

    fields = ",\n       ".join(f"{sql_na_null(c)} AS {c}" for c in FEED_COLUMNS)
    return f"SELECT ingest_seq, batch_id, scraped_at,\n       {fields}\nFROM {table}"
