"""Skill extraction from free text and skill categorisation."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.location import map_literal
from hirescope.vocab import SKILL_ALIASES, SKILL_CATALOG, skill_terms


def _escape(ch: str) -> str:
    return ch if ch.isalnum() else "\\" + ch


def _trie_regex(words: list[str]) -> str:
    """Regex for a set of words as a prefix tree. At every node the longer continuations are
    tried before stopping, so where several words fit at a position the longest one that
    passes the following checks matches, exactly as with a longest-first alternation."""
    ends = "" in words
    by_first: dict[str, list[str]] = {}
    for w in words:
        if w:
            by_first.setdefault(w[0], []).append(w[1:])
    branches = [_escape(c) + _trie_regex(rest) for c, rest in sorted(by_first.items())]
    if not branches:
        return ""
    body = branches[0] if len(branches) == 1 and not ends else "(?:" + "|".join(branches) + ")"
    return body + "?" if ends else body


def skill_pattern(terms: dict[str, str]) -> str:
    """One Java regex matching any term (case-insensitive), not touching an ASCII letter or
    digit on either side. At each position the longest term that fits matches, and matches
    never overlap."""
    return r"(?iu)(?<![A-Za-z0-9])(" + _trie_regex(sorted(terms)) + r")(?![A-Za-z0-9])"


# Letters outside ASCII that equal an ASCII letter when case is ignored.
FOLDING_LETTERS = "\u0130\u0131\u017f\u212a"


def _search(col: Column, terms: dict[str, str], how: Callable[[Column, str], Column]) -> Column:
    """how(text, pattern) for a text and pattern that give skill_pattern's matches, as group 1.

    Case-insensitive search is slow, so lower-cased text is searched instead. A match then takes the
    character before the term along, which is quicker than looking back from every letter. Both
    need terms that begin with an ASCII letter or digit, and text without FOLDING_LETTERS.
    """
    if not all(t.isascii() and t[:1].isalnum() for t in terms):
        return how(col, skill_pattern(terms))
    starts = "".join(sorted({t[0] for t in terms}))
    # Java looks listed characters up in a table, which is quicker than comparing them with ranges.
    inside = ascii_lowercase + digits
    quick = rf"[^{inside}](?=[{starts}])({_trie_regex(sorted(terms))})(?![{inside}])"
    folding = (F.octet_length(col) != F.length(col)) & reduce(Column.__or__, [F.contains(col, F.lit(c)) for c in FOLDING_LETTERS])
    return F.when(folding, how(col, skill_pattern(terms))).otherwise(how(F.concat(F.lit(" "), F.lower(col)), quick))


def mentions_skill(col: Column, names: Iterable[str]) -> Column:
    """Whether the text has any of the names, as extract_skills finds them."""
    return _search(col, {n.lower(): n for n in names}, lambda text, pattern: text.rlike(pattern))


def extract_skills(
    col: Column, catalog: dict[str, str] = SKILL_CATALOG, aliases: dict[str, str] = SKILL_ALIASES
) -> Column:
    """Distinct canonical skill names found in the text, sorted by code point.

    Null text gives an empty array, never null.
    """
    terms = skill_terms(catalog, aliases)
    found = _search(col, terms, lambda text, pattern: F.regexp_extract_all(text, F.lit(pattern), 1))
    names = F.transform(found, lambda m: F.try_element_at(map_literal(terms), F.lower(m)))
    cleaned = F.sort_array(F.array_distinct(F.filter(names, lambda n: n.isNotNull())))
    return F.coalesce(cleaned, F.array().cast("array<string>"))


def skill_category(col: Column, catalog: dict[str, str] = SKILL_CATALOG) -> Column:
    """Category of a canonical skill name, matched exactly; 'Other' for anything else."""
    return F.coalesce(F.try_element_at(map_literal(catalog), col), F.lit("Other"))


def _categorize_sql() -> str:
    cases = " ".join(f"WHEN '{name}' THEN '{cat}'" for name, cat in SKILL_CATALOG.items())
    return f"""
WITH names AS (SELECT DISTINCT s AS skill_name FROM (SELECT unnest(skills) AS s FROM seeker_profiles) WHERE s IS NOT NULL)
SELECT skill_name, CASE skill_name {cases} ELSE 'Other' END AS skill_category FROM names
"""


# Each distinct skill a seeker lists, with its category, as reference SQL.
CATEGORIZE_SKILLS_SQL = _categorize_sql()
