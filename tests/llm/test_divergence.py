"""Differences between sources against a plain count of all terms."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from hirescope.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, value string, total long"


def plain_differences(rows, min_docs, top):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    result = set()
    for lang, source in counts:
        kept = [t for t, n in holders[lang].items() if n >= min_docs]

        def share(groups, term, kept=kept):
            total = sum(g[t] for g in groups for t in kept)
            return 1 + 1_000_000_000 * (sum(g[term] for g in groups) + 2) // (total + 2 * len(kept))

        def ranked(part, values, lang=lang, source=source):
            order = sorted(values, key=lambda v: (-v[1], v[0].encode()))
            return {(lang, source, part, item, value, i) for i, (item, value) in enumerate(order, 1)}

        here, everywhere = [counts[lang, source]], [g for (other, _), g in counts.items() if other == lang]
        p = {t: share(here, t) for t in kept}
        pairs = []
        for other in [s for l, s in counts if l == lang and s != source]:
            q = {t: share([counts[lang, other]], t) for t in kept}
            pairs.append((other, sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept)))
        result |= ranked("pair", pairs)
        q = {t: share(everywhere, t) for t in kept}
        terms = [(t, (p[t] - q[t]) ** 2 // (p[t] + q[t])) for t in kept if here[0][t] and p[t] > q[t]]
        result |= {row for row in ranked("term", terms) if row[-1] <= top}
    return result


def sample_rows():
    draw = np.random.default_rng(4)
    words = ["Apple", "pear's", "ÉTÉ", "été", "x9y", "_", "nut", "ZU", "zu", "한글", "tree"]
    rows = []
    for i in range(160):
        source = ["big", "big", "small", "", None, "ß"][i % 6]
        text = " ".join(draw.choice(words, draw.integers(0, 12), p=np.arange(1, 12) / 66))
        rows.append((i, text, [None, "", "en", "de"][i % 4], source, 0, None, i))
    return rows + [(200, None, "en", "silent", 0, None, 1), (201, "", "fr", "a", 0, None, 1), (202, None, "fr", "b", 0, None, 1), (203, "rare", "it", "alone", 0, None, None)] + rows[:5]


def test_equals_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(divergence, "TEXT_BYTES", 8)
    monkeypatch.setattr(divergence, "TERMS_AT_ONCE", 20)
    rows = sample_rows()
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), min_docs=4, top_terms=3)
    assert {tuple(r) for r in found.collect()} == plain_differences(rows, 4, 3)


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_are_exact_for_huge_counts():
    counts = np.array([0, 7, 10**14 + 1, 10**15])
    assert divergence.shares(counts, 2 * 10**15, 12345).tolist() == [1 + 10**9 * (c + 2) // (2 * 10**15 + 24690) for c in counts.tolist()]
