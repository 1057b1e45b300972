"""Audit how far the sources of a language differ in their use of words.

1. Tasks count words per language and source and pass on merged counts, not words.
2. The vocabulary of a language is ordered by its terms' counts in all sources. Terms with the same
   counts everywhere become one row with a number of terms, and equal counts of a source lie side
   by side.
3. Each source's column of counts is run-length encoded. For a pair of sources, the ends of both
   columns' runs are merged; the difference is computed once per merged run and multiplied by its length.

A term is a run of letters, where any character outside ASCII counts as a letter and only A-Z are
lower-cased. Nulls in text, lang and source count as empty. All arithmetic is in integers.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.storage import saved

MIN_DOCS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
TERMS_AT_ONCE = 400_000
TEXT_BYTES = 1 << 20

_TERM = re.compile(rb"[a-z\x80-\xff]+")


def _text_parts(text: bytes) -> Iterator[bytes]:
    """A text in parts of about TEXT_BYTES that end where no term goes on."""
    start = 0
    while start < len(text):
        rest = _TERM.match(text, start + TEXT_BYTES)
        end = rest.end() if rest else start + TEXT_BYTES
        yield text[start:end]
        start = end


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, total, docs): occurrences, and documents with the term, merged per task.

    A task passes its counts on whenever it holds TERMS_AT_ONCE, so a term can have several rows.
    """

    def rows(counts: dict, holders: dict) -> pa.RecordBatch:
        keys = [(lang, source, term, n, holders[lang, source][term]) for (lang, source), terms in counts.items() for term, n in terms.items()]
        lang, source, term, total, n_docs = zip(*keys, strict=True) if keys else [()] * 5
        columns = [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(term, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(total, pa.int64()), pa.array(n_docs, pa.int64())], ["lang", "source", "term", "total", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, holders = defaultdict(Counter), defaultdict(Counter)
        held = 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                distinct: set[bytes] = set()
                group = counts[lang, source]
                held -= len(group)
                for part in _text_parts(text.lower()):
                    terms = _TERM.findall(part)
                    group.update(terms)
                    distinct.update(terms)
                holders[lang, source].update(distinct)
                held += len(group)
                if held > TERMS_AT_ONCE:
                    yield rows(counts, holders)
                    counts.clear()
                    holders.clear()
                    held = 0
        yield rows(counts, holders)

    texts = docs.select(*_group(docs), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, "lang string, source string, term string, total long, docs long")


def _group(docs: DataFrame) -> list[Column]:
    return [F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 2) / (total + 2 * terms)) of each count, exact for totals up to 9e15."""
    rest, whole = counts + 2, total + 2 * terms
    result = np.zeros_like(rest)
    for _ in range(3):  # SCALE is 1000 ** 3; a digit at a time keeps products small
        result = result * 1000 + rest * 1000 // whole
        rest = rest * 1000 % whole
    return result + 1


def runs(counts: np.ndarray) -> np.ndarray:
    """Where each run of equal counts ends."""
    return np.append(np.flatnonzero(counts[1:] != counts[:-1]) + 1, len(counts))


def pair_differences(columns: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(i, j, sum of differences over all terms) for i < j; columns[i] has source i's shares, row k stands for lengths[k] terms."""
    places = np.concatenate([[0], np.cumsum(lengths)])
    ends = [runs(column) for column in columns]
    for i in range(len(columns)):
        for j in range(i + 1, len(columns)):
            both = np.union1d(ends[i], ends[j])
            p, q = columns[i][both - 1], columns[j][both - 1]
            yield i, j, int(((p - q) ** 2 // (p + q) * np.diff(places[both], prepend=0)).sum())


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): differences between sources, and each source's most typical terms.

    Part `pair` has every other source of the language; value sums (p - q)^2 / (p + q) over all terms
    in at least min_docs of the language's documents, p and q being the sources' shares of a term in
    billionths. Part `term` has the top_terms terms that the source uses more than the whole language
    does, with their part of that sum. A group without terms still has its pairs.
    """
    counts = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("total").alias("total"), F.sum("docs").alias("docs"))
    by_source = F.sort_array(F.collect_list(F.struct("source", "total"))).alias("by_source")
    terms = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), by_source).where(F.col("docs") >= min_docs)
    terms = saved(terms.select("lang", "term", "by_source"), "terms")
    each = terms.select("lang", "term", F.inline("by_source"))

    # One row per language and source. The result has a row for each pair of them, so the driver can hold them.
    groups = docs.select(*_group(docs)).distinct().join(each.groupBy("lang", "source").agg(F.sum("total").alias("n")), ["lang", "source"], "left")
    groups = saved(groups.join(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("v")), "lang", "left").fillna(0, ["n", "v"]), "groups")
    sources: dict[str, list[tuple]] = defaultdict(list)
    for lang, source, n, v in sorted(map(tuple, groups.collect())):
        sources[lang].append((source, n, v))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in dict.fromkeys(langs.tolist()):
                block = batch.filter(pa.array(langs == lang))
                names = {source: i for i, (source, _, _) in enumerate(sources[lang])}
                by_source = block.column("by_source")
                table = np.zeros((len(names), len(block)), np.int64)
                at = [names[s] for s in by_source.flatten().field("source").to_pylist()]
                table[at, by_source.value_parent_indices().to_numpy()] = by_source.flatten().field("total").to_numpy()
                columns = np.array([shares(row, n, v) for row, (_, n, v) in zip(table, sources[lang], strict=True)])
                first, second, value = zip(*pair_differences(columns, block.column("n").to_numpy()), strict=True) if len(names) > 1 else [()] * 3
                named = [pa.array([sources[lang][i][0] for i in side], pa.string()) for side in (first, second)]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(value), pa.string()), *named, pa.array(value, pa.int64())], ["lang", "source", "item", "value"])

    alike = terms.groupBy("lang", "by_source").agg(F.count(F.lit(1)).alias("n"))
    sums = alike.sortWithinPartitions("lang", "by_source").mapInArrow(compare, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    sums = saved(sums, "differences")
    sums = sums.union(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    names = groups.select("lang", "source")
    pairs = names.join(names.withColumnRenamed("source", "item"), "lang").where("source <> item").join(sums, ["lang", "source", "item"], "left")

    share = f"1 + cast({SCALE} as decimal(10,0)) * (%s + 2) div (%s + 2 * v)"
    used = terms.select("lang", "term", "by_source", F.expr("aggregate(by_source, 0L, (s, x) -> s + x.total)").alias("all_total"))
    used = used.select("lang", "term", "all_total", F.inline("by_source"))
    langs = groups.groupBy("lang").agg(F.sum("n").alias("all_n"))
    used = used.join(groups, ["lang", "source"]).join(langs, "lang").where("total > 0")
    used = used.select("lang", "source", F.col("term").alias("item"), F.expr(share % ("total", "n")).alias("p"), F.expr(share % ("all_total", "all_n")).alias("q"))
    typical = used.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    pairs = pairs.fillna(0, ["value"]).select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))
    typical = typical.withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.union(typical.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))
