"""Exact Jaccard join of documents on word shingles, as a size-aware join.

Two documents link when their shingle sets have 100 * intersection >= PERCENT * union. Sets are
grouped into classes by size so that linked sets are in the same or in neighbouring classes. For
every class, all its sets write keys of which any two linked sets share at least one:

- Classes of small sets enumerate subsets of one fixed size: the smallest intersection that a
  link in this class can have.
- Classes of large sets divide the shingles into more parts than two linked sets can have
  differences, and write one key per part. Its documents form an inverted list.

A class enumerates subsets as long as that costs less than the lists of its sets. Documents that
share a key meet the smallest of them in a star; inside a star, scanning the inverted lists of the
shingles gives exact intersections. Large stars are split into pairs of blocks. Only links that
join two groups leave a task, and equal sets are represented by one document, so neither many
copies nor many near copies multiply rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.components import connected_components
from hirescope.llm.idfilter import id_filter, id_slot, passed
from hirescope.llm.storage import saved
from hirescope.llm.words import mix, shingle_hashes, split_words, text_slices

PERCENT = 85
SHINGLE_WORDS = 4
LIST_COST = 4  # what a key of an inverted list costs, in keys of a subset: its overlaps are still to be counted
BLOCK = 1024


def size_classes(percent: int, largest: int) -> list[int]:
    """The smallest size of each class, up to and beyond `largest`."""
    lows = [1]
    while lows[-1] <= largest:
        lows.append(lows[-1] * 100 // percent + 1)
    return [*lows, lows[-1] * 100 // percent + 1]


def class_rule(lows: list[int], c: int, percent: int) -> tuple[int, int]:
    """(subset size, 0) where class c enumerates subsets, or (0, parts) where it keeps lists."""
    low, high = lows[c], lows[c + 1] - 1
    shared = -(-2 * low * percent // (100 + percent))
    most = high + high * 100 // percent
    differences = most * (100 - percent) // (100 + percent)
    parts = differences + 3 + differences // 16
    return (shared, 0) if comb(high, shared) <= LIST_COST * parts else (0, parts)


def set_keys(elements: np.ndarray, lows: list[int], percent: int) -> np.ndarray:
    """The keys of one set, for its own class and for links with the class below."""
    n = len(elements)
    own = int(np.searchsorted(lows, n, side="right")) - 1
    mixed, found = mix(elements + np.uint64(1)), []
    for c in (own, own - 1) if own else (own,):
        shared, parts = class_rule(lows, c, percent)
        seed = np.uint64((c + 1) * 0x9E3779B97F4A7C15 % 2**64)
        if shared:
            left_out = np.array(list(combinations(range(n), n - shared)), np.int64)
            found.append(mixed.sum(keepdims=True) - mixed[left_out].sum(axis=1, dtype=np.uint64) + seed)
            continue
        part = (elements % np.uint64(parts)).astype(np.int64)
        sums, sizes = np.zeros(parts, np.uint64), np.bincount(part, minlength=parts)
        np.add.at(sums, part, mixed)
        keys = mix(sums + np.arange(parts, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) + seed
        # Linked sets agree in `sure` parts or more. Only sets with as many empty parts can agree in nothing else.
        sure = parts - (lows[c + 1] - 1 + (lows[c + 1] - 1) * 100 // percent) * (100 - percent) // (100 + percent)
        found.append(keys if (sizes == 0).sum() >= sure else keys[sizes > 0])
    return mix(np.concatenate(found))


def document_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; A-Z count as a-z."""
    for texts in text_slices(column):
        split = split_words(texts, lower=True)
        for first, end in pairwise(split.bounds):
            yield np.unique(shingle_hashes(split.hashes[first:end], words))


def local_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (later, earlier) that connect the same sets as all links do, by scanning inverted lists."""
    sizes = np.array([len(s) for s in sets])
    elements, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(elements, kind="stable")
    holders = owners[order]
    _, places, counts = np.unique(elements[order], return_index=True, return_counts=True)
    which = np.empty(len(order), np.int64)
    which[order] = np.repeat(np.arange(len(places)), counts)
    root = np.arange(len(sets))
    found = []
    for i, own in enumerate(np.split(which, np.cumsum(sizes)[:-1])):
        own = own[counts[own] > 1]
        lengths = counts[own]
        if not len(own):
            continue
        ends = np.cumsum(lengths)
        scanned = holders[np.arange(ends[-1]) + np.repeat(places[own] - ends + lengths, lengths)]
        shared = np.bincount(scanned, minlength=len(sets))[:i]
        linked = np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[:i] - shared))
        _, firsts = np.unique(root[linked], return_index=True)
        for j in linked[firsts]:
            found.append((i, int(j)))
            root[root == root[i]] = root[j]
    return found


def jaccard_groups(docs: DataFrame, percent: int = PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest doc_id that links lead to, itself included.

    A text of fewer than `words` words is one shingle. Null texts and texts without words have no
    shingle and no link. Rows without doc_id are left out. Rows that repeat a doc_id are returned
    once each and share a component.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), mix(s).sum(), mix(s ^ np.uint64(0x5555555555555555)).sum()) for s in document_sets(batch.column(1), words)]
            sizes, first, second = (np.array(c) for c in zip(*sets, strict=True)) if sets else (np.zeros(0, np.int64),) * 3
            columns = [batch.column(0), pa.array(sizes, pa.int64()), *(pa.array(c.astype(np.uint64).view(np.int64)) for c in (first, second))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "first", "second"])

    sizes = saved(docs.mapInArrow(describe, "doc_id long, n_shingles long, first long, second long"), "sizes")
    lows = size_classes(percent, sizes.agg(F.max("n_shingles")).first()[0] or 1)
    alike = ("n_shingles", "first", "second")
    copies = sizes.where("n_shingles > 0").groupBy(*alike).agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last"))
    of_copies = sizes.join(copies.where("b < last"), [*alike]).select(F.col("doc_id").alias("a"), "b")

    def write_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                keys = [set_keys(s, lows, percent) if len(s) else s for s in document_sets(part.column(1), words)]
                ids = np.repeat(part.column(0).to_numpy(), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(ids)], ["key", "doc_id"])

    keys = docs.mapInArrow(write_keys, "key long, doc_id long")
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("star"), F.max("doc_id").alias("last")).where("star < last")
    # Saved, so that the join shuffles both sides anew and Spark can split the partition of a very common key.
    met = keys.join(saved(shared.select("key", "star"), "keys"), "key").select("star", "doc_id").distinct()
    # Of equal sets, the document with the smallest id stands for all; it is the smallest in its lists, too.
    of_copies = saved(of_copies, "copies")
    met = saved(met.join(of_copies.where("a <> b").select(F.col("a").alias("doc_id")), "doc_id", "left_anti"), "stars")
    wanted = id_filter(met)

    def write_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = passed(batch, wanted)
            for at in range(0, some.num_rows, 512):
                part = some.slice(at, 512)
                sets = pa.array([s.tobytes() for s in document_sets(part.column(1), words)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), sets], ["doc_id", "elements"])

    sets = docs.select("doc_id", "text", id_slot().alias("slot")).mapInArrow(write_sets, "doc_id long, elements binary")

    # Stars of up to BLOCK documents share tasks; a larger one is dealt into blocks, and each two blocks meet.
    counts = met.groupBy("star").agg(F.count(F.lit(1)).alias("members"))
    total = met.count()
    blocks = F.ceil(F.col("members") / BLOCK)
    mine = F.pmod(F.xxhash64("doc_id"), blocks)
    placed = met.join(counts, "star").select(
        "doc_id",
        F.when(blocks == 1, F.pmod(F.xxhash64("star"), F.lit(total * 4 // BLOCK + 1))).otherwise(F.col("star")).alias("place"),
        F.explode(
            F.when(blocks == 1, F.array(F.struct(F.lit(-1).cast("long").alias("i"), F.lit(-1).cast("long").alias("j")))).otherwise(
                F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.struct(F.least(mine, other).alias("i"), F.greatest(mine, other).alias("j")))
            )
        ).alias("pair"),
    )
    placed = placed.select("doc_id", "place", "pair.*").distinct()

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id")
        ids = group.doc_id.to_numpy()
        links = local_links([np.frombuffer(e, np.uint64) for e in group.elements], percent)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in links], columns=["a", "b"], dtype="int64")

    links = placed.join(sets, "doc_id").groupBy("place", "i", "j").applyInPandas(link, "a long, b long")
    components = connected_components(links.union(of_copies))
    return sizes.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
