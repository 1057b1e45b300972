"""Find passages that repeat across documents, exactly or with small changes, and remove them.

1. Every text is sampled for seeds: of PICKED_FROM consecutive runs of SEED_WORDS words, the one with
   the smallest hash. Two texts with PICKED_FROM + SEED_WORDS - 1 equal words in a row share a seed.
2. Every occurrence of a seed is matched with its first one, that in the smallest doc_id, so a
   passage shared by many documents costs one match per document. So is every pair of neighbouring
   seeds: a common phrase in an unrelated document hides the source of a seed, but not of the pair.
3. The matches of two documents are chained: both positions must increase, and words skipped cost
   score. A Fenwick tree over the positions in the earlier document finds the best predecessor.
4. Chains are aligned word by word, divided where the texts between two passages differ, and extended
   at both ends; at least `identity` of the words of each part must agree. Parts that touch form a
   passage, which must have at least min_words words.

Positions count words as separated by ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from hirescope.llm.idfilter import id_filter, id_slot, passed, split_by_ids
from hirescope.llm.storage import saved
from hirescope.llm.words import mix, shingle_hashes, split_words, text_slices

SEED_WORDS = 5
PICKED_FROM = 8  # of 50 words with 10 changed at random, 97 % still share a seed
SKIP_COST = 0.05  # per skipped word, in words of agreement
BLOCK_WORDS = 64
CHAINS_AT_ONCE = 256
COMMON_SHARE = 2000
PART_WORDS = 29  # what a part needs to count towards a passage with parts from several documents
MISMATCH = 3  # one differing word outweighs so many equal ones when an alignment is extended

PASSAGES = "doc_id long, first_word long, end_word long, source_id long, source_first long, source_end long, identity double"


def seed_places(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, positions) of the seeds of one text."""
    runs = shingle_hashes(words, SEED_WORDS) if len(words) >= SEED_WORDS else words[:0]
    if not len(runs):
        return runs, np.zeros(0, np.int64)
    width = min(PICKED_FROM, len(runs))
    least = np.lib.stride_tricks.sliding_window_view(runs, width).argmin(axis=1)
    places = np.unique(least + np.arange(len(least)))
    return runs[places], places


def read_seeds(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, doc_ids, positions) of packed seeds: every seed, and every pair of neighbouring seeds at the first one's place."""
    sizes = batch.column("n").to_numpy()
    rows = np.repeat(np.arange(len(batch)), sizes)
    seeds = np.frombuffer(b"".join(batch.column("seeds").to_pylist()), np.uint64)
    steps = np.concatenate([[0], np.cumsum(np.frombuffer(b"".join(batch.column("steps").to_pylist()), np.uint8), dtype=np.int64)])
    places = (steps[1:] - steps[np.cumsum(sizes) - sizes][rows]).astype(np.int32)
    ids = batch.column("doc_id").to_numpy()[rows]
    near = np.flatnonzero(rows[1:] == rows[:-1])
    pairs = mix(mix(seeds[near]) + seeds[near + 1])
    return np.concatenate([seeds, pairs]).view(np.int64), np.concatenate([ids, ids[near]]), np.concatenate([places, places[near]])


def seed_matches(packed: DataFrame) -> DataFrame:
    """(doc_id, source_id, place, source_place) of every seed or pair and its first occurrence, that in the smallest doc_id.

    Keys are dealt to tasks and sorted there, so a key's first row is its source. Keys with a share of 1 /
    COMMON_SHARE or more would overload a task. Such a key has that share in some batch, too, so counting per batch
    finds it. There are at most COMMON_SHARE, and their sources are sent to all tasks instead.
    """

    def count_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = np.unique(read_seeds(batch)[0], return_counts=True)
            common = counts * 2 * COMMON_SHARE >= counts.sum()
            yield pa.RecordBatch.from_arrays([pa.array(keys[common]), pa.array(counts[common])], ["seed", "n"])

    total = packed.agg(F.sum(2 * F.col("n") - 1)).first()[0] or 0
    counts = packed.mapInArrow(count_common, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
    common = np.sort(np.array([r[0] for r in counts.where(F.col("n") * (2 * COMMON_SHARE) >= total).collect()], np.int64))

    def find(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which keys are common, their positions in `common`)."""
        at = np.minimum(np.searchsorted(common, keys), max(len(common) - 1, 0))
        found = common[at] == keys if len(common) else np.zeros(len(keys), bool)
        return found, at[found]

    def first_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, places = read_seeds(batch)
            found, at = find(keys)
            ids, places = ids[found], places[found]
            order = np.lexsort((places, ids, at))
            present, firsts = np.unique(at[order], return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(ids[order][firsts]), pa.array(places[order][firsts])], ["i", "doc_id", "place"])

    firsts = packed.mapInArrow(first_common, "i long, doc_id long, place int").groupBy("i").agg(F.min(F.struct("doc_id", "place")).alias("first"))
    sources = np.array([(r[1][0], r[1][1]) for r in firsts.orderBy("i").collect()], np.int64).reshape(-1, 2)
    names = ["doc_id", "source_id", "place", "source_place"]

    def match_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, places = read_seeds(batch)
            found, at = find(keys)
            columns = ids[found], sources[at, 0], places[found], sources[at, 1].astype(np.int32)
            others = columns[0] != columns[1]
            yield pa.RecordBatch.from_arrays([pa.array(c[others]) for c in columns], names)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = read_seeds(batch)
            rare = ~find(columns[0])[0]
            yield pa.RecordBatch.from_arrays([pa.array(c[rare]) for c in columns], ["seed", "doc_id", "place"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((3, 0), np.int64)
        for batch in batches:
            # The row before this batch, with its source in place of itself, goes first.
            keys, ids, places = (np.concatenate([before, column.to_numpy()]) for before, column in zip(last, batch.columns, strict=True))
            if not len(keys):
                continue
            starts = np.concatenate([[True], keys[1:] != keys[:-1]])
            source = np.maximum.accumulate(np.where(starts, np.arange(len(keys)), 0))
            last = np.array([[keys[-1]], [ids[source[-1]]], [places[source[-1]]]])
            others = ids != ids[source]
            columns = ids, ids[source], places.astype(np.int32), places[source].astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(c[others]) for c in columns], names)

    kind = "doc_id long, source_id long, place int, source_place int"
    rare = packed.mapInArrow(deal, "seed long, doc_id long, place int").repartition("seed").sortWithinPartitions("seed", "doc_id", "place")
    return rare.mapInArrow(match, kind).union(packed.mapInArrow(match_common, kind))


def chains(places: np.ndarray, sources: np.ndarray) -> list[np.ndarray]:
    """Disjoint chains of matches, best first, each as ascending indexes; places ascend."""
    ranks = np.searchsorted(np.unique(sources), sources) + 1
    tree = [(-np.inf, -1)] * (int(ranks.max()) + 1)
    scores, back = np.empty(len(places)), np.full(len(places), -1)
    at = 0
    while at < len(places):
        end = int(np.searchsorted(places, places[at], side="right"))
        for i in range(at, end):
            best, r = (-np.inf, -1), int(ranks[i]) - 1
            while r > 0:
                best = max(best, tree[r])
                r -= r & -r
            gained = best[0] - SKIP_COST * (places[i] + sources[i])
            scores[i] = SEED_WORDS + max(gained, 0.0)
            back[i] = best[1] if gained > 0 else -1
        for i in range(at, end):
            entry, r = (scores[i] + SKIP_COST * (places[i] + sources[i]), i), int(ranks[i])
            while r < len(tree):
                tree[r] = max(tree[r], entry)
                r += r & -r
        at = end
    used, found = np.zeros(len(places), bool), []
    for i in np.argsort(-scores, kind="stable"):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = back[i]
        if chain:
            found.append(np.array(chain[::-1]))
    return found


def is_one_chain(places: np.ndarray, sources: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each group of matches, whether `chains` surely joins all: both positions rise, and every gap costs less than a match adds."""
    if not len(starts):
        return np.zeros(0, bool)
    steps = np.diff(places.astype(np.int64)), np.diff(sources.astype(np.int64))
    joined = np.concatenate([[True], (steps[0] > 0) & (steps[1] > 0) & (SKIP_COST * (steps[0] + steps[1]) < SEED_WORDS)])
    joined[starts] = True
    return np.logical_and.reduceat(joined, starts)


def _reach(equal: np.ndarray, cost: float) -> int:
    """How many words to take from the start so that agreement outweighs differences most."""
    gains = np.cumsum(np.where(equal, 1, -cost))
    return int(gains.argmax()) + 1 if len(gains) and gains.max() > 0 else 0


def _widened(before: np.ndarray, after: np.ndarray, length: int, same: int, min_words: int, identity: float) -> tuple[int, int]:
    """The fewest words to add before and after a short part, up to an equal word, that make it a passage."""
    before, after = before[:min_words], after[:min_words]
    if same + np.count_nonzero(before) + np.count_nonzero(after) < identity * min_words:
        return 0, 0
    left, right = (np.concatenate([[0], np.flatnonzero(side) + 1]) for side in (before, after))
    sizes = length + left[:, None] + right
    shared = same + np.arange(len(left))[:, None] + np.arange(len(right))
    fits = (sizes >= min_words) & (shared >= identity * sizes)
    i, j = np.unravel_index(np.where(fits, sizes, 1 << 40).argmin(), fits.shape)
    return (int(left[i]), int(right[j])) if fits[i, j] else (0, 0)


def agreement(words: np.ndarray, source: np.ndarray, places: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """How many words are equal from each match of a chain to the next one."""
    equal = np.zeros(len(places) - 1, np.int64)
    steps = zip(places[:-1].tolist(), places[1:].tolist(), sources[:-1].tolist(), sources[1:].tolist(), strict=True)
    for i, (at, place, s_at, s_place) in enumerate(steps):
        short = min(place - at, s_place - s_at)
        head = words[at : at + short] == source[s_at : s_at + short]
        if place - at == s_place - s_at:
            equal[i] = np.count_nonzero(head)
        else:  # words were inserted or deleted: equal ones up to the best point, then from the other side
            tail = words[place - short : place] == source[s_place - short : s_place]
            sums = np.concatenate([[0], np.cumsum(head)]) + np.concatenate([np.cumsum(tail[::-1])[::-1], [0]])
            equal[i] = sums.max()
    return equal


def longest_stretch(places: np.ndarray, gains: np.ndarray, allowance: float) -> tuple[int, int]:
    """The widest run of matches, end excluded, whose steps gain -allowance or more in sum."""
    sums = np.concatenate([[0.0], np.cumsum(gains)])
    starts = np.searchsorted(-np.minimum.accumulate(sums), -(sums + allowance))
    last = int((places - places[starts]).argmax())
    return int(starts[last]), last + 1


def align(
    words: np.ndarray, source: np.ndarray, places: np.ndarray, sources: np.ndarray, min_words: int, identity: float
) -> list[tuple[int, int, int, int, float]]:
    """Align two texts along a chain: (first, end, source first, source end, share of equal words) of each part.

    A part is the longest stretch with enough equal words; what lies before and after it is judged
    by itself. Where more words in a row differ than min_words words may, a part is divided if both
    sides are passages of their own, so that a text between two passages belongs to neither.
    """
    equal = agreement(words, source, places, sources)
    lengths = np.maximum(np.diff(places), np.diff(sources))
    gains, differing = equal - identity * lengths, lengths - equal
    strict = identity / max(1 - identity, 1e-9)  # extended at this cost, a part keeps its identity

    def part(a: int, b: int, cost: float = MISMATCH) -> tuple[int, int, int, int, float]:
        """Matches a to b - 1, extended at both ends as far as the next match of the chain."""
        low, s_low = (int(places[a - 1]), int(sources[a - 1])) if a else (0, 0)
        high, s_high = (int(places[b]), int(sources[b])) if b < len(places) else (len(words), len(source))
        first, s_first, at, s_at = int(places[a]), int(sources[a]), int(places[b - 1]), int(sources[b - 1])
        room = min(first - low, s_first - s_low)
        before = (words[first - room : first] == source[s_first - room : s_first])[::-1]
        room = min(high - at, s_high - s_at)
        after = words[at : at + room] == source[s_at : s_at + room]
        more, rest = _reach(before, cost), _reach(after, cost)
        inside = int(equal[a : b - 1].sum())
        same = inside + np.count_nonzero(before[:more]) + np.count_nonzero(after[:rest])
        length = max(at - first, s_at - s_first) + more + rest
        if length < min_words:  # changed words near its ends must not make a passage too short
            wider = _widened(before[more:], after[rest:], length, same, min_words, identity)
            more, rest = more + wider[0], rest + wider[1]
            same = inside + np.count_nonzero(before[:more]) + np.count_nonzero(after[:rest])
        first, s_first, end, s_end = first - more, s_first - more, at + rest, s_at + rest
        share = same / max(end - first, s_end - s_first, 1)
        return part(a, b, strict) if share < identity and cost < strict else (first, end, s_first, s_end, share)

    passes = lambda p: p[1] - p[0] >= min_words and p[4] >= identity
    found, ranges = [], [(0, len(places))]
    while ranges:
        a, b = ranges.pop()
        whole = part(a, b)
        if whole[4] < identity and b - a > 1:
            first, end = longest_stretch(places[a:b], gains[a : b - 1], SEED_WORDS * (1 - identity))
            inner = (a + first, a + end) if end - first < b - a else (a, b - 1)
            if inner[1] - inner[0] > 1:
                ranges += [r for r in ((a, inner[0]), inner, (inner[1], b)) if r[0] < r[1]]
            else:
                found += [part(i, i + 1) for i in range(a, b)]
            continue
        cuts = a + 1 + np.flatnonzero(differing[a : b - 1] > min_words * (1 - identity))
        cut = next((c for c in cuts.tolist() if passes(part(a, c)) and passes(part(c, b))), None)
        if cut is None:
            found.append(whole)
        else:
            ranges += [(a, cut), (cut, b)]
    return [p for p in found if p[1] - p[0] >= min(PART_WORDS, min_words) and p[4] >= identity]


def _parts(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The lists of a column of numbers."""
    values, offsets = column.values.to_numpy(), column.offsets.to_pylist()
    return (values[a:b] for a, b in zip(offsets, offsets[1:], strict=False))


def _windows(column: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
    """(position of the first word, words) of side 0 and side 1 of every row, from its sorted blocks.

    If a doc_id has several texts, the first of the blocks with the same number counts.
    """
    rows = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())
    sides, numbers, words = column.flatten().flatten()
    sides, numbers = 2 * rows + sides.to_numpy(), numbers.to_numpy()
    new = np.ones(len(rows), bool)
    new[1:] = (sides[1:] != sides[:-1]) | (numbers[1:] != numbers[:-1])
    if not new.all():
        sides, numbers, words = sides[new], numbers[new], words.filter(pa.array(new))
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(words).to_numpy() // 2)])
    data = np.frombuffer(b"".join(words.to_pylist()), np.uint16)
    bounds = np.searchsorted(sides, np.arange(2 * len(column) + 1)).tolist()
    for a, b in zip(bounds, bounds[1:], strict=False):
        yield int(numbers[a]) * BLOCK_WORDS, data[ends[a] : ends[b]]


def repeated_passages(docs: DataFrame, min_words: int = 50, identity: float = 0.8) -> DataFrame:
    """Passages of a document that an earlier one (by doc_id) has, too.

    Returns doc_id, first_word, end_word, source_id, source_first, source_end and identity, with
    positions counted in words and ends excluded. Null texts have no passage. Rows without doc_id,
    and repetitions within one document, are not considered.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")

    def write_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words = split_words(texts, lower=True)
                found = [seed_places(words.hashes[a:b]) for a, b in zip(words.bounds, words.bounds[1:], strict=False)]
                rows = [i for i, (seeds, _) in enumerate(found) if len(seeds)]
                seeds = [found[i][0].tobytes() for i in rows]
                steps = [np.diff(found[i][1], prepend=0).astype(np.uint8).tobytes() for i in rows]  # PICKED_FROM at most
                ids = batch.column(0).slice(texts.first, len(texts)).take(pa.array(rows, pa.int64()))
                sizes = pa.array([len(found[i][0]) for i in rows], pa.int64())
                yield pa.RecordBatch.from_arrays([ids, sizes, pa.array(seeds, pa.binary()), pa.array(steps, pa.binary())], ["doc_id", "n", "seeds", "steps"])

    # Saved, as finding the seeds costs more than reading them again.
    packed = saved(docs.mapInArrow(write_seeds, "doc_id long, n long, seeds binary, steps binary"), "seeds")
    # Dealt out before they are collected, since rows are smaller than lists of one or two.
    matches = seed_matches(packed).repartition("doc_id", "source_id")
    pairs = matches.groupBy("doc_id", "source_id").agg(F.sort_array(F.collect_set(F.struct("place", "source_place"))).alias("matches"))

    def write_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("matches").value_lengths().to_numpy()
            places, sources = (side.to_numpy() for side in batch.column("matches").flatten().flatten())
            ends = np.cumsum(sizes, dtype=np.int64)
            whole = is_one_chain(places, sources, ends - sizes)
            found = [(i, ends[i] - sizes[i] + np.arange(sizes[i])) for i in np.flatnonzero(whole).tolist()]
            for i in np.flatnonzero(~whole).tolist():
                some = slice(ends[i] - sizes[i], ends[i])
                found += [(i, some.start + chain) for chain in chains(places[some], sources[some])]
            rows = pa.array([i for i, _ in found], pa.int64())
            order = np.concatenate([np.zeros(0, np.int64), *(chain for _, chain in found)])
            bounds = pa.array(np.cumsum([0, *(len(chain) for _, chain in found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(side[order])) for side in (places, sources)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), *lists], ["doc_id", "source_id", "places", "sources"])

    chained = saved(pairs.mapInArrow(write_chains, "doc_id long, source_id long, places array<int>, sources array<int>"), "chains")

    # Both texts are fetched as blocks of word hashes, as far as a passage around the chain can reach.
    wanted = id_filter(chained.select("doc_id").union(chained.select("source_id")))

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = passed(batch, wanted)
            for texts in text_slices(some.column(1)):
                words = split_words(texts, lower=True)
                # 16 bits are enough next to a shared seed: one of 65,536 differing words counts as equal.
                short = (words.hashes >> np.uint64(48)).astype(np.uint16)
                rows = [
                    (some.column(0)[texts.first + i].as_py(), k, short[at : min(at + BLOCK_WORDS, words.bounds[i + 1])].tobytes())
                    for i in range(len(texts))
                    for k, at in enumerate(range(words.bounds[i], words.bounds[i + 1], BLOCK_WORDS))
                ]
                types = [pa.int64(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], ["id", "block", "words"])

    blocks = docs.select("doc_id", "text", id_slot().alias("slot")).mapInArrow(write_blocks, "id long, block int, words binary")
    margin = max(min_words, PICKED_FROM + SEED_WORDS)  # the only seed of a changed passage can be at either end
    reach = lambda side: F.explode(
        F.sequence(
            F.floor(F.greatest(F.element_at(side, 1) - margin, F.lit(0)) / BLOCK_WORDS).cast("int"),
            F.floor((F.element_at(side, -1) + margin) / BLOCK_WORDS).cast("int"),
        )
    )
    # A seed and its pair can lead to two places of the source, hence both starts.
    chain = ("doc_id", "source_id", "start", "source_start")
    keyed = chained.withColumn("start", F.element_at("places", 1)).withColumn("source_start", F.element_at("sources", 1))
    asked = keyed.select(*chain, F.lit(0).alias("side"), F.col("doc_id").alias("id"), reach("places").alias("block")).union(
        keyed.select(*chain, F.lit(1).alias("side"), F.col("source_id").alias("id"), reach("sources").alias("block"))
    )
    fetched = asked.join(blocks, ["id", "block"]).groupBy(*chain).agg(F.sort_array(F.collect_list(F.struct("side", "block", "words"))).alias("blocks"))

    def write_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f.split()[0], pa.float64() if f.endswith("double") else pa.int64()) for f in PASSAGES.split(", ")])
        # A few rows at a time: chains of long texts have many blocks.
        for batch in (whole.slice(at, CHAINS_AT_ONCE) for whole in batches for at in range(0, len(whole), CHAINS_AT_ONCE)):
            doc_ids, source_ids, places, sources, blocks = batch.columns
            windows = _windows(blocks)
            matched = zip(_parts(places), _parts(sources), strict=True)
            rows = []
            for doc_id, source_id, (own, other) in zip(doc_ids.to_pylist(), source_ids.to_pylist(), matched, strict=True):
                (start, words), (s_start, s_words) = next(windows), next(windows)
                for first, end, s_first, s_end, same in align(words, s_words, own - start, other - s_start, min_words, identity):
                    rows.append((doc_id, first + start, end + start, source_id, s_first + s_start, s_end + s_start, same))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)

    found = fetched.join(keyed, [*chain]).select("doc_id", "source_id", "places", "sources", "blocks").mapInArrow(write_passages, PASSAGES)

    # Parts of a passage can have different first documents. What touches or overlaps counts as one passage.
    in_order = Window.partitionBy("doc_id").orderBy("first_word", "end_word", "source_id", "source_first")
    reached = F.max("end_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first_word") > reached, F.lit(True)).cast("long")
    joined = found.withColumn("opens", opens).withColumn("passage", F.sum("opens").over(in_order))
    whole = Window.partitionBy("doc_id", "passage")
    length = F.max("end_word").over(whole) - F.min("first_word").over(whole)
    return joined.withColumn("length", length).where(F.col("length") >= min_words).select(*found.columns)


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """docs with the given passages cut out of `text`, and n_chars, if present, counted anew.

    The first document that has a passage keeps it. Rows are never dropped: a document that is
    nothing but repeated passages stays with an empty text.
    """
    spans = passages.groupBy(F.col("doc_id").alias("cut_id")).agg(F.collect_list(F.struct("first_word", "end_word")).alias("spans"))

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([t if s is None else _cut(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist(), strict=True)], pa.string())

    some, others = split_by_ids(docs, spans.select(F.col("cut_id").alias("doc_id")))
    changed = some.join(spans, F.col("doc_id") == F.col("cut_id"), "left").withColumn("text", cut("text", "spans"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns).union(others)


def _cut(text: str, spans: list[dict]) -> str:
    (texts,) = text_slices(pa.array([text]), 1 << 40)
    words = split_words(texts)
    keep = np.ones(len(texts.data), bool)
    for span in spans:
        first, end = span["first_word"], span["end_word"]
        keep[words.starts[first] : words.starts[end] if end < len(words.starts) else len(keep)] = False
    return texts.data[keep].tobytes().decode()
