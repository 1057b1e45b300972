"""The postings that fit each job seeker's skills best, by the Jaccard similarity of both skill sets.

Seekers with the same skills get the same postings, and of postings with the same skills only the k
newest can ever be recommended. So distinct skill sets are compared, not people with postings. Sets are
bit masks over the warehouse's skill names (64 at most) and are compared in blocks: for each seeker set,
sets of the posting side are visited by size, best possible similarity first, until no other size can
reach the k best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.operators.pairs import skill_sets

SETS_PER_BLOCK = 1 << 15


def _mask(names: Column, vocabulary: list[str]) -> Column:
    """The bit mask of the names that the vocabulary has."""
    bits = [F.when(F.array_contains(names, name), F.shiftleft(F.lit(1).cast("long"), i)).otherwise(0) for i, name in enumerate(vocabulary)]
    return sum(bits, F.lit(0).cast("long"))


def best_sets(held: np.ndarray, sizes: np.ndarray, masks: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(seeker set, posting set, names in both) of every pair that can give one of the k best postings.

    sizes counts all names of a seeker set, unknown ones included; counts has the postings per posting
    set, k at most. Pairs as good as the k-th best stay, since dates decide among them.
    """
    needed = np.bitwise_count(masks)
    by_size = {int(n): np.flatnonzero(needed == n) for n in np.unique(needed) if n}
    pairs = [(np.zeros(0, np.int64),) * 3]
    for i, (mask, size) in enumerate(zip(held, sizes.tolist(), strict=True)):
        most = int(np.bitwise_count(mask))
        # With n names on the posting side, at most min(n, most) are in both.
        bound = {n: min(n, most) / (n + size - min(n, most)) for n in by_size} if most else {}
        found, shared, score = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.zeros(0)
        least = 0.0
        for n in sorted(bound, key=bound.get, reverse=True):
            if bound[n] < least:
                break
            both = np.bitwise_count(masks[by_size[n]] & mask).astype(np.int64)
            hits = both > 0
            found.append(by_size[n][hits])
            shared.append(both[hits])
            score = np.concatenate([score, both[hits] / (n + size - both[hits])])
            order = np.argsort(-score, kind="stable")
            enough = np.searchsorted(np.cumsum(counts[np.concatenate(found)][order]), k)
            least = score[order[enough]] if enough < len(order) else 0.0
        kept = score >= least
        pairs.append((np.full(int(kept.sum()), i), np.concatenate(found)[kept], np.concatenate(shared)[kept]))
    return tuple(np.concatenate(column) for column in zip(*pairs, strict=True))


def recommend_postings(latest: DataFrame, postings: DataFrame, posting_skills: DataFrame, skills: DataFrame, k: int = 10) -> DataFrame:
    """(seeker_id, match_rank, posting_id, match_score): up to k postings per seeker.

    match_score = names in both sets / names in either; a seeker's unknown names count in the
    latter. Ties go to the newest posted_date, undated ones last, then to the smaller posting_id.
    Postings that share no name are never recommended.
    """
    names = sorted(r[0] for r in skills.select("skill_name").collect())
    seekers = latest.select("seeker_id", _mask(F.col("skills"), names).alias("held"), F.size("skills").cast("long").alias("n_held")).where("held <> 0")
    newest_first = [F.col("posted_date").desc_nulls_last(), F.col("posting_id")]
    sets = skill_sets(posting_skills, skills).select("posting_id", _mask(F.col("skill_names"), names).alias("needed"))
    dated = sets.join(postings.select("posting_id", "posted_date"), "posting_id")
    newest = dated.withColumn("place", F.row_number().over(Window.partitionBy("needed").orderBy(*newest_first))).where(F.col("place") <= k).checkpoint()

    seeker_sets, posting_sets = seekers.select("held", "n_held").distinct().checkpoint(), newest.groupBy("needed").agg(F.count(F.lit(1)).alias("n"))
    blocks = [-(-sets_.count() // SETS_PER_BLOCK) or 1 for sets_ in (seeker_sets, posting_sets)]
    block = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = seeker_sets.select("*", block("held", blocks[0]).alias("a")).select("*", every(blocks[1]).alias("b"))
    offered = posting_sets.select("*", block("needed", blocks[1]).alias("b")).select("*", every(blocks[0]).alias("a"))

    def compare(asks: pd.DataFrame, offers: pd.DataFrame) -> pd.DataFrame:
        i, j, both = best_sets(asks.held.to_numpy(), asks.n_held.to_numpy(), offers.needed.to_numpy(), offers.n.to_numpy(), k)
        return pd.DataFrame({"held": asks.held.to_numpy()[i], "n_held": asks.n_held.to_numpy()[i], "needed": offers.needed.to_numpy()[j], "both": both})

    pairs = asking.groupBy("a", "b").cogroup(offered.groupBy("a", "b")).applyInPandas(compare, "held long, n_held long, needed long, both long")
    score = F.col("both") / (F.col("n_held") + F.bit_count("needed") - F.col("both"))
    ranked = Window.partitionBy("held", "n_held").orderBy(F.desc("match_score"), *newest_first)
    best = pairs.withColumn("match_score", score).join(newest, "needed").withColumn("match_rank", F.row_number().over(ranked)).where(F.col("match_rank") <= k)
    return seekers.join(best, ["held", "n_held"]).select("seeker_id", "match_rank", "posting_id", "match_score")
