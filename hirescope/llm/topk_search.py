"""Exact top-k search by inner product: every query is scored against every row.

Vectors are sparse rows of (term, integer weight): term i is component i, its weight
floor(scale * x). Rows and queries are dealt into blocks of bounded size, and every block of
queries meets every block of rows in a task of its own. There, each term of a query adds its
weighted postings to a dense array with one score per row; the k best rows of the block are
selected by partition, and the blocks' selections are merged.

Vectors that are null or hold a null or non-finite component take no part; an empty vector
scores 0 with every row. A row is no candidate for a query with its own id. Ties go to the smaller
id. Scores are 64-bit integers and exact while they fit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

ROW_BLOCK = 4096
QUERY_BLOCK = 1024


def integer_weights(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component x, or null when the vector takes no part."""
    usable = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def best_rows(row_ids: np.ndarray, rows: list, queries: list, query_ids: np.ndarray, k: int) -> list[tuple]:
    """The k best rows for each query as (query_id, vec_id, score); row_ids ascend."""
    lengths = np.array([len(r) for r in rows], np.int64)
    terms = np.concatenate([np.arange(n) for n in lengths]) if len(rows) else np.zeros(0, np.int64)
    owners, weights = np.repeat(np.arange(len(rows)), lengths), np.concatenate(rows).astype(np.int64)
    kept = weights != 0
    order = np.argsort(terms[kept], kind="stable")
    terms, owners, weights = terms[kept][order], owners[kept][order], weights[kept][order]
    present, firsts = np.unique(terms, return_index=True)
    postings = dict(zip(present.tolist(), zip(np.split(owners, firsts[1:]), np.split(weights, firsts[1:])), strict=True)) if len(present) else {}
    found = []
    for query_id, query in zip(query_ids.tolist(), queries, strict=True):
        scores = np.zeros(len(rows), np.int64)
        for term in np.flatnonzero(query).tolist():
            if term in postings:
                holders, values = postings[term]
                if len(holders) == len(rows):
                    scores += query[term] * values
                else:
                    scores[holders] += query[term] * values
        others = np.flatnonzero(row_ids != query_id)
        if len(others) > k:
            of_others = scores[others]
            least = np.partition(of_others, len(others) - k)[len(others) - k]
            above = others[of_others > least]
            others = np.concatenate([above, others[of_others == least][: k - len(above)]])
        found += [(query_id, int(row_ids[i]), int(scores[i])) for i in others]
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other rows for each row that is_query selects."""
    usable = vectors.select(F.col("vec_id").cast("long"), integer_weights(F.col("embedding"), scale).alias("weights"), is_query.alias("asks"))
    usable = usable.where("vec_id is not null and weights is not null")
    sizes = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    row_blocks, query_blocks = -(-sizes[0] // ROW_BLOCK) or 1, -(-sizes[1] // QUERY_BLOCK) or 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = usable.select("vec_id", "weights", block(row_blocks).alias("row_block")).select("*", every(query_blocks).alias("query_block"))
    asked = usable.where("asks").select("vec_id", "weights", block(query_blocks).alias("query_block"))
    asked = asked.select("*", every(row_blocks).alias("row_block"))

    def search(queries: pd.DataFrame, block_rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(block_rows):
            block_rows = block_rows.sort_values("vec_id")
            found = best_rows(block_rows.vec_id.to_numpy(), list(block_rows.weights), list(queries.weights), queries.vec_id.to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    keys = ("query_block", "row_block")
    best = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
