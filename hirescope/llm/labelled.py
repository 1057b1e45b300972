"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, column: str, rows_per_class: int) -> DataFrame:
    """(label, text) of at most rows_per_class documents with label 0 and as many with label 1.

    The sample is the same in every run: rows are taken in order of a hash of their id.
    """
    known = labels.select("doc_id", F.col(column).cast("int").alias("label")).where(~held_out(F.col("doc_id")))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = reduce(DataFrame.union, [known.where(F.col("label") == c).orderBy(*order).limit(rows_per_class) for c in (0, 1)])
    # At most 2 * rows_per_class pairs of numbers, hence small enough for every executor.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
