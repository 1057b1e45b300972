"""A filter of fixed size that spares most unneeded rows the way through a shuffle.

It lets every wanted id pass. The more ids are wanted, the more others pass, too; a join
afterwards removes them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 23


def id_slot() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS))


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bit map of 2 ** FILTER_BITS bits in which the bit of every given doc_id is set."""
    bits = ids.select(id_slot().alias("slot")).groupBy((F.col("slot") / 32).cast("long").alias("word"))
    words = bits.agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 32 as int))")).alias("bits")).toArrow()
    found = np.zeros(1 << FILTER_BITS - 5, np.uint32)
    found[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return found


def passed(batch: pa.RecordBatch, wanted: np.ndarray) -> pa.RecordBatch:
    """The rows of a batch whose `slot` is set: all wanted ones, and few others."""
    return batch.filter(_is_set(batch.column("slot"), wanted))


def _is_set(slots: pa.Array, wanted: np.ndarray) -> pa.Array:
    slots = slots.to_numpy(zero_copy_only=False)
    return pa.array((wanted[slots >> 5] >> (slots & 31).astype(np.uint32) & 1).astype(bool))


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose doc_id may be among ids, rows whose doc_id is not), without a shuffle of docs."""
    wanted = id_filter(ids)

    @F.arrow_udf("boolean")
    def is_set(slots: pa.Array) -> pa.Array:
        return _is_set(slots, wanted)

    may_be = F.coalesce(is_set(id_slot()), F.lit(False))
    return docs.where(may_be), docs.where(~may_be)
