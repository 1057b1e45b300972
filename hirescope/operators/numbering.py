"""Gap-free surrogate keys without a global single-partition sort.

A global row_number() over an unpartitioned window pulls every row into one task. Here rows
are first grouped into ordered buckets; the bucket sizes (one small row per bucket) give each
bucket its offset, and rows are numbered inside their own bucket in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of an ingest_seq bucket. A bucket holds at most this many keys whose first
# appearance falls in it, so a window partition never exceeds it.
DEFAULT_BUCKET_WIDTH = 1 << 20


def sequential_ids(
    df: DataFrame,
    order: Sequence[Column],
    buckets: Sequence[Column],
    id_col: str,
    start: Column | int = 0,
) -> DataFrame:
    """Add `id_col` = start + 1, 2, ... in the order of `order` (which must be unique per row).

    `buckets` must be monotone in `order`: every row of an earlier bucket sorts before every
    row of a later one.
    """
    names = [f"_b{i}" for i in range(len(buckets))]
    tagged = df.withColumns({n: b for n, b in zip(names, buckets)})
    sizes = tagged.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    # One row per non-empty bucket: the window runs over bucket counts, not over rows.
    running = Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*names, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*names).orderBy(*order)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(offsets, names)
        .withColumn(id_col, (start_col + F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop(*names, "_offset")
    )
