"""The feed as a stream: a landing folder that receives Parquet feed files, batch after batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope import schemas
from hirescope.session import checkpoint_root
from hirescope.sources.feed import null_na_tokens


def read_feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Stream the feed files of `landing` in arrival order, feed fields NA-nulled.

    Files are picked up whole, oldest first, `max_files_per_trigger` per micro-batch; with None, a
    micro-batch takes all files there are.
    """
    reader = spark.readStream.schema(schemas.RAW_POSTINGS)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return null_na_tokens(reader.parquet(landing))


def progress_path(spark: SparkSession, name: str) -> str:
    """Where a named streaming job keeps its progress, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/hirescope-streams/{name}"


def epoch_partition(sink: str, epoch: int) -> str:
    return f"{sink}/epoch={epoch}"


def read_epochs(spark: SparkSession, sink: str, schema, before: int | None = None) -> DataFrame:
    """Rows written by earlier micro-batches (all of them when `before` is None)."""
    from pyspark.errors import AnalysisException
    from pyspark.sql import functions as F
    from pyspark.sql.types import LongType, StructField, StructType

    tagged = StructType([*schema.fields, StructField("epoch", LongType())])
    try:
        df = spark.read.schema(tagged).parquet(sink)
    except AnalysisException:
        return spark.createDataFrame([], tagged)
    return df if before is None else df.where(F.col("epoch") < before)
