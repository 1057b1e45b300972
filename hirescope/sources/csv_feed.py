"""Reading the scraped feed from headered CSV files, keeping file order."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.sources.feed import null_na_tokens
from hirescope.vocab import FEED_COLUMNS

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


class MissingColumns(ValueError):
    """A feed file lacks one of the required header names."""


def read_feed_csv(spark: SparkSession, files: Sequence[str], columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """The feed columns of every file, all strings, NA tokens null, plus `seq`: the line's
    position (1, 2, ...) over the files in name order.

    Columns are found by header name; a file missing one is an error. Files of any size are read
    in splits, so no task reads a whole one. The numbered rows are checkpointed.
    """
    headers: dict[tuple[str, ...], list[str]] = {}
    numbers = []
    for i, path in enumerate(sorted(files)):
        header = spark.read.options(**CSV_OPTIONS).csv(path)
        missing = [c for c in columns if c not in header.columns]
        if missing:
            raise MissingColumns(f"{path} lacks columns {missing}")
        headers.setdefault(tuple(header.columns), []).append(path)
        numbers += [(uri, i) for uri in header.inputFiles()]
    records = _records(spark, sorted(files), spark.createDataFrame(numbers, "_uri string, _file int")).checkpoint()
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "inferSchema", "encoding")}
    parts = []
    for names, paths in headers.items():
        # Plain names for the columns, as headers may hold any character.
        fields = F.from_csv("_record", ", ".join(f"c{i} string" for i in range(len(names))), options)
        same_header = [i for i, path in enumerate(sorted(files)) if path in paths]
        rows = records.where(F.col("_file").isin(same_header)).select("seq", fields.alias("_row"))
        parts.append(rows.select("seq", *[F.col(f"_row.c{names.index(c)}").alias(c) for c in columns]))
    return null_na_tokens(reduce(DataFrame.unionAll, parts), columns)


def _records(spark: SparkSession, files: Sequence[str], numbers: DataFrame) -> DataFrame:
    """(_file, seq, _record): the text of every record but the headers, numbered over all files.

    Quoted fields may hold line breaks, so a line starts a record only if an even number of quotes
    stands before it in its file. Quotes and records are counted inside every split for both cases;
    one small row per split then tells which case holds and how many records come before.
    """
    lines = spark.read.option("lineSep", "\n").text(list(files)).select(
        F.input_file_name().alias("_uri"),
        F.expr("input_file_block_start()").alias("_start"),
        F.monotonically_increasing_id().alias("_line"),
        F.col("value").alias("_text"),
    )
    lines = lines.join(F.broadcast(numbers), "_uri").drop("_uri")
    split = Window.partitionBy("_file", "_start").orderBy("_line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quotes = F.length("_text") - F.length(F.replace("_text", F.lit('"'), F.lit("")))
    filled = ~F.col("_text").isin("", "\r")
    lines = lines.withColumn("_quotes", quotes).withColumn("_odd", (F.sum("_quotes").over(split) - F.col("_quotes")) % 2)
    lines = lines.withColumns({f"_starts{odd}": F.count_if(filled & (F.col("_odd") == odd)).over(split) for odd in (0, 1)}).checkpoint()

    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    before_in_file = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        lines.groupBy("_file", "_start")
        .agg(F.sum("_quotes").alias("_n"), F.max("_starts0").alias("_n0"), F.max("_starts1").alias("_n1"))
        .withColumn("_open", F.coalesce(F.sum("_n").over(before_in_file), F.lit(0)) % 2)
        .withColumn("_before", F.coalesce(F.sum(F.when(F.col("_open") == 0, F.col("_n0")).otherwise(F.col("_n1"))).over(before), F.lit(0)))
        .withColumn("_header", F.min("_before").over(Window.partitionBy("_file")) + 1)
        .select("_file", "_start", "_open", "_before", "_header")
    )
    started = F.when(F.col("_open") == 0, F.col("_starts0")).otherwise(F.col("_starts1"))
    placed = lines.join(F.broadcast(splits), ["_file", "_start"]).withColumn("_place", F.col("_before") + started)
    # Every file has one header, which takes a place but no number.
    placed = placed.where(F.col("_place") > F.col("_header")).withColumn("seq", (F.col("_place") - F.col("_file") - 1).cast("long"))
    starts = F.col("_odd") == F.col("_open")
    whole = placed.where(starts & filled & (F.col("_quotes") % 2 == 0)).select("_file", "seq", F.col("_text").alias("_record"))
    pieces = placed.where(~starts | (F.col("_quotes") % 2 == 1)).groupBy("_file", "seq").agg(
        F.array_sort(F.collect_list(F.struct("_start", "_line", "_text"))).alias("_pieces")
    )
    joined = pieces.select("_file", "seq", F.array_join("_pieces._text", "\n").alias("_record"))
    return whole.unionByName(joined).withColumn("_record", F.regexp_replace("_record", "\r$", ""))


def write_feed_csv(df: DataFrame, path: str, files: int = 4, order: str = "ingest_seq", columns: Sequence[str] = FEED_COLUMNS) -> None:
    """Write feed rows as `files` headered CSV files, each a consecutive range of `order`;
    file names sort in that order. Nulls become empty fields."""
    (
        df.repartitionByRange(files, order)
        .sortWithinPartitions(order)
        .select(*columns)
        .write.mode("overwrite")
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k not in ("inferSchema", "mode", "multiLine")})
        .option("quoteAll", "false")
        .option("emptyValue", '""')
        .csv(path)
    )
