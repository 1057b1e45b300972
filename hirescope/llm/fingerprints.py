"""Order-independent document fingerprints that follow insertions and deletions.

A fingerprint is a vector of LANES counters. Every paragraph is hashed to one +1 or -1 per
counter, and a text's fingerprint is the sum of its paragraphs' vectors modulo 2 ** 16:

- equal texts, and texts with the same paragraphs in another order, have equal fingerprints;
- `combine` adds or removes paragraphs without the rest of the text;
- the cosine of two fingerprints estimates how much of their paragraphs two texts share.

A paragraph is a line. Long lines count as one paragraph per PIECE_CHARS characters, so an edit
changes little of the fingerprint of a text without line breaks. Empty and null texts have no
paragraph: all counters are zero.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANES = 256
PIECE_CHARS = 40

COMPARISON = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def paragraphs(text: str) -> list[str]:
    """The lines of a text; what follows the first piece of a long line is marked by a line feed."""
    pieces = []
    for line in text.split("\n") if text else ():
        pieces.append(line[:PIECE_CHARS])
        pieces += ["\n" + line[at : at + PIECE_CHARS] for at in range(PIECE_CHARS, len(line), PIECE_CHARS)]
    return pieces


def fingerprint(text: str | None) -> np.ndarray:
    """The sum of the paragraph vectors, as LANES counters modulo 2 ** 16."""
    pieces = paragraphs(text or "")
    if not pieces:
        return np.zeros(LANES, np.int16)
    digests = b"".join([blake2b(p.encode(), digest_size=LANES // 8).digest() for p in pieces])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, LANES // 8), axis=1)
    return (2 * bits.sum(axis=0, dtype=np.int64) - len(pieces)).astype(np.int16)


def combine(whole: np.ndarray, inserted: np.ndarray | None = None, deleted: np.ndarray | None = None) -> np.ndarray:
    """The fingerprint after inserting and deleting paragraphs with the given fingerprints."""
    for part, sign in ((inserted, 1), (deleted, -1)):
        if part is not None:
            whole = (whole.astype(np.int64) + sign * part.astype(np.int64)).astype(np.int16)
    return whole


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common paragraphs, 0 to 1: the cosine of the counters, 1 for equal ones."""
    if np.array_equal(a, b):
        return 1.0
    x, y = a.astype(np.float64), b.astype(np.float64)
    size = np.sqrt((x @ x) * (y @ y))
    return float(np.clip(x @ y / size, 0.0, 1.0)) if size else 0.0


def encoded(counters: np.ndarray) -> str:
    return base64.b64encode(counters.astype("<i2").tobytes()).decode()


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every row of docs; the fingerprint in base64."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [encoded(fingerprint(text)) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.string())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint string")


def rows_with_next(docs: DataFrame) -> DataFrame:
    """Deal documents out in doc_id order so that every row meets its successor in one partition.

    Returns (run, borrowed, doc_id, text), sorted by it within partitions. A run is a range of
    ids; it ends with a borrowed copy of the first row of the following run, the last run with
    that of the first. The driver sees one id per run.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.unique(docs.approxQuantile("doc_id", [i / runs for i in range(1, runs)], 0.1 / runs)) if runs > 1 else []

    @F.pandas_udf("int")
    def run_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(np.float64), side="right").astype(np.int32))

    firsts = sorted(docs.select("doc_id", run_of("doc_id").alias("run")).groupBy("run").agg(F.min("doc_id")).collect())
    lenders = spark.createDataFrame(
        [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)], "doc_id long, borrower int"
    )
    own = F.struct(run_of("doc_id").alias("run"), F.lit(False).alias("borrowed"))
    lent = F.struct(F.col("borrower").alias("run"), F.lit(True).alias("borrowed"))
    return (
        docs.join(F.broadcast(lenders), "doc_id", "left")
        .withColumn("own", own)
        .select(F.explode(F.when(F.col("borrower").isNull(), F.array("own")).otherwise(F.array(F.col("own"), lent))).alias("place"), "doc_id", "text")
        .select("place.*", "doc_id", "text")
        .repartition(runs, "run")
        .sortWithinPartitions("run", "borrowed", "doc_id", "text")
    )


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy, and rate how alike they are.

    The edit replaces the last floor(n_chars / 2) characters by the first as many of the next
    document in doc_id order (the first document follows the last). near_edited and near_next
    are the likeness of a text's fingerprint to those of its edited copy and of the next text.
    Null texts count as empty, and a null doc_id comes before all others. Rows with equal ids
    follow each other in text order. A table of one row is its own successor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = []
            for place, borrowed, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if before and before[0] == place:
                    if not before[1]:
                        rows.append(_compared(*before[2:], text, mark := fingerprint(text)))
                    elif borrowed:  # more rows with the lent id: the first of them is the successor
                        continue
                else:
                    mark = fingerprint(text)
                before = (place, borrowed, doc_id, text, mark)
            names = [f.split()[0] for f in COMPARISON.split(", ")]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], _COMPARISON_ARROW)

    return rows_with_next(docs).mapInArrow(run, COMPARISON)


_COMPARISON_ARROW = pa.schema(
    [(name, {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[kind]) for name, kind in (f.split() for f in COMPARISON.split(", "))]
)


def _compared(doc_id: int, text: str, mark: np.ndarray, after: str, next_mark: np.ndarray) -> tuple:
    half = len(text) // 2
    edited = text[: len(text) - half] + after[:half]
    changed = fingerprint(edited)
    return (
        None if doc_id == -(2**63) else doc_id,
        len(text),
        sha256(edited.encode()).hexdigest(),
        encoded(mark),
        encoded(changed),
        likeness(mark, changed),
        likeness(mark, next_mark),
    )
