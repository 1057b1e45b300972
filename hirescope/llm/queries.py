"""The jobs of this package over a folder of tables: documents, labels, embeddings and pages."""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import bpe, clustering, divergence, fingerprints, jaccard_join, licenses, mixing, packing, passages, quality, topk_search, toxicity, warc
from hirescope.llm.labelled import held_out


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return topk_search.top_k(vectors, F.col("vec_id") % 50 == 0)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all texts and of an edited copy of each, with their likeness."""
    return fingerprints.compare_edits(_table(spark, data_dir, "documents"))


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and describe the records as read back."""
    return warc.archive_records(spark, _table(spark, data_dir, "pages"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all texts, with token counts and digests of both results."""
    return bpe.round_trip_digests(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all texts, learned from the labels that are not held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return _predictions(docs, quality.scorer(quality.fit(docs, labels)), quality.THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all texts, learned from the labels that are not held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return _predictions(docs, toxicity.scorer(toxicity.fit(docs, labels)), toxicity.THRESHOLD)


def _predictions(docs: DataFrame, scorer: Callable[[str], Column], threshold: float) -> DataFrame:
    scores = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), scorer("text").alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 on four-word shingles."""
    return jaccard_join.jaccard_groups(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that an earlier document has, too."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document for a mix in which small sources and languages have a larger share."""
    rates = mixing.mixed_sources(_table(spark, data_dir, "documents"))
    return rates.select("document.doc_id", "tokens", "posterior", "rate", "copies")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in all texts."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of all vectors, with their inertia."""
    return clustering.cluster_vectors(_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens, with a checksum of its ids."""

    @F.arrow_udf("long")
    def ids_crc32(token_ids: pa.Array) -> pa.Array:
        ids, ends = token_ids.flatten().to_numpy(), np.cumsum(token_ids.value_lengths().to_numpy())
        return pa.array([crc32(piece.astype("<u4")) for piece in np.split(ids, ends[:-1])], pa.int64())

    pieces = packing.pack_documents(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", ids_crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and each source's most typical terms."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))
