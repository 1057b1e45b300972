"""Turn raw documents into tokens for training, stage by stage.

Every stage takes (spark, docs, data_dir) and returns a DataFrame. Its result is written as
Parquet before the next stage reads it. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import bpe, jaccard_join, mixing, passages, toxicity
from hirescope.llm.idfilter import split_by_ids
from hirescope.llm.storage import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier, fitted on the labelled ones, finds toxic."""
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(toxicity.scorer(model)("text") < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that shares 80 % of its five-word shingles."""
    groups = saved(jaccard_join.jaccard_groups(docs, percent=80, words=5), "groups")
    others = groups.where("doc_id <> component_id").select("doc_id")
    some, rest = split_by_ids(docs, others)
    return some.join(others, "doc_id", "left_anti").select(*docs.columns).union(rest)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, too."""
    return passages.without_passages(docs, saved(passages.repeated_passages(docs), "passages"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources and languages, so that these have a larger share of all words."""
    rates = mixing.mixed_sources(docs)
    return rates.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
