"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, root) and works on everything the stage before
it kept. All but the last return the columns of ``documents``. ``run`` writes
what each stage returns to the shared work folder and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.llm import bpe, mixing, ngram_join, quality, queries, secrets
from ledgerflow.llm.storage import stored
from ledgerflow.llm.text import word_count


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject, and lines common on their host from the others."""
    return quality.keep_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents linked by near-equal sets of five-word shingles, keep the one with the lowest id."""
    linked = ngram_join.link_documents(docs.select("doc_id", "text"), size=5, percent=80)
    copies = stored(linked.where("component_id < doc_id").select("doc_id"), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    found = secrets.find_secrets(docs)
    text = secrets.redacted(F.col("text"), F.col("secrets"))
    return (found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as the weight of its source asks for."""
    return mixing.repeat_documents(mixing.mix_sources(docs, word_count(F.col("text")))).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document of the mix, with digests to check them by."""
    encoded = bpe.encode_documents(docs.select("doc_id", "text"), bpe.read_vocabulary())
    return queries.token_digests(encoded, "token_ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", redact_secrets),
    ("source mix", mix_to_target_weights),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order, from the documents table to token ids."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
