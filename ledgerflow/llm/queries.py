"""One function per corpus job: (spark, root) -> DataFrame.

``root`` holds the tables as ``<name>.parquet``. Each job runs its operator
over the whole table and returns what a reader of the result needs: ids,
counts, and digests in place of long texts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.llm import (bpe, compression, language_model, mixing, neighbours, ngram_join as ngrams,
                            personal_data, quality, secrets, sharding, toxicity)
from ledgerflow.llm.text import whole_text, word_count

SHARDS = 16


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 3, 1, 2 in turn."""
    docs = _table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(docs, F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of each document, and its shard if one more were added."""
    text = whole_text(F.col("text"))
    tree = sharding.even_tree(SHARDS)
    docs = _table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.assign_shards(docs, tree).withColumn(
        "grown_shard", sharding.pick_shard(F.col("doc_id"), sharding.with_new_region(tree)))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "source")
    return quality.judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_common_words")


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Places of credentials in each document."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs)
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(secrets.describe(base), 256).alias("base_sha256"),
        secrets.describe(F.col("secrets")).alias("spans"))


def ngram_join(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return ngrams.link_documents(_table(spark, root, "documents"), size=4, percent=85)


def encode_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of each document, and digests of its ids and of the text they decode to."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return token_digests(bpe.encode_documents(docs, bpe.read_vocabulary()))


def token_digests(encoded: DataFrame, *more: str) -> DataFrame:
    """Counts and digests of encoded documents, with further columns of theirs."""
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), *more)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document; labels of a fifth of them are held out."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, root, "labels").where(~held_out)
    model = toxicity.learn_toxicity(docs.where(~held_out), labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.98 or more."""
    return neighbours.near_vectors(_table(spark, root, "embeddings"))


def score_language(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is by word counts and by an attention model; a seventh is held out."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(docs, held_out, bpe.read_vocabulary())


def compress_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """A four-byte code for each embedding, and how far the codes are off, also by label."""
    coded, books = compression.compress_vectors(_table(spark, root, "embeddings"))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry.cast("long"))), 2, "0"))
    books_sha256 = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(books_sha256).alias("codebooks_sha256"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Places of personal data in each document."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)
    base = F.filter("personal", lambda s: s["kind"].isin("email", "ip", "card", "phone"))
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(secrets.describe(base), 256).alias("base_sha256"),
        secrets.describe(F.col("personal")).alias("spans"))
