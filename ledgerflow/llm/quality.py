"""Quality rules for documents, with lines that are common on their host.

Some rules look at one text: its length and how much of it repeats. The other
rule looks across documents: a line that many documents of a host show is the
host's furniture, not the document's own text. Such lines are removed, and a
document that loses most of its words with them is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.text import WORD, whole_text, words

SYMBOLS = r"[#*$%&|<>]"


def _has_words(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\n\x0b\f\r")) != ""


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, n: total + n)


def text_features(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    n_repeat_words counts the words inside three-word windows that occur at
    least twice in the text. Windows are compared by 64-bit hashes: sorted
    with their places, equal windows stand side by side.
    """
    word = F.col("_words")
    lines = F.filter(F.split(whole_text(F.col("text")), "\n", -1), _has_words)
    window_hash = lambda i: F.xxhash64(F.get(word, i), F.get(word, i + 1), F.get(word, i + 2))
    pair = lambda j: F.get(F.col("_sorted"), j)["hash"]
    out = (
        docs
        .withColumns({"_words": words(F.col("text")), "_lines": lines})
        .withColumn("n_words", F.size(word).cast("long"))
        .withColumn("_windows", F.when(F.size(word) > 2, F.transform(
            F.sequence(F.lit(0), F.size(word) - 3), window_hash)).otherwise(F.array().cast("array<bigint>")))
        .withColumn("_sorted", F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
        .withColumn("_repeats", F.sort_array(F.transform(
            F.filter("_sorted", lambda w, j: (w["hash"] == pair(j + 1)) | ((j > 0) & (w["hash"] == pair(j - 1)))
                     .eqNullSafe(True)),
            lambda w: w["at"])))
        .withColumns({
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(whole_text(F.col("text")), F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            # each window adds the words up to the next repeated window, three at most
            "n_repeat_words": F.coalesce(_array_sum(F.transform("_repeats", lambda at, j: F.least(
                F.lit(3), F.coalesce(F.get(F.col("_repeats"), j + 1) - at, F.lit(3))))), F.lit(0)).cast("long"),
        }))
    return (out.withColumn("base_failed", (F.col("n_words") < 50)
                           | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
            .drop("_words", "_lines", "_windows", "_sorted", "_repeats"))


def _line_hashes(text: Column) -> Column:
    """A hash for each line of a text in order; letter case and blanks around it make no difference."""
    return F.transform(F.split(whole_text(text), "\n", -1), lambda line: F.when(
        _has_words(line), F.xxhash64(F.lower(F.trim(line)))))


def common_lines(lines: DataFrame, hosts: DataFrame, min_documents: int, min_share: float) -> DataFrame:
    """The lines (host, line) above both limits on their host; ``hosts`` counts its documents.

    Copies must not make their own text look like furniture, nor hide that of
    other pages, so documents with the same lines count once on both sides:
    ``_others`` is a hash over the whole set of a document's other lines.
    """
    shown = (lines.select("host", "line", "_others").distinct()
             .groupBy("host", "line").agg(F.count("*").alias("shown_by"))
             .where(F.col("shown_by") > min_documents))
    limit = F.col("shown_by") > F.lit(min_share) * F.col("documents")
    renamed = hosts.withColumnRenamed("host", "_host")
    return (shown.join(renamed, F.col("host").eqNullSafe(F.col("_host")))
            .where(limit).select("host", "line"))


def judge_documents(docs: DataFrame, min_documents: int = 20, min_share: float = 0.02,
                    max_removed: float = 0.5) -> DataFrame:
    """Add the text features, ``n_common_words`` and ``kept`` to documents.

    ``docs`` needs doc_id, text and source, which names the host (documents
    without one share a host). ``kept`` is false for documents that fail a
    rule on their own text, or of whose words more than ``max_removed`` stand
    in lines shown by more than ``min_documents`` documents and more than
    ``min_share`` of their host. ``clean_text`` is the text without those
    lines. A missing or empty text has no words and is rejected. Repeated rows
    get the same verdict, and an empty table an empty result.
    """
    keyed = docs.withColumns({
        "_doc": F.xxhash64("doc_id", "text"),
        "_hashes": _line_hashes(F.col("text")),
        "_sizes": F.transform(F.split(whole_text(F.col("text")), "\n", -1), lambda l: F.regexp_count(l, F.lit(WORD)))})
    line_sets = stored(docs.select(
        F.col("source").alias("host"), F.xxhash64("doc_id", "text").alias("_doc"),
        F.array_distinct(F.array_compact(_line_hashes(F.col("text")))).alias("_hashes"))
        .withColumn("_all", F.aggregate("_hashes", F.lit(0).cast("long"), lambda all_, h: all_.bitwiseXOR(h))), "line-sets")
    per_line = (line_sets.select("host", "_doc", F.explode("_hashes").alias("line"), "_all")
                .select("host", "_doc", "line", F.col("_all").bitwiseXOR(F.col("line")).alias("_others")))
    hosts = line_sets.groupBy("host").agg(F.count_distinct("_all").alias("documents"))
    common = stored(common_lines(per_line, hosts, min_documents, min_share), "common-lines").withColumnsRenamed(
        {"host": "_host", "line": "_line"})
    hits = (per_line.join(common, F.col("host").eqNullSafe(F.col("_host")) & (F.col("line") == F.col("_line")))
            .groupBy(F.col("_doc").alias("_hit_doc")).agg(F.collect_set("line").alias("_common")))
    lines = F.arrays_zip(F.split(whole_text(F.col("text")), "\n", -1).alias("text"), F.col("_hashes").alias("hash"))
    is_common = lambda hash_: F.coalesce(F.array_contains("_common", hash_), F.lit(False))
    return (
        text_features(keyed).join(hits, F.col("_doc") == F.col("_hit_doc"), "left")
        .withColumn("n_common_words", F.when(F.col("_common").isNull(), F.lit(0)).otherwise(_array_sum(F.zip_with(
            "_hashes", "_sizes", lambda h, n: F.when(is_common(h), n).otherwise(0)))))
        .withColumn("kept", ~F.col("base_failed")
                    & (F.col("n_common_words") <= F.lit(max_removed) * F.col("n_words")))
        .withColumn("clean_text", F.when(F.col("_common").isNull(), F.col("text")).otherwise(F.array_join(F.transform(
            F.filter(lines, lambda l: ~is_common(l["hash"])), lambda l: l["text"]), "\n")))
        .drop("_doc", "_hashes", "_sizes", "_hit_doc", "_common"))


def keep_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, without the lines that are common on their host.

    The verdicts are written first: a filter on them would otherwise be
    worked out from the text once more for every word.
    """
    key = F.xxhash64("doc_id", "text")
    judged = judge_documents(docs.select("doc_id", "text", "source", key.alias("_key"))).select(
        "_key", F.col("kept").alias("_kept"),
        F.when(F.col("kept") & (F.col("n_common_words") > 0), F.col("clean_text")).alias("_clean"))
    verdicts = stored(judged, "quality-verdicts")
    changes = stored(verdicts.where(~F.col("_kept") | F.col("_clean").isNotNull()).dropDuplicates(["_key"]), "changed-documents")
    return (docs.join(changes, key == F.col("_key"), "left").where(F.coalesce("_kept", F.lit(True)))
            .withColumn("text", F.coalesce("_clean", "text")).select(docs.columns))
