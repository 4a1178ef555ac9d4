"""Mix sources to target weights by systematic sampling.

Every source gets a target amount of words. Each of its documents is then
expected ``target / size of the source`` times in the mix. Running sums of
these expectations, shifted by one random offset per source, cross whole
numbers; a document is taken once for each whole number crossed on its way.
Documents are lined up by size first, so the words taken stay within about
one document of the target.

The running position needs no task that holds a whole source: documents fall
into blocks by size class and a hash of their id, blocks are counted, and the
counts before a block are added to the position inside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.text import uniform

#: Blocks of one size class in one source; also the most rows of a window over blocks.
SALTS = 256
SIZE_CLASSES_PER_DOUBLING = 4


def source_targets(sources: DataFrame, weights: Sequence[float], share: float,
                   max_repeats: float) -> DataFrame:
    """Add ``target`` to a table (source, source_size) with one row per source.

    Sources in code-point order (a missing name last) take the weights in
    turn, repeating. ``share`` times all words are dealt out by weight; a
    source stops at ``max_repeats`` times its size and the rest is dealt to
    the others. That is a common level per unit of weight, found by filling
    the sources in the order in which they become full.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    full = F.lit(float(max_repeats)) * F.col("source_size")
    filled_in = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filled_in.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filled_in.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sources
        .withColumn("weight", F.element_at(
            cycle, (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)))
        .withColumn("full_at", full / F.col("weight"))
        .withColumn("rest", F.lit(float(share)) * F.sum("source_size").over(everything)
                    - F.coalesce(F.sum(full).over(before), F.lit(0.0)))
        .withColumn("level", F.col("rest") / F.sum("weight").over(onwards))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"),
                                          F.struct("full_at", "level"))).over(everything)["level"])
        .withColumn("target", F.coalesce(F.least(full, F.col("level") * F.col("weight")), full))
        .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[float] = (3, 1, 2),
                share: float = 1.5, max_repeats: float = 2.0, seed: int = 17) -> DataFrame:
    """Say how often each document enters the mix.

    ``docs`` needs doc_id and source. Returns its columns plus ``size``,
    ``source_size``, ``target`` and ``copies`` (0 when it is left out);
    columns of these names are replaced. Missing sources form one source.
    Repeated rows are documents of their own; an empty table gives an empty
    result. The same rows and seed always give the same mix.
    """
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    sized = docs.select(
        *kept, size.cast("long").alias("size")
    ).withColumns({
        "_class": F.floor(F.log2(F.col("size") + 1) * SIZE_CLASSES_PER_DOUBLING).cast("int"),
        "_salt": F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"),
    })
    blocks = stored(sized.groupBy("source", "_class", "_salt").agg(
        F.count("*").alias("n"), F.sum("size").alias("words")), "mix-blocks")

    classes = blocks.groupBy("source", "_class").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    earlier_classes = (Window.partitionBy("source").orderBy("_class")
                       .rowsBetween(Window.unboundedPreceding, -1))
    classes = classes.select("source", "_class", F.coalesce(
        F.sum("n").over(earlier_classes), F.lit(0)).alias("_class_start"))
    earlier_salts = (Window.partitionBy("source", "_class").orderBy("_salt")
                     .rowsBetween(Window.unboundedPreceding, -1))
    starts = blocks.select("source", "_class", "_salt", F.coalesce(
        F.sum("n").over(earlier_salts), F.lit(0)).alias("_salt_start"))
    sources = source_targets(
        blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_repeats)

    # a block goes by one number, so the join and the window below share a shuffle
    block = F.xxhash64("source", "_class", "_salt").alias("_block")
    starts = _join_source(_join_source(starts, classes, "_class"), sources).select(
        block, "_class_start", "_salt_start", "source_size", "target")
    inside = Window.partitionBy("_block").orderBy("size", "doc_id", F.xxhash64(*kept))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = uniform(F.lit(seed), F.col("source"))
    return (
        sized.withColumn("_block", block).join(starts, "_block")
        .withColumn("_place", F.col("_class_start") + F.col("_salt_start") + F.row_number().over(inside))
        .withColumn("copies", F.floor(rate * F.col("_place") + offset)
                    - F.floor(rate * (F.col("_place") - 1) + offset))
        .select(*kept, "size", "source_size", "target", "copies"))


def _join_source(left: DataFrame, right: DataFrame, *more: str) -> DataFrame:
    """Inner join on source, where a missing source equals a missing source, and other keys."""
    renamed = right.withColumnsRenamed({c: f"_right_{c}" for c in ("source", *more)})
    on = left["source"].eqNullSafe(renamed["_right_source"])
    for c in more:
        on = on & (left[c] == renamed[f"_right_{c}"])
    return left.join(renamed, on).drop(*[f"_right_{c}" for c in ("source", *more)])


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as it is taken."""
    return (mixed.where("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .drop("_copy"))
