"""Find documents whose sets of word shingles overlap, and the groups they form.

Two sets with a Jaccard similarity of at least ``t`` share a shingle among the
first ``n - t n + 1`` of each, whatever order all shingles are put in. Rare
shingles come first, so most documents share none of their prefix and are
done. Sets of one size with the same prefix form a group; groups that share a
prefix shingle are expanded to their members, which are then compared whole.

A large group of near copies would give pairs without end. In each round only
some members of every list act as pivots and are compared with the members
not yet connected to them; then they have met everyone and leave the list.
The first pivot is the member with the fewest shingles of its own, which is
often the text that the others were made from. Pairs whose own shingles alone
rule out the similarity are not compared. Lists whose members are all
connected are finished. The number of pivots grows sixteenfold each round, and
once the lists are short every member is one, so every pair is either compared
or connected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.shingles import chunks, mix, shingle_hashes, word_hashes
from ledgerflow.llm.storage import discard, stored
from ledgerflow.llm.text import whole_text

#: Shingles with a hash in the lowest part of all hashes come first and are counted. That
#: part is so many times the share of a set that its prefix takes; the wider it is, the
#: rarer the shingles that sets meet by.
COUNTED_PREFIXES = 1.5
#: Two sets often meet in many lists. Above this size, only one of these compares them.
#: Lists that are shorter for most of their members compare all pairs at once.
LARGE_LIST = 64
#: Hashes are counted in so many classes; the counts of two sets bound what they can share.
SKETCH = 512


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data = [t.encode() for t in texts.to_pylist()]
    for start, end in chunks(data):
        words, bounds = word_hashes(data[start:end])
        for i in range(end - start):
            yield np.unique(shingle_hashes(words[bounds[i]:bounds[i + 1]], size))


def _set_id(hashes: np.ndarray) -> int:
    return int(mix(np.add.reduce(mix(hashes), keepdims=True) + np.uint64(len(hashes))).view(np.int64)[0]) if len(hashes) else 0


def _arrays(parts: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)], dtype=np.int32),
                                    np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64))


def _counted_below(percent: int) -> int:
    """Where the hashes of counted shingles end."""
    return int(min(COUNTED_PREFIXES * (100 - percent) / 100, 0.49) * 2 ** 64)


def _needed(n, percent: int):
    """The least overlap of a set of n shingles with any set similar to it."""
    return (n * percent + 99) // 100


def shingle_heads(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, set_id, n, head): the part of each set that can hold its prefix."""
    counted = np.uint64(_counted_below(percent))

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, parts = [], [], []
            for hashes in _sets(batch.column("text"), size):
                n = len(hashes)
                prefix = n - _needed(n, percent) + 1 if n else 0
                ids.append(_set_id(hashes))
                sizes.append(n)
                parts.append(hashes[:max(prefix, int(np.searchsorted(hashes, counted)))].copy())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), _arrays(parts)],
                ["doc_id", "set_id", "n", "head"])

    return (docs.select("doc_id", whole_text(F.col("text")).alias("text"))
            .mapInArrow(heads, "doc_id long, set_id long, n long, head array<long>"))


def prefixes(heads: DataFrame, percent: int) -> DataFrame:
    """(set_id, n, prefix) of the sets whose prefix holds a shingle of another set.

    ``heads`` has one row for each set. The order is: counted shingles by how
    many sets hold them, then the rest by hash. Shingles of a single set join
    nothing and are left out.
    """
    counted_below = _counted_below(percent)
    shingles = heads.select("set_id", F.explode("head").alias("shingle"))
    shared = shingles.groupBy("shingle").count().where("count > 1")
    is_counted = (F.col("shingle") >= 0) & (F.col("shingle") < F.lit(counted_below))
    place = F.struct((~is_counted).alias("later"), F.when(is_counted, F.col("count")).alias("count"),
                     F.col("shingle").alias("shingle"))
    sets = heads.select("set_id", "n", F.size("head").alias("in_head"))
    length = F.col("n") - _needed_column(F.col("n"), percent) + 1
    return (
        shingles.join(shared, "shingle")
        .groupBy("set_id").agg(F.sort_array(F.collect_set(place)).alias("places"))
        .join(sets, "set_id")
        .withColumn("kept", (length - F.col("in_head") + F.size("places")).cast("int"))
        .where("kept > 0")
        .select("set_id", "n", F.transform(F.slice("places", F.lit(1), F.col("kept")),
                                           lambda p: p["shingle"]).alias("prefix")))


def _needed_column(n: Column, percent: int) -> Column:
    return F.floor((n * percent + 99) / 100)


def shared_lists(prefixed: DataFrame) -> DataFrame:
    """(list, set_id, n): sets that may be similar because a list names them together.

    Sets with the same size and prefix form a group, which is one list. For
    each prefix shingle of several groups, the members of these are a list.
    """
    grouped = prefixed.withColumn("group", F.xxhash64("n", "prefix"))
    groups = grouped.groupBy("group").agg(F.first("prefix").alias("prefix"), F.count("*").alias("members"))
    postings = groups.select("group", F.explode("prefix").alias("list"))
    several = postings.groupBy("list").count().where("count > 1").select("list")
    members = grouped.select("group", "set_id", "n")
    return (postings.join(several, "list").join(members, "group").select("list", "set_id", "n")
            .union(groups.where("members > 1").select("group").join(members, "group")
                   .select(F.col("group").alias("list"), "set_id", "n")))


def _full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(set_id, hashes, sketch) of the documents whose ids are wanted.

    A sketch counts a set's hashes by class, or is empty if a count is too large for a byte.
    """

    def sketch(hashes: np.ndarray) -> bytes:
        counts = np.bincount((hashes % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH)
        return counts.astype(np.uint8).tobytes() if counts.max() < 256 else b""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = list(_sets(batch.column("text"), size))
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_set_id, parts), pa.int64()), _arrays(parts), pa.array(map(sketch, parts), pa.binary())],
                ["set_id", "hashes", "sketch"])

    return (docs.join(wanted, "doc_id", "left_semi").select(whole_text(F.col("text")).alias("text"))
            .mapInArrow(full, "set_id long, hashes array<long>, sketch binary").dropDuplicates(["set_id"]))


def _hashes_agree(left: pa.Array, right: pa.Array, percent: int) -> list[bool]:
    """Whether sets given whole are similar."""
    same = []
    for x, y in zip(left, right):
        x, y = x.values.to_numpy(), y.values.to_numpy()
        both = len(np.intersect1d(x, y, assume_unique=True))
        same.append(100 * both >= percent * (len(x) + len(y) - both))
    return same


def _sketches_agree(left: pa.Array, right: pa.Array, percent: int) -> list[bool]:
    """Whether sets given by their sketches can be similar."""
    maybe = []
    for x, y in zip(left.to_pylist(), right.to_pylist()):
        x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
        both = int(np.minimum(x, y).sum()) if len(x) == len(y) == SKETCH else 0
        maybe.append(not len(x) or not len(y) or 100 * both >= percent * (int(x.sum()) + int(y.sum()) - both))
    return maybe


def _agreeing(pairs: DataFrame, sets: DataFrame, column: str, agree: Callable, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that agree by what the column says of them."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = agree(batch.column("left"), batch.column("right"), percent)
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    # sets that no pair names stay where they are
    named = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = sets.select("set_id", column).join(named, "set_id", "left_semi")
    left = sets.select(F.col("set_id").alias("a"), F.col(column).alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col(column).alias("right"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(compare, "a long, b long")


def _unshared(sets: DataFrame) -> DataFrame:
    """(set_id, own): how many shingles each set shares with no other of the sets."""
    return (sets.select("set_id", F.explode("hashes").alias("shingle"))
            .groupBy("shingle").agg(F.count("*").alias("sets"), F.min("set_id").alias("set_id"))
            .where("sets = 1").groupBy("set_id").agg(F.count("*").alias("own")))


def _can_agree(n: Column, own: Column, other_n: Column, other_own: Column, percent: int) -> Column:
    """Whether two sets can be similar if neither shares its own shingles."""
    most = F.least(n - own, other_n - other_own)
    return most * 100 >= (n + other_n - most) * percent


def _name_large_lists(lists: DataFrame) -> DataFrame:
    """Add ``lists``, all large lists that a set is in, to the rows of large lists."""
    large = lists.groupBy("list").count().where(F.col("count") > LARGE_LIST).select("list")
    rows = lists.join(large, "list")
    named = rows.join(rows.groupBy("set_id").agg(F.collect_list("list").alias("lists")), "set_id")
    small = lists.join(large, "list", "left_anti").withColumn("lists", F.lit(None).cast("array<long>"))
    return named.unionByName(small)


def _link_sets(docs: DataFrame, heads: DataFrame, size: int, percent: int) -> DataFrame | None:
    """(node, component) for the sets that are similar to another set."""
    spark, made, old = docs.sparkSession, [], []
    # copies have the same set, which is read once
    heads = stored(heads.dropDuplicates(["set_id"]), "distinct-heads", old)
    lists = stored(shared_lists(stored(prefixes(heads, percent), "prefixes", old)), "shared-lists", old)
    listed = lists.select("set_id").distinct()
    wanted = stored(heads.join(listed, "set_id", "left_semi").select("doc_id"), "listed-documents", old)
    sets = stored(_full_sets(docs, wanted, size), "listed-sets", made)
    lists = (lists.join(_unshared(sets), "set_id", "left")
             .withColumns({"own": F.coalesce("own", F.lit(0)), "component": F.col("set_id")})
             .where((F.col("n") - F.col("own")) * 100 >= F.col("n") * percent))
    lists = _name_large_lists(stored(lists, "lists", old))
    components, before = None, []
    pivots = 1
    while True:
        open_lists = (lists.groupBy("list").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                      .where("low < high").select("list"))
        now: list[str] = []
        lists = stored(lists.join(open_lists, "list"), "open-lists", now)
        # nothing reads the tables of the round before any more
        discard(spark, old)
        old = now
        rows, pairs = (lists.groupBy("list").count()
                       .agg(F.sum("count"), F.sum(F.col("count").cast("double") ** 2)).first())
        if rows is None:
            break
        last = pairs <= LARGE_LIST * rows
        seat = F.col("set_id") if last else F.pmod(F.xxhash64("set_id"), F.lit(pivots))
        chosen = (lists.groupBy("list", seat.alias("seat"))
                  .agg(F.min(F.struct("own", F.xxhash64("set_id", F.lit(1)).alias("turn"), "set_id", "n", "component",
                                      "lists")).alias("p"))
                  .select("list", F.col("p.set_id").alias("pivot"), F.col("p.n").alias("pivot_n"),
                          F.col("p.own").alias("pivot_own"), F.col("p.lists").alias("pivot_lists"),
                          F.col("p.component").alias("pivot_component")))
        chosen = stored(chosen, "pivots", now)
        close = _can_agree(*map(F.col, ("n", "own", "pivot_n", "pivot_own")), percent)
        # sets that meet in several large lists are left to the first of these
        here = F.col("lists").isNull() | (F.array_min(F.array_intersect("lists", "pivot_lists")) == F.col("list"))
        pairs = (lists.join(chosen, "list").where((F.col("component") != F.col("pivot_component")) & close & here
                        & (F.col("set_id") != F.col("pivot")))
                 .select(F.least("set_id", "pivot").alias("a"), F.greatest("set_id", "pivot").alias("b")).distinct())
        pairs = stored(pairs, "possible-pairs", now)
        pairs = stored(_agreeing(pairs, sets, "sketch", _sketches_agree, percent), "likely-pairs", now)
        found = stored(_agreeing(pairs, sets, "hashes", _hashes_agree, percent), "similar-sets", now)
        lists = lists.join(chosen.select("list", F.col("pivot").alias("set_id")), ["list", "set_id"], "left_anti")
        pivots *= 16
        if not found.isEmpty():
            if components is not None:
                found = found.union(components.select(F.col("node").alias("a"), F.col("component").alias("b")))
            linked: list[str] = []
            components = connected_components(found, linked)
            # the result reads the last of these tables
            discard(spark, before)
            before = linked
            joined = components.withColumnRenamed("component", "joined")
            lists = (lists.join(joined, F.col("set_id") == F.col("node"), "left")
                     .select("list", "set_id", "n", "own", "lists", F.coalesce("joined", "component").alias("component")))
        if last:
            break
    discard(spark, made + old)
    return components


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    Documents are linked when ``100 * shared shingles >= percent * all their
    shingles``; component_id is the smallest id reachable over links. A text
    with fewer than ``size`` words is one shingle. Texts without words have
    none and stand alone. Rows without an id have no component and link
    nothing; rows that repeat an id share what the id is linked to.
    """
    heads = stored(shingle_heads(docs, size, percent), "shingle-heads")
    named = heads.where("n > 0 and doc_id is not null")
    components = _link_sets(docs, named, size, percent)
    firsts = named.groupBy("set_id").agg(F.min("doc_id").alias("first"))
    if components is not None:
        firsts = firsts.join(components, F.col("set_id") == F.col("node"), "left").select(
            "set_id", "first", F.coalesce("component", "set_id").alias("component"))
        lowest = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
        firsts = firsts.join(lowest, "component").select("set_id", "component_id")
    else:
        firsts = firsts.withColumnRenamed("first", "component_id")
    return (heads.select("doc_id", F.col("n").alias("n_shingles"), "set_id").join(firsts, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id"))
                    .when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))
