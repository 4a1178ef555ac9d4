"""Deal documents to shards down a weighted tree of regions, racks and shards.

At each level every child draws a number from a hash of the document id and
its own name, shaped so that the lowest draw falls on a child with a chance in
proportion to its weight. A child's draws do not depend on its siblings, so a
change of one weight moves documents only into or out of that child's part of
the tree. A shard added as a region of its own takes documents into itself and
moves none between the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerflow.llm.text import uniform

#: Blocks per shard that are numbered on their own; also the most rows of a window over blocks.
SLOT_BLOCKS = 1024


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 4, racks: int = 2) -> list[Shard]:
    """Shards 0 to ``shards - 1`` in racks of ``per_rack`` and regions of ``racks`` racks."""
    return [Shard(f"region{n // (per_rack * racks)}", f"rack{n // per_rack % racks}", n)
            for n in range(shards)]


def with_new_region(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree grown by one shard that stands in a new region."""
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(f"added{number}", "rack0", number, weight)]


def pick_shard(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard number for a key, found by descending the tree."""
    return _descend(key, tree, ())


def _descend(key: Column, leaves: Sequence[Shard], path: tuple) -> Column:
    depth = len(path)
    if depth == 3:
        return F.lit(leaves[0].number)
    children = list(dict.fromkeys(s[depth] for s in leaves))
    below = [[s for s in leaves if s[depth] == c] for c in children]
    if len(children) == 1:
        return _descend(key, below[0], (*path, children[0]))
    draws = [F.struct((-F.log(uniform(F.lit("/".join(map(str, (*path, c)))), key))
                       / F.lit(float(sum(s.weight for s in part)))).alias("draw"),
                      F.lit(i).alias("child"))
             for i, (c, part) in enumerate(zip(children, below))]
    chosen = F.least(*draws)["child"]
    parts = [_descend(key, part, (*path, c)) for c, part in zip(children, below)]
    if depth == 2:
        return F.element_at(F.array(*parts), chosen + 1)
    out = F.when(chosen == 0, parts[0])
    for i, part in enumerate(parts[1:-1], 1):
        out = out.when(chosen == i, part)
    return out.otherwise(parts[-1])


def assign_shards(docs: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Add ``shard`` and ``slot``, the place in the shard counted from 0 without gaps.

    ``docs`` needs doc_id; columns named shard or slot are replaced. Repeated
    rows each get a slot, and rows without an id share one shard. Slots are
    numbered by blocks of a shard: the first pass reads ids alone and counts
    the blocks, so no task ever holds a shard.
    """
    docs = docs.drop("shard", "slot")
    spots = {"shard": pick_shard(F.col("doc_id"), tree),
             "_block": F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_BLOCKS)).cast("int")}
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (docs.select("doc_id").withColumns(spots).groupBy("shard", "_block").count()
              .withColumn("_start", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
              .drop("count"))
    inside = Window.partitionBy("shard", "_block").orderBy("doc_id", F.xxhash64(*docs.columns))
    return (docs.withColumns(spots).join(starts, ["shard", "_block"])
            .withColumn("slot", F.col("_start") + F.row_number().over(inside) - 1)
            .select(*docs.columns, "shard", "slot"))
