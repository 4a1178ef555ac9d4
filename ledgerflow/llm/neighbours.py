"""Find near-equal vectors by refining a graph of nearest neighbours.

Vectors first meet in the leaves of a few random trees. Then, round after
round, vectors that name the same neighbour are compared, since a neighbour's
neighbours are likely neighbours too, and everyone keeps the best it has met.
Edges above the threshold connect groups. A full list can't tell how many
more close vectors there are, so the lists are enlarged at the end: members
are compared in blocks inside their group and with the large groups near it,
and links found between groups join them. Only counts are kept of the links.
An audit compares a sample with all vectors; labels with too few links found
go on to another round, and after the last one all their vectors are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.storage import stored

TREES = 4
LEAF = 100
NEIGHBOURS = 12
#: Vectors that are compared at once; larger gatherings are split at random.
TOGETHER = 250
BLOCK = 500
AUDITED = 2_000
LEAST_RECALL = 0.98
MOST_ROUNDS = 8


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(id, part, copies, unit, key): distinct usable vectors at length 1.

    ``part`` holds what may be compared: equal labels and dimensions. Of equal
    vectors the lowest id stands for all.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    numbers = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(numbers, F.lit(0.0), lambda total, x: total + x * x))
    return (vectors.where("label is not null and vec_id is not null").where(finite)
            .groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
            .withColumn("norm", norm).where("norm > 0")
            .select("id", F.xxhash64("label", F.size("embedding")).alias("part"), "copies",
                    F.transform(numbers, lambda x: x / F.col("norm")).alias("unit")))


def _matrix(rows: pa.ListScalar, field: str) -> np.ndarray:
    units = rows.values.field(field)
    return units.flatten().to_numpy().reshape(len(units), -1)


def _leaves(units: DataFrame, seed: int) -> DataFrame:
    """(meeting, id): the leaf of each vector in each tree, by the sides of ``depth`` random planes."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros((batch.num_rows, TREES), np.int64)
            sizes, depths = batch.column("unit").value_lengths().to_numpy(), batch.column("depth").to_numpy()
            for size, depth in set(zip(sizes.tolist(), depths.tolist())):
                rows = np.flatnonzero((sizes == size) & (depths == depth))
                data = batch.column("unit").take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size)
                planes = np.random.default_rng([seed, size, depth]).standard_normal((size, TREES * depth))
                sides = (data @ planes > 0).reshape(len(rows), TREES, depth)
                codes[rows] = sides @ (1 << np.arange(depth))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("part"), pa.array(codes.tolist(), pa.list_(pa.int64()))],
                ["id", "part", "codes"])

    return (units.select("id", "part", "depth", "unit").mapInArrow(place, "id long, part long, codes array<long>")
            .select("id", "part", F.posexplode("codes").alias("tree", "code"))
            .select(F.xxhash64("part", "tree", "code").alias("meeting"), "id"))


def _meet(members: DataFrame, units: DataFrame, seed: int) -> DataFrame:
    """(id, near, cosine): the best neighbours that vectors find in their meetings."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for rows in batch.column("rows"):
                ids, data = rows.values.field("id").to_numpy(), _matrix(rows, "unit")
                if len(ids) < 2:
                    continue
                cosine = data @ data.T
                np.fill_diagonal(cosine, -2)
                keep = min(NEIGHBOURS, len(ids) - 1)
                best = np.argpartition(-cosine, keep - 1, axis=1)[:, :keep]
                out.append((np.repeat(ids, keep), ids[best].ravel(), np.take_along_axis(cosine, best, 1).ravel()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["id", "near", "cosine"])

    tables = members.groupBy("meeting").agg(F.ceil(F.count("*") / TOGETHER).alias("tables")).where("tables > 0")
    return (members.join(tables, "meeting").withColumn("seat", F.pmod(F.xxhash64("id", F.lit(seed)), F.col("tables")))
            .join(units.select("id", "unit"), "id")
            .groupBy("meeting", "seat").agg(F.collect_list(F.struct("id", "unit")).alias("rows"))
            .select("rows").mapInArrow(compare, "id long, near long, cosine double"))


def _best(edges: DataFrame) -> DataFrame:
    """Each vector's nearest neighbours of those met so far."""
    return (edges.groupBy("id").agg(F.collect_set(F.struct("cosine", "near")).alias("met"))
            .select("id", F.inline(F.slice(F.sort_array("met", False), 1, NEIGHBOURS)))
            .select("id", "near", "cosine"))


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _near_blocks(blocks: DataFrame, least: float) -> DataFrame:
    """(block, other): blocks of different groups that can hold close vectors.

    Each block has a middle and a reach, the widest angle from there to a
    member. Blocks whose middles are further apart than both reaches and the
    angle of ``least`` have no close vectors.
    """

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            middles, reaches = [], []
            for rows in batch.column("rows"):
                data = _matrix(rows, "unit")
                middle = data.sum(0)
                length = np.linalg.norm(middle)
                middles.append(middle / length if length > 1e-6 else data[0])
                reaches.append(float(_angle(data @ middles[-1]).max()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("part", "component", "block")),
                 pa.array([m.tolist() for m in middles], pa.list_(pa.float64())), pa.array(reaches, pa.float64())],
                ["part", "component", "block", "unit", "reach"])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, left, right in zip(batch.column("same").to_pylist(), batch.column("rows"), batch.column("others")):
                field = lambda rows, name: rows.values.field(name).to_numpy()
                near = (_angle(_matrix(left, "unit") @ _matrix(right, "unit").T)
                        <= field(left, "reach")[:, None] + field(right, "reach") + np.arccos(least) + 1e-6)
                near &= field(left, "component")[:, None] != field(right, "component")
                i, j = np.nonzero(np.triu(near) if same else near)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(field(left, "block")[i]), pa.array(field(right, "block")[j])], ["block", "other"])

    outlines = stored(blocks.select("part", "component", "block", "rows").mapInArrow(
        outline, "part long, component long, block long, unit array<double>, reach double"), "block-outlines")
    sizes = outlines.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("tiles"))
    tiles = stored(outlines.join(sizes, "part").groupBy("part", F.pmod(F.xxhash64("block"), F.col("tiles")).alias("tile"))
                   .agg(F.collect_list(F.struct("component", "block", "unit", "reach")).alias("rows")), "outline-tiles")
    others = tiles.select("part", F.col("tile").alias("other"), F.col("rows").alias("others"))
    return (tiles.join(others, "part").where("tile <= other")
            .select((F.col("tile") == F.col("other")).alias("same"), "rows", "others")
            .mapInArrow(pair, "block long, other long"))


def _lowest(close: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest id that each row and each column of a table of links can reach in it."""
    none = np.iinfo(np.int64).max
    while True:
        rows = np.minimum(left, np.where(close, right, none).min(1))
        columns = np.minimum(right, np.where(close, rows[:, None], none).min(0))
        if (rows == left).all() and (columns == right).all():
            return rows, columns
        left, right = rows, columns


def _link_groups(groups: DataFrame, units: DataFrame, least: float, whole: bool = False) -> DataFrame:
    """(part, id, low, links): how many vectors each vector is close to, copies included.

    ``low`` is an id that these links lead to; a vector can have several rows.
    Members are compared inside their group. A full list of neighbours may
    also lack close vectors of another group whose lists are full as well, so
    groups large enough to fill a list are compared with each other. With
    ``whole``, each group holds all vectors of a part, linked or not.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(np.empty(0, np.int64),) * 4]
            for part, group, same, left, right in zip(
                    *(batch.column(c).to_pylist() for c in ("part", "low", "same")), batch.column("rows"), batch.column("others")):
                close = _matrix(left, "unit") @ _matrix(right, "unit").T >= least
                if same:
                    np.fill_diagonal(close, False)
                ids, other_ids = (rows.values.field("id").to_numpy() for rows in (left, right))
                lows = (_lowest(close, ids, other_ids) if group is None
                        else (np.full(len(ids), group), np.full(len(other_ids), group)))
                sides = [(ids, lows[0], close @ right.values.field("copies").to_numpy())]
                if not same:
                    sides.append((other_ids, lows[1], left.values.field("copies").to_numpy() @ close))
                for who, low, links in sides:
                    hit = links > 0
                    out.append((np.full(hit.sum(), part), who[hit], low[hit], links[hit]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["part", "id", "low", "links"])

    def counted(pairs: DataFrame) -> DataFrame:
        return (pairs.mapInArrow(count, "part long, id long, low long, links long")
                .groupBy("part", "id", "low").agg(F.sum("links").alias("links")))

    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    seat = F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / BLOCK))
    blocks = stored(groups.join(sizes, "component").join(units, "id")
                    .groupBy("part", "component", "members", F.xxhash64("component", seat).alias("block"))
                    .agg(F.collect_list(F.struct("id", "copies", "unit")).alias("rows")), "neighbour-blocks")
    others = blocks.select("component", F.col("block").alias("other"), F.col("rows").alias("others"))
    inside = (blocks.join(others, "component").where("block <= other")
              .select("part", (F.lit(None).cast("long") if whole else F.col("component")).alias("low"), (F.col("block") == F.col("other")).alias("same"), "rows", "others"))
    if whole:
        return counted(inside)
    near = stored(_near_blocks(blocks.where(F.col("members") > NEIGHBOURS), least), "near-blocks")
    across = (near.join(blocks, "block").join(others.drop("component"), "other")
              .select("part", F.lit(None).cast("long").alias("low"), F.lit(False).alias("same"), "rows", "others"))
    return counted(inside.union(across))


def _short_parts(units: DataFrame, links: DataFrame, least: float) -> list[int]:
    """The parts where too few of a sample's links were found, by comparing it with all vectors."""
    sample = units.orderBy(F.xxhash64("id", F.lit(5))).limit(AUDITED).select("id", "part", "unit").collect()
    by_part: dict[int, list] = {}
    for row in sample:
        by_part.setdefault(row.part, []).append(row)
    asked = {part: (np.array([r.id for r in rows]), np.array([r.unit for r in rows])) for part, rows in by_part.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, copies = batch.column("part").to_numpy(), batch.column("copies").to_numpy()
            for part in set(parts.tolist()) & asked.keys():
                rows = np.flatnonzero(parts == part)
                data = batch.column("unit").take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), -1)
                ids, units_asked = asked[part]
                close = units_asked @ data.T >= least
                close &= ids[:, None] != batch.column("id").to_numpy()[rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), part)), pa.array(ids), pa.array(close @ copies[rows])], ["part", "id", "true"])

    true = units.mapInArrow(search, "part long, id long, true long").groupBy("part", "id").agg(F.sum("true").alias("true"))
    found = links.groupBy("id").agg(F.sum("links").alias("links"))
    rows = (true.join(found, "id", "left").groupBy("part").agg(F.coalesce(F.sum("links"), F.lit(0)).alias("found"), F.sum("true").alias("true"))
            .where(F.col("found") < LEAST_RECALL * F.col("true")).collect())
    return [r.part for r in rows]


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding, label).

    Two vectors of the same label are linked when their cosine is at least
    ``least``. component_id is the lowest id reachable over links, and kept
    marks the vector with that id. A vector that is missing, zero or holds a
    missing or infinite component links with nothing, nor does one without a
    label.
    """
    units = stored(unit_vectors(vectors), "unit-vectors")
    depth = F.greatest(F.lit(0), F.ceil(F.log2(F.count("*") / LEAF))).cast("long")
    units = stored(units.join(units.groupBy("part").agg(depth.alias("depth")), "part"), "unit-vectors")
    waiting, done = units, []
    graph = stored(_best(_meet(_leaves(units, 0), units, 0)), "neighbours")
    for step in range(1, MOST_ROUNDS + 1):
        meetings = graph.select(F.col("near").alias("meeting"), "id").union(
            waiting.select(F.col("id").alias("meeting"), "id"))
        fresh = _meet(meetings, waiting, step).union(_meet(_leaves(waiting, step), waiting, step))
        graph = stored(_best(graph.union(fresh)), "neighbours")
        close = stored(graph.where(F.col("cosine") >= least).select(F.col("id").alias("a"), F.col("near").alias("b")), "close")
        groups = connected_components(close).withColumnRenamed("node", "id")
        links = stored(_link_groups(groups, waiting, least), "links")
        short = _short_parts(waiting, links, least)
        done.append(links.where(~F.col("part").isin(short)))
        waiting = waiting.where(F.col("part").isin(short))
        if not short:
            break
        graph = graph.join(waiting.select("id"), "id", "left_semi")
    else:
        whole = waiting.select("id", F.col("part").alias("component"))
        done.append(stored(_link_groups(whole, waiting, least, whole=True), "links"))
    links = reduce(DataFrame.union, done)
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("low").alias("b"))).withColumnRenamed("node", "id")
    found = (units.join(groups, "id", "left").join(counted, "id", "left")
             .select("id", "copies", F.coalesce("component", "id").alias("component_id"), F.coalesce("links", F.lit(0)).alias("links")))
    return _with_copies(vectors, found)


def _with_copies(vectors: DataFrame, found: DataFrame) -> DataFrame:
    """Give every copy of a vector what was found for the one that stood for it."""
    firsts = vectors.select("vec_id", "label", "embedding").join(
        found, F.col("vec_id") == F.col("id")).select(
        F.col("label").alias("_label"), F.col("embedding").alias("_embedding"), "component_id",
        (F.col("links") + F.col("copies") - 1).alias("n_links"))
    key: Column = (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding"))
    component = F.coalesce("component_id", "vec_id")
    return vectors.join(firsts, key, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
