"""Hard negatives: for an anchor and a positive, other rows that come nearly as close.

Anchors that point the same way form a cluster and share one list. For each
cluster the candidates are sorted once by how high their score can be for
any member, which follows from their length and their angle to the
cluster's centre. Every member walks down that list and stops as soon as
nothing further down can change its result, which is therefore exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.text import uniform
from ledgerflow.llm.vectors import exact, matrix

# Anchors that clusters are learnt from, anchors of a cluster on average, and the
# most clusters. They shape the work, not the result.
LEARNT_ANCHORS, CLUSTER_SIZE, MOST_CLUSTERS = 10_000, 32, 512
# Searches sent to the tasks at once; more are sent in turns.
SEARCHES_AT_ONCE = 50_000
# Candidates a cluster compares at once while it walks down its list.
STEP = 256
NO_SCORE = np.iinfo(np.int64).min


def _directions(rows: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(rows.astype(np.float64), axis=1, keepdims=True)
    return rows / np.where(lengths == 0, 1, lengths)


def learn_centres(rows: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """Directions of ``count`` clusters of the rows."""
    rows = _directions(rows)
    centres = rows[np.linspace(0, len(rows) - 1, count).astype(int)]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where(np.any(sums, axis=1, keepdims=True), _directions(sums), centres)
    return centres


class Cluster:
    """Searches from similar anchors, and the best rows each has found so far.

    A search takes rows of its anchor's label, or of any other label, with a
    score from ``low`` to ``high``.
    """

    def __init__(self, searches: dict[str, np.ndarray], same_label: bool, most: int):
        self.anchor_id, self.positive_id = searches["anchor_id"], searches["positive_id"]
        self.label, self.whole = searches["label"], searches["whole"]
        self.low, self.high = searches["low"], searches["high"]
        self.same_label, self.most = same_label, most
        self.lengths = np.linalg.norm(self.whole.astype(np.float64), axis=1)
        directions = _directions(self.whole)
        self.centre = _directions(directions.sum(0, keepdims=True))[0]
        self.widest = np.arccos(np.clip(directions @ self.centre, -1, 1)).max()
        if not self.lengths.all():
            self.widest = np.pi
        self.scores = np.full((len(self.whole), most), NO_SCORE)
        self.ids = np.zeros((len(self.whole), most), np.int64)

    def highest(self, rows: np.ndarray) -> np.ndarray:
        """How high each row can score for an anchor of length 1 in this cluster."""
        lengths = np.linalg.norm(rows.astype(np.float64), axis=1)
        angles = np.arccos(np.clip(_directions(rows) @ self.centre, -1, 1))
        return lengths * (np.cos(np.maximum(angles - self.widest, 0)) + 1e-6)

    def walk(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        highest = self.highest(rows)
        order = np.argsort(-highest)
        for start in range(0, len(order), STEP):
            needed = np.maximum(self.scores[:, -1], self.low)
            going = np.flatnonzero(self.lengths * highest[order[start]] + 1 >= needed)
            if not len(going):
                return
            self._take(going, order[start:start + STEP], ids, labels, rows)

    def _take(self, going: np.ndarray, some: np.ndarray, ids: np.ndarray, labels: np.ndarray,
              rows: np.ndarray) -> None:
        a, b = exact(self.whole[going], rows[some])
        scores = (a @ b.T).astype(np.int64)
        fits = (self.label[going, None] == labels[some]) == self.same_label
        fits &= (self.anchor_id[going, None] != ids[some])
        fits &= (scores >= np.maximum(self.low[going], self.scores[going, -1])[:, None])
        fits &= scores <= self.high[going, None]
        better = fits.any(1)
        if not better.any():
            return
        going, scores, fits = going[better], scores[better], fits[better]
        scores = np.hstack([self.scores[going], np.where(fits, scores, NO_SCORE)])
        found = np.hstack([self.ids[going], np.broadcast_to(ids[some], fits.shape)])
        # highest score first, then lowest id
        best = np.lexsort((found, ~scores), axis=1)[:, :self.most]
        self.scores[going] = np.take_along_axis(scores, best, 1)
        self.ids[going] = np.take_along_axis(found, best, 1)


def _best_rows(searches: DataFrame, candidates: DataFrame, width: int, same_label: bool, most: int) -> DataFrame:
    """(anchor_id, positive_id, high, id, score, rank): the best ``most`` rows of every search."""
    spark = searches.sparkSession
    turns = 1 + searches.count() // SEARCHES_AT_ONCE
    found = None
    for turn in range(turns):
        sent = searches.where(F.pmod(F.xxhash64("anchor_id"), F.lit(turns)) == turn).toArrow()
        columns = {name: sent.column(name).to_numpy() for name in sent.column_names if name != "whole"}
        columns["whole"] = matrix(sent.column("whole").combine_chunks(), width)
        shared = spark.sparkContext.broadcast(columns)

        def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            all_searches = shared.value
            clusters = [Cluster({name: values[all_searches["cluster"] == c] for name, values in all_searches.items()},
                                same_label, most) for c in np.unique(all_searches["cluster"])]
            for batch in batches:
                rows = [batch.column(name).to_numpy() for name in ("vec_id", "label")]
                rows.append(matrix(batch.column("whole"), width))
                for cluster in clusters:
                    cluster.walk(*rows)
            for cluster in clusters:
                search, place = np.nonzero(cluster.scores != NO_SCORE)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (cluster.anchor_id[search], cluster.positive_id[search], cluster.high[search],
                                           cluster.ids[search, place], cluster.scores[search, place])],
                    ["anchor_id", "positive_id", "high", "id", "score"])

        part = candidates.mapInArrow(walk, "anchor_id long, positive_id long, high long, id long, score long")
        found = part if found is None else found.union(part)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` holds vec_id, label and ``whole``, the vector in whole numbers,
    and ``is_anchor``. Scores are inner products with the anchor; higher ones
    come first, then lower ids. The positives of an anchor are the first
    ``positives`` other rows of its label, and its negatives for one of them
    the first rows of other labels that score at most as high, but at least
    ``least_percent`` of it.

    Rows without an id, label or vector take no part, nor do vectors of
    another length than the lowest id's. Repeated rows each take a place, but
    an anchor counts once. An empty table has no negatives.
    """
    known = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "whole", "is_anchor").dropna(
            subset=["vec_id", "label", "whole"])
    rows = stored(known, "negative-candidates")
    lowest = rows.agg(F.min(F.struct("vec_id", F.size("whole")))).first()[0]
    width = lowest[1] if lowest else 0
    rows = rows.where(F.size("whole") == width)
    anchors = (rows.where("is_anchor").groupBy(F.col("vec_id").alias("anchor_id"))
               .agg(F.min(F.struct("label", "whole")).alias("a")).select("anchor_id", "a.*"))
    count = anchors.count()
    learnt = [r.whole for r in anchors.where(uniform("anchor_id") * count < LEARNT_ANCHORS).collect()]
    centres = learn_centres(np.array(learnt, np.int64).reshape(-1, width), min(
        MOST_CLUSTERS, 1 + count // CLUSTER_SIZE)) if learnt else np.zeros((1, width))

    @F.arrow_udf("int")
    def cluster(whole: pa.Array) -> pa.Array:
        return pa.array((matrix(whole, width) @ centres.T).argmax(1), pa.int32())

    anchors = stored(anchors.withColumn("cluster", cluster("whole")), "anchors")
    # any score will do for a positive
    limits = [F.lit(0).cast("long").alias("positive_id"), F.lit(NO_SCORE + 1).alias("low"),
              F.lit(-NO_SCORE - 1).alias("high")]
    candidates = rows.select("vec_id", "label", "whole")
    close = _best_rows(anchors.select("*", *limits), candidates, width, True, positives)
    close = close.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("high"))
    low = F.ceil(F.col("high").cast("decimal(20,0)") * least_percent / 100).cast("long")
    searches = stored(close.join(anchors, "anchor_id").withColumn("low", low), "positives")
    return _best_rows(searches, candidates, width, False, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
        F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))
