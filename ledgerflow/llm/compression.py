"""Short codes for vectors: each part of a vector becomes the number of a codebook entry.

The codebooks are learnt by Lloyd's rounds over all vectors. Between rounds
every part keeps its entry and its exact distance to it. Where that entry
stayed as it was, only entries that moved can be nearer, so only those are
compared; the other parts are compared with all entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from ledgerflow.llm.storage import discard, stored
from ledgerflow.llm.vectors import matrix, squared_distances, whole_components

OWN = ("_whole", "_entries", "_distances")
# Rows compared with a codebook at once.
ROWS_AT_ONCE = 4096


def nearest(rows: np.ndarray, book: np.ndarray, moved: np.ndarray, entries: np.ndarray | None = None,
            distances: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row, the lowest of equal ones, and its squared distance.

    ``entries`` and ``distances`` are those of the round before, and ``moved``
    tells which entries changed since.
    """
    if entries is None or distances is None:
        found = squared_distances(rows, book)
        best = found.argmin(1)
        return best, found[np.arange(len(rows)), best].astype(np.int64)
    entries, distances = entries.copy(), distances.copy()
    again = moved[entries]
    fixed, active = np.flatnonzero(~again), np.flatnonzero(moved)
    if len(fixed) and len(active):
        best, found = nearest(rows[fixed], book[active], moved)
        best = active[best]
        nearer = (found < distances[fixed]) | ((found == distances[fixed]) & (best < entries[fixed]))
        entries[fixed[nearer]], distances[fixed[nearer]] = best[nearer], found[nearer]
    if again.any():
        entries[again], distances[again] = nearest(rows[again], book, moved)
    return entries, distances


def _assign(vectors: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """Every vector with the entries of its parts in the codebooks ``books``, and their distances."""
    parts, _, width = books.shape
    kept = [c for c in vectors.columns if c not in OWN[1:]]
    known = OWN[1] in vectors.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                rows = matrix(batch.column(OWN[0]), parts * width)
                before = [matrix(batch.column(c), parts) for c in OWN[1:]] if known else None
                found = [nearest(rows[:, p * width:(p + 1) * width], books[p], moved[p],
                                 *([b[:, p] for b in before] if before else [])) for p in range(parts)]
                ends = pa.array(np.arange(0, parts * batch.num_rows + 1, parts), pa.int32())
                columns = [pa.ListArray.from_arrays(ends, pa.array(np.stack(side, 1).ravel(), pa.int64()))
                           for side in zip(*found)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], [*kept, *OWN[1:]])

    schema = T.StructType([vectors.schema[c] for c in kept])
    for name in OWN[1:]:
        schema = schema.add(name, T.ArrayType(T.LongType()))
    return vectors.mapInArrow(assign, schema)


def _averages(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry at the average of its parts, rounded down."""
    parts, size, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, size), np.int64)
        for batch in batches:
            rows = matrix(batch.column(OWN[0]), parts * width).reshape(-1, parts, width)
            entries = matrix(batch.column(OWN[1]), parts)
            for p in range(parts):
                np.add.at(sums[p], entries[:, p], rows[:, p])
                counts[p] += np.bincount(entries[:, p], minlength=size)
        p, e = np.nonzero(counts)
        place = np.repeat(p * size + e, width) * width + np.tile(np.arange(width), len(p))
        yield pa.RecordBatch.from_arrays(
            [pa.array(place), pa.array(sums[p, e].ravel()), pa.array(np.repeat(counts[p, e], width))],
            ["place", "total", "n"])

    # one row for each component of an entry, however many vectors there are
    found = (assigned.select(*OWN[:2]).mapInArrow(add_up, "place long, total long, n long")
             .groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas())
    averages = books.copy()
    averages.reshape(-1)[found["place"].to_numpy(np.int64)] = found["total"].to_numpy(np.int64) // found[
        "n"].to_numpy(np.int64)
    return averages


def compress_vectors(vectors: DataFrame, vector: str = "embedding", parts: int = 4, size: int = 256,
                     rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks (part, entry, component) they refer to.

    ``vectors`` needs vec_id; ``vector`` is replaced by ``code``, the entry of
    each part, and ``error``, the squared distances summed over the parts. All
    is exact: components count as whole numbers, after multiplication by
    ``scale`` and rounding down. The codebooks start as the vectors with the
    lowest ids, so fewer vectors than ``size`` make smaller ones.

    Left out are vectors that are missing, that have a missing or infinite
    component, or whose length is not that of the lowest id's vector or not a
    multiple of ``parts``. Repeated rows count as often as they are there. An
    empty table gives no codes and empty codebooks.
    """
    made: list[str] = []
    whole = vectors.drop(*OWN, "code", "error").withColumn(OWN[0], whole_components(F.col(vector), scale))
    if vector not in ("code", "error"):
        whole = whole.drop(vector)
    whole = whole.where(F.col(OWN[0]).isNotNull())
    lowest = whole.select("vec_id", OWN[0]).orderBy(F.col("vec_id").asc_nulls_last(), OWN[0]).limit(size).collect()
    length = len(lowest[0][1]) if lowest else 0
    width = length // parts
    start = [row[1] for row in lowest if len(row[1]) == length and width * parts == length > 0]
    books = np.array(start, np.int64).reshape(len(start), parts, width).transpose(1, 0, 2).copy()
    state = whole.where(F.size(OWN[0]) == length) if start else whole.limit(0)
    moved = np.ones(books.shape[:2], bool)
    for step in range(rounds + 1):
        state = stored(_assign(state, books, moved), "vector-codes", made)
        discard(state.sparkSession, made[:-1])
        del made[:-1]
        if step < rounds and start:
            averages = _averages(state, books)
            moved, books = (averages != books).any(2), averages
    error = F.aggregate(OWN[2], F.lit(0).cast("long"), lambda total, d: total + d)
    coded = state.withColumns({"code": F.col(OWN[1]).cast("array<int>"), "error": error}).drop(*OWN)
    return coded, books
