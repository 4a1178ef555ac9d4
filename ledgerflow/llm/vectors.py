"""Whole-number vectors: making them of embeddings, and exact products of them."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

# Doubles hold whole numbers below this exactly, and longs those below the other.
DOUBLE_LIMIT, LONG_LIMIT = 2.0 ** 53, 2.0 ** 63


def whole_components(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down.

    Missing if the vector is, or if a component is missing or not finite.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(math.inf), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of ``width`` components as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def exact(*matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices as doubles or, where their products and distances need it, as longs.

    Whole numbers too large even for longs are refused.
    """
    largest = max((float(np.abs(m.astype(np.float64)).max(initial=0)) for m in matrices), default=0.0)
    bound = 4 * largest * largest * max(matrices[0].shape[1], 1)
    if bound >= LONG_LIMIT:
        raise OverflowError("vector components are too large for exact products")
    return [m.astype(np.float64 if bound < DOUBLE_LIMIT else np.int64) for m in matrices]


def squared_distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The exact squared distance of every row to every entry."""
    a, b = exact(rows, entries)
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)
