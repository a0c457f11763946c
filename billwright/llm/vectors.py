"""Helpers for validating embeddings and processing them as matrices within Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from billwright.llm.arrays import parent_row_indices, concat_ranges

# Spark orders NaN above infinity, so the first condition rejects both.
VALID_EMBEDDING_PREDICATE = (
    "coalesce(forall(embedding, x -> abs(x) < double('inf')) "
    "AND exists(embedding, x -> x != 0), false)"
)

# Total vector components on one side of a tile, and the minimum dimension used for tile sizing.
_TILE_COMPONENTS = 1 << 21
_MIN_DIMENSION = 64


def tile_size(dimension: int) -> int:
    """Return how many vectors of this dimension fit on one side of a tile (16 MB in a task)."""
    return max(_TILE_COMPONENTS // max(dimension, _MIN_DIMENSION), 1)


def get_max_dimension(vectors: DataFrame) -> int:
    """Return the largest embedding dimension."""
    return vectors.selectExpr("max(size(embedding))").first()[0] or 0


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int = 0
) -> np.ndarray:
    """Stack vectors as float64 rows, zero-padded to the longest or to ``dimension`` if larger."""
    sizes = np.asarray(pc.list_value_length(vectors))
    values = np.asarray(pc.list_flatten(vectors), np.float64)
    dimension = max(dimension, sizes.max(initial=0))
    if (sizes == dimension).all():
        return values.reshape(len(sizes), dimension)
    matrix = np.zeros((len(sizes), dimension))
    matrix[parent_row_indices(sizes), concat_ranges(0, sizes)] = values
    return matrix


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices.

    This is fast, but the rounding error grows with the magnitude of the vectors.
    """
    distances = left @ (-2 * right.T)
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    distances += np.einsum("ij,ij->i", right, right)
    return np.maximum(distances, 0, out=distances)
