"""Helpers for dense vectors, stored as Spark array columns or as NumPy matrices within tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from nextreel.functions.binding import let


def l2_norm(vector: Column | str) -> Column:
    """Compute the L2 norm of an array column in double precision."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def l2_normalize(vector: Column | str) -> Column:
    """Scale an array column to unit L2 norm. Zero vectors remain zero."""
    norm = F.greatest(l2_norm(vector), F.lit(1e-300))
    return let(norm, lambda divisor: F.transform(vector, lambda x: x / divisor))


def list_values(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return pc.list_flatten(list_array).to_numpy(zero_copy_only=False)


def flatten_with_row_indices(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array, returning the values and the row index of each."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return list_values(list_array), np.repeat(np.arange(len(list_array)), lengths)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a float64 matrix."""
    return list_values(vectors).astype(np.float64).reshape(len(vectors), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
