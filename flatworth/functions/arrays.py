"""Helpers for fixed-length array columns: Arrow/NumPy conversion within tasks and element-wise sums in Spark."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_arrays(column: str) -> Column:
    """Aggregate arrays of doubles by element-wise sum, keeping the input column name."""
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(column)))).alias(column)


def lists_to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow list array to a matrix with one row per list. Null elements become NaN."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_binary_array(array: np.ndarray) -> pa.Array:
    """Serialize an array as a single binary value, which Spark copies in bulk. Read it back with `np.frombuffer`."""
    return pa.array([array.tobytes()], pa.binary())
