"""Helpers for running NumPy and Arrow code on bounded-size batches in Spark tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatworth import runtime

Batches = Iterator[pa.RecordBatch]

# Spark's default limit of 10,000 rows or 64 MB assumes rows smaller than documents.
BATCH_BYTES = 4 * 2**20
# Small enough for arrays with one entry per input byte to fit in the CPU cache.
CHUNK_BYTES = 2**19
CHUNK_ROWS = 2**14


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on the executors, and limit the session's Arrow batches to `BATCH_BYTES`."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    runtime.ship_package(spark)


def release_memory() -> None:
    """Release this process's freed memory to the operating system.

    Arrow's allocator and malloc would otherwise retain it, even while a worker is idle in later stages. An executor
    runs several workers, so its memory usage would grow to the sum of their peaks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def releases_memory(
    function: Callable[..., runtime.Result],
) -> Callable[..., runtime.Result]:
    """Decorate a pipeline step to call `release_memory` on return, so memory usage does not accumulate across steps."""

    @wraps(function)
    def wrapper(*args: object, **kwargs: object) -> runtime.Result:
        result = function(*args, **kwargs)
        release_memory()
        return result

    return wrapper


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Prepare the workers and apply `function` with `mapInArrow`, releasing memory after each task."""

    def process_batches(batches: Batches) -> Batches:
        yield from function(batches)
        release_memory()

    prepare_workers(df.sparkSession)
    return runtime.map_batches(df, process_batches, schema)


def make_text_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[str], Column]:
    """Create an Arrow UDF that applies `function` to chunks of whole texts, treating nulls as empty strings."""
    prepare_workers(spark)

    def process_texts(texts: pa.Array) -> pa.Array:
        runtime.settle_worker()
        results = pa.concat_arrays(
            [function(texts[rows]) for rows in text_chunks(texts, chunk_bytes)]
        )
        release_memory()
        return results

    return lambda column: F.arrow_udf(process_texts, return_type)(text_or_empty(column))


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of about `chunk_bytes` each. A text is never split, regardless of its length."""
    sizes = np.maximum(
        pc.binary_length(texts).to_numpy(), -(-chunk_bytes // CHUNK_ROWS)
    ).astype(np.int64)
    return [
        slice(*row_range)
        for row_range in pairwise(
            run_bounds((np.cumsum(sizes) - sizes) // chunk_bytes).tolist()
        )
    ]


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by `len(values)`."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the lengths of consecutive segments, return each element's segment index and offset within that segment."""
    segment_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - lengths_to_bounds(lengths)[segment_indices],
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat `values`, using `bounds` as the list offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_bounds(lists: pa.ListArray) -> np.ndarray:
    """Return the list offsets into the flattened values, treating null lists as empty."""
    return lengths_to_bounds(pc.list_value_length(lists).fill_null(0).to_numpy())


def rebatch_by_group(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by `key` so that no group is split across batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(run_bounds(batch[key].to_numpy())[-2])
        if last_group_start or (buffer and buffer[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)
