"""Shared Spark session utilities for scratch storage, caching, Python tasks and concurrent actions."""

from __future__ import annotations

import gc
import io
import math
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")
Batches = Iterator[pa.RecordBatch]

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.task.maxDirectResultSize": "32m",
}

MAX_PARTITION_ROWS = 1_000_000

_scratch_lock = threading.RLock()
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If `master` is omitted, use the spark-submit value."""
    builder = SparkSession.builder.appName("flatworth").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder inside the shared `spark.checkpoint.dir`.

    Only a local session may fall back to a temporary folder: on a cluster the executors could
    not see it.
    """
    sc = spark.sparkContext
    with _scratch_lock:
        if sc.getCheckpointDir() is None:
            shared_dir = spark.conf.get("spark.checkpoint.dir", None)
            if shared_dir is None and not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors can reach"
                )
            sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="flatworth-"))
        return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so that its rows and partitioning survive executor loss."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of a `with` block. If it is already cached, leave it cached on exit."""
    storage_level = df.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package through shared storage so that executors can import it."""
    with _scratch_lock:
        if spark.sparkContext not in _contexts_with_package:
            _add_sources(
                spark.sparkContext,
                f"{get_scratch_root(spark)}/flatworth-{uuid.uuid4().hex}.zip",
            )
            _contexts_with_package.add(spark.sparkContext)


@cache
def settle_worker() -> None:
    """Initialize a Python worker once to reduce per-task overhead when it is reused."""
    # Workers run garbage collection after every task; freezing avoids rescanning imported modules each time.
    gc.freeze()
    # After freeing a block this large, malloc reuses freed memory instead of mapping new pages for each array.
    np.empty(30 * 2**20, np.uint8)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply `func` with `mapInArrow`, making this package available on the executors first."""

    def process_batches(batches: Batches) -> Batches:
        settle_worker()
        return func(batches)

    ship_package(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def map_partitions(rdd: RDD, func: Callable[[Iterable], Iterable]) -> RDD:
    """Apply `func` with `mapPartitions`, initializing each worker first. This package must already be shipped."""

    def process_partition(partition: Iterable) -> Iterator:
        settle_worker()
        return iter(func(partition))

    return rdd.mapPartitions(process_partition)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Submit independent Spark actions concurrently and return their results in input order.

    The threads inherit the caller's job group, so cancelling that group also cancels their jobs.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run zero-argument callables with `map_concurrently` and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)


def choose_partition_count(
    spark: SparkSession, n_rows: int, min_rows: int, concurrent_fits: int = 1
) -> int:
    """Choose a partition count for iterative training when `concurrent_fits` fits share the cluster.

    Every partition sends its histograms on each pass, regardless of its size. Partitions should therefore
    have roughly `min_rows` rows or more, but must still fit in an executor's cache.
    """
    cores_per_fit = math.ceil(spark.sparkContext.defaultParallelism / concurrent_fits)
    return max(
        min(cores_per_fit, math.ceil(n_rows / min_rows)),
        math.ceil(n_rows / MAX_PARTITION_ROWS),
    )


def require_heap(spark: SparkSession, required_bytes: int, description: str) -> None:
    """Fail fast with `MemoryError` if a model component would not fit in the driver's JVM heap."""
    max_heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    if required_bytes > max_heap_bytes:
        raise MemoryError(
            f"{description} may take {required_bytes >> 20} MB, but spark.driver.memory allows {max_heap_bytes >> 20} MB"
        )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows. Its size is known to the planner and it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _add_sources(sc: SparkContext, path: str) -> None:
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(files(__package__), __package__):
            archive.writestr(name, source)
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    stream = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).create(
        hadoop_path
    )
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(path)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
