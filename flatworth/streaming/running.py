"""Helpers for starting checkpointed, resumable streaming queries and reading their output."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from flatworth.runtime import create_local_table
from flatworth.sources.store import Store

# Deduplication has no watermark, so state grows with the number of keys and is kept on disk.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = threading.Lock()


def start(
    writer: DataStreamWriter, store: Store, name: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to the store.

    With a trigger `interval` such as '1 minute' it keeps running; otherwise it processes the available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _use_rocksdb_state_store(store.spark):
        return (
            writer.option("checkpointLocation", f"{store.root}/_progress/{name}")
            .trigger(**trigger)
            .start()
        )


def start_append_stream(
    df: DataFrame,
    store: Store,
    name: str,
    interval: str | None,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table. The file sink's metadata log provides exactly-once semantics."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", f"{store.root}/{name}")
        .partitionBy(*partition_by)
    )
    return start(writer, store, name, interval)


def read_append_table(store: Store, name: str, schema: StructType | str) -> DataFrame:
    """Read the committed rows of a table written by `start_append_stream`."""
    return store.spark.read.schema(schema).parquet(f"{store.root}/{name}")


def read_latest_snapshot(store: Store, name: str, schema: str) -> DataFrame:
    """Read the latest version of a table that a stream overwrites. The result is empty before the first batch."""
    return (
        store.read(name, schema)
        if store.has(name)
        else create_local_table(store.spark, [], schema)
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB settings not already set on the session. A query copies them at startup."""
    with _settings_lock:
        unset_keys = [
            key for key in ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, ROCKSDB_STATE_CONFIG[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
