"""Versioned storage for named outputs, with atomic overwrites.

Every write creates a new version, `<root>/<name>/<UTC time>/`, and commits it by writing a completion
marker last. Readers use the latest committed version, so a failed job leaves the previous output
readable and a job can read the table it is overwriting. Commits need no rename, which suits
object stores. Each output should have one writer at a time.

Large, incrementally updated tables are partitioned. Each version holds only the changed partitions,
plus a `_parts` manifest that maps every partition to the version containing it.

Versions from earlier runs are never deleted; `superseded` lists them for a retention job.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession

from flatworth.functions.missing import quoted
from flatworth.runtime import create_local_table, map_concurrently, get_scratch_root

COMPLETION_MARKER = "_COMPLETE"
PARTITION_COLUMN = "part"
PARTITION_MANIFEST = "_parts"
MANIFEST_SCHEMA = "folder string, version string"
VERSION_FORMAT = "%Y%m%dT%H%M%S.%f"


class MissingOutputError(LookupError):
    """Raised when an output has no committed version."""


class Store:
    """Versioned tables, JSON documents and models under one root, on any file system Spark supports."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """If `root` is omitted, use a new directory in the application's shared scratch space."""
        self.spark = spark
        self.root = str(
            root or f"{get_scratch_root(spark)}/outputs/{uuid.uuid4().hex}"
        ).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._written: dict[str, list[str]] = {}

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a Parquet table and return a DataFrame backed by the written files."""
        with self.publishing(name) as path:
            df.write.partitionBy(*partition_by).parquet(path)
        return (
            self.spark.read.schema(df.schema)
            .parquet(path)
            .select(*map(quoted, df.columns))
        )

    def write_all(
        self, prefix: str, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and `write` independent tables concurrently under the `prefix` directory."""
        tables = map_concurrently(
            self.spark,
            lambda name: self.write(f"{prefix}/{name}", builders[name]()),
            builders,
        )
        return dict(zip(builders, tables))

    def replace_parts(self, name: str, df: DataFrame, partition_expr: Column) -> None:
        """Atomically overwrite the numbered partitions present in `df`, without copying the others."""
        manifest = self._parts(self.path(name)) if self.has(name) else {}
        with self.publishing(name) as path:
            df.withColumn(PARTITION_COLUMN, partition_expr).repartition(
                PARTITION_COLUMN
            ).write.partitionBy(PARTITION_COLUMN).parquet(path)
            written_partitions = (
                entry
                for entry in self._entries(path)
                if entry.startswith(f"{PARTITION_COLUMN}=")
            )
            new_manifest = manifest | dict.fromkeys(
                written_partitions, path.rpartition("/")[2]
            )
            create_local_table(
                self.spark, new_manifest.items(), MANIFEST_SCHEMA
            ).coalesce(1).write.json(f"{path}/{PARTITION_MANIFEST}")

    def read_parts(
        self, name: str, schema: str, partition_ids: Iterable[int]
    ) -> DataFrame:
        """Read the given partitions of a table written by `replace_parts`, skipping any that do not exist."""
        manifest = self._parts(self.path(name)) if self.has(name) else {}
        requested = (f"{PARTITION_COLUMN}={n}" for n in partition_ids)
        paths = [
            f"{self.root}/{name}/{manifest[partition]}/{partition}"
            for partition in requested
            if partition in manifest
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read the current version of a table. A partitioned table needs `schema` if it may be empty."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        path = self.path(name)
        partition_paths = [
            f"{self.root}/{name}/{version}/{partition}"
            for partition, version in self._parts(path).items()
        ]
        return reader.parquet(*partition_paths or [path])

    def exists(self, path: str) -> bool:
        """Return whether `path` exists on the store's file system."""
        return self._files.exists(self._hadoop_path(path))

    def write_json(self, name: str, df: DataFrame) -> None:
        """Overwrite a JSON output, writing one document per row."""
        with self.publishing(name) as path:
            df.write.json(path, ignoreNullFields=False)

    def save_model(self, name: str, model: PipelineModel) -> None:
        """Save a new version of a model, including its preprocessing stages."""
        with self.publishing(name) as path:
            model.save(path)

    def load_model(self, name: str) -> PipelineModel:
        """Load the current version of a model."""
        return PipelineModel.load(self.path(name))

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield the path of a new version and commit it only if the block succeeds."""
        timestamp = datetime.now(UTC).replace(tzinfo=None)
        if versions := self._versions(name):
            # Keep versions increasing despite clock skew between writers.
            timestamp = max(
                timestamp,
                datetime.strptime(versions[0], VERSION_FORMAT)
                + timedelta(microseconds=1),
            )
        path = f"{self.root}/{name}/{timestamp.strftime(VERSION_FORMAT)}"
        yield path
        self._files.create(self._hadoop_path(f"{path}/{COMPLETION_MARKER}")).close()
        self._written.setdefault(name, []).append(path)

    def version(self, name: str) -> str | None:
        """Return the latest committed version, or None. Version strings sort chronologically."""
        for version in self._versions(name):
            if self.exists(f"{self.root}/{name}/{version}/{COMPLETION_MARKER}"):
                return version
        return None

    def has(self, name: str) -> bool:
        """Return whether the output has a committed version."""
        return self.version(name) is not None

    def is_up_to_date(self, name: str, inputs: Sequence[str]) -> bool:
        """Return whether the output is committed and newer than all of its `inputs` in this store."""
        version = self.version(name)
        return version is not None and all(
            (self.version(source) or "") < version for source in inputs
        )

    def path(self, name: str) -> str:
        """Return the current version's directory, which other tools can read as plain files."""
        version = self.version(name)
        if version is None:
            raise MissingOutputError(
                f"{self.root} has no complete output named {name!r}"
            )
        return f"{self.root}/{name}/{version}"

    def superseded(self, name: str) -> list[str]:
        """List the paths of older versions, committed or not, that the current version does not reference."""
        current = self.version(name) or ""
        referenced = set(self._parts(f"{self.root}/{name}/{current}").values())
        return [
            f"{self.root}/{name}/{v}"
            for v in self._versions(name)
            if v < current and v not in referenced
        ]

    def drop_own_versions(self, name: str, keep: int = 10) -> None:
        """Delete all but the last `keep` versions written by this instance, for streams that write many.

        Partitions still referenced by a retained version are preserved.
        """
        written, keep = self._written.get(name, []), max(keep, 1)
        referenced = (
            {entry for path in written[-keep:] for entry in self._parts(path).items()}
            if written[:-keep]
            else set()
        )
        for path in written[:-keep]:
            live_partitions = {
                partition for partition, version in referenced if path.endswith(version)
            }
            if live_partitions:
                for entry in set(self._entries(path)) - live_partitions:
                    self._files.delete(self._hadoop_path(f"{path}/{entry}"), True)
            else:
                self._files.delete(self._hadoop_path(path), True)
                written.remove(path)

    def _parts(self, path: str) -> dict[str, str]:
        """Read the manifest written by `replace_parts`, which maps each partition directory to its version."""
        manifest_dir = f"{path}/{PARTITION_MANIFEST}"
        files = [
            f"{manifest_dir}/{file}"
            for file in self._entries(manifest_dir)
            if file.endswith(".json")
        ]
        return (
            dict(self.spark.read.json(files, MANIFEST_SCHEMA).collect())
            if files
            else {}
        )

    def _entries(self, directory: str) -> list[str]:
        entries = (
            self._files.listStatus(self._hadoop_path(directory))
            if self.exists(directory)
            else []
        )
        return [entry.getPath().getName() for entry in entries]

    def _versions(self, name: str) -> list[str]:
        """List all versions, newest first."""
        return sorted(
            filter(_is_version, self._entries(f"{self.root}/{name}")), reverse=True
        )


def _is_version(folder_name: str) -> bool:
    try:
        datetime.strptime(folder_name, VERSION_FORMAT)
    except ValueError:
        return False
    return True
