"""Read and write a tokenized corpus as binary shards for a training data loader, in ascending `doc_id` order.

Documents never span shards. A shard starts with `MAGIC` and the length of each of its `SECTIONS` as a 64-bit integer;
the sections follow in that order, all little-endian. Token ids are encoded with `simple8b`.

The Parquet table `manifest` lists each shard with the corpus offset of its first token. It is written last and
references only the files of successful tasks, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatworth.llm import simple8b
from flatworth.llm.tasks import (
    Batches,
    to_list_array,
    list_bounds,
    map_batches,
    text_or_empty,
)
from flatworth.llm.tokenizing import read_tokenizer, text_encoder
from flatworth.operators.ranking import with_running_total
from flatworth.runtime import checkpoint

MAGIC = b"S8BIDS\x00\x01"
SECTIONS = {
    "doc_ids": "<i8",
    "doc_bounds": "<i8",
    "words": "<u8",
    "word_offsets": "<u4",
    "escapes": "<u4",
    "escape_offsets": "<u4",
}
EOS_TOKEN_ID = 1
IDS_PER_SHARD = 2**21
IDS_PER_READ = 2**18


class Shard(NamedTuple):
    """Encoded documents, where document i spans the token range `doc_bounds[i]:doc_bounds[i + 1]`.

    Documents past the end of `doc_ids` have a null `doc_id`.
    """

    doc_ids: np.ndarray
    doc_bounds: np.ndarray
    coded: simple8b.EncodedBlocks

    def to_bytes(self) -> bytes:
        """Serialize the shard to its binary file format."""
        arrays = list(
            map(
                np.asarray,
                (self.doc_ids, self.doc_bounds, *self.coded),
                SECTIONS.values(),
            )
        )
        return b"".join(
            [MAGIC, np.array([len(array) for array in arrays], "<u8"), *arrays]
        )

    @classmethod
    def from_bytes(cls, buffer: bytes) -> Shard:
        """Return a zero-copy view of a serialized shard, which may be memory-mapped.

        Raises `ValueError` if the buffer has the wrong magic bytes or is truncated.
        """
        if buffer[: len(MAGIC)] != MAGIC:
            raise ValueError("not a shard of token ids")
        arrays = []
        offset = len(MAGIC) + 8 * len(SECTIONS)
        for dtype, length in zip(
            SECTIONS.values(),
            np.frombuffer(buffer, "<u8", len(SECTIONS), len(MAGIC)).tolist(),
        ):
            arrays.append(np.frombuffer(buffer, dtype, length, offset))
            offset += arrays[-1].nbytes
        return cls(*arrays[:2], simple8b.EncodedBlocks(*arrays[2:]))


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
    shard_ids: int = IDS_PER_SHARD,
) -> None:
    """Tokenize each `text` in full, append `eos_token_id`, and write shards of about `shard_ids` tokens.

    A null or empty text yields only the EOS token. Every row is written: rows with the same `doc_id` are ordered by
    text, and rows with a null `doc_id` come last. Empty input produces an empty manifest. `output_dir` must be a new
    directory, given as an absolute path or a URI that both Spark and PyArrow can access from every executor.
    """
    encode = text_encoder(docs.sparkSession, read_tokenizer(tokenizer_path))

    def write_partition(batches: Batches) -> Batches:
        fs, shard_dir = FileSystem.from_uri(f"{output_dir}/shards")
        encoded = (
            batch.drop_columns("text").append_column("ids", encode(batch["text"]))
            for batch in batches
        )
        for rows in _rebatch_into_shards(encoded, shard_ids):
            bounds = list_bounds(rows["ids"])
            first_row_id = rows["place"][0].as_py()
            token_ids = np.insert(
                rows["ids"].flatten().to_numpy().view(np.uint32),
                bounds[1:],
                eos_token_id,
            )
            shard = Shard(
                rows["doc_id"].drop_null().to_numpy(),
                bounds + np.arange(len(bounds)),
                simple8b.encode(token_ids),
            )
            filename = f"{first_row_id:016x}-{uuid.uuid4().hex}.s8b"
            fs.create_dir(shard_dir)
            with fs.open_output_stream(f"{shard_dir}/{filename}") as stream:
                stream.write(shard.to_bytes())
            yield pa.record_batch(
                {"file": [filename], "n_docs": [len(rows)], "n_ids": [len(token_ids)]}
            )

    # Sort before tokenizing, because texts are smaller to shuffle than their token ids.
    sort_key = F.col("doc_id").asc_nulls_last()
    partitioned = docs.select(
        "doc_id", text_or_empty().alias("text")
    ).repartitionByRange(sort_key)
    sorted_docs = partitioned.sortWithinPartitions(sort_key, "text").withColumn(
        "place", F.monotonically_increasing_id()
    )
    shards = map_batches(
        sorted_docs, write_partition, "file string, n_docs bigint, n_ids bigint"
    )
    with_running_total(
        checkpoint(shards), "start", F.col("n_ids"), ["file"]
    ).write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read shards into one row per document: `doc_id`, its token `ids`, and their corpus offset as `start`.

    `ids_crc32` is the checksum of the decoded ids as little-endian unsigned 32-bit integers.
    """

    def read_partition(batches: Batches) -> Batches:
        fs, shard_dir = FileSystem.from_uri(f"{input_dir}/shards")
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_stream(f"{shard_dir}/{entry['file']}") as stream:
                yield from _decode_documents(
                    Shard.from_bytes(stream.read()), entry["start"]
                )

    manifest = spark.read.parquet(f"{input_dir}/manifest").select("file", "start")
    partitioned = manifest.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file"
    )
    return map_batches(
        partitioned,
        read_partition,
        "doc_id bigint, start bigint, ids array<int>, ids_crc32 bigint",
    )


def _rebatch_into_shards(batches: Batches, shard_ids: int) -> Iterator[pa.RecordBatch]:
    """Yield one batch per shard, ending each with the document that brings it to at least `shard_ids` tokens."""
    pending, remaining = [], shard_ids
    for batch in batches:
        while len(batch):
            cumulative_tokens = list_bounds(batch["ids"])[1:] + np.arange(
                1, len(batch) + 1
            )
            n_rows = min(
                int(np.searchsorted(cumulative_tokens, remaining)) + 1, len(batch)
            )
            pending.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining = remaining - cumulative_tokens[n_rows - 1]
            if remaining <= 0:
                yield pa.concat_batches(pending)
                pending, remaining = [], shard_ids
    if pending:
        yield pa.concat_batches(pending)


def _decode_documents(shard: Shard, shard_offset: int) -> Batches:
    n_docs, start_doc = len(shard.doc_bounds) - 1, 0
    doc_ids = pa.concat_arrays(
        [pa.array(shard.doc_ids), pa.nulls(n_docs - len(shard.doc_ids), pa.int64())]
    )
    while start_doc < n_docs:
        end_doc = min(
            int(
                np.searchsorted(
                    shard.doc_bounds, shard.doc_bounds[start_doc] + IDS_PER_READ
                )
            ),
            n_docs,
        )
        bounds = shard.doc_bounds[start_doc : end_doc + 1]
        token_ids, offsets = (
            simple8b.decode(shard.coded, int(bounds[0]), int(bounds[-1])),
            bounds - bounds[0],
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start_doc:end_doc],
                "start": shard_offset + bounds[:-1],
                "ids": to_list_array(token_ids.view(np.int32), offsets),
                "ids_crc32": [
                    zlib.crc32(token_ids[start:end])
                    for start, end in pairwise(offsets.tolist())
                ],
            }
        )
        start_doc = end_doc
