"""Byte-pair encoding (BPE) and decoding using the vocabulary and merges from a `tokenizers` file.

The symbols of each piece (pre-token) are stored in a doubly linked list, and candidate merges in a min-heap by rank.
A merge invalidates the heap entries of its neighbours, which are skipped when popped, so encoding n bytes takes
O(n log n). The file's normalizer and pre-tokenizer are reused as is, since their Unicode tables define the pieces.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from flatworth.llm.tasks import (
    BATCH_BYTES,
    to_list_array,
    lengths_to_bounds,
    list_bounds,
    prepare_workers,
    releases_memory,
    make_text_udf,
)
from flatworth.llm.tokenizing import (
    ID_LIST_TYPE,
    CachedEncoder,
    read_tokenizer,
    text_encoder,
)

UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
NO_SYMBOL = -1
# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at 256.
UNICODE_TO_BYTE = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], start=256))
ROUND_TRIP_FIELDS = {
    "ids": "array<int>",
    "decoded": "string",
    "n_tokens": "bigint",
    "ids_sha256": "string",
}


class BytePairEncoder:
    """BPE encoder for words, which may contain added tokens such as `<|endoftext|>`."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        if model["type"] != "BPE" or any(
            model.get(option) for option in UNSUPPORTED_MODEL_OPTIONS
        ):
            raise ValueError(
                f"the model must be BPE without any of {', '.join(UNSUPPORTED_MODEL_OPTIONS)}"
            )
        self._ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = {
            (self._ids[left], self._ids[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._merged = [self._ids[left + right] for left, right in pairs]

        tokenizer = Tokenizer.from_str(definition)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        # Regular pieces never contain a space, so a leading space marks an added token.
        self._added = {
            f" {token['content']}": token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(
            (token[1:] for token in self._added), key=len, reverse=True
        )
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._pieces = CachedEncoder(
            lambda pieces: pa.array(map(self.encode_piece, pieces), ID_LIST_TYPE)
        )

    def __call__(self, words: list[str]) -> pa.ListArray:
        return self._pieces.concatenated(
            pa.array(map(self._pieces_of, words), pa.list_(pa.string()))
        )

    def _pieces_of(self, word: str) -> list[str]:
        pieces = []
        for i, part in enumerate(self._added_pattern.split(word)):
            pieces += (
                [f" {part}"]
                if i % 2
                else [piece for piece, _ in self._split(self._normalize(part))]
            )
        return pieces

    def encode_piece(self, piece: str) -> list[int]:
        """Encode a piece as token ids, applying merges in ascending rank order and breaking ties left to right."""
        if piece in self._added:
            return [self._added[piece]]
        get_rank = self._ranks.get
        characters = (*piece[:-1], piece[-1] + self._word_end)
        symbols = [
            symbol for symbol in map(self._ids.get, characters) if symbol is not None
        ]
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(heap)
        # One trailing sentinel terminates both ends of the linked list, since it is also at index -1.
        symbols.append(NO_SYMBOL)
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols)))
        while heap:
            rank, pos = heappop(heap)
            second_pos = next_pos[pos]
            if get_rank((symbols[pos], symbols[second_pos])) != rank:
                continue
            left = prev_pos[pos]
            right = next_pos[second_pos]
            merged_id = self._merged[rank]
            symbols[pos], symbols[second_pos], next_pos[pos], prev_pos[right] = (
                merged_id,
                NO_SYMBOL,
                right,
                pos,
            )
            if (rank := get_rank((symbols[left], merged_id))) is not None:
                heappush(heap, (rank, left))
            if (rank := get_rank((merged_id, symbols[right]))) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol != NO_SYMBOL]


def with_bpe_ids(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `ids`, the token ids of the full `text` with no extra tokens. Null, empty or blank text yields no ids."""
    encode = text_encoder(
        docs.sparkSession, read_tokenizer(tokenizer_path), BytePairEncoder
    )
    return docs.withColumn(
        "ids",
        make_text_udf(docs.sparkSession, encode, "array<int>", 2 * BATCH_BYTES)("text"),
    )


def with_decoded_text(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `decoded`, the concatenated vocabulary tokens for `ids`, including special tokens.

    A byte-level decoder reproduces the original text exactly. Without a decoder, tokens keep their end-of-word suffixes
    and are joined with spaces. Null and unknown ids are skipped, and a null list is treated as empty.
    """
    prepare_workers(df.sparkSession)
    decode = _build_decoder(df.sparkSession, read_tokenizer(tokenizer_path))
    return df.withColumn("decoded", F.arrow_udf(decode, "string")("ids"))


def with_round_trip(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `ids`, `decoded`, `n_tokens` and `ids_sha256` (the SHA-256 of the ids as little-endian 32-bit integers).

    Uses one Python worker per task, whereas chaining `with_bpe_ids` and `with_decoded_text` would use two.
    """
    spark = docs.sparkSession
    definition = read_tokenizer(tokenizer_path)
    encode = text_encoder(spark, definition, BytePairEncoder)
    decode = _build_decoder(spark, definition)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        values = ids.flatten().to_numpy().view("<u4")
        bounds = list_bounds(ids)
        digests = pa.array(
            [
                hashlib.sha256(values[start:end]).hexdigest()
                for start, end in pairwise(bounds.tolist())
            ]
        )
        return pa.StructArray.from_arrays(
            [ids, decode(ids), np.diff(bounds), digests], list(ROUND_TRIP_FIELDS)
        )

    result_type = f"struct<{', '.join(map(': '.join, ROUND_TRIP_FIELDS.items()))}>"
    struct_df = docs.withColumn(
        "ids", make_text_udf(spark, round_trip, result_type, 2 * BATCH_BYTES)("text")
    )
    return struct_df.withColumns(
        {name: F.col("ids")[name] for name in ROUND_TRIP_FIELDS}
    )


@releases_memory
def _build_decoder(
    spark: SparkSession, definition: str
) -> Callable[[pa.Array], pa.Array]:
    tokenizer = Tokenizer.from_str(definition)
    is_byte_level = isinstance(tokenizer.decoder, decoders.ByteLevel)
    if tokenizer.decoder and not is_byte_level:
        raise ValueError("the tokenizer must have a byte-level decoder or none")
    to_bytes, separator = (
        (_token_to_bytes, b"") if is_byte_level else (str.encode, b" ")
    )
    tokens = {
        token_id: to_bytes(token) for token, token_id in tokenizer.get_vocab().items()
    }
    vocab_bc = spark.sparkContext.broadcast(
        pa.array([tokens.get(token_id) for token_id in range(-1, max(tokens) + 2)])
    )

    def decode(ids: pa.Array) -> pa.Array:
        # The vocabulary is padded with a null at each end, so out-of-range ids are clipped to a null entry.
        indices = (
            ids.flatten().fill_null(-1).to_numpy().clip(-1, len(vocab_bc.value) - 2) + 1
        )
        strings = vocab_bc.value.take(indices)
        bounds = list_bounds(ids)
        if strings.null_count:
            strings, bounds = (
                strings.drop_null(),
                lengths_to_bounds(strings.is_valid().to_numpy(False))[bounds],
            )
        texts = pc.binary_join(to_list_array(strings, bounds), separator)
        if is_byte_level:
            return pa.array(
                [text.as_py().decode(errors="replace") for text in texts], pa.string()
            )
        return texts.cast(pa.string())

    return decode


def _token_to_bytes(token: str) -> bytes:
    return token.translate(UNICODE_TO_BYTE).encode("latin-1", "replace")
