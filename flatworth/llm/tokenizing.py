"""Shared tokenization utilities: texts are encoded word by word, with a per-worker cache of encoded words.

This is equivalent to encoding the whole text if the tokenizer drops whitespace, or starts a token at the space before
a word, as byte-level tokenizers do. A probe text detects which case applies, and other tokenizers are rejected.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from flatworth.llm.tasks import (
    to_list_array,
    lengths_to_bounds,
    list_bounds,
    releases_memory,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_LIST_TYPE = pa.list_(pa.int32())
MAX_CACHE_ENTRIES = 700_000
STRINGS_PER_CALL = 5_000
PROBE_TEXT = " It's  one of the\n\n 12 , tabs\tand\u00a0 é. "
# In UTF-8, every whitespace character starts with one of these bytes.
WHITESPACE_LEAD_BYTES = (*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3)

# Maps each input string to its list of token ids.
Encoder = Callable[[list[str]], pa.ListArray]


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, by default from `DEFAULT_TOKENIZER` under $TOKENIZER_DIR."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def split_before_spaces(texts: pa.Array) -> pa.ListArray:
    """Split each text losslessly before every space whose next byte cannot start a whitespace character."""
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    bounds = lengths_to_bounds(pc.binary_length(texts).to_numpy())
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[bounds] = is_boundary[
        spaces[~np.isin(data[spaces + 1], WHITESPACE_LEAD_BYTES)]
    ] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return to_list_array(words, offsets.searchsorted(bounds))


class CachedEncoder:
    """An encoder wrapper that caches about `capacity` strings and encodes only cache misses."""

    def __init__(self, encode: Encoder, capacity: int = MAX_CACHE_ENTRIES) -> None:
        self._encode, self._capacity = encode, capacity
        self._strings = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def concatenated(self, string_lists: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token ids for each list of strings."""
        strings = string_lists.flatten().cast(pa.string()).dictionary_encode()
        token_ids = self._look_up(strings.dictionary).take(strings.indices)
        return to_list_array(
            token_ids.flatten(), list_bounds(token_ids)[list_bounds(string_lists)]
        )

    def _look_up(self, unique_strings: pa.Array) -> pa.ListArray:
        if len(self._strings) > self._capacity:
            # Frequent strings tend to be cached early, so evict the newer half.
            self._strings, self._ids = (
                self._strings[: self._capacity // 2],
                self._ids[: self._capacity // 2],
            )
        input_indices = (
            pc.index_in(self._strings, unique_strings).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_strings), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = unique_strings.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._strings) + np.arange(len(misses))
        chunks = (
            misses[start : start + STRINGS_PER_CALL].to_pylist()
            for start in range(0, len(misses), STRINGS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode, chunks)])
        self._strings = pa.concat_arrays([self._strings, misses])
        return self._ids.take(cache_indices)


def library_encoder(definition: str) -> Encoder:
    """Build a word encoder backed by the `tokenizers` library, without special tokens, truncation or padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: list[str]) -> pa.ListArray:
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return to_list_array(pa.array(encoding.ids, pa.int32()), bounds)

    return encode


@releases_memory
def text_encoder(
    spark: SparkSession,
    definition: str,
    make_encoder: Callable[[str], Encoder] = library_encoder,
) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that tokenizes whole texts on executors. Null, empty or blank texts yield no token ids."""
    broadcast_definition = spark.sparkContext.broadcast(definition)
    encode = library_encoder(definition)
    for split in (pc.ascii_split_whitespace, split_before_spaces):
        if CachedEncoder(encode).concatenated(split(pa.array([PROBE_TEXT]))) == encode(
            [PROBE_TEXT]
        ):
            return lambda texts: _get_cached_encoder(
                make_encoder, broadcast_definition.value
            ).concatenated(split(texts.fill_null("")))
    raise ValueError("the tokenizer does not encode a text word by word")


@lru_cache(maxsize=1)
def _get_cached_encoder(
    make_encoder: Callable[[str], Encoder], definition: str
) -> CachedEncoder:
    return CachedEncoder(make_encoder(definition))
