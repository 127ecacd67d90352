"""Vectorized word splitting and hashing for batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatworth.llm.tasks import lengths_to_bounds, run_bounds, expand_lengths

WHITE_SPACE = b" \t\n\v\f\r"
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Mask n keeps the first n bytes of a little-endian 64-bit integer.
PREFIX_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

_NOT_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))
_NOT_LINE_END = bytes(byte not in b"\n\r" for byte in range(256))
_ALPHANUMERIC = bytes(
    byte > 127 or chr(byte) in string.ascii_letters + string.digits
    for byte in range(256)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_uint64_view(data: bytes | np.ndarray) -> np.ndarray:
    """Return a view whose element i is the little-endian integer in bytes i to i + 7."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a UTF-8 buffer of the newline-terminated texts, padded with eight more newlines, and the text offsets."""
    data = b"\n".join([*texts.cast(pa.binary()).to_pylist(), b"\n" * 8])
    return data, lengths_to_bounds(pc.binary_length(texts).to_numpy() + 1)


@dataclass(frozen=True)
class Words:
    """Tokens (words or lines) stored as byte ranges of `data`. Text i has the tokens `bounds[i]:bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace, without normalization."""
        data, text_bounds = concat_texts(texts)
        return cls._from_mask(
            data, text_bounds, np.frombuffer(data.translate(_NOT_SPACE), bool)
        )

    @classmethod
    def lines(cls, texts: pa.Array) -> Words:
        """Split texts into non-empty lines."""
        data, text_bounds = concat_texts(texts)
        return cls._from_mask(
            data, text_bounds, np.frombuffer(data.translate(_NOT_LINE_END), bool)
        )

    @classmethod
    def terms(cls, texts: pa.Array) -> Words:
        """Extract lowercased alphanumeric runs. Non-ASCII characters count as letters, except common punctuation."""
        data, text_bounds = concat_texts(pc.utf8_lower(texts))
        byte_values = np.frombuffer(data, np.uint8)
        token_mask = np.frombuffer(data.translate(_ALPHANUMERIC), bool).copy()
        # In UTF-8, Latin-1 symbols start with C2, general punctuation with E2 80 and CJK punctuation with E3 80.
        lead_offsets = np.flatnonzero((byte_values | 1) == 0xE3)
        token_mask[np.flatnonzero(byte_values == 0xC2)[:, None] + np.arange(2)] = False
        token_mask[
            lead_offsets[byte_values[lead_offsets + 1] == 0x80, None] + np.arange(3)
        ] = False
        return cls._from_mask(data, text_bounds, token_mask)

    @classmethod
    def _from_mask(
        cls, data: bytes, text_bounds: np.ndarray, token_mask: np.ndarray
    ) -> Words:
        starts, ends = (
            np.flatnonzero(np.diff(token_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends - starts, np.searchsorted(starts, text_bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each token."""
        view = sliding_uint64_view(self.data)
        hashes = mix64(
            view[self.starts] & PREFIX_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        hashes += self.lengths.view(np.uint64) * GOLDEN_RATIO
        long_tokens = np.flatnonzero(self.lengths > 8)
        token_indices, chunk_indices = expand_lengths(
            (self.lengths[long_tokens] - 1) // 8
        )
        token_indices = long_tokens[token_indices]
        offsets = 8 * (chunk_indices + 1)
        chunks = (
            view[self.starts[token_indices] + offsets]
            & PREFIX_BYTE_MASKS[np.minimum(self.lengths[token_indices] - offsets, 8)]
        )
        np.add.at(
            hashes,
            token_indices,
            mix64(mix64(chunks) + offsets.view(np.uint64) * GOLDEN_RATIO),
        )
        return hashes

    def distinct(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate hashes within each text, for up to 2^16 texts.

        Returns the text indices and the upper 48 bits of the hashes, sorted by text and then by hash.
        """
        keys = np.sort(
            self.owners.view(np.uint64) << np.uint64(48) | hashes >> np.uint64(16)
        )
        keys = keys[run_bounds(keys)[:-1]]
        return (keys >> np.uint64(48)).view(np.int64), (
            keys & PREFIX_BYTE_MASKS[6]
        ).view(np.int64)
