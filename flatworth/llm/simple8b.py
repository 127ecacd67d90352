"""Simple-8b compression: each 64-bit word has a 4-bit selector giving the number of codes in its 60-bit payload.

Ids are encoded in independently decodable blocks, each as the id plus 1. Code 0 is an escape that refers to the next
entry in the block's list of escaped ids. A block's few largest ids are escaped, as they would otherwise increase the
bit width of neighbouring codes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from flatworth.llm.tasks import lengths_to_bounds

# Codes per word and bits per code, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
PAYLOAD_BITS = np.uint64(60)
BLOCK_IDS = 1024
MAX_ESCAPES_PER_BLOCK = 16


class EncodedBlocks(NamedTuple):
    """Packed words and escaped ids. Entries i and i + 1 of `word_offsets` and `escape_offsets` delimit block i."""

    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray) -> EncodedBlocks:
    """Encode unsigned 32-bit ids, packing as many as possible into each word."""
    codes = ids.astype(np.uint64) + np.uint64(1)
    bit_widths = np.frexp(codes)[1].astype(np.uint8)
    block_bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    escape_positions = _find_escape_positions(bit_widths)
    codes[escape_positions], bit_widths[escape_positions] = 0, 0

    densest_selectors = _find_densest_selectors(bit_widths)
    starts = _find_word_starts(densest_selectors, block_bounds)
    selectors = densest_selectors[starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        slots, shifts = _slots_and_shifts(selector)
        words[word_indices] |= np.bitwise_or.reduce(
            codes[starts[word_indices] + slots] << shifts
        )
    return EncodedBlocks(
        words,
        np.searchsorted(starts, block_bounds),
        ids[escape_positions],
        np.searchsorted(escape_positions, block_bounds),
    )


def decode(encoded: EncodedBlocks, start: int, end: int) -> np.ndarray:
    """Decode the ids at positions `[start, end)`, reading only the blocks that contain them."""
    start_block = start // BLOCK_IDS
    end_block = -(-end // BLOCK_IDS)
    words = encoded.words[
        encoded.word_offsets[start_block] : encoded.word_offsets[end_block]
    ]
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_bounds(SELECTOR_COUNTS[selectors])
    codes = np.empty(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        slots, shifts = _slots_and_shifts(selector)
        codes[starts[word_indices] + slots] = (
            words[word_indices] >> shifts
        ) & np.uint64(2 ** SELECTOR_WIDTHS[selector] - 1)
    ids = (codes - np.uint64(1)).astype(np.uint32)
    ids[codes == 0] = encoded.escapes[
        encoded.escape_offsets[start_block] : encoded.escape_offsets[end_block]
    ]
    return ids[start - start_block * BLOCK_IDS : end - start_block * BLOCK_IDS]


def _slots_and_shifts(selector: int) -> tuple[np.ndarray, np.ndarray]:
    slots = np.arange(SELECTOR_COUNTS[selector])[:, None]
    return slots, (slots * SELECTOR_WIDTHS[selector]).astype(np.uint64)


def _reshape_to_blocks(bit_widths: np.ndarray, fill_value: int) -> np.ndarray:
    return np.pad(
        bit_widths, (0, -len(bit_widths) % BLOCK_IDS), constant_values=fill_value
    ).reshape(-1, BLOCK_IDS)


def _find_escape_positions(bit_widths: np.ndarray) -> np.ndarray:
    """Return the positions of codes that exceed the smallest selector width that fits nearly all of their block."""
    blocks = _reshape_to_blocks(bit_widths, 0)
    required_widths = np.sort(blocks, kind="stable")[:, -1 - MAX_ESCAPES_PER_BLOCK]
    return np.flatnonzero(
        blocks
        > SELECTOR_WIDTHS.astype(np.uint8)[
            np.searchsorted(SELECTOR_WIDTHS, required_widths), None
        ]
    )


def _find_densest_selectors(bit_widths: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most codes into a full word within the block."""
    max_widths = _reshape_to_blocks(bit_widths, 255)
    window_size = 1
    selectors = np.full(max_widths.shape, len(SELECTOR_COUNTS) - 1, np.uint8)
    for count, width in zip(
        SELECTOR_COUNTS[-2::-1].tolist(), SELECTOR_WIDTHS[-2::-1].tolist()
    ):
        max_widths = np.maximum(
            max_widths[:, : window_size - count], max_widths[:, count - window_size :]
        )
        window_size = count
        fits = max_widths <= width
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()[: len(bit_widths)]


def _find_word_starts(selectors: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return the position of each word's first code, using a scan vectorized across blocks."""
    is_start = np.zeros(len(selectors), bool)
    positions = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]
        positions, ends = positions[positions < ends], ends[positions < ends]
    return np.flatnonzero(is_start)
