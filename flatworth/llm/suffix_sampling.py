"""Minimizer sampling of the suffixes that must be sorted to find every repeated window in a corpus.

Each window is anchored at its minimizer, the lowest-ranked seed (short substring) it contains. Equal windows have the
same anchor offset, so no repeat is missed. Adjacent windows usually share an anchor, so only about one suffix in twenty
is needed. Seeds are ranked by hash, with known frequent seeds ranked last to avoid skew: windows that only partly
overlap a common passage are then anchored outside it instead of all on the same seed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from flatworth.llm.tasks import run_bounds
from flatworth.llm.words import GOLDEN_RATIO, sliding_uint64_view, concat_texts

POSITION_BITS = 16
SLOT_BITS = 20
MAX_PENALTY = 15


@dataclass(frozen=True)
class WindowSettings:
    """The minimum repeat `length` and the `seed_length` used to anchor windows, both in bytes."""

    length: int = 50
    seed_length: int = 12

    def __post_init__(self) -> None:
        if not 8 <= self.seed_length <= min(self.length, 16) or self.length > 255:
            raise ValueError(
                "seeds have 8 to 16 bytes, and windows from that many to 255"
            )

    @property
    def slack(self) -> int:
        """The maximum number of bytes between a window's start and its anchor."""
        return self.length - self.seed_length


class Suffixes(NamedTuple):
    """A batch of suffixes, with the zero-padded bytes their windows cover `after` and (reversed) `before` the anchor."""

    after: np.ndarray
    before: np.ndarray
    n_after: np.ndarray
    n_before: np.ndarray
    doc_ids: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> Suffixes:
        """Return the suffixes at the given indices."""
        return Suffixes(*(field.take(indices, axis=0) for field in self))

    @classmethod
    def concatenate(cls, batches: Iterable[Suffixes]) -> Suffixes:
        """Concatenate batches of suffixes in order."""
        return cls(*map(np.concatenate, zip(*batches)))


def prefix_masks(counts: np.ndarray, length: int) -> np.ndarray:
    """Return boolean masks of width `length + 8`, where row i selects the first `counts[i]` bytes."""
    return np.tri(length + 1, length + 8, -1, bool).take(counts, axis=0)


def seed_hashes(first_eight: np.ndarray, last_eight: np.ndarray) -> np.ndarray:
    """Hash seeds from their first and last eight bytes. The high bits of the result are the best mixed."""
    mixed = first_eight * GOLDEN_RATIO
    return (mixed ^ (mixed >> np.uint64(32)) ^ last_eight) * GOLDEN_RATIO


def sample_suffixes(
    doc_ids: np.ndarray,
    texts: pa.Array,
    settings: WindowSettings,
    penalties: np.ndarray,
) -> Iterator[Suffixes]:
    """Yield the suffixes at all window anchors in bounded batches. `penalties` is indexed by a seed hash's high bits."""
    length, slack = settings.length, settings.slack
    text_bytes, bounds = concat_texts(texts)
    padding = length + 8
    data = np.pad(np.frombuffer(text_bytes, np.uint8), padding)
    view = sliding_uint64_view(data)
    bounds = bounds + padding
    forward_view = sliding_window_view(data, length + 8)
    backward_view = sliding_window_view(data[::-1].copy(), slack + 8)
    n_windows = np.maximum(np.diff(bounds) - length, 0)
    run_lengths = np.column_stack([n_windows, np.diff(bounds) - n_windows])
    is_window_start = np.repeat(np.tile([True, False], len(texts)), run_lengths.ravel())

    chunk_size = 2**POSITION_BITS - length
    for chunk_start in range(0, len(is_window_start), chunk_size):
        starts = np.flatnonzero(is_window_start[chunk_start : chunk_start + chunk_size])
        if not len(starts):
            continue
        base_offset = chunk_start + padding
        n_seeds = starts[-1] + slack + 1
        hashes = seed_hashes(
            view[base_offset:][:n_seeds],
            view[base_offset + settings.seed_length - 8 :][:n_seeds],
        )
        anchors = _find_minimizer_positions(hashes, penalties, slack + 1)[starts]
        anchor_bounds = run_bounds(anchors)
        anchors = anchors[anchor_bounds[:-1]].astype(np.int64)
        n_before = anchors - starts[anchor_bounds[:-1]]
        n_after = starts[anchor_bounds[1:] - 1] + length - anchors
        anchors += base_offset
        doc_indices = np.searchsorted(bounds, anchors, "right") - 1
        yield Suffixes(
            forward_view[anchors] * prefix_masks(n_after, length),
            backward_view[len(data) - anchors] * prefix_masks(n_before, slack),
            n_after.astype(np.uint8),
            n_before.astype(np.uint8),
            doc_ids[doc_indices],
            (anchors - bounds[doc_indices]).astype(np.int32),
        )


def _find_minimizer_positions(
    hashes: np.ndarray, penalties: np.ndarray, width: int
) -> np.ndarray:
    """Return the minimizer position for each window of `width` seeds, ranking by penalty, then hash, then position."""
    penalty = penalties.take(
        (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)
    ).astype(np.int64)
    min_keys = (
        penalty << 32 | (hashes >> np.uint64(32)).view(np.int64)
    ) << POSITION_BITS | np.arange(len(hashes))
    span = 1
    while span < width:
        step = min(span, width - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span = span + step
    return min_keys.astype(np.uint16)
