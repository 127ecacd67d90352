"""Locality-sensitive hashing for edit distance via sampled CGK embeddings (Chakraborty, Goldenberg and Koucký, 2016).

At each step, a random walk emits the byte at its pointer, then advances by a random bit indexed by (step, byte).
Walks that use the same bits on two similar strings resynchronize after each edit, so the embeddings are close in
Hamming distance. Each key hashes a sample of the steps, so close embeddings are likely to share at least one key.

The walk over a window restarts at each segment of a few words. An edit therefore affects only one segment, and each
segment is embedded once and reused for all windows that cover it, regardless of their size or offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SAMPLINGS_PER_WALK = 4
# Fraction of steps sampled per key. Lower values match unrelated text; higher values require more walks.
SAMPLE_FRACTION = 0.35


@dataclass(frozen=True)
class RandomWalk:
    """A CGK walk. `moves[step, byte]` is 0 or 1; `factors[sampling, step]` is a hash coefficient, or 0 if unsampled."""

    moves: np.ndarray
    factors: np.ndarray

    @classmethod
    def draw(cls, segment_length: int, rng: np.random.Generator) -> RandomWalk:
        """Sample a walk long enough to cover most of a segment, as the pointer advances on about half the steps."""
        n_steps = 7 * segment_length // 4
        is_sampled = np.tile(
            np.arange(n_steps) < SAMPLE_FRACTION * n_steps, (SAMPLINGS_PER_WALK, 1)
        )
        factors = rng.integers(1, 2**36, is_sampled.shape) * rng.permuted(
            is_sampled, axis=1
        )
        return cls(rng.integers(0, 2, (n_steps, 256)), factors.astype(float))

    def embed(self, segments: np.ndarray) -> np.ndarray:
        """Embed each row of a byte matrix. The result has shape (steps, segments), zero-padded past a segment's end."""
        n_steps = len(self.moves)
        padded = np.zeros((len(segments), n_steps), np.uint8)
        padded[:, : segments.shape[1]] = segments
        pointers = np.arange(0, padded.size, n_steps)
        outputs = np.empty((n_steps, len(segments)), np.uint8)
        for moves, output in zip(self.moves, outputs):
            pointers += moves.take(
                padded.take(pointers, out=output, mode="clip"), mode="clip"
            )
        return outputs

    def keys(self, segments: np.ndarray) -> np.ndarray:
        """Return hash keys of shape (samplings, segments). Sums stay below 2^53, so floating point is exact."""
        return (self.factors @ self.embed(segments)).astype(np.int64)


def iter_key_chunks(
    walks: list[RandomWalk], segments: np.ndarray, chunk_size: int = 4096
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (keys, segment indices) for all segments, in chunks small enough to fit in the CPU cache."""
    for start in range(0, len(segments), chunk_size):
        chunk = np.ascontiguousarray(segments[start : start + chunk_size])
        keys = np.concatenate([walk.keys(chunk) for walk in walks])
        yield keys.ravel(), np.tile(start + np.arange(len(chunk)), len(keys))
