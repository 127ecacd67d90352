"""Bloom filter cascade: an exact set membership test over a known universe of keys, as a column expression.

The first Bloom filter holds the member keys. The second holds the first filter's false positives from the universe,
the third holds the member keys that are false positives of the second, and so on until a filter has none. A key is a
member if it passes an odd number of consecutive levels from the first. See Larisch et al., "CRLite" (2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatworth.llm.scratch import materialize_and_count

# Each level is sized to limit false positives to this fraction of both its excluded and its included key count.
LEVEL_SHRINK_FACTOR = 1 / 16
MAX_CASCADE_BYTES = 64 * 2**20


class CascadeTooLarge(ValueError):
    """Raised when there are too many member keys for the cascade to be sent to every task."""


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter whose hash functions are seeded by its `depth` in the cascade."""

    depth: int
    n_hashes: int
    bits: bytes

    def passes(self, key: Column) -> Column:
        """Return whether all bits for the key are set."""
        bits = F.lit(self.bits)

        def is_bit_set(position: Column) -> Column:
            byte = F.substring(
                bits, F.shiftright(position, 3).cast("int") + 1, F.lit(1)
            )
            return (
                F.getbit(
                    F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")
                )
                == 1
            )

        return reduce(
            and_,
            map(
                is_bit_set,
                _bit_positions(key, self.depth, self.n_hashes, len(self.bits)),
            ),
        )


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade. It uses a few bytes per member key and grows only logarithmically with the universe."""

    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Return whether the key is a member. Keys outside the universe may be false positives; null never matches."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return key.isNotNull() & is_member


def build_cascade(
    listed: DataFrame,
    universe: DataFrame,
    shrinkage: float = LEVEL_SHRINK_FACTOR,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> BloomCascade:
    """Build a cascade from the `key` columns of `listed` (the members) and `universe`, ignoring nulls and duplicates.

    The cascade is sent to every task, so `CascadeTooLarge` is raised if it would exceed `max_bytes`
    (about ten million keys by default).
    """
    listed, universe = (keys.select("key").dropna() for keys in (listed, universe))
    included, n_included = materialize_and_count(listed.distinct())
    excluded, n_excluded = universe, universe.count()
    levels: list[BloomLevel] = []
    while n_included:
        n_hashes = math.ceil(
            -math.log2(shrinkage * n_included / max(n_included, n_excluded))
        )
        n_bytes = 8 * math.ceil(n_included * n_hashes / math.log(2) / 64)
        if n_bytes + sum(len(level.bits) for level in levels) > max_bytes:
            raise CascadeTooLarge(f"the cascade needs over {max_bytes} bytes")
        levels.append(_build_level(included, len(levels), n_hashes, n_bytes))
        positives = excluded.filter(levels[-1].passes(F.col("key")))
        excluded, n_excluded = included, n_included
        included, n_included = materialize_and_count(
            positives.subtract(included) if len(levels) == 1 else positives
        )
    return BloomCascade(tuple(levels))


def _build_level(
    keys: DataFrame, depth: int, n_hashes: int, n_bytes: int
) -> BloomLevel:
    positions = keys.select(
        F.explode(
            F.array(*_bit_positions(F.col("key"), depth, n_hashes, n_bytes))
        ).alias("place")
    )
    bitmask = F.expr("bit_or(shiftleft(1L, int(place % 64))) AS bits")
    nonzero_words = (
        positions.groupBy(F.shiftright("place", 6).alias("word")).agg(bitmask).toArrow()
    )
    words = np.zeros(n_bytes // 8, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomLevel(depth, n_hashes, words.tobytes())


def _bit_positions(
    key: Column, depth: int, n_hashes: int, n_bytes: int
) -> list[Column]:
    return [
        F.pmod(F.xxhash64(F.lit(depth), F.lit(seed), key), F.lit(8 * n_bytes))
        for seed in range(n_hashes)
    ]
