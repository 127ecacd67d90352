"""Deterministic pseudo-random values hashed from row keys, unaffected by retries or row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_hash32(key: Column, seed: int | None = None) -> Column:
    """Return the first 32 bits of the MD5 of the key, or of 'seed|key' if seeded. Reproducible in any SQL engine."""
    hash_input = key.cast("string")
    if seed is not None:
        hash_input = F.concat(F.lit(f"{seed}|"), hash_input)
    return F.conv(F.substring(F.md5(hash_input), 1, 8), 16, 10).cast("bigint")


def shuffle_key(key: Column, seed: int) -> Column:
    """Return a sort key for a seeded random order. Distinct 64-bit keys never collide under xxHash64."""
    return F.xxhash64(F.lit(seed), key)
