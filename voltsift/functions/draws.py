"""Deterministic pseudo-random values derived from row keys, stable across partitioning and recomputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def hash_to_long(keys: Sequence[str], seed: int) -> Column:
    """Hash the key columns to a uniform 64-bit integer. ``xxhash64`` skips nulls, so null flags disambiguate keys."""
    return F.xxhash64(F.lit(seed), *keys, *[F.isnull(key) for key in keys])


def hash_to_uniform(keys: Sequence[str], seed: int) -> Column:
    """Hash the key columns to a uniform double in ``[0, 1)``."""
    return F.shiftrightunsigned(hash_to_long(keys, seed), 64 - _DOUBLE_BITS) / float(
        2**_DOUBLE_BITS
    )
