"""Deterministic pseudo-random values derived by hashing a seed and a row key.

Unlike ``rand()``, the results do not depend on row order, partitioning or task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64


def seeded_hash(seed: int, *key: str | Column) -> Column:
    """Return a 64-bit hash for use as a pseudo-random sort key."""
    return xxhash64(lit(seed), *key)


def seeded_uniform(seed: int, *key: str | Column) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(seeded_hash(seed, *key), 11) / float(1 << 53)


def seeded_fold(seed: int, n_folds: int, *key: str | Column) -> Column:
    """Return a uniformly distributed fold index in ``[0, n_folds)``."""
    return pmod(seeded_hash(seed, *key), lit(n_folds)).cast("int")
