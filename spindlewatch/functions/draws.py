"""Pseudorandom values hashed from a row's key, deterministic across retries and repartitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def random_bits(key_cols: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Return a pseudorandom 64-bit integer. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols)


def uniform(key_cols: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Return a pseudorandom double, uniformly distributed in [0, 1)."""
    return F.shiftrightunsigned(random_bits(key_cols, salt, seed), 11) / 2.0**53
