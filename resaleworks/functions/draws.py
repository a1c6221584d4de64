"""Deterministic pseudo-random values derived from a seed and a row key.

Unlike `rand()`, these are independent of partitioning and task retries, so executor loss or a
different file layout can't change a split or a resample.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def random_key(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a pseudo-random 64-bit integer; different salts give independent values.

    With the other keys fixed, the hash is a permutation of the last key if that is a bigint, so
    distinct ids never collide.
    """
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *keys)


def uniform_index(size: Column, seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed integer in [0, size)."""
    return F.pmod(random_key(seed, salt, *keys), size)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(random_key(seed, salt, *keys), 11) / float(2**53)


def normal(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = F.sqrt(F.log1p(-uniform(seed, f"{salt}:radius", *keys)) * -2)
    return radius * F.cos(uniform(seed, f"{salt}:angle", *keys) * math.tau)
