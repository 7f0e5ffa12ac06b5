"""Deterministic pseudorandom values derived from a seed and a row's keys.

Unlike ``rand()``, they are stable across task retries and independent of partitioning and row order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

SEED = 42


def draw(seed: int, salt: str, *keys: Column | str) -> Column:
    """Hash the keys to a uniform 64-bit integer. Different salts give independent values for the same keys.

    The hash is injective for a single 64-bit key, so distinct ids never collide.
    """
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Hash the keys to a uniform double in [0, 1)."""
    return shiftrightunsigned(draw(seed, salt, *keys), 11) / float(2**53)
