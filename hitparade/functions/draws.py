"""Deterministic pseudorandom numbers derived from key columns.

``F.rand`` and ``F.randn`` depend on partitioning. Hashing gives the same value for the same keys
across runs, clusters and task retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 52


def uniform(seed: int, *keys: Column) -> Column:
    """Return a uniform sample from the open interval (0, 1)."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("long"), *keys), 64 - _MANTISSA_BITS
    )
    return (bits + 0.5) / 2.0**_MANTISSA_BITS


def standard_normal(seed: int, *keys: Column) -> Column:
    """Return a finite standard normal sample, using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(uniform(seed, F.lit("radius"), *keys)))
    return radius * F.cos(math.tau * uniform(seed, F.lit("angle"), *keys))
