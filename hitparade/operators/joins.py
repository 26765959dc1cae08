"""Join helpers for large tables and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions.columns import columns, as_name_list

_KEY_HASH = "_key_hash"

MAX_BROADCAST_BYTES = 512 * 2**20


def fits_broadcast(n_bytes: int) -> bool:
    """Return whether a table's measured size is within the broadcast limit."""
    return n_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Hint a broadcast join if the measured size is within the limit, else a sort-merge join."""
    return F.broadcast(df) if fits_broadcast(n_bytes) else df.hint("merge")


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table aggregated by the join keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle. An aggregate is already partitioned by its key, so a plain join would skip that shuffle
    and send the hot key to one task. Adding the key's hash to the join keys forces the shuffle.

    Materialize ``lookup`` if it is usually small: Spark then knows its size at planning time and,
    if it can be broadcast, avoids shuffling ``df``.
    """
    keys = as_name_list(keys)
    mismatched_keys = [
        key for key in keys if dict(df.dtypes)[key] != dict(lookup.dtypes)[key]
    ]
    if mismatched_keys:
        raise TypeError(
            f"the keys {mismatched_keys} need the same type on both sides to hash alike"
        )
    key_hash = F.hash(*columns(keys))
    return (
        df.withColumn(_KEY_HASH, key_hash)
        .join(lookup.withColumn(_KEY_HASH, key_hash), [*keys, _KEY_HASH], how)
        .drop(_KEY_HASH)
    )
