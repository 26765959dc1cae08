"""Grouped transformations for tables with a large number of small groups."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.functions.columns import columns, as_name_list

# This many chart rows use about 100 MB in a sort or a hash table.
ROWS_PER_TASK = 500_000

_SAMPLED_PER_TASK = 100


def apply_per_group(
    df: DataFrame,
    keys: str | Sequence[str],
    job: Callable[[DataFrame], DataFrame],
    ordered: bool = False,
) -> DataFrame:
    """Run ``job(df)`` with one shuffle. All its aggregates and windows must group by ``keys``.

    By default, Spark partially aggregates each input split before the shuffle. With mostly distinct
    rows this saves nothing, and highly compressed splits spill. The input is therefore repartitioned
    first, with a partition count that scales with its size. ``ordered`` uses range partitioning.

    Hot groups, which would fill a task on their own, are processed separately with Spark's default
    map-side aggregation. They are detected by sampling, which affects the execution plan but never
    the result. ``df`` is scanned more than once.
    """
    keys = columns(as_name_list(keys))
    key_hash = F.xxhash64(*keys)
    n_tasks, hot_hashes = _estimate_group_sizes(df, key_hash)
    non_hot_df = df.where(~key_hash.isin(hot_hashes)) if hot_hashes else df
    repartition = non_hot_df.repartitionByRange if ordered else non_hot_df.repartition
    if n_tasks > 1:
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        result = job(repartition(max(n_tasks, n_cores), *keys))
    else:
        result = job(repartition(*keys))
    return (
        result.union(job(df.where(key_hash.isin(hot_hashes)))) if hot_hashes else result
    )


def _estimate_group_sizes(df: DataFrame, key_hash: Column) -> tuple[int, list[int]]:
    """Sample ``df`` and return the estimated task count and the key hashes of its hot groups."""
    sample = df.sample(min(_SAMPLED_PER_TASK / ROWS_PER_TASK, 1.0), seed=0)
    group_counts = sample.groupBy(key_hash.alias("key")).count()
    hot_hash = F.when(F.col("count") >= _SAMPLED_PER_TASK, F.col("key"))
    n_sampled, hot_hashes = group_counts.agg(
        F.sum("count"), F.collect_list(hot_hash)
    ).first()
    return math.ceil((n_sampled or 0) / _SAMPLED_PER_TASK), hot_hashes
