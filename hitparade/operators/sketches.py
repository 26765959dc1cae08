"""Approximate aggregations and sampling for tables too large to count exactly.

Each task pre-aggregates its rows into bounded-size summaries, so data skew adds no extra cost.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.functions.columns import column, columns, as_name_list
from hitparade.functions.draws import uniform
from hitparade.functions.missing import nan_to_null
from hitparade.operators.filters import drop_missing
from hitparade.operators.joins import lookup_join
from hitparade.operators.ordering import top_per_group
from hitparade.operators.profile import aggregate_per_column
from hitparade.sources.scratch import materialize

# 2**14 HyperLogLog registers: a standard error of 0.8 percent in at most 16 KB.
_HLL_REGISTER_BITS = 14

# A KLL sketch of this size has a normalized rank error of about 0.1 percent.
_KLL_SIZE = 4096

_OVERSAMPLING_FACTOR = 4


def distinct_sketch(value: Column) -> Column:
    """Aggregate a column's non-null values into a mergeable HyperLogLog sketch."""
    # Hash first to support every data type and count empty strings, which the sketch would ignore.
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _HLL_REGISTER_BITS
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact non-missing count and approximate distinct count for each column."""
    return aggregate_per_column(
        df,
        lambda col_name: {
            "non_null": F.count(nan_to_null(df, col_name)),
            "n_distinct": F.hll_sketch_estimate(
                distinct_sketch(nan_to_null(df, col_name))
            ),
        },
    )


def approx_frequent_values(
    df: DataFrame, keys: str | Sequence[str], value_col: str, min_share: float = 0.001
) -> DataFrame:
    """Return estimated counts for values that occur in at least ``min_share`` of a group's rows.

    A frequent-items sketch with 8 / ``min_share`` counters never undercounts, and overcounts by
    less than ``min_share`` / 2 of the group's rows. There are therefore no false negatives, and
    no value with a share below ``min_share`` / 2 is reported. ``group_rows`` is exact.
    """
    keys = as_name_list(keys)
    n_candidates = F.lit(math.ceil(2 / min_share))
    n_counters = F.lit(math.ceil(8 / min_share))
    candidates = F.call_function(
        "approx_top_k", column(value_col), n_candidates, n_counters
    )
    return (
        drop_missing(df, [*keys, value_col])
        .groupBy(*columns(keys))
        .agg(candidates.alias("_candidates"), F.count("*").alias("group_rows"))
        .withColumn("_candidate", F.explode("_candidates"))
        .select(
            *columns(keys),
            F.col("_candidate.item").alias(value_col),
            F.col("_candidate.count").alias("n_estimate"),
            "group_rows",
        )
        .where(F.col("n_estimate") / F.col("group_rows") >= min_share)
    )


def approx_quantiles(
    df: DataFrame, keys: str | Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of an integer column, returning one row per group and ``pct``.

    Each estimate is a value observed in the group, and ``n`` is the exact non-null count.
    """
    keys = as_name_list(keys)
    estimates = F.kll_sketch_get_quantile_bigint(
        F.kll_sketch_agg_bigint(column(value_col), _KLL_SIZE),
        F.lit([percentile / 100 for percentile in percentiles]),
    )
    return (
        drop_missing(df, [*keys, value_col])
        .groupBy(*columns(keys))
        .agg(F.count("*").alias("n"), estimates.alias("_estimates"))
        .select("*", F.posexplode("_estimates").alias("_index", "_estimate"))
        .select(
            *columns(keys),
            F.lit(list(percentiles))[F.col("_index")].cast("bigint").alias("pct"),
            "n",
            F.col("_estimate").alias(value_col),
        )
    )


def sample_per_group(
    df: DataFrame, keys: str | Sequence[str], id_col: str, n: int = 5, seed: int = 42
) -> DataFrame:
    """Uniformly sample ``n`` rows per group, or all rows if the group has fewer.

    Rows with missing keys are dropped. The sample depends only on the seed and the unique
    ``id_col``, not on partitioning or row order.

    To avoid a full sort, a first pass hashes each group's rows into buckets and takes the minimum
    random value per bucket. The ``n``-th smallest minimum is an upper bound on the group's ``n``
    smallest values, so only the few rows at or below that threshold are ranked.
    """
    keys = as_name_list(keys)
    scored_df = drop_missing(df, keys).withColumn(
        "_draw", uniform(seed, column(id_col))
    )
    bucket = F.pmod(F.hash(column(id_col)), F.lit(_OVERSAMPLING_FACTOR * max(n, 1)))
    bucket_min_df = scored_df.groupBy(*columns(keys), bucket).agg(
        F.min("_draw").alias("_limit")
    )
    thresholds_df = top_per_group(bucket_min_df, keys, "_limit", n, "_nth").where(
        F.col("_nth") == n
    )
    thresholds_df = materialize(
        thresholds_df.select(*columns(keys), "_limit"), "sample-limits"
    )
    candidates_df = lookup_join(scored_df, thresholds_df, keys).where(
        F.col("_draw") <= F.coalesce("_limit", F.lit(1.0))
    )
    sampled_df = top_per_group(candidates_df, keys, ["_draw", id_col], n, "_nth")
    return sampled_df.select(*columns(df.columns))
