"""Exact statistics and quantiles by group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions.columns import columns, as_name_list
from hitparade.functions.missing import nan_to_null
from hitparade.operators.filters import drop_missing
from hitparade.operators.ordering import (
    SLICE_ID,
    sort_into_slices,
    exclusive_running_sum,
)


def describe(
    df: DataFrame,
    keys: str | Sequence[str],
    col_name: str,
    percents: Sequence[int] = (25, 50, 75),
) -> DataFrame:
    """Compute summary statistics of a numeric column per group, skipping rows with missing keys.

    Returns ``n``, ``n_missing``, the minimum, maximum, mean and sample standard deviation, and a
    column ``p<percent>`` per exact quantile, linearly interpolated between adjacent values.

    Spark's exact ``percentile`` holds a group's distinct values in one task's memory. Here they
    are counted and sorted in slices, and only the slices that contain a quantile are searched.
    """
    keys = as_name_list(keys)
    value, weight = F.col("_value"), F.col("_weight")
    values = drop_missing(df, keys).select(
        *columns(keys), nan_to_null(df, col_name).alias("_value")
    )
    stats = values.groupBy(*columns(keys)).agg(
        F.count(value).alias("n"),
        F.count_if(value.isNull()).alias("n_missing"),
        F.min(value).alias(f"min_{col_name}"),
        F.max(value).alias(f"max_{col_name}"),
        F.avg(value).alias(f"mean_{col_name}"),
        F.stddev_samp(value).alias(f"stddev_{col_name}"),
    )
    counts = (
        values.where(value.isNotNull())
        .groupBy(*columns(keys), value)
        .agg(F.count("*").alias("_weight"))
    )
    quantiles = (
        _cumulative_counts(counts, keys, percents)
        .groupBy(*columns(keys))
        .agg(
            *(
                _interpolate_quantile(percent).alias(f"p{percent}")
                for percent in percents
            )
        )
    )
    return stats.join(quantiles, keys, "left")


def _position(percent: int | Column) -> Column:
    """Return the zero-based position of a quantile in a group's sorted values."""
    return (F.col("_n") - 1) * percent / 100


def _cumulative_counts(
    counts: DataFrame, keys: list[str], percents: Sequence[int]
) -> DataFrame:
    """Return values near the quantiles with their running count ``_upto`` and group size ``_n``."""
    sliced = sort_into_slices(counts, [*keys, "_value"])
    group_window = Window.partitionBy(*columns(keys))
    offset = F.col("_before")

    def is_near_quantile(percent: Column) -> Column:
        return _position(percent).between(offset - 1, offset + F.col("_size"))

    quantile_slices = (
        sliced.groupBy(*columns(keys), SLICE_ID)
        .agg(F.sum("_weight").alias("_size"))
        .withColumn(
            "_before", exclusive_running_sum("_size", group_window.orderBy(SLICE_ID))
        )
        .withColumn("_n", F.sum("_size").over(group_window))
        .where(F.exists(F.lit(list(percents)), is_near_quantile))
    )
    slice_window = Window.partitionBy(*columns(keys), SLICE_ID).orderBy("_value")
    candidates = sliced.join(quantile_slices, [*keys, SLICE_ID])
    return candidates.withColumn("_upto", offset + F.sum("_weight").over(slice_window))


def _interpolate_quantile(percent: int) -> Column:
    """Build an aggregate that interpolates a quantile from values and their running counts."""
    position = _position(percent)

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("_upto") > index, F.col("_value"))).cast("double")

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    interpolated = lower + (upper - lower) * F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(interpolated)
