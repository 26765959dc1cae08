"""Frequency tables by group. Values match exactly; rows missing a key or value are excluded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions.columns import columns, as_name_list, require_no_name_conflicts
from hitparade.operators.filters import drop_missing
from hitparade.operators.ordering import with_group_row_number

# Groups with more rows than this are treated as hot (skewed) and split across tasks.
MAX_GROUP_ROWS = 2_000_000
_MAX_HOT_GROUPS = 10_000


def group_value_counts(
    df: DataFrame, keys: str | Sequence[str], value_cols: str | Sequence[str]
) -> DataFrame:
    """Count the occurrences (``n``) of each value in each group."""
    group_cols = as_name_list(keys) + as_name_list(value_cols)
    require_no_name_conflicts(group_cols, ["n"])
    return (
        drop_missing(df, group_cols)
        .groupBy(*columns(group_cols))
        .agg(F.count("*").alias("n"))
    )


def group_row_counts(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Count the occurrences of each combination of non-key values in each group.

    An ``n`` above 1 indicates duplicate rows. Rows with any missing value are excluded.
    """
    keys = as_name_list(keys)
    return group_value_counts(
        df, keys, [name for name in df.columns if name not in keys]
    )


def rank_by_frequency(
    counts: DataFrame, keys: str | Sequence[str], with_share: bool = False
) -> DataFrame:
    """Add a 1-based rank (``pos``) within each group by descending count, breaking ties by value.

    ``with_share`` adds each row's ``share`` of its group's total.
    """
    keys = as_name_list(keys)
    value_cols = [name for name in counts.columns if name not in (*keys, "n")]
    totals = {"share": F.col("n")} if with_share else None
    ranked = with_group_row_number(
        counts, keys, [F.desc("n"), *value_cols], totals=totals
    )
    return (
        ranked.withColumn("share", F.col("n") / F.col("share"))
        if with_share
        else ranked
    )


def hot_group_predicate(
    df: DataFrame, keys: Sequence[str], max_group_rows: int
) -> Column | None:
    """Return a predicate covering all groups above ``max_group_rows``, or None if there are none.

    Only the key columns are scanned. The predicate matches either all of a group's rows or none.
    """
    key_hash = F.xxhash64(*columns(keys))
    sizes = df.groupBy(key_hash).count()
    hot_hashes = [
        row[0]
        for row in sizes.where(F.col("count") > max_group_rows).take(
            _MAX_HOT_GROUPS + 1
        )
    ]
    if not hot_hashes:
        return None
    return (
        key_hash.isin(hot_hashes) if len(hot_hashes) <= _MAX_HOT_GROUPS else F.lit(True)
    )


def ranked_row_counts(
    df: DataFrame, keys: str | Sequence[str], max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Combine ``group_row_counts`` and ``rank_by_frequency``, optimized for mostly distinct rows.

    Hot groups are detected by a count over the key columns and ranked in slices. All other groups
    are counted and ranked after a single shuffle by key.
    """
    keys = as_name_list(keys)
    require_no_name_conflicts(df.columns, ["pos"])
    is_hot = hot_group_predicate(drop_missing(df, keys), keys, max_group_rows)
    value_cols = columns(name for name in df.columns if name not in keys)
    rank_window = Window.partitionBy(*columns(keys)).orderBy(F.desc("n"), *value_cols)
    non_hot_df = df if is_hot is None else df.where(~is_hot)
    counts = group_row_counts(non_hot_df.repartition(*columns(keys)), keys)
    ranked = counts.withColumn("pos", F.row_number().over(rank_window).cast("bigint"))
    if is_hot is None:
        return ranked
    return ranked.union(
        rank_by_frequency(group_row_counts(df.where(is_hot), keys), keys)
    )
