"""Trailing window aggregates over series of any length.

Each series is split into blocks, and the preceding rows needed by a block's first windows are
replicated into it. The overlapping blocks are then processed in parallel.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampType

from hitparade.functions.columns import column, columns, as_name_list, require_columns
from hitparade.functions.missing import finite_or_null
from hitparade.operators.frequencies import MAX_GROUP_ROWS, hot_group_predicate
from hitparade.operators.ordering import with_row_index
from hitparade.operators.ranges import (
    even_range_count,
    sample_range_bounds,
    range_index,
)

WINDOW_ROWS = 7
BLOCK_ROWS = 4096

# A block has at most about one overlap row per this many of its own rows.
_BLOCK_TO_OVERLAP_RATIO = 10

_BLOCK = "_block"
_POSITION = "_position"


def trailing_window(window_spec: WindowSpec, window: int = WINDOW_ROWS) -> WindowSpec:
    """Return a frame covering the current row and the ``window - 1`` preceding rows."""
    if window < 1:
        raise ValueError(f"a window needs at least one row, not {window}")
    return window_spec.rowsBetween(1 - window, 0)


def full_window_mean(
    value: Column, frame: WindowSpec, window: int = WINDOW_ROWS
) -> Column:
    """Return the mean over a trailing frame, or null unless it has ``window`` finite values."""
    # Scaling by a power of two loses no precision and keeps the sum from overflowing.
    scale = 2.0 ** window.bit_length()

    # Propagate missing values through the sum as NaN, so all columns can share one row count.
    total = F.sum(F.coalesce(finite_or_null(value) / scale, F.lit(float("nan")))).over(
        frame
    )
    return F.when(
        (F.count("*").over(frame) == window) & ~F.isnan(total), total / window * scale
    )


def with_rolling_aggregates(
    df: DataFrame,
    index_col: str,
    build_aggs: Callable[[WindowSpec], dict[str, Column]],
    keys: Sequence[str] = (),
    window: int = WINDOW_ROWS,
    block_rows: int = BLOCK_ROWS,
    order_by: str | None = None,
) -> DataFrame:
    """Add or replace the columns that ``build_aggs`` computes over a trailing frame.

    ``index_col`` must number the rows of each series (group of ``keys``) without gaps. Consecutive
    rows may share an index if ``order_by`` defines their order; a block then spans ``block_rows``
    index values.
    """

    def get_block_id(position: Column) -> Column:
        return F.call_function("div", position, F.lit(block_rows))

    position = column(index_col)
    sort_key = column(order_by or index_col)
    frame = trailing_window(
        Window.partitionBy(_BLOCK, *columns(keys)).orderBy(sort_key), window
    )
    target_blocks = F.sequence(
        get_block_id(position), get_block_id(position + (window - 1))
    )
    return (
        df.withColumn(_BLOCK, F.explode(target_blocks))
        .withColumns(build_aggs(frame))
        .where(F.col(_BLOCK) == get_block_id(position))
        .drop(_BLOCK)
    )


def rolling_mean(
    df: DataFrame,
    names: str | Sequence[str],
    order_by: str = "row_idx",
    window: int = WINDOW_ROWS,
    *,
    keys: Sequence[str] = (),
    gapless: bool = False,
    block_rows: int = BLOCK_ROWS,
    max_series_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Replace each named column with its mean over the last ``window`` rows of its series.

    The mean is null unless the window is full and all its values are finite. ``order_by`` must be
    unique within a series but may have gaps.

    The table is shuffled once, after a scan of only the keys or the sort column. Set ``gapless`` to
    skip that scan if ``order_by`` holds consecutive integers. An initial sort is needed only for
    keyed series longer than ``max_series_rows``, and for an unkeyed series whose sort column is not
    an integer, date or timestamp.
    """
    names = as_name_list(names)
    require_columns(df, [order_by, *names])

    def build_means(frame: WindowSpec) -> dict[str, Column]:
        return {name: full_window_mean(column(name), frame, window) for name in names}

    def aggregate_blocks(indexed_df: DataFrame, block_size: int) -> DataFrame:
        smoothed = with_rolling_aggregates(
            indexed_df, _POSITION, build_means, keys, window, block_size, order_by
        )
        return smoothed.drop(_POSITION)

    def sort_and_aggregate(series_df: DataFrame) -> DataFrame:
        return aggregate_blocks(
            with_row_index(series_df, [*keys, order_by], _POSITION), block_rows
        )

    if gapless:
        return with_rolling_aggregates(
            df, order_by, build_means, keys, window, block_rows
        )
    if keys:
        series_frame = trailing_window(
            Window.partitionBy(*columns(keys)).orderBy(column(order_by)), window
        )
        is_hot = hot_group_predicate(df, keys, max_series_rows)
        if is_hot is None:
            return df.withColumns(build_means(series_frame))
        return (
            df.where(~is_hot)
            .withColumns(build_means(series_frame))
            .union(sort_and_aggregate(df.where(is_hot)))
        )
    if (sort_key := _integer_sort_key(df, order_by)) is None:
        return sort_and_aggregate(df)

    # No range is empty, so an overlap of k ranges always contains at least k rows.
    ranges_per_block = min(_BLOCK_TO_OVERLAP_RATIO * window, block_rows)
    n_ranges = ranges_per_block * even_range_count(df.sparkSession)
    bounds = sample_range_bounds(df, sort_key, n_ranges, block_rows / ranges_per_block)
    return aggregate_blocks(
        df.withColumn(_POSITION, range_index(sort_key, bounds)), ranges_per_block
    )


def _integer_sort_key(df: DataFrame, name: str) -> Column | None:
    """Return an order-preserving integer key for the column, or None if its type is unsupported."""
    match df.schema[name].dataType:
        case IntegralType():
            return column(name)
        case DateType():
            return F.unix_date(column(name))
        case TimestampType():
            return F.unix_micros(column(name))
    return None
