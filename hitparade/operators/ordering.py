"""Row numbering and previews that avoid sorting a whole table or group in one task.

A window function sorts each window partition in a single task. These operators instead split the
sort order into range partitions of similar size (slices), process each independently, and add an
offset for the preceding slices. Spark samples the range bounds, so the slices are materialized to
keep them stable across reads.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hitparade.functions.columns import (
    column,
    columns,
    as_name_list,
    require_no_name_conflicts,
)
from hitparade.operators.joins import broadcast_if_small
from hitparade.operators.ranges import array_literal
from hitparade.sources.scratch import materialize

SortKeys = str | Sequence[str | Column]

SLICE_ID = "_slice"

_ROW_IN_SLICE = "_row_in_slice"
_RANK = "_rank"
_BLOCK_ID = "_run"

# The bitmap for a block of 2**16 sequence numbers is small enough to attach to each joined row.
_BLOCK_BITS = 16

# monotonically_increasing_id() stores the row number within the partition in the low 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def _sort_columns(order_by: SortKeys) -> list[Column]:
    keys = [order_by] if isinstance(order_by, str) else order_by
    return [column(key) if isinstance(key, str) else key for key in keys]


def sort_into_slices(
    df: DataFrame, order_by: SortKeys, n_slices: int | None = None
) -> DataFrame:
    """Sort and materialize ``df``, adding each row's ``SLICE_ID`` and its index within the slice.

    Requires one shuffle. Adaptive query execution sizes the slices unless ``n_slices`` is given.
    """
    sort_cols = _sort_columns(order_by)
    partitioned = (
        df.repartitionByRange(n_slices, *sort_cols)
        if n_slices
        else df.repartitionByRange(*sort_cols)
    )
    position_cols = {
        SLICE_ID: F.spark_partition_id(),
        _ROW_IN_SLICE: F.monotonically_increasing_id().bitwiseAND(
            _ROW_IN_PARTITION_MASK
        ),
    }
    return materialize(
        partitioned.sortWithinPartitions(*sort_cols).withColumns(position_cols),
        "slices",
    )


def exclusive_running_sum(name: str, window_spec: WindowSpec) -> Column:
    """Sum a column over the preceding rows of a window, returning 0 for the first row."""
    return F.zeroifnull(
        F.sum(name).over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
    )


def with_row_index(
    df: DataFrame,
    order_by: SortKeys,
    output_col: str = "row_idx",
    n_slices: int | None = None,
) -> DataFrame:
    """Prepend a consecutive 0-based row index in the given sort order.

    Only one count per slice is collected to the driver.
    """
    require_no_name_conflicts(df.columns, [output_col])
    sliced = sort_into_slices(df, order_by, n_slices)
    offset = _slice_offset(dict(sliced.groupBy(SLICE_ID).count().collect()))
    return sliced.select(
        (offset + F.col(_ROW_IN_SLICE)).alias(output_col), *columns(df.columns)
    )


def _slice_offset(sizes: Mapping[int, int]) -> Column:
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    return array_literal(list(offsets))[F.col(SLICE_ID)]


def with_dense_index(
    df: DataFrame, partition_key: Column, seq_col: str, output_col: str = "row_idx"
) -> DataFrame:
    """Prepend a consecutive 0-based row index ordered by ``partition_key``, then ``seq_col``.

    The sequence numbers should have few gaps within a partition. They are grouped into fixed-size
    blocks, and a lookup table holds each block's offset plus a bitmap of its sequence numbers if it
    has gaps. The join shuffles the rows only if that table is too large to broadcast.
    """
    require_no_name_conflicts(df.columns, [output_col])
    seq_num = column(seq_col)
    word_index = F.shiftright(seq_num.bitwiseAND(2**_BLOCK_BITS - 1), 6).cast("int")
    keyed_df = df.withColumn(
        _BLOCK_ID, F.struct(partition_key, F.shiftright(seq_num, _BLOCK_BITS))
    )
    blocks = sort_into_slices(
        _build_block_bitmaps(keyed_df, seq_num, word_index), _BLOCK_ID
    )
    n_bytes = F.octet_length(F.to_json(_BLOCK_ID)) + 8 * F.zeroifnull(
        F.array_size("bitmap")
    )
    slice_stats = blocks.groupBy(SLICE_ID).agg(F.sum("n"), F.sum(n_bytes)).collect()
    offset = _slice_offset({row[0]: row[1] for row in slice_stats})
    offset += exclusive_running_sum(
        "n", Window.partitionBy(SLICE_ID).orderBy(_BLOCK_ID)
    )
    lookup = blocks.select(_BLOCK_ID, offset, "first", "bitmap").toDF(
        _BLOCK_ID, "_start", "_first", "_bitmap"
    )

    bits, n_preceding = (F.get("_bitmap", 2 * word_index + i) for i in (0, 1))
    lower_bits = bits.bitwiseAND(F.bitwise_not(_shift_to_bit_position(-1, seq_num)))
    index_in_block = F.coalesce(
        n_preceding + F.bit_count(lower_bits), seq_num - F.col("_first")
    )
    joined = keyed_df.join(
        broadcast_if_small(lookup, sum(row[2] for row in slice_stats)),
        _BLOCK_ID,
        "left",
    )
    return joined.select(
        (F.col("_start") + index_in_block).alias(output_col), *columns(df.columns)
    )


def _shift_to_bit_position(mask: int, seq_num: Column) -> Column:
    """Left-shift a 64-bit mask to the bit position of ``seq_num`` within its word."""
    bit_position = seq_num.bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(mask).cast("bigint"), bit_position)


def _build_block_bitmaps(
    df: DataFrame, seq_num: Column, word_index: Column
) -> DataFrame:
    """Return each block's row count ``n``, ``first`` sequence number and ``bitmap`` if it has gaps.

    For each 64-bit word, the bitmap stores its bits and the row count of the preceding words.
    """

    def expand_entry(entry: Column) -> Column:
        return F.flatten(
            F.array_repeat(F.array(entry["bits"], entry["before"]), entry["n_slots"])
        )

    # Repeat each word to pad the slots of the empty words before it, which are never looked up.
    block_window = Window.partitionBy(_BLOCK_ID).orderBy("word")
    n_slots = F.col("word") - F.lag("word", default=-1).over(block_window)
    entries = F.sort_array(
        F.collect_list(F.struct("word", "n_slots", "bits", "before"))
    )
    has_gaps = F.sum("n") <= F.max("last") - F.min("first")
    return (
        df.groupBy(_BLOCK_ID, word_index)
        .agg(
            F.bit_or(_shift_to_bit_position(1, seq_num)),
            F.count("*"),
            F.min(seq_num),
            F.max(seq_num),
        )
        .toDF(_BLOCK_ID, "word", "bits", "n", "first", "last")
        .withColumns(
            {"n_slots": n_slots, "before": exclusive_running_sum("n", block_window)}
        )
        .groupBy(_BLOCK_ID)
        .agg(
            F.sum("n"),
            F.min("first"),
            F.when(has_gaps, F.flatten(F.transform(entries, expand_entry))),
        )
        .toDF(_BLOCK_ID, "n", "first", "bitmap")
    )


def with_group_row_number(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: SortKeys,
    output_col: str = "pos",
    totals: Mapping[str, Column] | None = None,
    n_slices: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group in the given order, for groups of any size.

    ``totals`` maps additional column names to expressions that are summed over the whole group.
    """
    totals = totals or {}
    require_no_name_conflicts(df.columns, [output_col, *totals])
    key_cols = columns(as_name_list(keys))
    sliced = sort_into_slices(df, [*key_cols, *_sort_columns(order_by)], n_slices)

    # A segment is the part of a group within one slice. Its struct join key is null-safe and never
    # skewed. Materializing the segments lets Spark broadcast them if they are small enough.
    segment_key = F.struct(SLICE_ID, *key_cols)
    group_window = Window.partitionBy(*key_cols)
    offset = (
        exclusive_running_sum("_size", group_window.orderBy(SLICE_ID))
        + 1
        - F.col("_first")
    )
    segments = (
        sliced.groupBy(SLICE_ID, *key_cols)
        .agg(
            F.count("*").alias("_size"),
            F.min(_ROW_IN_SLICE).alias("_first"),
            *(F.sum(expr).alias(name) for name, expr in totals.items()),
        )
        .select(
            segment_key.alias("_piece"),
            offset.alias("_shift"),
            *(F.sum(column(name)).over(group_window).alias(name) for name in totals),
        )
    )
    joined = sliced.join(
        materialize(segments, "pieces"), segment_key == F.col("_piece"), "left"
    )
    row_number = (F.col(_ROW_IN_SLICE) + F.col("_shift")).alias(output_col)
    return joined.select(*columns(df.columns), row_number, *columns(totals))


def top_per_group(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: SortKeys,
    n: int,
    output_col: str = "pos",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``output_col``.

    Spark applies the limit in every task before the shuffle, so a hot group sends at most ``n``
    rows per task.
    """
    require_no_name_conflicts(df.columns, [output_col])
    rank_window = Window.partitionBy(*columns(as_name_list(keys))).orderBy(
        *_sort_columns(order_by)
    )
    return (
        df.withColumn(_RANK, F.row_number().over(rank_window))
        .where(F.col(_RANK) <= n)
        .select(*columns(df.columns), F.col(_RANK).cast("bigint").alias(output_col))
    )


def _numbered_preview(df: DataFrame, sort_cols: list[Column]) -> DataFrame:
    """Sort a small preview DataFrame and add a 1-based row number."""
    require_no_name_conflicts(df.columns, ["pos"])
    keyed_row = F.struct(
        F.struct(*sort_cols).alias("key"), F.struct(*columns(df.columns)).alias("row")
    )
    return (
        df.agg(F.sort_array(F.collect_list(keyed_row)).alias("rows"))
        .select(F.posexplode("rows"))
        .select((F.col("pos") + 1).cast("bigint").alias("pos"), "col.row.*")
    )


def head_rows(df: DataFrame, order_by: SortKeys = "row_idx", n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by a unique key, with a 1-based ``pos``. Avoids a full sort."""
    sort_cols = _sort_columns(order_by)
    return _numbered_preview(df.orderBy(*sort_cols).limit(n), sort_cols)


def tail_rows(df: DataFrame, order_by: SortKeys = "row_idx", n: int = 5) -> DataFrame:
    """Return the last ``n`` rows by a unique key, in ascending order with a 1-based ``pos``."""
    sort_cols = _sort_columns(order_by)
    return _numbered_preview(
        df.orderBy(*(key.desc() for key in sort_cols)).limit(n), sort_cols
    )
