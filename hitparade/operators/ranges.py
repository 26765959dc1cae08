"""Range partitioning on an integer key, with bounds computed once from the key column alone.

Unlike ``repartitionByRange``, fixed bounds allow a row to be replicated to a neighbouring range,
and they stay stable without materializing the data.
"""

import heapq
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.functions.draws import uniform

MAX_RANGES = 2**20

# Ranges are hash-partitioned, so using several per partition keeps the partitions balanced.
_RANGES_PER_PARTITION = 8

_MAX_CELLS = 10_000
_COARSENING_BITS = 10


def even_range_count(spark: SparkSession) -> int:
    """Return the number of ranges needed to fill the session's shuffle partitions evenly."""
    return _RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def sample_range_bounds(
    df: DataFrame, key: Column, n_ranges: int, min_rows: float = 1
) -> list[int]:
    """Sample about ``n_ranges`` bounds from a unique key, averaging ``min_rows`` or more per range.

    Returns the maximum key of each range in ascending order, so no range is empty.
    """
    n_rows, max_key = df.agg(F.count(key), F.max(key)).first()
    if not n_rows:
        return []
    is_bound = uniform(0, key) < min(min(n_ranges, MAX_RANGES) / n_rows, 1 / min_rows)
    return sorted({*df.where(is_bound).agg(F.collect_set(key)).first()[0], max_key})


def array_literal(values: list[int]) -> Column:
    """Build an array literal from a single string, avoiding one JVM call per element."""
    string_array = (
        F.split(F.lit(",".join(map(str, values))), ",") if values else F.array()
    )
    return string_array.cast("array<bigint>")


def range_index(key: Column, bounds: list[int]) -> Column:
    """Binary search for the key's 0-based range index: the number of sorted ``bounds`` below it."""

    def advance(index: Column, step: Column) -> Column:
        exceeds_bound = F.get(array_literal(bounds), index + step - 1) < key
        return F.when(exceeds_bound, index + step).otherwise(index)

    step_sizes = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    return F.aggregate(array_literal(step_sizes).cast("array<int>"), F.lit(0), advance)


def covering_intervals(
    df: DataFrame, key: Column, cell_bits: int, max_intervals: int = 32
) -> list[tuple[int, int]]:
    """Return up to ``max_intervals`` closed intervals that cover all keys and skip the widest gaps.

    Intervals are aligned to cells of ``2**cell_bits`` values, coarsened if there are too many.
    """
    cells = df.select(F.shiftright(key, cell_bits)).distinct().take(_MAX_CELLS + 1)
    if len(cells) > _MAX_CELLS:
        return covering_intervals(df, key, cell_bits + _COARSENING_BITS, max_intervals)
    cells = sorted(row[0] for row in cells)
    gaps = [(left, right) for left, right in zip(cells, cells[1:]) if right - left > 1]
    widest_gaps = heapq.nlargest(
        max_intervals - 1, gaps, key=lambda gap: gap[1] - gap[0]
    )
    bounds = sorted(
        [*cells[:1], *(bound for gap in widest_gaps for bound in gap), *cells[-1:]]
    )
    return [
        (a << cell_bits, (b + 1 << cell_bits) - 1)
        for a, b in zip(bounds[::2], bounds[1::2])
    ]


def in_intervals(key: Column, intervals: list[tuple[int, int]]) -> Column:
    """Test whether the key is in any of the closed intervals. Supports predicate pushdown."""
    return reduce(
        or_, (key.between(low, high) for low, high in intervals), F.lit(False)
    )
