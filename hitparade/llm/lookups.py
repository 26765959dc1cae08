"""Sum the lookup values for the keys in each row, using a lookup table of any size.

A join would shuffle one record per key per row. Instead, the lookup table is broadcast in
size-limited partitions. Each partition takes one pass over the rows and adds its partial sums.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.llm.exchange import store
from hitparade.llm.tasks import CHUNK_BYTES, make_text_udf
from hitparade.sources.scratch import release

# Target size of the keys and values in each broadcast partition.
PART_BYTES = 2**27

# Collecting holds several copies of the rows in memory, so collect partitions in slices of this size.
_SLICE_BYTES = 2**23

SUMS_COLUMN = "sums"


@dataclass(frozen=True)
class LookupPartition:
    """A lookup table partition, with keys in ascending order and one row of values per key."""

    keys: np.ndarray
    values: np.ndarray

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """Return the values for ``keys``, with zeros for keys missing from this partition."""
        if not len(self.keys):
            return np.zeros((len(keys), self.values.shape[1]), self.values.dtype)
        indices = np.minimum(self.keys.searchsorted(keys), len(self.keys) - 1)
        return self.values.take(indices, axis=0) * (self.keys[indices] == keys)[:, None]


def with_lookup_sums(
    df: DataFrame,
    input_col: Column,
    lookup_df: DataFrame,
    sum_fn: Callable[[LookupPartition, pa.Array], np.ndarray],
    sum_type: str,
    partition_bytes: int = PART_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the ``SUMS_COLUMN`` array: ``sum_fn`` of ``input_col``, summed over lookup partitions.

    ``lookup_df`` must be materialized and have a unique bigint ``key`` followed by numeric columns.
    ``df`` is not shuffled, but is materialized between passes if there are multiple partitions.
    """
    n_bytes = max(lookup_df.count(), 1) * 8 * len(lookup_df.columns)
    n_partitions = math.ceil(n_bytes / partition_bytes)
    n_slices = n_partitions * math.ceil(n_bytes / n_partitions / _SLICE_BYTES)
    slice_id = F.pmod(F.xxhash64("key"), F.lit(n_slices))

    def compute_partial_sums(partition_id: int) -> Column:
        slice_ids = range(partition_id, n_slices, n_partitions)
        broadcast_lookup = _broadcast_slices(
            [lookup_df.where(slice_id == i) for i in slice_ids]
        )

        def sum_chunk(chunk: pa.Array) -> pa.Array:
            sums = sum_fn(LookupPartition(*broadcast_lookup.value), chunk)
            return pa.ListArray.from_arrays(
                np.arange(len(sums) + 1) * sums.shape[1], sums.ravel()
            )

        return make_text_udf(sum_chunk, f"array<{sum_type}>", chunk_bytes)(input_col)

    df = df.withColumn(SUMS_COLUMN, compute_partial_sums(0))
    to_release = []
    for partition_id in range(1, n_partitions):
        stored = store(df, "partial-sums")
        release(*to_release)
        to_release = [stored]
        df = stored.withColumn(
            SUMS_COLUMN,
            F.zip_with(
                SUMS_COLUMN, compute_partial_sums(partition_id), lambda a, b: a + b
            ),
        )
    return df


def _broadcast_slices(slices: list[DataFrame]) -> Broadcast:
    partition = pa.concat_tables([slice_df.toArrow() for slice_df in slices])
    keys, *values = (column.to_numpy() for column in partition.columns)
    del partition
    pa.default_memory_pool().release_unused()
    order = np.argsort(keys)
    values = np.column_stack([column[order] for column in values])
    return slices[0].sparkSession.sparkContext.broadcast((keys[order], values))
