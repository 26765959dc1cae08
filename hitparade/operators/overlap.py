"""Pairwise set intersection sizes, computed as a distributed matrix product.

A self-join of the memberships would emit one row per item and pair of sets. Instead, with A as the
binary item-by-set incidence matrix, the counts are the entries of A'A, summed over blocks of items.
The product is symmetric, so each task computes one triangle and accumulates its blocks before
emitting a partial count for each overlapping pair of sets.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sets per tile dimension, and the number of tiles a task buffers before flushing. Together they
# bound the memory used by its matrices, regardless of the number of sets.
TILE_SETS = 256
_MAX_TILES = 256


def count_set_overlaps(items: DataFrame, tile_size: int = TILE_SETS) -> DataFrame:
    """Count the items shared by each pair of sets.

    ``items`` has one row per item, with the distinct sets containing it in ``sets``. Returns
    ``set`` < ``other_set`` and ``n_shared`` for each pair that shares at least one item.
    """

    def multiply_tiles(
        row_indices: np.ndarray, codes: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple]:
        tiles = {
            start: np.flatnonzero((codes >= start) & (codes < start + tile_size))
            for start in np.unique(codes - codes % tile_size)
        }
        for tile_pair in combinations_with_replacement(tiles, 2):
            shared_rows = np.intersect1d(
                *(row_indices[tiles[start]] for start in tile_pair)
            )
            matrices = np.zeros((2, len(shared_rows), tile_size))
            for matrix, start in zip(matrices, tile_pair):
                entries = tiles[start][np.isin(row_indices[tiles[start]], shared_rows)]
                matrix[
                    np.searchsorted(shared_rows, row_indices[entries]),
                    codes[entries] - start,
                ] = 1
            yield tile_pair, (matrices[0].T * weights[shared_rows]) @ matrices[1]

    def flush_totals(totals: dict, set_ids: pa.Array) -> Iterator[pa.RecordBatch]:
        while totals:
            (left, right), counts = totals.popitem()
            a, b = np.nonzero(np.triu(counts, 1) if left == right else counts)
            pairs = {"a": set_ids.take(a + left), "b": set_ids.take(b + right)}
            yield pa.record_batch(pairs | {"n": counts[a, b].astype(np.int64)})

    def count_partition_overlaps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals, set_ids = {}, None
        for batch in batches:
            # Keep the dictionary encoding of set IDs stable across batches.
            flattened = batch["sets"].flatten()
            encoded = pa.concat_arrays(
                [set_ids or flattened[:0], flattened]
            ).dictionary_encode()
            set_ids = encoded.dictionary
            codes = encoded.indices.to_numpy()[len(encoded) - len(flattened) :]
            row_indices = batch["sets"].value_parent_indices().to_numpy()
            for tile_pair, counts in multiply_tiles(
                row_indices, codes, batch["n_items"].to_numpy()
            ):
                totals[tile_pair] = totals.get(tile_pair, 0) + counts
                if len(totals) > _MAX_TILES:
                    yield from flush_totals(totals, set_ids)
        yield from flush_totals(totals, set_ids)

    set_type = items.schema["sets"].dataType.elementType.simpleString()
    return (
        items.where(F.size("sets") > 1)
        .groupBy(F.sort_array("sets").alias("sets"))
        .agg(F.count("*").alias("n_items"))
        .mapInArrow(count_partition_overlaps, f"a {set_type}, b {set_type}, n bigint")
        .groupBy(
            F.least("a", "b").alias("set"), F.greatest("a", "b").alias("other_set")
        )
        .agg(F.sum("n").alias("n_shared"))
    )
