"""Exact top-k search by integer inner product, with one KD-tree per shard of vectors.

Trees are built map-side, without a shuffle, and stored one per row. A search shuffles each tree
once, into a partition sized to fit in a task's memory (the ``grove`` column). Query blocks are then
streamed through every partition. Each query's k-th best score carries over between trees and is
used to prune nodes that cannot beat it. A task therefore holds one partition of trees and one query
block, regardless of the size of either table.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.functions.missing import finite_or_null
from hitparade.llm.corpus import deduplicate_by_key
from hitparade.llm.exchange import store
from hitparade.llm.kernels.kd_tree import LEAF_ROWS, Box, TopKSearch, tree_order
from hitparade.operators.ordering import top_per_group

_PACK_SCHEMA = {"ids": "binary", "component_type": "string", "components": "binary"}
_COMPONENT_TYPES = (np.int8, np.int16, np.int32, np.int64)


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings. These never affect the search results.

    A shard or query block holds up to ``pack_components`` components: by default, 8,192 vectors of
    64 dimensions. A search partition holds about ``grove_bytes`` of trees, or less if cores would
    otherwise be idle.
    """

    pack_components: int = 2**19
    grove_bytes: int = 2**26
    leaf_rows: int = LEAF_ROWS


def quantise(vector: Column, scale: int) -> Column:
    """Apply ``floor(scale * x)`` to each component; return null if any is null or non-finite."""
    is_valid = F.forall(vector, lambda x: finite_or_null(x.cast("double")).isNotNull())
    return F.when(
        is_valid, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. A query
    never matches its own id, and returns all other candidates if there are fewer than ``k``. Ties
    are broken by the smaller id. Rows with a null id, vector or component are dropped, and duplicate
    ids are resolved by keeping the greatest vector. Shorter vectors are zero-padded, and scores are
    clamped to the int64 range. The result is empty if either input is empty.
    """
    return search_trees(queries, build_trees(candidates, config), k, config)


def build_trees(
    candidates: DataFrame, config: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Build and store a reusable index: one row per shard, with its vectors in tree order."""
    return _pack_vectors(
        candidates, config, lambda *shard: tree_order(*shard, config.leaf_rows)
    )


def search_trees(
    queries: DataFrame,
    trees: DataFrame,
    k: int,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Search an index built by ``build_trees``. See ``top_inner_products`` for the output."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id, roots = None, []
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["grove"] != partition_id:
                partition_id, roots = row["grove"], []
            ids = np.frombuffer(row["ids"], np.int64)
            vectors = np.frombuffer(row["components"], row["component_type"]).reshape(
                len(ids), -1
            )
            if row["is_tree"]:
                roots.append(Box.around(vectors, ids, config.leaf_rows))
            else:
                search = TopKSearch(vectors, ids, k)
                for root in roots:
                    search.traverse(root)
                yield pa.record_batch(
                    [*search.results()], ["query_id", "vec_id", "score"]
                )

    partitioned = _assign_query_blocks(
        trees, _pack_vectors(queries, config, lambda _, ids: np.argsort(ids)), config
    )
    matches = partitioned.mapInArrow(
        search_partition, "query_id bigint, vec_id bigint, score bigint"
    )
    top_k = top_per_group(matches, "query_id", [F.desc("score"), "vec_id"], k, "rank")
    return top_k.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _assign_query_blocks(
    trees: DataFrame, blocks: DataFrame, config: PartitionConfig
) -> DataFrame:
    """Hash-partition the trees and replicate query blocks to every partition, with trees first."""
    n_bytes = F.zeroifnull(F.sum(F.octet_length("ids") + F.octet_length("components")))
    n_trees, n_bytes = trees.agg(F.count("*"), n_bytes).first()
    n_cores = trees.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(n_bytes / config.grove_bytes), min(n_trees, n_cores), 1
    )
    partition_id = F.pmod(F.hash("ids"), F.lit(n_partitions))
    all_partitions = F.sequence(F.lit(0), F.lit(n_partitions - 1))
    return (
        trees.withColumns({"grove": partition_id, "is_tree": F.lit(True)})
        .unionByName(
            blocks.withColumns(
                {"grove": F.explode(all_partitions), "is_tree": F.lit(False)}
            )
        )
        .repartitionById(n_partitions, "grove")
        .sortWithinPartitions("grove", F.desc("is_tree"))
    )


def _pack_vectors(
    vectors: DataFrame,
    config: PartitionConfig,
    order_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Store valid vectors in packed rows, ordered by ``order_fn``, using the narrowest dtype."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            n_packs = math.ceil(
                len(batch) * _max_dimension(batch["vector"]) / config.pack_components
            )
            for rows in np.array_split(np.arange(len(batch)), min(n_packs, len(batch))):
                matrix = _to_matrix(batch["vector"].take(rows))
                ids = batch["vec_id"].to_numpy()[rows]
                order = order_fn(matrix, ids)
                values = (
                    ids[order].tobytes(),
                    matrix.dtype.name,
                    matrix[order].tobytes(),
                )
                yield pa.record_batch([[value] for value in values], list(_PACK_SCHEMA))

    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid = typed.toDF("vec_id", "vector").where(
        F.forall("vector", lambda x: x.isNotNull())
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _PACK_SCHEMA.items())
    return store(
        deduplicate_by_key(valid, "vec_id", "vector").mapInArrow(pack, schema),
        "vectors",
    )


def _max_dimension(vectors: pa.Array) -> int:
    return vectors.value_lengths().to_numpy().max(initial=1).item()


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    n_dims = _max_dimension(vectors)
    min_dtype = next(
        dtype for dtype in _COMPONENT_TYPES if np.all(values.astype(dtype) == values)
    )
    matrix = np.zeros((len(vectors), n_dims), min_dtype)
    matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix
