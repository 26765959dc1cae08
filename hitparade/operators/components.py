"""Connected components by randomised contraction.

Each pass assigns every node a random priority and merges it into the node with the lowest value
reachable within one task's chunk of edges. This covers all its neighbours, so the graph shrinks by
a constant fraction of its nodes on average and even a long chain takes a logarithmic number of
passes (Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). The
final pass runs once the remaining edges fit in a single chunk.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.operators.joins import lookup_join
from hitparade.sources.scratch import materialize, release, releases_intermediates

# Number of edges that a task holds in memory at a time.
EDGES_PER_PARTITION = 500_000


@releases_intermediates
def connected_groups(
    nodes: DataFrame, links: DataFrame, share_links: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Add to each ``node`` its component's smallest node (``group``) and size (``group_size``).

    ``links`` holds undirected edges between ``a`` and ``b``, in any order, with duplicates allowed.
    Nodes may be strings, numbers or structs of them. An isolated node forms its own component.
    """
    edges = links.select(
        _serialize_node("a").alias("a"), _serialize_node("b").alias("b")
    )
    labels = _labels(_materialize_edges(edges), share_links)
    labelled = materialize(
        _relabel_nodes(nodes.withColumn("label", _serialize_node("node")), labels),
        "labels",
    )
    components = labelled.groupBy("label").agg(
        F.min("node").alias("group"), F.count("*").alias("group_size")
    )
    return lookup_join(labelled, components, "label").select(
        *nodes.columns, "group", "group_size"
    )


@releases_intermediates
def smallest_reachable(
    links: DataFrame, share_links: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return each non-isolated ``node`` with the smallest node in its component (``group``).

    ``links`` holds undirected edges between ``a`` and ``b``, which are numbers or strings.
    """
    labels = _labels(_materialize_edges(links), share_links)
    components = labels.groupBy("label").agg(F.min("node").alias("group"))
    return materialize(
        lookup_join(labels, components, "label").select("node", "group"), "groups"
    )


def _serialize_node(node: str) -> Column:
    return F.to_json(F.array(node))


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical.where(F.col("a") != F.col("b")).distinct(), "links")


def _labels(edges: DataFrame, chunk_size: int, seed: int = 0) -> DataFrame:
    """Materialize a component ``label`` per ``node`` and release the materialized ``edges``."""
    if edges.count() <= chunk_size:
        components = _find_local_components(edges.coalesce(1), chunk_size, seed)
        labels = materialize(components.select("node", "label"), "labels")
        release(edges)
        return labels
    root_label = F.min(F.struct("draw", "label"))["label"].alias("label")
    mapping = materialize(
        _find_local_components(edges, chunk_size, seed).groupBy("node").agg(root_label),
        "moves",
    )
    contracted = _materialize_edges(
        _relabel_nodes(_relabel_nodes(edges, mapping, "a"), mapping, "b")
    )
    release(edges)
    contracted_labels = _labels(contracted, chunk_size, seed + 1)
    labels = materialize(_relabel_nodes(mapping, contracted_labels), "labels")
    release(mapping, contracted_labels)
    return labels


def _find_local_components(edges: DataFrame, chunk_size: int, seed: int) -> DataFrame:
    """Label each ``node`` in each chunk of edges with the reachable node of lowest ``draw``."""

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield pa.concat_batches(buffer)
                buffer = []
        if buffer:
            yield pa.concat_batches(buffer)

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            endpoints = pa.concat_arrays([chunk["a"], chunk["b"]]).dictionary_encode()
            codes = endpoints.indices.to_numpy()
            nodes = endpoints.dictionary
            priorities = np.empty(len(nodes), np.int64)
            priorities[codes] = np.concatenate([chunk["draw_a"], chunk["draw_b"]])
            order = np.argsort(priorities)
            a, b = np.argsort(order)[codes].reshape(2, -1)

            # Vectorised union-find: attach each root to a lower one, then apply path compression.
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            root_codes = order[root]
            yield pa.record_batch(
                {
                    "node": nodes.take(order),
                    "draw": priorities[root_codes],
                    "label": nodes.take(root_codes),
                }
            )

    node_type = dict(edges.dtypes)["a"]
    hashed = edges.withColumns(
        {f"draw_{end}": F.xxhash64(F.lit(seed), end) for end in "ab"}
    )
    return hashed.mapInArrow(
        label_components, f"node {node_type}, draw bigint, label {node_type}"
    )


def _relabel_nodes(
    df: DataFrame, mapping: DataFrame, col_name: str = "label"
) -> DataFrame:
    """Replace nodes in ``col_name`` with their labels from ``mapping``, keeping unmapped nodes."""
    joined = lookup_join(
        df, mapping.select("node", "label").toDF(col_name, "_target"), col_name
    )
    return joined.withColumn(col_name, F.coalesce("_target", col_name)).drop("_target")
