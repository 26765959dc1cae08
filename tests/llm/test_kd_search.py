"""Test the k-d tree inner product search against brute-force scoring."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitparade.llm import jobs, kd_search
from hitparade.llm.kd_search import (
    PartitionConfig,
    build_trees,
    quantise,
    top_inner_products,
)
from hitparade.llm.kernels.kd_tree import Box, TopKSearch, tree_order
from tests.llm.support import run_sql
from tests.support import assert_same_table, bag, data_dir

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query, v))
            for vec_id, v in candidates.items()
        }
        ranking = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranking[:k], 1)
        )


@pytest.mark.parametrize(("spread", "k"), [(2, 7), (50, 1), (10**9, 90)])
def test_sharded_search_matches_brute_force_with_ties_and_skew(table, spread, k):
    rng = random.Random(k)
    vectors = {
        vec_id: (
            [rng.randint(-spread, spread) for _ in range(4)]
            if vec_id % 3
            else [spread, 1, 0, -1]
        )
        for vec_id in range(-150, 150)
    }
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 2}
    input_dfs = table(VECTOR_SCHEMA, queries.items()), table(
        VECTOR_SCHEMA, vectors.items()
    )
    actual = top_inner_products(
        *input_dfs, k, PartitionConfig(200, grove_bytes=1500, leaf_rows=10)
    )
    assert bag(actual) == bag(brute_force_top_k(queries, vectors, k))


def measure_scored_fraction(vectors, n_trees):
    queries = vectors[:600]
    ids = np.arange(len(vectors))
    search = TopKSearch(queries, np.full(600, -1), 5)
    for rows in np.split(ids, n_trees):
        rows = rows[tree_order(vectors[rows], rows, leaf_rows=64)]
        search.traverse(Box.around(vectors[rows], rows, leaf_rows=64))
    expected = -np.sort(np.partition(-(queries @ vectors.T.astype(float)), 5)[:, :5])
    assert search.results()[2].tolist() == expected.ravel().tolist()
    return search.n_scored / (len(queries) * len(vectors))


def test_search_prunes_by_bounding_box():
    assert (
        measure_scored_fraction(
            np.random.default_rng(0).integers(-1000, 1000, (20_000, 3)), 1
        )
        < 0.25
    )


def test_high_dimensional_search_prunes_low_norm_vectors_across_trees():
    rng = np.random.default_rng(0)
    vectors = 20 * rng.normal(size=(20_000, 64)) * rng.lognormal(size=(20_000, 1))
    assert measure_scored_fraction(vectors.astype(np.int64), 10) < 0.25


def test_each_candidate_is_shuffled_once_regardless_of_query_block_count(spark):
    config = PartitionConfig(pack_components=100)
    for n_rows in (500, 2000):
        vectors = spark.range(n_rows).selectExpr(
            "id AS vec_id", "array(id % 7, id % 5) AS vector"
        )
        trees = build_trees(vectors, config)
        assignments = kd_search._assign_query_blocks(trees, trees, config).groupBy(
            "is_tree", "grove"
        )
        vector_counts = assignments.agg(F.sum(F.octet_length("ids") / 8)).collect()
        assert trees.count() >= n_rows / 50
        assert sum(n for is_tree, _, n in vector_counts if is_tree) == n_rows
        assert {n for is_tree, _, n in vector_counts if not is_tree} == {n_rows}


def test_edge_case_rows(table):
    embeddings = [
        (1, [0.5, -0.01]),
        (2, [1.0]),
        (2, [1.0]),
        (3, []),
        (4, None),
        (5, [1.0, None]),
    ]
    embeddings += [
        (6, [float("nan"), 0.0]),
        (7, [float("inf"), 0.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings += [(8, [3e38, 0.0]), (9, [0.0, 0.0]), (9, [0.0, 1.0])]
    vectors = table("vec_id bigint, embedding array<float>", embeddings).withColumns(
        {
            "vector": quantise(F.col("embedding"), 64),
            "shard": F.lit("x"),
            "score": F.lit("x"),
        }
    )
    actual = top_inner_products(vectors.where("vec_id IN (1, 4)"), vectors, 20)
    assert bag(actual) == bag(
        [(1, 1, 8, 2**63 - 1), (1, 2, 2, 2048), (1, 3, 3, 0), (1, 4, 9, -64)]
    )


def test_no_results_without_queries_or_other_candidates(table):
    single_row_df = table(VECTOR_SCHEMA, [(1, [1])])
    empty_df = table(VECTOR_SCHEMA)
    for queries, candidates in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(queries, candidates, 3).collect() == []


def test_job_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    expected = run_sql(input_dir, jobs.NEAREST_VECTORS_SQL)
    assert_same_table(jobs.nearest_vectors(spark, input_dir).toArrow(), expected)
