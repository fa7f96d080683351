"""Test tree-based nearest neighbour search against brute-force search."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from orderlens.llm import queries
from orderlens.llm.neighbours import TreeSearch, Vectors, build_tree, nearest_neighbours
from tests.llm.corpora import run_reference_sql
from tests.support import assert_same_rows, collect_rows, get_sample_store_path

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def test_approximation_factor_of_one_is_exact_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(900, 4))
    values[::3] = values[0]
    vectors = spark.createDataFrame(enumerate(values.tolist()), EMBEDDING_SCHEMA)
    result_df = nearest_neighbours(vectors, vectors, tile_rows=300, leaf_rows=8)
    expected = run_reference_sql(
        "exact_embedding_neighbours", embeddings=vectors.toArrow()
    )
    assert_same_rows(
        collect_rows(result_df.filter("query_id % 50 = 0")), expected, tolerance=1e-14
    )


def test_recall_at_production_approximation_factor(spark):
    store = get_sample_store_path("sf0.1")
    embeddings = pq.read_table(f"{store}/embeddings.parquet")
    reference_rows = run_reference_sql(
        "exact_embedding_neighbours", embeddings=embeddings
    )
    exact = {(q, v): s for q, _, v, s in reference_rows}
    actual = {
        (q, v): s for q, _, v, s in queries.embedding_neighbours(spark, store).collect()
    }
    hits = actual.keys() & exact.keys()
    assert len(actual) == len(exact) and len(hits) >= 0.99 * len(exact)
    assert all(actual[pair] == pytest.approx(exact[pair], abs=1e-14) for pair in hits)


def test_larger_factor_prunes_more_within_approximation_bound():
    unit_vectors = np.random.default_rng(2).normal(size=(5000, 5))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    points = Vectors(
        np.arange(len(unit_vectors)),
        unit_vectors,
        np.ones(len(unit_vectors)),
        unit_vectors,
    )
    query_points = Vectors(*(column[:100] for column in points))
    tree = build_tree(unit_vectors, points.ids, leaf_rows=8)
    kth_distances = np.sqrt(2 - 2 * np.sort(unit_vectors[:100] @ unit_vectors.T)[:, -6])
    comparison_limits = [100 * len(unit_vectors) / 4]
    for factor in (1, 2, 8):
        search = TreeSearch(points, query_points, 5, factor)
        _, scores = search.run(tree)
        assert (np.sqrt(2 - 2 * scores[:, -1]) <= factor * kth_distances + 1e-9).all()
        assert search.comparisons < comparison_limits[-1]
        comparison_limits.append(search.comparisons)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [-infinity, 1.0]]
    rows = [
        (0, [1.0, 0.0]),
        (2, [0.0, 2.0]),
        (2, [0.0, 2.0]),
        (1, [0.0, -1.0]),
        (3, [-3.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), (4, [1.0, 0.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors = spark.createDataFrame(rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "1 AS shard", "2 AS score"
    )
    result_df = nearest_neighbours(vectors.filter("vec_id = 0 OR vec_id > 3"), vectors)
    assert_same_rows(
        collect_rows(result_df), [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (0, 3, 3, -1.0)]
    )
    assert nearest_neighbours(vectors, vectors.limit(0)).isEmpty()
    assert nearest_neighbours(vectors.limit(0), vectors).isEmpty()
