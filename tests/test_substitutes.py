"""Test nearest neighbours against brute force and substitutes against hand-computed results."""

import math
import random

from orderlens import schema
from orderlens.operators.proximity import find_nearest_neighbours
from orderlens.plans.substitutes import substitute_products
from tests.stores import rows
from tests.support import assert_same_rows, collect_rows, write_store


def test_nearest_neighbours_are_exact_across_cells_with_ties_clusters_and_outliers(
    spark,
):
    rng = random.Random(3)

    def generate_points(groups: list[str]) -> list[tuple]:
        spreads = (rng.choice([0, 4, 4, 300]) for _ in groups)
        return [
            (
                point_id,
                group,
                float(rng.randint(0, spread)),
                float(rng.randint(-spread, spread)),
            )
            for point_id, (group, spread) in enumerate(zip(groups, spreads))
        ]

    queries = generate_points(["large"] * 60 + ["small", "absent"])
    candidates = generate_points(["large"] * 80 + ["small"] * 2)
    expected = []
    for query_id, query_group, x, y in queries:
        squared_dists = [
            ((x - cx) ** 2 + (y - cy) ** 2, i)
            for i, group, cx, cy in candidates
            if group == query_group
        ]
        for rank, (squared_dist, neighbour_id) in enumerate(sorted(squared_dists)[:3]):
            expected.append(
                (query_id, rank, query_group, neighbour_id, math.sqrt(squared_dist))
            )
    point_schema = "id long, group string, x double, y double"
    input_dfs = (
        spark.createDataFrame(points, point_schema) for points in (queries, candidates)
    )
    assert_same_rows(
        collect_rows(find_nearest_neighbours(*input_dfs, ["x", "y"], 3, cell_rows=5)),
        expected,
    )


def test_substitutes_are_reliable_with_valid_features_and_same_category(
    spark, tmp_path
):
    product_weights = {
        "broken": [1.0, math.nan, math.inf, 0.5],
        "twice": [2.0],
        "half": [0.5, 0.5],
        "weightless": [0.0],
        "waiting": [1.0],
    }
    products = [
        (name, "a", 1, w, 1.0, 1.0, 1.0)
        for name, weights in product_weights.items()
        for w in weights
    ]
    order_items = "ok,broken; bad,broken; ok,twice; ok,half; ok,weightless; open,waiting; ok,elsewhere"
    tables = {
        schema.ORDERS: rows("ok,-,delivered; bad,-,canceled; open,-,shipped"),
        schema.ITEMS: [
            (order_id, 1, product_id, None, None, 10)
            for order_id, product_id in rows(order_items)
        ],
        schema.PRODUCTS: [*products, ("elsewhere", "b", 1, 1.0, 1.0, 1.0, 1.0)],
        schema.TRANSLATION: rows("a,toys; b,tools"),
    }
    assert_same_rows(
        collect_rows(substitute_products(spark, write_store(tmp_path, tables))),
        [
            ("broken", 0, "toys", "half", math.log(2)),
            ("broken", 1, "toys", "twice", math.log(2)),
        ],
    )
