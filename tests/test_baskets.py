"""Test market basket analysis against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest

from orderlens.operators.centrality import basket_pagerank
from orderlens.operators.components import connected_components
from orderlens.operators.cooccurrence import Baskets
from orderlens.plans import baskets
from tests.support import assert_same_rows, run_sql_definition, collect_rows, work_done

STORES = ("messy", "sample", "empty")


def compute_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def exact_pagerank(pairs) -> list[tuple]:
    """Return each item's degree and PageRank by a dense solve over ``(item, partner, weight)``."""
    items = sorted({item for pair in pairs for item in pair[:2]})
    weights = np.zeros((len(items), len(items)))
    for a, b, weight, *_ in pairs:
        weights[items.index(a), items.index(b)] = weight
    weights += weights.T
    coefficients = np.eye(len(items)) - 0.85 * weights / weights.sum(0)
    scores = np.linalg.solve(coefficients, np.full(len(items), 0.15) / len(items))
    return list(zip(items, (weights > 0).sum(0).tolist(), scores.tolist()))


@pytest.fixture(scope="module")
def random_baskets():
    rng = random.Random(5)
    sizes = [1, 2, 2, 3, 4] * 4 + [5, 9, 9, 20, 30, 30]
    return [sorted(rng.sample(range(40), size)) for size in sizes]


@pytest.fixture(scope="module")
def mostly_wide(spark, random_baskets):
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(random_baskets)
        for item in items
    ]
    return Baskets(
        spark.createDataFrame(rows + rows[:1] * 5, "basket int, item int"), wide=4
    )


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_frequent_pairs_are_complete_for_wide_baskets(
    mostly_wide, random_baskets, min_shared
):
    counts = Counter(
        pair for items in random_baskets for pair in combinations(items, 2)
    )
    pairs_df = mostly_wide.frequent_pairs(min_shared).select(
        "item", "partner", "shared"
    )
    assert_same_rows(
        collect_rows(pairs_df),
        [(*pair, n) for pair, n in counts.items() if n >= min_shared],
    )


def test_partners_are_counted_once_across_wide_baskets(mostly_wide, random_baskets):
    pairs = {pair for items in random_baskets for pair in permutations(items, 2)}
    counts_df = mostly_wide.partner_counts()
    assert_same_rows(
        collect_rows(counts_df), Counter(item for item, _ in pairs).items()
    )


def test_partner_counts_avoid_join_explosion_on_large_overlapping_baskets(spark):
    size = 20_000
    df = spark.range(size).selectExpr(
        "explode(array('one', 'two')) AS basket", "id AS item"
    )
    df = df.union(spark.range(size // 2, 2 * size).selectExpr("'three'", "id"))
    df = df.union(spark.createDataFrame([("narrow", item) for item in (0, 1, size)]))
    metrics = work_done(
        spark, lambda: Baskets(df).partner_counts().groupBy("partners").count()
    )
    assert dict(metrics.rows) == {
        size - 1: size // 2 - 2,
        size: 2,
        2 * size - 1: size // 2,
        3 * size // 2 - 1: size - 1,
        3 * size // 2 + 1: 1,
    }
    assert metrics.joined < 30 * size


def test_large_basket_is_not_expanded_into_pairs(spark):
    size = 60_000
    df = spark.range(size).selectExpr(
        "explode(array('giant', concat('a', id div 2), concat('b', id div 2))) AS basket",
        "id AS item",
    )
    dataset = Baskets(df)
    stats_df = dataset.frequent_pairs(3).selectExpr(
        "count(*)", "max(partner - item)", "max(shared)"
    )
    assert tuple(stats_df.first()) == (size // 2, 1, 3)
    counts_df = dataset.partner_counts().select("partners").distinct()
    assert collect_rows(counts_df) == [(size - 1,)]


@pytest.mark.parametrize("links_per_task", [100, 1000])
def test_connected_components_of_path_star_and_cycle_graphs(spark, links_per_task):
    nodes = random.Random(1).sample(range(400), 400)
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((nodes[300], leaf) for leaf in nodes[301:390]),
        *zip(nodes[390:], nodes[391:] + [nodes[390]]),
    ]
    actual_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), links_per_task
    )
    assert_same_rows(
        collect_rows(actual_df), compute_connected_components(nodes, edges).items()
    )


@pytest.mark.parametrize("store", STORES)
def test_product_groups(spark, stores, store):
    pairs = run_sql_definition("product_pairs", stores[store])
    edges = [(a, b) for a, b, n, na, nb, _ in pairs if n >= 2 and 50 * n >= na + nb - n]
    products = [
        product for (product,) in run_sql_definition("ordered_products", stores[store])
    ]
    groups = compute_connected_components(products, edges)
    sizes = Counter(groups.values())
    expected = [(product, group, sizes[group]) for product, group in groups.items()]
    assert_same_rows(
        collect_rows(baskets.copurchase_product_groups(spark, stores[store])), expected
    )


@pytest.mark.parametrize("store", STORES)
def test_product_rank_matches_exact_pagerank(spark, stores, store):
    pairs = run_sql_definition("product_pairs", stores[store])
    actual = collect_rows(baskets.copurchase_product_rank(spark, stores[store]))
    assert_same_rows(actual, exact_pagerank(pairs), tolerance=1e-7)


def test_sharding_preserves_pagerank_scores(mostly_wide, random_baskets):
    counts = Counter(
        pair for items in random_baskets for pair in combinations(items, 2)
    )
    exact = exact_pagerank([(*pair, count) for pair, count in counts.items()])
    actual = collect_rows(basket_pagerank(mostly_wide, shard_lines=3))
    assert_same_rows(
        actual, [(item, score) for item, _, score in exact], tolerance=1e-7
    )


@pytest.mark.parametrize("store", STORES)
def test_frequent_category_itemsets(spark, stores, store):
    orders = [
        set(items) for (items,) in run_sql_definition("category_baskets", stores[store])
    ]
    categories = sorted(set().union(*orders))
    expected = []
    candidates = [[name] for name in categories]
    while candidates:
        itemset = candidates.pop()
        count = sum(basket.issuperset(itemset) for basket in orders)
        if count >= 5 and 500 * count >= len(orders):
            expected.append(
                ("|".join(itemset), len(itemset), count, count / len(orders))
            )
            candidates += [
                [*itemset, name] for name in categories if name > itemset[-1]
            ]
    assert_same_rows(
        collect_rows(baskets.frequent_category_baskets(spark, stores[store])), expected
    )


def test_pagerank_iterations_do_not_join_line_items(spark):
    size, rng = 40_000, random.Random(2)
    basket_items = np.array([rng.sample(range(size), 4) for _ in range(size)])
    df = spark.createDataFrame(
        enumerate(basket_items.tolist()), "basket int, items array<int>"
    )
    dataset = Baskets(df.selectExpr("basket", "explode(items) AS item"))
    metrics = work_done(
        spark, lambda: basket_pagerank(dataset, tolerance=1e-3, shard_lines=50_000)
    )

    items, basket_items, counts = np.unique(
        basket_items, return_inverse=True, return_counts=True
    )
    scores = np.full(len(items), 1 / len(items))
    for _ in range(100):
        contributions = (scores / (3 * counts))[basket_items]
        incoming = contributions.sum(axis=1, keepdims=True) - contributions
        scores = 0.15 / len(items) + 0.85 * np.bincount(
            basket_items.ravel(), incoming.ravel()
        )
    assert_same_rows(metrics.rows, zip(items.tolist(), scores.tolist()), tolerance=1e-3)
    assert (
        metrics.joined < 4 * basket_items.size
        and metrics.shuffled < 15 * basket_items.size
    )
