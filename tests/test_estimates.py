"""Test sketch-based approximations against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from orderlens.plans import estimates
from tests.support import run_sql_definition, get_sample_store_path


@pytest.fixture(params=["messy", "empty", "sf0.1"])
def store(request, stores):
    return stores.get(request.param) or get_sample_store_path(request.param)


def assert_counts_within_tolerance(approx, exact, atol):
    approx, exact = ({row[:-1]: row[-1] for row in rows} for rows in (approx, exact))
    assert approx.keys() == exact.keys()
    assert all(
        abs(approx[key] - count) <= max(0.05 * count, atol)
        for key, count in exact.items()
    )


def test_customers_per_state(spark, store):
    approx = estimates.approx_customer_count_by_state(spark, store).collect()
    assert_counts_within_tolerance(
        approx, run_sql_definition("exact_customer_count_by_state", store), 2
    )


def test_rolling_active_customers(spark, store):
    approx = estimates.approx_rolling_active_customers(spark, store).collect()
    assert_counts_within_tolerance(
        approx, run_sql_definition("exact_rolling_active_customers", store), 3
    )


def test_value_quantiles(spark, store):
    values_by_state = defaultdict(list)
    for state, _, value in run_sql_definition("customer_lifetime_value", store):
        values_by_state[state].append(value)
    approx = estimates.approx_customer_value_quantiles(spark, store).collect()
    assert len(approx) == 5 * len(values_by_state)
    for state, percentile, count, value in approx:
        values = sorted(values_by_state[state])
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        rank_tolerance = count / 200 + 1
        assert count == len(values) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= count * percentile / 100
            <= max_rank + rank_tolerance
        )


@pytest.mark.parametrize("one_in", [1000, 100])
def test_frequent_failed_products(spark, store, one_in):
    exact = dict(run_sql_definition("exact_failed_items_by_product", store))
    total = sum(exact.values())
    approx = estimates.approx_frequent_failed_products(
        spark, store, one_in=one_in
    ).collect()
    assert {row.product_id for row in approx} >= {
        p for p, n in exact.items() if n * one_in >= total
    }
    for product, estimate, reported_total in approx:
        assert reported_total == total
        assert abs(estimate - exact[product]) <= total / (2 * one_in) <= exact[product]
