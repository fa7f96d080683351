"""Test that hot keys on both sides of a join do not cause row explosion. Uses synthetic data."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from orderlens import schema
from orderlens.catalog import all_queries
from orderlens.sources.tables import open_store
from orderlens.streaming.outcomes import CategoryFailureRates
from orderlens.streaming.payments import LifetimeValues
from tests.support import assert_matches_definition, settings, work_done, write_store

SIZE = 300
AGGREGATES = [
    "sales_by_state",
    "customer_value_by_state",
    "top_unique_customers",
    "publish_kpis",
    "sales_cube",
    "approx_customer_count_by_state",
    "approx_rolling_active_customers",
    "approx_frequent_failed_products",
    "cohort_lifetime_value",
    "repeat_purchase_curve",
    "customer_value_forecast",
    "customer_rfm_scores",
    "customer_profile_table",
    "product_failure_rates",
    "failure_by_shipping_distance",
    "product_recommendations",
]


def generate_hot_key_store(size: int) -> dict[str, list]:
    """Generate hot customer, order and product keys with at least ``size`` rows per join side."""
    ids, day = range(size), "2024-01-01"
    return {
        schema.CUSTOMERS: [("hot", f"u{n}", 1, None, "SP") for n in ids]
        + [("c", "u", 1, None, "RJ")],
        schema.ORDERS: [(f"o{n}", "hot", "delivered", day) for n in ids]
        + [
            ("hot", "c", status, day)
            for status in ("delivered", "canceled")
            for _ in ids
        ],
        schema.PAYMENTS: [
            (order, n, "card", 1, n) for n in ids for order in (f"o{n}", "hot")
        ],
        schema.ITEMS: [(f"o{n}", 1, "hot") for n in ids]
        + [(f"o{n}", 2, f"q{n}") for n in ids]
        + [("hot", n, f"p{n}") for n in ids],
        schema.PRODUCTS: [(product, "k") for n in ids for product in ("hot", f"p{n}")],
        schema.TRANSLATION: [("k", "pots")],
        schema.UPDATES: [(1, "o1", None, "canceled", day, day)],
    }


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield [
            write_store(
                tmp_path_factory.mktemp("crowded"), generate_hot_key_store(size)
            )
            for size in (SIZE, 2 * SIZE)
        ]


@pytest.fixture(scope="module")
def measured(spark, crowded):
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: [
                pool.submit(
                    work_done, spark, partial(all_queries()[name], spark, store)
                )
                for store in crowded
            ]
            for name in reversed(AGGREGATES)
        }


@pytest.mark.parametrize("name", AGGREGATES)
def test_join_output_scales_linearly(measured, name):
    small, large = (future.result() for future in measured[name])
    assert 0 < large.joined <= 2.1 * small.joined


def test_payment_batch_is_aggregated_before_customer_join(spark, crowded, tmp_path):
    def run_batch(store: str, output: str):
        job = LifetimeValues(spark, store, output)
        job.write_batch(open_store(spark, store).payments, 0)
        assert_matches_definition(job.read(), "stream_customer_lifetime_value", store)
        return job.read()

    small, large = (
        work_done(spark, partial(run_batch, store, f"{tmp_path}/{index}"))
        for index, store in enumerate(crowded)
    )
    assert 0 < large.joined <= 2.1 * small.joined


def test_single_row_batch_avoids_full_table_shuffle(spark, crowded, tmp_path):
    def run_batch():
        job = CategoryFailureRates(spark, crowded[0], str(tmp_path))
        job.write_batch(open_store(spark, crowded[0]).updates, 0)
        return job.read()

    metrics = work_done(spark, run_batch)
    assert metrics.rows == [("pots", SIZE, 0, 100.0)] and metrics.shuffled < 20


def test_product_lookup_shuffles_only_matching_orders(spark, crowded):
    lookup = all_queries()["product_failure_lookup"]
    metrics = work_done(spark, lambda: lookup(spark, crowded[0], product_ids=["q1"]))
    assert metrics.rows == [("q1", 0, 1, 0.0)] and metrics.shuffled < 20
