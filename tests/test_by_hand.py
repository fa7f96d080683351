"""Test against hand-computed results to catch bugs shared by a query and its SQL definition."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from orderlens import schema
from orderlens.catalog import all_queries
from tests.stores import rows
from tests.support import write_store

# Synthetic test data with boundary values for amounts and dates.
DATED_STORE = {
    schema.CUSTOMERS: [
        ("c1", "u1", 1, None, "SP"),
        ("c2", "u2", 2, None, "SP"),
        ("c3", "u3", 3, None, "RJ"),
        ("c4", "u1", 1, None, "RJ"),
        ("c5", "u4", 9, None, "RJ"),
    ],
    schema.ORDERS: rows(
        "o1,c1,delivered,2024-01-01,-,-,2024-01-03,2024-01-03;"
        "o2,c2,delivered,2024-01-28,-,-,2024-02-01,2024-01-31;"
        "o3,c3,canceled,2024-01-28; o4,c3,canceled,2024-01-29;"
        "o5,c4,delivered,2024-03-01,-,-,2024-03-02,2024-03-09;"
        "o6,c5,delivered,2024-01-28,-,-,2024-01-27"
    ),
    schema.PAYMENTS: [
        ("o1", 1, "card", 1, 30.01),
        ("o2", 1, None, None, 20),
        ("o3", 1, "card", 3, 9.98),
        ("o5", 1, "card", 1, 40),
        ("o6", 1, "card", 1, 20),
    ],
    schema.ITEMS: [
        ("o1", 1, "p1", "s1", None, 10, 0),
        ("o1", 2, "p1", "s1", None, 10, 0),
        ("o1", 3, "p2", "s1", None, 10, 0),
        ("o2", 1, "p3", "s2", None, 15, 4.98),
        ("o3", 1, "p1", "s1", None, 8, 2),
        ("o4", 1, "p1", "s1", None, 5, 1),
        ("o5", 1, "p2", "s2", None, 37, 3),
    ],
    schema.PRODUCTS: rows("p1,k1; p2,k2; p3,k1"),
    schema.TRANSLATION: rows("k1,pots; k2,pans"),
    schema.SELLERS: [("s1", 1, None, "SP"), ("s2", 1)],
    schema.REVIEWS: [
        (None, order_id, score, None, None, None, f"2024-04-0{day}")
        for order_id, score, day in (
            ("o1", 5, 1),
            ("o1", 2, 2),
            ("o2", 4, 1),
            ("o2", 3, 1),
            ("o3", 1, 1),
            ("o5", 10, 1),
        )
    ],
    schema.GEOLOCATION: [
        (1, -10, -50, "São Paulo"),
        (1, -10, -50, "São Paulo"),
        (1, -12, -50, "Rio"),
        (2, -20, -50),
        (2, 0, 0),
        (3, float("nan"), 1),
        (3, None, 1),
    ],
}
CATEGORY = schema.CATEGORY
PERSON = schema.CUSTOMER_UNIQUE_ID
VALUE = "customer_lifetime_value"

# Query name -> (columns to check, expected rows). Order matters if the first column is position.
SMALL_STORE_EXPECTED = {
    "payment_facts": (
        f"order_id payment_value {PERSON} customer_state",
        "o1,60,u1,SP; o1,40,u1,SP; o2,50,u1,SP; o3,120,u1,RJ; o4,30,u2,SP; o5,-,u3,MG;"
        "o6,500,u4,-; o7,10,-,RJ; o8,70,-,-",
    ),
    "item_facts": (
        f"order_id product_id {CATEGORY} is_failed is_delivered",
        "o1,p1,health,0,1; o2,p2,auto,0,1; o3,p2,auto,0,1; o4,p5,-,0,1; o5,p6,-,0,1; o6,-,-,0,1;"
        "o7,-,-,0,1; o8,-,-,0,1; o9,p1,health,1,0; o9,p1,health,1,0; o9,p5,-,1,0; o9,p7,-,1,0;"
        "o10,p1,health,1,0; o10,p3,baby,1,0; o10,p7,-,1,0; o11,p4,audio,0,0; o12,p4,audio,0,0;"
        "o13,-,-,1,0",
    ),
    "state_metrics_long": (
        "customer_state raw_value scaled_value",
        "SP,90,0.75; SP,2,1; RJ,120,1; RJ,1,0.5; MG,0,0; MG,1,0.5",
    ),
    "payments_by_order_status": (
        "order_status order_rows payment_rows payment_value",
        "delivered,8,8,880; canceled,1,1,999; unavailable,2,0,0; shipped,1,0,0; -,1,0,0",
    ),
    "preview_rows": ("position customer_id", "0,c1; 1,c2; 2,c3; 3,c4; 4,c5"),
    "join_key_audit": (
        "left_rows left_null_keys left_unmatched right_unmatched right_repeated_keys joined_rows",
        "13,0,5,0,1,14; 13,0,1,0,0,13; 13,0,4,0,2,18; 14,0,2,0,0,14; 6,1,1,0,0,6",
    ),
    "top_customers_per_state": (
        f"customer_state position {PERSON} {VALUE}",
        "SP,0,u1,150; SP,1,u2,30; RJ,0,u1,120; MG,0,u3,0",
    ),
    "customer_value_ranking": (
        f"{PERSON} position cumulative_share",
        "u4,0,0.625; u1,1,0.9625; u2,2,1; u3,3,1",
    ),
    "delivered_order_rows": ("order_id", "o1; o2; o3; o4; o5; o6; o7; o8"),
    "orders_with_payments": ("payment_value", "60; 40; 50; 120; 30; -; 500; 10; 70"),
    "orders_by_payment_total": (
        "position order_id payment_value",
        "0,o9,999; 1,o6,500; 2,o3,120; 3,o1,100; 4,o8,70; 5,o2,50; 6,o4,30; 7,o7,10",
    ),
    "largest_orders": ("position order_id", "0,o9; 1,o6; 2,o3; 3,o1; 4,o8"),
    "customer_record_ranking": (
        f"customer_id position {VALUE}",
        "c6,0,500; c3,1,120; c1,2,100; c9,3,70; c2,4,50; c4,5,30; c7,6,10; c5,7,0",
    ),
    "state_means_and_counts": (
        "customer_state avg_customer_value customer_count",
        "SP,90,2; RJ,120,1; MG,0,1",
    ),
    "state_metric_maxima": ("max_avg_customer_value max_customer_count", "120,2"),
    "scaled_lifetime_values": (
        f"{PERSON} {VALUE}_scaled",
        "u4,1; u1,0.54; u2,0.06; u3,0",
    ),
    "product_outcome_counts": (
        "product_id is_failed is_delivered",
        "p1,3,1; p2,0,2; p3,1,0; p4,0,0; p5,1,1; p6,0,1; p7,2,0",
    ),
    "products_with_only_failures": ("product_id", "p3; p7"),
    "product_failure_ratios": (
        "product_id failed_rate_pct",
        "p1,300; p2,0; p3,-; p4,-; p5,100; p6,0; p7,-",
    ),
    "marked_failure_ratios": (
        "product_id failed_rate_pct",
        "p1,300; p2,0; p3,-1; p4,-; p5,100; p6,0; p7,-1",
    ),
    "completed_failure_ratios": (
        "product_id failed_rate_pct by_convention",
        "p1,300,False; p2,0,False; p3,100,True; p4,0,True; p5,100,False; p6,0,False; p7,100,True",
    ),
    "product_rate_labels": (
        "label",
        "300.00%; 0.00%; 100.00%; 0.00%; 100.00%; 0.00%; 100.00%",
    ),
    "average_product_rate": ("average_failure_rate", "85.7143"),
    "products_above_average": ("product_id", "p1; p3; p5; p7"),
    "products_by_rising_rate": (
        "position product_id",
        "0,p2; 1,p4; 2,p6; 3,p3; 4,p5; 5,p7; 6,p1",
    ),
}
DATED_STORE_EXPECTED = {
    "payment_reconciliation": (
        "order_id finding difference",
        "o2,overpaid,0.02; o3,underpaid,-0.02; o4,no_payments,-6; o6,no_items,20",
    ),
    "order_payment_totals_by_type": (
        "order_id payment_value",
        "o1,30.01; o3,9.98; o5,40; o6,20",
    ),
    "drop_duplicate_rows": ("geolocation_lat", "-10; -12; -20; 0; -"),
    "zip_code_locations": (
        "zip_code_prefix point_count lat city",
        "1,2,-11,sao paulo; 2,1,-20,-",
    ),
    "customer_profile_table": (
        f"{PERSON} record_count state_count order_count latest_state",
        "u1,2,2,2,RJ; u2,1,1,1,SP; u3,1,1,2,RJ; u4,1,1,1,RJ",
    ),
    "sales_cube": (
        "total_level customer_state payment_type purchase_year sales customer_count",
        "0,SP,card,2024,30.01,1; 0,SP,-,2024,20,1; 0,RJ,card,2024,60,2;"
        "1,SP,card,-,30.01,1; 1,SP,-,-,20,1; 1,RJ,card,-,60,2;"
        "2,SP,-,2024,50.01,2; 2,RJ,-,2024,60,2; 3,SP,-,-,50.01,2; 3,RJ,-,-,60,2;"
        "4,-,card,2024,90.01,2; 4,-,-,2024,20,1; 5,-,card,-,90.01,2; 5,-,-,-,20,1;"
        "6,-,-,2024,110.01,3; 7,-,-,-,110.01,3",
    ),
    "category_sales_allocation": (
        "category sales",
        "pots,40.0067; pans,50.0033; (unknown),20",
    ),
    "cohort_lifetime_value": (
        "cohort_month month_offset cohort_size active_customers sales value_per_customer",
        "2024-01-01,0,3,3,70.01,23.3367; 2024-01-01,2,3,1,40,36.67",
    ),
    "customer_rfm_scores": (
        f"{PERSON} recency_days order_count r_score f_score m_score",
        "u1,0,2,4,4,4; u2,33,1,1,1,1; u4,33,1,1,1,1",
    ),
    "seller_scorecard": (
        "seller_id seller_state is_failed is_delivered delivered_revenue avg_review_score",
        "s1,SP,2,3,30,2.66667; s2,-,0,2,52,3.5",
    ),
    "failure_hotspots_by_state": (
        f"customer_state {CATEGORY} failed_rate_pct category_rate_pct",
        "RJ,pots,100,66.6667",
    ),
    "products_above_category_average": (
        "product_id failed_rate_pct category_average_pct",
        "p1,100,50",
    ),
    "rolling_category_failure_rate": (
        f"{CATEGORY} purchase_date is_failed is_delivered",
        "pots,2024-01-01,0,2; pots,2024-01-28,1,3; pots,2024-01-29,2,1;"
        "pans,2024-01-01,0,1; pans,2024-03-01,0,1",
    ),
    "delivery_time_by_state": (
        "customer_state deliveries avg_days median_days p90_days late_deliveries",
        "SP,2,3,2,4,1; RJ,1,1,1,1,0",
    ),
    "open_order_backlog": (
        "customer_state backlog_date backlog",
        "SP,2024-01-01,1; SP,2024-01-03,0; SP,2024-01-28,1; SP,2024-02-01,0;"
        "RJ,2024-03-01,1; RJ,2024-03-02,0",
    ),
    "review_scores_by_outcome": ("outcome avg_score", "delivered,2; late,3; failed,1"),
    "failure_by_shipping_distance": (
        "band_km item_rows avg_freight is_failed",
        "0,4,0.75,0; 1000,1,4.98,0; -1,2,1.5,2",
    ),
    "failure_by_payment_method": (
        "payment_type in_installments failed_orders finished_orders paid_on_failed",
        "card,False,0,3,0; card,True,1,1,9.98",
    ),
}
EXPECTED = SMALL_STORE_EXPECTED | DATED_STORE_EXPECTED


def format_value(value: object) -> str | None:
    if isinstance(value, float | Decimal):
        return f"{float(value):g}"
    return None if value is None else str(value)


@pytest.fixture(scope="module")
def results(spark, stores, tmp_path_factory):
    dated_store = write_store(tmp_path_factory.mktemp("dated"), DATED_STORE)

    def run_query(name: str) -> list:
        store = dated_store if name in DATED_STORE_EXPECTED else stores["small"]
        return all_queries()[name](spark, store).collect()

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(results, name):
    columns = EXPECTED[name][0].split()
    expected = rows(EXPECTED[name][1])
    actual = [
        tuple(format_value(row[column]) for column in columns)
        for row in results[name].result()
    ]
    if columns[0] != "position":
        actual = sorted(actual, key=repr)
        expected = sorted(expected, key=repr)
    assert actual == expected
