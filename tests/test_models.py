"""Models on held-out data, on odd rows, and with the answers changed behind their backs."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from orderlens import schema
from orderlens.models.anomalies import unusual_order_detection
from orderlens.models.categories import missing_category_model
from orderlens.models.delivery import delivery_time_model
from orderlens.models.failure_effects import seller_category_failure_effects
from orderlens.models.forecasts import customer_value_forecast, state_sales_forecast
from orderlens.models.order_risk import order_failure_model
from orderlens.models.recommendations import product_recommendations
from orderlens.models.reviews import review_complaint_topics, review_sentiment_model
from orderlens.models.segments import customer_segments
from tests.stores import items, generate_messy_store, rows
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    collect_rows,
    get_sample_store_path,
    settings,
    work_done,
    write_store,
)

CUTOFF = datetime(2024, 10, 1)
# For each predictor, the definition of its rows without the prediction, which is the last column.
KNOWN_PARTS = {
    order_failure_model: "orders_to_score",
    delivery_time_model: "deliveries_to_predict",
    customer_value_forecast: "customers_to_forecast",
    state_sales_forecast: "state_days_to_forecast",
    review_sentiment_model: "reviews_to_score",
    customer_segments: "customers_to_segment",
}


@pytest.fixture(scope="module")
def large_store():
    return get_sample_store_path("sf0.1")


def table(spark, query, store) -> pd.DataFrame:
    return query(spark, store).toArrow().to_pandas()


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    wins = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return wins / (positives * (len(labels) - positives))


def get_purchases_by_person(store, past: bool) -> dict[str, set]:
    owned = {}
    for person, product, is_past in run_sql_definition("products_by_buyer", store):
        if is_past == past:
            owned.setdefault(person, set()).add(product)
    return owned


@pytest.mark.parametrize("store", ["messy", "empty"])
@pytest.mark.parametrize("query", KNOWN_PARTS)
def test_every_wanted_row_gets_a_usable_prediction(spark, stores, query, store):
    found = collect_rows(query(spark, stores[store]))
    expected = run_sql_definition(KNOWN_PARTS[query], stores[store])
    assert_same_rows([row[:-1] for row in found], expected)
    assert all(0 <= row[-1] < np.inf for row in found)


def test_predictions_ignore_what_happens_after_the_cutoff(spark, stores, tmp_path):
    shop = generate_messy_store(seed=1)
    earlier = {
        order[0] for order in shop[schema.ORDERS] if not order[3] or order[3] < CUTOFF
    }
    swap = {"delivered": "canceled", "canceled": "delivered"}

    def later(name, place, change):
        """A table in which one column is changed for the orders from the cutoff on."""
        return {
            name: [
                (
                    row
                    if row[0] in earlier
                    else (*row[:place], change(row[place]), *row[place + 1 :])
                )
                for row in shop[name]
            ]
        }

    changes = {
        order_failure_model: later(schema.ORDERS, 2, swap.get),
        delivery_time_model: later(
            schema.ORDERS, 6, lambda time: time and time + timedelta(9)
        ),
        customer_value_forecast: later(schema.PAYMENTS, 4, lambda amount: 777),
    }
    for query, change in changes.items():
        store = write_store(tmp_path / query.__name__, {**shop, **change})
        before = {row[0]: row[-1] for row in query(spark, stores["messy"]).collect()}
        after = {row[0]: row[-1] for row in query(spark, store).collect()}
        assert before and {key: after[key] for key in before} == pytest.approx(
            before, rel=1e-4
        )


def test_an_undated_version_of_an_order_counts_in_its_outcome(spark, tmp_path):
    orders = rows("o1,c1,delivered,2024-11-01; o1,c1,canceled,-; o2,c1,canceled,-")
    found = order_failure_model(spark, write_store(tmp_path, {schema.ORDERS: orders}))
    assert collect_rows(found.select("order_id", "is_failed")) == [("o1", 1)]


def test_order_failures_are_ranked_and_calibrated(spark, large_store):
    spark.range(1).observe(Observation(), F.count("id")).collect()
    found = table(spark, order_failure_model, large_store).dropna()
    assert area_under_curve(found.is_failed, found.failure_probability) > 0.65
    assert found.failure_probability.mean() == pytest.approx(
        found.is_failed.mean(), rel=0.2
    )


def test_delivery_times_beat_any_constant(spark, large_store):
    found = table(spark, delivery_time_model, large_store)
    error = (found.actual_days - found.predicted_days).abs().mean()
    assert error < 0.8 * (found.actual_days - found.actual_days.median()).abs().mean()


def test_the_best_forecast_customers_bring_most_of_the_money(spark, large_store):
    found = table(spark, customer_value_forecast, large_store)
    best = found.nlargest(len(found) // 10, "predicted_value")
    assert best.actual_value.sum() > 0.5 * found.actual_value.sum()
    assert found.predicted_value.sum() == pytest.approx(
        found.actual_value.sum(), rel=0.5
    )


def test_state_forecasts_beat_repeating_last_week(spark, large_store):
    last_week = {
        (state, day.weekday()): sales
        for state, day, sales in run_sql_definition("daily_state_sales", large_store)
        if "2024-10-25" <= day.isoformat() <= "2024-10-31"
    }
    error = naive = 0
    for state, day, actual, predicted in state_sales_forecast(
        spark, large_store
    ).collect():
        error += abs(actual - predicted)
        naive += abs(actual - last_week.get((state, day.weekday()), 0))
    assert error < 0.8 * naive


def test_segments_are_tight(spark, large_store):
    found = table(spark, customer_segments, large_store)
    points = np.log1p(found[["order_count", "customer_lifetime_value"]].clip(lower=0))
    points = points.assign(recency=found.recency_days).apply(
        lambda x: (x - x.mean()) / x.std()
    )
    within = points - points.groupby(found.segment).transform("mean")
    assert set(found.segment) == set(range(5))
    assert (within**2).sum().sum() < 0.35 * (points**2).sum().sum()


def test_recommendations_beat_the_best_sellers(spark, large_store):
    owned, later = (
        get_purchases_by_person(large_store, past) for past in (True, False)
    )
    popular = (
        pd.Series([p for products in owned.values() for p in products])
        .value_counts()
        .index
    )
    plain_hits = 0
    for person in later.keys() & owned.keys():
        leaders = popular[: len(owned[person]) + 5]
        advice = [product for product in leaders if product not in owned[person]][:5]
        plain_hits += len(later[person].intersection(advice))
    found = product_recommendations(spark, large_store).collect()
    assert (
        sum(product in later.get(person, ()) for person, _, product in found)
        > 1.1 * plain_hits
    )


def test_everyone_gets_five_new_products_or_all_that_are_left(spark, tmp_path):
    shop = generate_messy_store(seed=2)
    shop[schema.CUSTOMERS].append(("dealer", "dealer"))
    shop[schema.ORDERS].append(("bulk", "dealer", "delivered", "2024-01-01"))
    shop[schema.ITEMS] += [("bulk", 1, f"p{number}") for number in range(2000)]
    store = write_store(tmp_path, shop)
    owned = get_purchases_by_person(store, past=True)
    catalogue = set().union(*owned.values())
    found = table(spark, product_recommendations, store).groupby(
        schema.CUSTOMER_UNIQUE_ID
    )
    assert set(found.groups) == set(owned) and len(catalogue - owned["dealer"]) < 5
    for person, advice in found:
        new = catalogue - owned[person]
        assert sorted(advice.position) == list(range(min(5, len(new))))
        assert advice.product_id.is_unique and set(advice.product_id) <= new


def test_two_like_bulk_orders_lead_to_their_products_without_listing_pairs(
    spark, tmp_path
):
    size = 20_000
    baskets = {f"bulk{n}": [f"p{item:05}" for item in range(size)] for n in range(2)}
    baskets |= {f"other{n}": [f"q{item}" for item in range(5)] for n in range(4)}
    baskets |= {f"lone{n}": [f"r{n}"] for n in range(50)} | {"small": ["p00002"]}
    shop = {
        schema.CUSTOMERS: [(name, name) for name in baskets],
        schema.ORDERS: [(name, name, "delivered", "2024-01-01") for name in baskets],
        schema.ITEMS: [
            (name, 1, item) for name, basket in baskets.items() for item in basket
        ],
    }
    work = work_done(
        spark, lambda: product_recommendations(spark, write_store(tmp_path, shop))
    )
    advice = pd.DataFrame(sorted(work.rows)).groupby(0)[2].agg(list)
    assert advice["small"] == ["p00000", "p00001", "p00003", "p00004", "p00005"]
    assert advice["bulk0"] == advice["lone0"] == baskets["other0"]
    assert len(work.rows) == 5 * len(baskets) and work.joined < 100 * size


def write_basket_store(folder, baskets: dict[str, list[str]]) -> str:
    """A store in which each basket is the only order of a person of its name."""
    shop = {
        schema.CUSTOMERS: [(name, name) for name in baskets],
        schema.ORDERS: [(name, name, "delivered", "2024-01-01") for name in baskets],
        schema.ITEMS: [
            (name, 1, item) for name, basket in baskets.items() for item in basket
        ],
    }
    return write_store(folder, shop)


def test_an_ordinary_and_a_bulk_order_make_a_rule_together(spark, tmp_path):
    baskets = {
        "bulk": ["x", "y", *(f"p{n}" for n in range(70))],
        "both": ["x", "y"],
        "one": ["x"],
    }
    baskets |= {f"fan{n}": ["hit"] for n in range(3)} | {
        f"lone{n}": [f"r{n}"] for n in range(20)
    }
    found = product_recommendations(spark, write_basket_store(tmp_path, baskets), k=1)
    assert ("one", 0, "y") in collect_rows(found)


def test_recommendations_do_not_depend_on_which_orders_count_as_bulk(spark, tmp_path):
    rng = random.Random(1)
    products = [f"p{n:02}" for n in range(60)]
    sizes = [1, 2, 3, 5] * 15 + [12, 20, 40, 40]
    baskets = {f"o{n}": rng.sample(products, size) for n, size in enumerate(sizes)}
    store = write_basket_store(tmp_path, baskets)
    plain, *others = (
        collect_rows(
            product_recommendations(spark, store, min_confidence=0.13, wide=wide)
        )
        for wide in (100, 15, 2)
    )
    for found in others:
        assert_same_rows(found, plain)


def test_recommendations_shuffle_text_ids_only_to_number_and_to_name(spark, tmp_path):
    rng, width, size = random.Random(2), 4000, 200
    products = [f"p{n}".ljust(width, "x") for n in range(40)]
    baskets = {f"o{n}".ljust(width, "x"): rng.sample(products, 8) for n in range(size)}
    store = write_basket_store(tmp_path, baskets)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        work = work_done(spark, lambda: product_recommendations(spark, store))
    ids_per_line = work.shuffled_bytes / width / (8 * size)
    assert len(work.rows) == 5 * size and ids_per_line < 7


def test_categories_are_predicted_well(spark, large_store):
    found = table(spark, missing_category_model, large_store)
    assert found.predicted_category.notna().all()
    labelled = found.dropna()
    assert (labelled.known_category == labelled.predicted_category).mean() > 0.8


@pytest.mark.parametrize(
    ("products", "expected"),
    [
        ("p1,k1; p2,k2", [("p1", "pots", "pans"), ("p2", "pans", "pots")]),
        ("p1,k1; p1,k2; p2,-; -,k1", [("p1", "pans", None), ("p2", None, "pans")]),
        ("p1,none", [("p1", None, None)]),
    ],
)
def test_a_products_own_category_plays_no_part(spark, tmp_path, products, expected):
    shop = {
        schema.PRODUCTS: rows(products),
        schema.TRANSLATION: rows("k1,pots; k2,pans"),
    }
    assert_same_rows(
        collect_rows(missing_category_model(spark, write_store(tmp_path, shop))),
        expected,
    )


def test_unhappy_reviews_are_recognised(spark, large_store):
    found = table(spark, review_sentiment_model, large_store)
    assert area_under_curve(found.is_negative, found.negative_probability) > 0.85


def test_letter_case_does_not_change_a_reviews_probability(spark, tmp_path):
    # These reviews are made up for the test.
    scored = ((1, "weiß"), (5, "ok"))
    past = [("old", None, score, None, text, "2024-01-01") for score, text in scored]
    new = [
        (text, None, 3, None, text, "2024-11-01")
        for text in ("weiß", "WEISS", "Weiẞ", "OK")
    ]
    store = write_store(tmp_path, {schema.REVIEWS: past + new})
    found = {row[0]: row[-1] for row in review_sentiment_model(spark, store).collect()}
    assert found["weiß"] == found["WEISS"] == found["Weiẞ"] > found["OK"]


def test_planted_complaints_are_found_in_their_categories(spark, tmp_path):
    # These reviews are made up for the test.
    rng = random.Random(2)
    themes = {
        "p1": ["cracked", "broken", "shards", "dented", "chipped", "split"],
        "p2": ["late", "waiting", "courier", "weeks", "lost", "delayed"],
        "p3": ["lovely", "perfect", "great", "quick", "solid", "thanks"],
    }
    reviews = [
        (
            None,
            product,
            score,
            None,
            "it was " + " ".join(rng.sample(themes[product], 3)),
        )
        for product, score, count in (("p1", 1, 60), ("p2", 1, 60), ("p3", 5, 300))
        for _ in range(count)
    ]
    shop = {
        schema.REVIEWS: reviews,
        schema.ITEMS: items("p1,p1; p1,p1; p2,p2; p3,p3"),
        schema.PRODUCTS: rows("p1,k1; p2,k2; p3,k2"),
        schema.TRANSLATION: rows("k1,pots; k2,pans"),
    }
    found = review_complaint_topics(spark, write_store(tmp_path, shop), topics=2)
    leading = {row.category: row for row in found.where("position = 0").collect()}
    assert set(leading["pots"].keywords.split()) == set(themes["p1"])
    assert set(leading["pans"].keywords.split()) == set(themes["p2"])
    assert (leading["pots"].reviews, leading["pots"].share, leading["pots"].lift) == (
        60,
        1,
        2,
    )


def test_every_complaint_counts_and_a_rare_theme_is_found_among_many_words(
    spark, tmp_path
):
    # These reviews are made up for the test: 4,300 complaints that use over 21,000 words.
    rng = random.Random(3)

    def text(theme: str) -> str:
        return " ".join(f"{theme}{word}" for word in rng.sample(range(6), 4))

    def jargon(number: int) -> str:
        return " ".join(f"j{number // 3}x{word}" for word in range(15))

    reviews = [(None, "p1", 1, text("broken"), jargon(n)) for n in range(2100)]
    reviews += [(None, "p2", 2, text("late"), jargon(n)) for n in range(2100, 4200)]
    reviews += [(None, "p3", 1, None, text("smell")) for _ in range(60)]
    reviews += [(None, "p3", 1, None, "fine")] * 40 + [
        (None, "p1", 5, None, "fine")
    ] * 15_000
    shop = {
        schema.REVIEWS: reviews,
        schema.ITEMS: items("p1,p1; p2,p2; p3,p3"),
        schema.PRODUCTS: rows("p1,k1; p2,k2; p3,k3"),
        schema.TRANSLATION: rows("k1,broken; k2,late; k3,smell"),
    }
    found = review_complaint_topics(spark, write_store(tmp_path, shop)).collect()
    assert sum(row.reviews for row in found) == 4300
    assert [row.reviews for row in found if row.topic == -1] == [40]
    for row in found:
        if row.position == 0:
            assert set(row.keywords.split()) == {
                f"{row.category}{word}" for word in range(6)
            }


def test_no_keyword_is_in_every_topic(spark, large_store):
    found = table(spark, review_complaint_topics, large_store)
    keywords = [
        set(words.split()) for words in found[found.topic >= 0].keywords.unique()
    ]
    assert len(keywords) > 1 and not set.intersection(*keywords)


def test_planted_unusual_orders_are_the_only_ones_flagged(spark, tmp_path):
    prices = {f"o{n}": [20 + n % 40] for n in range(200)}
    prices |= {"dear": [90_000], "bulk": [0.25] * 160, "split": [40], "short": [50]}
    paid = {order: [sum(amounts)] for order, amounts in prices.items()}
    paid |= {"split": [1] * 40, "short": [15]}
    shop = {
        schema.ORDERS: [(order, "c1", "delivered") for order in prices],
        schema.ITEMS: [
            {"order_id": o, "price": p} for o, listed in prices.items() for p in listed
        ],
        schema.PAYMENTS: [
            {"order_id": o, "payment_value": p}
            for o, listed in paid.items()
            for p in listed
        ],
    }
    found = unusual_order_detection(spark, write_store(tmp_path, shop))
    assert dict(found.select("order_id", "reasons").collect()) == {
        "dear": "large_payment",
        "bulk": "large_basket",
        "split": "many_payments",
        "short": "payment_mismatch",
    }


@pytest.mark.parametrize("store", ["messy", "empty"])
@pytest.mark.parametrize(
    "query",
    [
        review_complaint_topics,
        unusual_order_detection,
        missing_category_model,
        product_recommendations,
    ],
)
def test_open_ended_models_cope_with_odd_rows(spark, stores, query, store):
    found = collect_rows(query(spark, stores[store]))
    assert len(found) == len(set(found)) and all(row[0] is not None for row in found)


@pytest.mark.parametrize("store", ["messy", "sample", "empty"])
def test_failure_effects_solve_their_equations(spark, stores, store):
    sold = run_sql_definition("finished_items", stores[store])
    found = collect_rows(seller_category_failure_effects(spark, stores[store]))
    effects = {row[:2]: row[-1] for row in found}
    share = sum(row[2] for row in sold) / max(len(sold), 1)
    expected = []
    for own, kind, other_kind in ((0, "seller", "category"), (1, "category", "seller")):
        for name in {row[own] for row in sold}:
            mine = [row for row in sold if row[own] == name]
            failed = sum(row[2] for row in mine)
            exposure = sum(effects[other_kind, row[1 - own]] for row in mine)
            expected.append(
                (kind, name, len(mine), failed, (5 + failed) / (5 + share * exposure))
            )
    assert_same_rows(found, expected, tolerance=1e-7)
