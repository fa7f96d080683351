"""Product recommendations from association rules on products bought in the same order.

Rules are mined per order rather than per customer purchase history. This is equally predictive and
avoids pairing a reseller's thousands of unrelated purchases with one another.

Narrow baskets (regular orders) produce product-to-product rules. Wide baskets (bulk orders) produce
product-to-group rules, where a group is the products that appear in the same wide baskets, so their
pairs are never enumerated. A pair found in both kinds of basket is scored on the combined count.
Customers with identical sets of customer records are scored only once. String ids are encoded as
integers throughout, because integers are far cheaper to shuffle.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.models.fitting import DEFAULT_CUTOFF
from orderlens.operators.cooccurrence import (
    PAIR_COLUMNS,
    WIDE_BASKET_THRESHOLD,
    Baskets,
)
from orderlens.operators.grouping import known
from orderlens.operators.joins import join_aggregate, matching
from orderlens.operators.ranking import (
    DEFAULT_TOP_K,
    descending_order,
    rank_large_table,
    ascending_order,
    top_k_per_group,
)
from orderlens.operators.sets import group_identical_sets
from orderlens.plans import facts
from orderlens.schema import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from orderlens.session import run_concurrently
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import Tables, open_store

# Pseudo-count added to the confidence denominator to down-weight rarely sold products.
SMOOTHING_ORDERS = 10
POSITIONS_PER_ROW = 1024
_SYMMETRIC_PAIRS_EXPR = "stack(2, item, partner, partner, item) AS (item, partner)"


class PurchaseHistory(NamedTuple):
    """Deduplicated, integer-encoded purchases, with mappings back to the original ids.

    Item keys follow product id order, so both break ties in the same way.
    """

    records: DataFrame  # person, record
    orders: DataFrame  # basket, record
    lines: DataFrame  # basket, item
    person_ids: DataFrame
    product_ids: DataFrame


def product_recommendations(
    spark: SparkSession,
    store: str,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    k: int = DEFAULT_TOP_K,
    min_shared_orders: int = 2,
    min_confidence: float = 0.05,
    wide: int = WIDE_BASKET_THRESHOLD,
) -> DataFrame:
    """Rank the top ``k`` unpurchased products for each customer who ordered before ``cutoff``.

    A product's score sums the confidence of all rules from the customer's purchases to it. A rule
    needs a support count of ``min_shared_orders`` and a confidence of ``min_confidence``. The most
    popular products also score the fraction of customers who bought them, so that every customer
    gets a full list. Orders with more than ``wide`` products are processed as wide baskets, which
    affects performance but not the result.
    """
    records, orders, lines, person_ids, product_ids = _build_purchase_history(
        open_store(spark, store), cutoff
    )
    buyer_mapping = group_identical_sets(records, "person", "record").withColumnRenamed(
        "group", "buyer"
    )
    record_items = lines.join(orders, "basket").select("record", "item").distinct()
    buyer_records = records.join(buyer_mapping.filter("buyer = person"), "person")
    purchases = (
        buyer_records.join(record_items, "record")
        .select("buyer", "members", "item")
        .distinct()
    )

    def rule_confidence(count_col: str) -> Column:
        confidence = F.col(count_col) / (F.col("baskets") + SMOOTHING_ORDERS)
        meets_thresholds = (F.col(count_col) >= min_shared_orders) & (
            confidence >= min_confidence
        )
        return F.when(meets_thresholds, confidence).otherwise(0.0)

    baskets = Baskets(lines, wide)
    # Subtract the group rule's confidence from each product rule to avoid double counting.
    rules = [
        pairs.join(baskets.supports, "item")
        .select(*PAIR_COLUMNS, score.alias("score"))
        .filter("score > 0")
        for pairs, score in (
            (
                _count_product_pairs(baskets, min_shared_orders),
                rule_confidence("shared") - rule_confidence("bulk"),
            ),
            (_count_group_pairs(baskets, min_shared_orders), rule_confidence("shared")),
        )
    ]
    materialized = run_concurrently(spark, materialize, [purchases, *rules])
    top_products = _get_top_k_products(*materialized, baskets.wide_groups, k)
    recommendations = top_products.join(product_ids, "item").join(
        buyer_mapping.join(person_ids, "person"), "buyer"
    )
    return recommendations.select(CUSTOMER_UNIQUE_ID, "position", "product_id")


def _build_purchase_history(tables: Tables, cutoff: date) -> PurchaseHistory:
    """Build the history of delivered orders placed by identified customers before ``cutoff``."""
    customers = known(tables.customers, "customer_id", CUSTOMER_UNIQUE_ID).select(
        "customer_id", CUSTOMER_UNIQUE_ID
    )
    items = known(tables.items, "product_id").select("order_id", "product_id")
    past_orders = facts.get_delivered_orders(tables).filter(
        f"date({PURCHASED_AT}) < DATE '{cutoff}'"
    )
    products = rank_large_table(
        items.select("product_id").distinct(), ascending_order("product_id")
    )

    def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
        return run_concurrently(items.sparkSession, materialize, dfs)

    record_ids, person_ids, product_ids = materialize_all(
        _build_id_mapping(customers, "customer_id", "record"),
        _build_id_mapping(customers, CUSTOMER_UNIQUE_ID, "person"),
        products.withColumnRenamed("position", "item"),
    )
    order_records, records = materialize_all(
        past_orders.select("order_id", "customer_id")
        .join(record_ids, "customer_id")
        .drop("customer_id"),
        _encode_ids(customers, record_ids, person_ids),
    )
    order_ids = materialize(_build_id_mapping(order_records, "order_id", "basket"))
    orders, lines = materialize_all(
        _encode_ids(order_records, order_ids),
        _encode_ids(items, order_ids, product_ids),
    )
    records = materialize(matching(records, orders, "record"))
    return PurchaseHistory(records, orders, lines, person_ids, product_ids)


def _build_id_mapping(df: DataFrame, key: str, surrogate_key: str) -> DataFrame:
    """Map each distinct non-null ``key`` to a surrogate key, stable only once materialized."""
    keys = known(df, key).select(key).distinct()
    return keys.withColumn(surrogate_key, F.monotonically_increasing_id())


def _encode_ids(df: DataFrame, *id_mappings: DataFrame) -> DataFrame:
    """Replace the id column shared with each mapping by its surrogate key, then deduplicate."""
    for id_mapping in id_mappings:
        (join_key,) = set(df.columns) & set(id_mapping.columns)
        df = df.join(id_mapping, join_key).drop(join_key)
    return df.distinct()


def _count_product_pairs(baskets: Baskets, min_shared: int) -> DataFrame:
    """Count total (``shared``) and wide (``bulk``) baskets for each pair in a narrow basket."""
    narrow_counts = materialize(baskets.narrow_pairs().groupBy(PAIR_COLUMNS).count())
    pair_groups = narrow_counts
    group_cols = [f"{side}_group" for side in PAIR_COLUMNS]
    for side, group_col in zip(PAIR_COLUMNS, group_cols):
        pair_groups = pair_groups.join(
            baskets.wide_groups.select("item", "group").toDF(side, group_col), side
        )
    item_lines, partner_lines = (
        baskets.group_lines.selectExpr("basket", f"item AS {name}")
        for name in group_cols
    )
    wide_counts = (
        pair_groups.select(group_cols)
        .distinct()
        .join(item_lines, "item_group")
        .join(partner_lines, ["partner_group", "basket"], "left_semi")
        .groupBy(group_cols)
        .agg(F.expr("count(*) AS bulk"))
    )
    return (
        narrow_counts.join(
            pair_groups.join(wide_counts, group_cols).select(*PAIR_COLUMNS, "bulk"),
            PAIR_COLUMNS,
            "left",
        )
        .fillna(0, "bulk")
        .withColumn("shared", F.expr("count + bulk"))
        .filter(f"shared >= {min_shared}")
        .selectExpr(_SYMMETRIC_PAIRS_EXPR, "shared", "bulk")
    )


def _count_group_pairs(baskets: Baskets, min_shared: int) -> DataFrame:
    """Count the wide baskets ``shared`` by each ``item`` and product group (``partner``)."""
    group_baskets = Baskets(baskets.group_lines.select("basket", "item"))
    group_pairs = (
        group_baskets.frequent_pairs(min_shared)
        .selectExpr(_SYMMETRIC_PAIRS_EXPR, "shared")
        .union(
            group_baskets.supports.filter(f"baskets >= {min_shared}").select(
                "item", "item", "baskets"
            )
        )
        .withColumnRenamed("item", "group")
    )
    return baskets.wide_groups.join(group_pairs, "group")


def _get_top_k_products(
    purchases: DataFrame,
    product_rules: DataFrame,
    group_rules: DataFrame,
    groups: DataFrame,
    k: int,
) -> DataFrame:
    """Return the top ``k`` unpurchased products per ``buyer`` (a set of ``members`` customers).

    A buyer with ``size`` purchased products gets ``size + k`` candidates per source, so that ``k``
    remain after excluding purchases. The sources are the most popular products overall and, in
    each group, the products with the smallest ids, which rank first on ties.
    """
    buyers = materialize(
        purchases.groupBy("buyer", "members").agg(F.count("*").alias("size"))
    )
    num_customers, max_size = buyers.selectExpr(
        "coalesce(sum(members), 1)", "coalesce(max(size), 0)"
    ).first()
    popularity = purchases.groupBy("item").agg(
        (F.sum("members") / num_customers).alias("share")
    )
    ranked_products = rank_large_table(popularity, descending_order("share", "item"))
    popular_products = materialize(ranked_products.filter(f"position < {max_size + k}"))
    ranked_group_items = materialize(
        rank_large_table(groups, [F.col("group"), F.col("item")])
    )
    group_bounds = ranked_group_items.groupBy("group").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    group_scores = materialize(
        purchases.join(group_rules, "item")
        .groupBy("buyer", F.col("partner").alias("group"))
        .agg(F.sum("score").alias("leaning"))
    )
    group_ranges = join_aggregate(
        group_scores.join(buyers, "buyer"), group_bounds, "group"
    ).selectExpr("buyer", "first", f"least(last, first + size + {k - 1}) AS last")
    popular_ranges = buyers.selectExpr(
        "buyer", "0L AS first", f"size + {k - 1} AS last"
    )
    # Score purchased products as negative infinity to exclude them without an anti join.
    scores = (
        purchases.select("buyer", "item", F.lit(float("-inf")).alias("score"))
        .union(
            purchases.join(product_rules, "item").select("buyer", "partner", "score")
        )
        .union(
            _join_position_ranges(popular_ranges, popular_products).select(
                "buyer", "item", "share"
            )
        )
        .union(
            _join_position_ranges(group_ranges, ranked_group_items).selectExpr(
                "buyer", "item", "0D"
            )
        )
        .groupBy("buyer", "item")
        .agg(F.sum("score").alias("score"))
        .filter("score >= 0")
        .join(groups, "item", "left")
        .join(group_scores, ["buyer", "group"], "left")
        .selectExpr("buyer", "item", "float(score + coalesce(leaning, 0)) AS score")
    )
    return top_k_per_group(scores, ["buyer"], descending_order("score", "item"), k)


def _join_position_ranges(ranges: DataFrame, ranked: DataFrame) -> DataFrame:
    """Join each ``buyer`` to the rows of ``ranked`` at positions ``first`` through ``last``."""
    # Explode in two steps with a rebalance between, to spread a reseller's range over many tasks.
    chunk_end = f"least(start + {POSITIONS_PER_ROW - 1}, last)"
    return (
        ranges.selectExpr(
            "*", f"explode(sequence(first, last, {POSITIONS_PER_ROW})) AS start"
        )
        .hint("rebalance")
        .selectExpr("buyer", f"explode(sequence(start, {chunk_end})) AS position")
        .join(ranked, "position")
    )
