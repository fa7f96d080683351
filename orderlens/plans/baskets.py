"""Market basket analysis. A basket is an order's distinct products, regardless of order status."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.centrality import basket_pagerank
from orderlens.operators.components import connected_components
from orderlens.operators.cooccurrence import Baskets
from orderlens.operators.grouping import group_by_non_null, known
from orderlens.operators.joins import join_aggregate
from orderlens.plans import facts
from orderlens.schema import CATEGORY
from orderlens.session import run_concurrently
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import Tables, open_store


def build_order_baskets(tables: Tables) -> Baskets:
    """Build one basket of products per order id in the items table."""
    order_items = known(tables.items, "order_id", "product_id")
    return Baskets(order_items.selectExpr("order_id AS basket", "product_id AS item"))


def products_bought_together(
    spark: SparkSession, store: str, *, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders.

    ``lift`` is the ratio of observed co-occurrences to those expected by chance.
    """
    baskets = build_order_baskets(open_store(spark, store))
    num_baskets = baskets.sizes.count()
    return baskets.frequent_pairs(min_orders).selectExpr(
        "item AS product_a",
        "partner AS product_b",
        "shared AS pair_orders",
        "item_baskets AS orders_a",
        "partner_baskets AS orders_b",
        f"shared * {num_baskets}D / (double(item_baskets) * partner_baskets) AS lift",
    )


def copurchase_product_groups(
    spark: SparkSession, store: str, *, min_orders: int = 2, min_overlap_pct: int = 2
) -> DataFrame:
    """Group products into connected components of the co-purchase graph.

    Two products have an edge if they share at least ``min_orders`` orders and the Jaccard
    similarity of their orders is at least ``min_overlap_pct`` percent, which keeps best sellers
    from connecting everything. The group id is the smallest product id in the component.
    """
    baskets = build_order_baskets(open_store(spark, store))
    edges = baskets.frequent_pairs(min_orders).filter(
        f"100 * shared >= {min_overlap_pct} * (item_baskets + partner_baskets - shared)"
    )
    components = connected_components(edges.select("item", "partner"))
    components_with_size = join_aggregate(
        components, components.groupBy("component").count(), "component"
    )
    products = baskets.supports.selectExpr("item AS node")
    return products.join(components_with_size, "node", "left").selectExpr(
        "node AS product_id",
        "coalesce(component, node) AS group_id",
        "coalesce(count, 1) AS group_size",
    )


def copurchase_product_rank(spark: SparkSession, store: str) -> DataFrame:
    """Score products by co-purchase centrality, showing which ones other sales depend on most.

    ``score`` is PageRank weighted by shared orders, and ``neighbours`` is the number of distinct
    co-purchased products. Products that were only ever bought alone are excluded.
    """
    baskets = build_order_baskets(open_store(spark, store))
    # PageRank's short iterations leave cores idle, so compute the partner counts concurrently.
    jobs = [
        lambda: materialize(baskets.partner_counts()),
        lambda: basket_pagerank(baskets),
    ]
    partner_counts, scores = run_concurrently(spark, lambda job: job(), jobs)
    ranked = partner_counts.join(scores, "item")
    return ranked.selectExpr("item AS product_id", "partners AS neighbours", "score")


def frequent_category_baskets(
    spark: SparkSession, store: str, *, min_baskets: int = 5, one_in: int = 500
) -> DataFrame:
    """Mine category itemsets with at least ``min_baskets`` orders and ``1 / one_in`` support.

    A basket here is an order's set of categories, so its size is bounded by the category count.
    """
    tables = open_store(spark, store)
    product_categories = (
        facts.get_product_categories(tables).select("product_id", CATEGORY).distinct()
    )
    baskets = materialize(
        group_by_non_null(
            join_aggregate(tables.items, product_categories, "product_id"), "order_id"
        )
        .agg(F.collect_set(CATEGORY).alias("items"))
        .select("items")
    )
    num_baskets = max(baskets.count(), 1)
    min_count = max(min_baskets, (num_baskets + one_in - 1) // one_in)
    # FPGrowth rounds the support count up, so subtract 0.5 to get a threshold of exactly min_count.
    fp_growth = FPGrowth(minSupport=min((min_count - 0.5) / num_baskets, 1.0))
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(f"freq >= {min_count}")
        .selectExpr(
            "array_join(sort_array(items), '|') AS categories",
            "bigint(size(items)) AS set_size",
            "freq AS baskets",
            f"freq / {num_baskets}D AS support",
        )
    )
