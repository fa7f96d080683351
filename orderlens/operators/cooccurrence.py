"""Exact item co-occurrence counts without enumerating every pair in very large baskets.

Pair counts are quadratic in basket size, so baskets are stored in two forms. A *narrow* basket is a
single row whose items have a bounded number of partners each. A *wide* basket has one row per item,
and each item *defers* its few widest baskets: they are skipped during candidate generation and
looked up afterwards, only for candidate pairs found elsewhere (prefix filtering; Chaudhuri, Ganti
and Kaushik, 2006). The remaining wide-basket rows are paired in tiles across the cluster.

Items that appear in the same wide baskets have the same partners there. When only counts are
needed, one item represents each such *group*, so heavily overlapping wide baskets stay tractable.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.joins import join_aggregate
from orderlens.operators.ranking import descending_order, top_k_per_group
from orderlens.operators.sets import group_identical_sets
from orderlens.operators.skew import forget_partitioning
from orderlens.session import run_concurrently
from orderlens.sources.scratch import materialize

# Baskets with more rows than this are wide. Also used as the tile size, in items per side.
WIDE_BASKET_THRESHOLD = 64
PAIR_COLUMNS = ["item", "partner"]


class Baskets:
    """Item sets built from non-null ``(basket, item)`` rows, which may contain duplicates."""

    def __init__(self, rows: DataFrame, wide: int = WIDE_BASKET_THRESHOLD):
        self._tile = wide
        wide_baskets = materialize(
            rows.groupBy("basket").count().filter(f"count > {wide}")
        )
        narrow_baskets = (
            rows.join(wide_baskets, "basket", "left_anti")
            .transform(forget_partitioning, "basket")
            .groupBy("basket")
            .agg(F.expr("sort_array(collect_set(item)) AS items"))
        )
        wide_lines = rows.join(wide_baskets, "basket", "left_semi").distinct()
        self._narrow, wide_lines = run_concurrently(
            rows.sparkSession, materialize, [narrow_baskets, wide_lines]
        )
        sizes = wide_lines.groupBy("basket").agg(F.expr("count(*) AS size"))
        self._wide = materialize(join_aggregate(wide_lines, sizes, "basket"))

    @cached_property
    def sizes(self) -> DataFrame:
        """The number of distinct items (``size``) in each ``basket``."""
        wide_sizes = self._wide.select("basket", "size").distinct()
        return wide_sizes.union(self._narrow.selectExpr("basket", "size(items)"))

    @cached_property
    def lines(self) -> DataFrame:
        """Distinct ``(basket, item)`` rows, with the basket's ``size``."""
        narrow_lines = self._narrow.selectExpr(
            "basket", "explode(items) AS item", "size(items) AS size"
        )
        return narrow_lines.unionByName(self._wide)

    @cached_property
    def supports(self) -> DataFrame:
        """The support count of each ``item``: the number of ``baskets`` that contain it."""
        return materialize(
            self.lines.groupBy("item").agg(F.expr("count(*) AS baskets"))
        )

    @cached_property
    def wide_groups(self) -> DataFrame:
        """The ``group`` and group size (``members``) of each ``item`` in a wide basket."""
        return group_identical_sets(self._wide, "item", "basket")

    @cached_property
    def group_lines(self) -> DataFrame:
        """Wide-basket lines, filtered to the representative ``item`` of each group."""
        representatives = self.wide_groups.filter("item = group").select("item")
        return materialize(self._wide.join(representatives, "item"))

    def first_items(self) -> DataFrame:
        """Return the ``size`` and minimum ``item`` of each ``basket``."""
        wide_first_items = self._wide.groupBy("basket", "size").agg(
            F.min("item").alias("item")
        )
        return wide_first_items.union(
            self._narrow.selectExpr("basket", "size(items)", "items[0]")
        )

    def frequent_pairs(self, min_shared: int) -> DataFrame:
        """Return the pairs (``item < partner``) that co-occur in at least ``min_shared`` baskets.

        ``shared`` is the co-occurrence count; ``item_baskets`` and ``partner_baskets`` are the
        support counts. Each item defers ``min_shared - 1`` baskets, so neither side of a frequent
        pair defers its narrowest shared basket and the pair is always found.
        """
        deferred, active = _split_widest_baskets(self._wide, min_shared - 1)
        candidates = materialize(
            self.narrow_pairs()
            .union(self._tiled_pairs(active, active).filter("item < partner"))
            .groupBy(PAIR_COLUMNS)
            .agg(F.expr("count(*) AS shared"))
        )
        # A basket deferred by both sides is counted on the item side only.
        item_matches = candidates.join(deferred, "item").join(
            _rename_item_to_partner(self._wide), ["partner", "basket"], "left_semi"
        )
        partner_matches = candidates.join(
            _rename_item_to_partner(deferred), "partner"
        ).join(active, ["item", "basket"], "left_semi")
        deferred_counts = (
            item_matches.unionByName(partner_matches)
            .groupBy(*PAIR_COLUMNS, "shared")
            .count()
        )
        pairs = (
            candidates.union(
                deferred_counts.selectExpr(*PAIR_COLUMNS, "shared + count")
            )
            .filter(f"shared >= {min_shared}")
            .groupBy(PAIR_COLUMNS)
            .agg(F.expr("max(shared) AS shared"))
        )
        for side in PAIR_COLUMNS:
            pairs = pairs.join(self.supports.toDF(side, f"{side}_baskets"), side)
        return pairs

    def partner_counts(self) -> DataFrame:
        """Count the distinct ``partners`` of each ``item`` that shares a basket.

        Partners in a group's widest basket are counted from its size. Only groups outside that
        basket are enumerated, each adding its member count. Partners from narrow baskets are added
        unless their group was already counted in either way.
        """
        groups, lines = self.wide_groups, self.group_lines
        deferred, active = _split_widest_baskets(lines, 1)

        def exclude_widest_basket(pairs: DataFrame) -> DataFrame:
            with_widest = pairs.join(deferred, "item", "left")
            return with_widest.join(
                _rename_item_to_partner(lines), ["partner", "basket"], "left_anti"
            )

        group_pairs = materialize(
            exclude_widest_basket(self._tiled_pairs(active, lines).distinct()).select(
                PAIR_COLUMNS
            )
        )
        group_partner_counts = (
            group_pairs.join(_rename_item_to_partner(groups), "partner")
            .selectExpr("item AS group", "members")
            .union(deferred.filter("size > 1").selectExpr("item", "size - 1"))
            .groupBy("group")
            .agg(F.expr("sum(members) AS partners"))
        )
        narrow_pairs = (
            self.narrow_pairs()
            .distinct()
            .selectExpr(
                "stack(2, item, item, partner, partner, partner, item) AS (counted, item, partner)"
            )
        )
        for side in PAIR_COLUMNS:
            narrow_pairs = narrow_pairs.join(
                groups.selectExpr(f"item AS {side}", "group"), side, "left"
            )
            narrow_pairs = narrow_pairs.withColumn(
                side, F.coalesce("group", side)
            ).drop("group")
        return (
            exclude_widest_basket(narrow_pairs)
            .join(group_pairs, PAIR_COLUMNS, "left_anti")
            .selectExpr("counted AS item", "1L AS partners")
            .union(
                join_aggregate(groups, group_partner_counts, "group").select(
                    "item", "partners"
                )
            )
            .groupBy("item")
            .agg(F.expr("sum(partners) AS partners"))
        )

    def narrow_pairs(self) -> DataFrame:
        """Return one row per pair (``item < partner``) per narrow basket that contains it."""
        return self._narrow.selectExpr(
            "items", "posexplode(items) AS (place, item)"
        ).selectExpr("item", "explode(slice(items, place + 2, size(items))) AS partner")

    def _tiled_pairs(self, items: DataFrame, partners: DataFrame) -> DataFrame:
        """Cross join ``items`` and ``partners`` within each basket.

        Each side of a basket is hashed into a number of buckets based on its remaining row count,
        and each pair of buckets (a tile) is a separate join key.
        """
        row_buckets, column_buckets = (
            side.groupBy("basket").agg(
                F.expr(f"ceil(count(*) / {self._tile}) AS {name}")
            )
            for side, name in ((items, "row_stripes"), (partners, "column_stripes"))
        )
        bucket_counts = row_buckets.join(column_buckets, "basket")
        left = join_aggregate(items, bucket_counts, "basket").selectExpr(
            "basket",
            "item",
            "pmod(xxhash64(item), row_stripes) AS tile_row",
            "explode(sequence(0, column_stripes - 1)) AS tile_column",
        )
        right = join_aggregate(partners, bucket_counts, "basket").selectExpr(
            "basket",
            "item AS partner",
            "explode(sequence(0, row_stripes - 1)) AS tile_row",
            "pmod(xxhash64(item), column_stripes) AS tile_column",
        )
        # Force a sort-merge join: a broadcast join could expand a whole basket in one task.
        return left.join(
            right.hint("merge"), ["basket", "tile_row", "tile_column"]
        ).select(PAIR_COLUMNS)


def _split_widest_baskets(
    lines: DataFrame, num_deferred: int
) -> tuple[DataFrame, DataFrame]:
    """Split wide-basket lines into each item's ``num_deferred`` widest baskets and the rest."""
    widest = top_k_per_group(
        lines, ["item"], descending_order("size", "basket"), num_deferred
    )
    ranked = materialize(lines.join(widest.drop("size"), ["item", "basket"], "left"))
    deferred = ranked.filter("position IS NOT NULL")
    active = ranked.filter("position IS NULL")
    return deferred.drop("position"), active.drop("position")


def _rename_item_to_partner(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("item", "partner")
