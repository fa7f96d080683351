"""Exact k-nearest-neighbour join on a few numeric columns, without a per-group cross join.

Each group's candidates are indexed in a k-d tree, split at the median of the widest axis until
every cell is small. A query searches its own leaf cell first to bound the search radius, then only
the cells within that radius. Splits adapt to the data, so a large group or dense region is spread
across many tasks, in a number of passes logarithmic in its size.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ranking import ascending_order, top_k_per_group
from orderlens.sources.scratch import materialize

MAX_CELL_ROWS = 128
_MEDIAN_ACCURACY = 100


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    axes: Sequence[str],
    k: int,
    cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Return the ``k`` nearest candidates in each query's group, or all if there are fewer.

    Both inputs need a unique ``id``, a non-null ``group`` and finite coordinates named ``axes``.
    The result has ``id``, ``position``, ``group``, the candidate id as ``neighbour``, and the
    Euclidean ``distance``. Ties go to the smaller id.
    """
    if k < 1:
        raise ValueError("Expected at least one neighbour")

    def keep_k_nearest(pairs: DataFrame) -> DataFrame:
        return top_k_per_group(pairs, ["id"], ascending_order("square", "neighbour"), k)

    # Candidates with identical coordinates can't be split, and only the first k can be selected.
    eligible = top_k_per_group(candidates, ["group", *axes], ascending_order("id"), k)
    tagged_inputs = (
        df.select("id", "group", *axes, F.lit(is_query).alias("is_query"))
        for df, is_query in ((queries, True), (eligible, False))
    )
    points, levels = _build_kd_tree(
        _union_all(tagged_inputs), axes, k, max(cell_rows, k)
    )
    query_points = points.filter("is_query")
    candidate_points = points.filter("NOT is_query")
    same_cell_pairs = materialize(
        keep_k_nearest(_find_candidate_pairs(query_points, candidate_points, axes))
    )
    kth_distances = same_cell_pairs.filter(F.col("position") == k - 1).select(
        "id", "square"
    )
    bounded_queries = query_points.join(kth_distances, "id", "left").withColumn(
        "reach", F.least("reach", "square")
    )
    cross_cell_pairs = _find_candidate_pairs(
        _find_cells_in_radius(bounded_queries, levels, axes), candidate_points, axes
    )
    return keep_k_nearest(
        same_cell_pairs.drop("position").union(cross_cell_pairs)
    ).select("id", "position", "group", "neighbour", F.sqrt("square").alias("distance"))


def _build_kd_tree(
    points: DataFrame, axes: Sequence[str], k: int, cell_rows: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Build a k-d tree and return the points with their leaf ``cell``, plus each level's cells.

    A cell id is its binary path from the root. ``reach`` is a point's squared search radius: the
    squared distance to the farthest corner of its deepest cell with at least ``k`` candidates.
    """
    points = points.withColumns({"cell": F.lit(""), "reach": F.lit(float("inf"))})
    columns = points.columns
    leaf_points = []
    levels = []
    max_sq_distance = _squared_norm(
        f"greatest({axis} - low.{axis}, high.{axis} - {axis})" for axis in axes
    )
    coordinate = f"array({', '.join(axes)})[cut.axis]"
    # The minimum always goes left and the maximum right, however many rows tie at the median.
    child_cell = F.expr(
        f"concat(cell, if({coordinate} >= cut.median AND {coordinate} > cut.low, '1', '0'))"
    )
    while True:
        cells = materialize(
            _compute_cell_stats(points.filter("NOT is_query"), axes, cell_rows)
        )
        assigned = materialize(
            points.join(cells, ["group", "cell"])
            .withColumn(
                "reach",
                F.when(F.col("size") >= k, max_sq_distance).otherwise(F.col("reach")),
            )
            .withColumn(
                "cell", F.when(F.col("is_final"), F.col("cell")).otherwise(child_cell)
            )
            .select(*columns, "is_final")
        )
        levels.append(cells)
        leaf_points.append(assigned.filter("is_final").select(*columns))
        if cells.filter("NOT is_final").isEmpty():
            return _union_all(leaf_points), levels
        points = assigned.filter("NOT is_final").select(*columns)


def _compute_cell_stats(
    candidates: DataFrame, axes: Sequence[str], cell_rows: int
) -> DataFrame:
    """Compute each cell's ``size``, bounding box (``low``, ``high``) and split point (``cut``)."""
    splits = (
        F.struct(
            (F.max(axis) - F.min(axis)).alias("width"),
            F.lit(axis_index).alias("axis"),
            F.min(axis).alias("low"),
            F.percentile_approx(axis, 0.5, _MEDIAN_ACCURACY).alias("median"),
        )
        for axis_index, axis in enumerate(axes)
    )
    return candidates.groupBy("group", "cell").agg(
        F.count("*").alias("size"),
        (F.count("*") <= cell_rows).alias("is_final"),
        F.struct(*(F.min(axis).alias(axis) for axis in axes)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in axes)).alias("high"),
        F.array_max(F.array(*splits)).alias("cut"),
    )


def _find_cells_in_radius(
    queries: DataFrame, levels: list[DataFrame], axes: Sequence[str]
) -> DataFrame:
    """Pair each query with the other leaf cells whose bounding box is within its search radius."""
    columns = ["id", "group", *axes, "reach"]
    frontier = queries.selectExpr(*columns, "cell AS home", "'' AS cell")
    min_sq_distance = _squared_norm(
        f"greatest(low.{axis} - {axis}, {axis} - high.{axis}, 0D)" for axis in axes
    )
    child_cells = F.expr("explode(array(concat(cell, '0'), concat(cell, '1')))")
    leaf_matches = []
    for cells in levels:
        joined = frontier.filter("cell != home").join(cells, ["group", "cell"])
        in_radius = materialize(
            joined.filter(min_sq_distance <= F.col("reach")).select(
                *frontier.columns, "is_final"
            )
        )
        leaf_matches.append(in_radius.filter("is_final"))
        frontier = (
            in_radius.filter("NOT is_final")
            .drop("is_final")
            .withColumn("cell", child_cells)
        )
    return _union_all(leaf_matches)


def _find_candidate_pairs(
    queries: DataFrame, candidates: DataFrame, axes: Sequence[str]
) -> DataFrame:
    """Join queries to candidates on group and cell, keeping pairs within the search radius."""
    neighbours = candidates.select(
        "group", "cell", F.col("id").alias("neighbour"), F.struct(*axes).alias("other")
    )
    return (
        queries.join(neighbours, ["group", "cell"])
        .withColumn("square", _squared_norm(f"{axis} - other.{axis}" for axis in axes))
        .filter("square <= reach")
        .select("id", "group", "neighbour", "square")
    )


def _squared_norm(differences: Iterable[str]) -> Column:
    """Sum the squares. Bounds and distances both use this, so rounding can't flip their order."""
    return F.expr(
        " + ".join(f"({difference}) * ({difference})" for difference in differences)
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
