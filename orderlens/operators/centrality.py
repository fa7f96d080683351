"""Weighted PageRank over co-occurring items, computed without building the item graph.

The edge weight between two items is the number of baskets they share. An item's neighbour sum is
the sum, over its baskets, of the basket total minus its own value. A matrix-vector product
therefore costs two aggregations over the item-basket edges, regardless of basket size.

With ``x = score / degree``, PageRank is the linear system
``(degree - damping * adjacency) x = teleport``. The graph is undirected, so the system is symmetric
positive definite, and the conjugate gradient method solves it in about a fifth of the iterations
that power iteration needs. Each iteration materializes one table.

The edges are tiled once for each of the two aggregations and cached, so iterations never join or
shuffle one row per edge. The solver's vectors have one row per block of items.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.cooccurrence import Baskets
from orderlens.operators.tiles import (
    EDGES_PER_SHARD,
    group_by_block,
    explode_blocks,
    aggregate_messages,
    send_messages,
    build_tiles,
    add_shard_counts,
)
from orderlens.operators.windows import ROW_INDEX_COL, range_partition
from orderlens.sources.scratch import cached, materialize, release

log = logging.getLogger(__name__)

DAMPING = 0.85
TOLERANCE = 1e-7
MAX_ITERATIONS = 200
# Solver values rarely repeat, so dictionary encoding does not help.
_NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}


def basket_pagerank(
    baskets: Baskets,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    shard_lines: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``item`` that shares a basket with another item.

    Scores sum to 1. At convergence every residual is below ``tolerance`` times the teleport term,
    which bounds the relative error of each score by ``tolerance``.
    """
    items, edges = _build_bipartite_graph(baskets, shard_lines)
    with (
        cached(build_tiles(edges, "node", "hub")) as by_node,
        cached(build_tiles(edges, "hub", "node")) as by_hub,
    ):
        apply_matrix = partial(
            _apply_system_matrix, by_node=by_node, by_hub=by_hub, damping=damping
        )
        scores = _solve_pagerank(items.drop("item"), apply_matrix, damping, tolerance)
    return items.join(scores, "node").select("item", "score")


def _build_bipartite_graph(
    baskets: Baskets, shard_lines: int
) -> tuple[DataFrame, DataFrame]:
    """Return items with integer ``node`` ids, and their edges to baskets with integer ``hub`` ids.

    Integers are far cheaper to shuffle and compare than string ids. Baskets with the same first
    item get consecutive ids, so that their messages to it are pre-aggregated before the shuffle.
    """
    multi_item_lines = baskets.lines.filter("size > 1")
    items = materialize(
        multi_item_lines.groupBy("item")
        .agg(F.expr("double(sum(size - 1)) AS degree"), F.expr("count(*) AS baskets"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    first_items = (
        baskets.first_items().filter("size > 1").withColumn("item", F.hash("item"))
    )
    hubs = range_partition(first_items, ["item", "basket"]).selectExpr(
        "basket", "size", f"{ROW_INDEX_COL} AS hub"
    )
    items = add_shard_counts(items, "node", "baskets", shard_lines)
    edges = (
        multi_item_lines.join(
            add_shard_counts(hubs, "hub", "size", shard_lines), "basket"
        )
        .join(items, "item")
        .select("node", "node_shards", "hub", "hub_shards")
    )
    return items, materialize(edges)


def _solve_pagerank(
    nodes: DataFrame,
    apply_matrix: Callable[[DataFrame], DataFrame],
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Run conjugate gradient with a teleport term of 1 per node, then rescale to scores."""
    initial_values = {"x": 0.0, "residual": 1.0, "direction": 0.0}
    vectors = {
        name: F.array_repeat(F.lit(initial_values[name]), F.size("places"))
        for name in initial_values
    }
    state = materialize(
        group_by_block(nodes, "node", "degree", "baskets").withColumns(vectors)
    )
    previous_norm, previous_checkpoint = None, state
    for iteration in range(MAX_ITERATIONS):
        residuals = explode_blocks(state, "node", "residual", "degree")
        num_nodes, max_residual, norm = residuals.selectExpr(
            "count(*)", "max(abs(residual))", "sum(residual * residual / degree)"
        ).first()
        if not num_nodes or max_residual <= tolerance:
            log.info("PageRank converged after %d passes", iteration)
            scale = (1 - damping) / max(num_nodes, 1)
            solution = explode_blocks(state, "node", "x", "degree")
            return solution.selectExpr("node", f"x * degree * {scale!r}D AS score")
        # beta weights the previous search direction; alpha is the step size.
        beta = norm / previous_norm if previous_norm else 0.0
        checkpoint = materialize(
            apply_matrix(_update_search_direction(state, beta)),
            **_NO_DICTIONARY_ENCODING,
        )
        release(previous_checkpoint)
        matrix_product = explode_blocks(checkpoint, "node", "direction", "image")
        alpha = norm / matrix_product.selectExpr("sum(direction * image)").first()[0]
        state = _update_solution(checkpoint, alpha)
        previous_norm = norm
        previous_checkpoint = checkpoint
    raise RuntimeError(f"PageRank did not converge in {MAX_ITERATIONS} passes")


def _update_search_direction(state: DataFrame, beta: float) -> DataFrame:
    """Set ``direction`` to the preconditioned residual plus ``beta`` times its previous value."""
    direction_expr = (
        f"transform(residual, (r, i) -> r / degree[i] + {beta!r}D * direction[i])"
    )
    return state.withColumn("direction", F.expr(direction_expr))


def _apply_system_matrix(
    state: DataFrame, by_node: DataFrame, by_hub: DataFrame, damping: float
) -> DataFrame:
    """Add ``image``, the product of the system matrix and ``direction``."""
    basket_totals = send_messages(state.withColumnRenamed("direction", "sums"), by_node)
    aggregated = aggregate_messages(state, send_messages(basket_totals, by_hub))
    element_expr = f"degree[i] * d - {damping!r}D * (received[i] - baskets[i] * d)"
    matrix_product = F.expr(f"transform(direction, (d, i) -> {element_expr})")
    return aggregated.withColumn("image", matrix_product).drop("received")


def _update_solution(state: DataFrame, alpha: float) -> DataFrame:
    """Update the solution and residual for a step of ``alpha`` along the search direction."""
    x = F.expr(f"zip_with(x, direction, (old, change) -> old + {alpha!r}D * change)")
    residual = F.expr(
        f"zip_with(residual, image, (old, change) -> old - {alpha!r}D * change)"
    )
    return state.withColumns({"x": x, "residual": residual}).drop("image")
