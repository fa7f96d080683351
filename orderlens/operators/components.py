"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than with its
diameter, and the edge list never grows.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.joins import join_aggregate
from orderlens.sources.scratch import materialize, release

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each linked ``node`` in a two-column edge list with its ``component``'s minimum id."""
    links = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    checkpoint = materialize(links.filter("node != other").distinct())
    # There are many iterations, so size partitions by edge count rather than the session setting.
    num_partitions = max(math.ceil(checkpoint.count() / edges_per_task), 1)
    while not _is_star_forest(links := checkpoint.coalesce(num_partitions)):
        for step in (_large_star, _small_star):
            previous = checkpoint
            checkpoint = materialize(step(checkpoint.coalesce(num_partitions)))
            release(previous)
    components = links.selectExpr(
        "explode(array(node, other)) AS node", "other AS component"
    )
    return components.distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node is either a root or has exactly one edge, pointing to its root."""
    endpoints = links.selectExpr(
        "stack(2, node, true, other, false) AS (node, points_down)"
    )
    is_unconverged = F.expr("bool_or(points_down) AND count(*) > 1 AS unsettled")
    return endpoints.groupBy("node").agg(is_unconverged).filter("unsettled").isEmpty()


def _get_min_neighbours(links: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each ``node``. Edges always satisfy ``node > other``."""
    return links.groupBy("node").agg(F.expr("min(other) AS smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(links).withColumnRenamed("node", "other")
    return join_aggregate(links, min_neighbours, "other", "left").selectExpr(
        "node", "coalesce(smallest, other) AS other"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return (
        join_aggregate(links, _get_min_neighbours(links), "node")
        .selectExpr("if(other = smallest, node, other) AS node", "smallest AS other")
        .distinct()
    )
