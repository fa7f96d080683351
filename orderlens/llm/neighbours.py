"""Nearest neighbour search by cosine similarity, with one vantage-point tree per shard.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
searches one shard for one block, and a top-k per query merges the per-shard results. The trees use
the Euclidean distance between unit vectors, which ranks neighbours the same way as cosine
similarity and satisfies the triangle inequality.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ranking import descending_order, top_k_per_group

TILE_ROWS = 16_384
LEAF_ROWS = 64
_QUERY_BATCH_SIZE = 2048
# Floating-point tolerances for a cosine similarity and for a distance derived from one.
_COSINE_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-6
_NEIGHBOUR_SCHEMA = "query_id long, query_hash long, vec_id long, score double"


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    *,
    k: int = 5,
    relaxation: float = 1.0,
    tile_rows: int = TILE_ROWS,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the
    cosine similarity in double precision. Ranks start at 1, ties go to the smaller id, and
    candidates with the same id as the query are excluded.

    A branch is pruned when none of its points can be ``relaxation`` times closer than the current
    ``k``-th neighbour. At 1 the search is exact; above 1, the last neighbour returned is at most
    that many times as far away as the true one. A task holds about ``tile_rows`` rows of each input.

    Rows with a null id are ignored, as are vectors that are null, empty, all zero or contain a null
    or non-finite value. Only vectors of the same dimension are compared. Rows are deduplicated, and
    an id with several query vectors gets a result list for each. Empty inputs return an empty
    result.
    """
    if relaxation < 1 or min(k, tile_rows, leaf_rows) < 1:
        raise ValueError("relaxation, k, tile_rows and leaf_rows must be at least 1")
    n_shards = max(math.ceil(candidates.count() / tile_rows), 1)
    n_blocks = max(math.ceil(queries.count() / tile_rows), 1)

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64),) * 3 + (np.empty(0),)]
        if len(shard) and len(block):
            points = Vectors.of(
                shard.sort_by([("vec_id", "ascending"), ("hash", "ascending")])
            )
            tree = build_tree(points.unit, np.arange(len(shard)), leaf_rows)
            for start in range(0, len(block), _QUERY_BATCH_SIZE):
                batch = block.slice(start, _QUERY_BATCH_SIZE)
                query_vectors = Vectors.of(batch)
                ids, scores = TreeSearch(points, query_vectors, k, relaxation).run(tree)
                hits = np.nonzero(scores > -np.inf)
                hashes = batch["hash"].to_numpy()
                results.append(
                    (
                        query_vectors.ids[hits[0]],
                        hashes[hits[0]],
                        ids[hits],
                        scores[hits],
                    )
                )
        columns = [np.concatenate(column) for column in zip(*results)]
        return pa.table(columns, names=["query_id", "query_hash", "vec_id", "score"])

    tile_keys = ["dimensions", "shard", "block"]
    candidate_groups = _assign_tiles(
        candidates, ("shard", n_shards), ("block", n_blocks)
    ).groupBy(*tile_keys)
    query_groups = _assign_tiles(
        queries, ("block", n_blocks), ("shard", n_shards)
    ).groupBy(*tile_keys)
    shard_results = candidate_groups.cogroup(query_groups).applyInArrow(
        search_tile, _NEIGHBOUR_SCHEMA
    )
    nearest_first = descending_order("score", "vec_id")
    top_k = top_k_per_group(shard_results, ["query_id", "query_hash"], nearest_first, k)
    return top_k.selectExpr("query_id", "int(position + 1) AS rank", "vec_id", "score")


def _assign_tiles(
    vectors: DataFrame, partition_by: tuple[str, int], replicate_by: tuple[str, int]
) -> DataFrame:
    """Hash-partition distinct valid vectors and replicate them across the other side's partitions."""
    (partition_col, n_partitions), (replica_col, n_replicas) = (
        partition_by,
        replicate_by,
    )
    is_valid = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('infinity'))"""
    return (
        vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding AS embedding")
        .filter(is_valid)
        .distinct()
        .selectExpr(
            "*", "xxhash64(vec_id, embedding) AS hash", "size(embedding) AS dimensions"
        )
        .withColumn(partition_col, F.expr(f"int(pmod(hash, {n_partitions}))"))
        .withColumn(replica_col, F.expr(f"explode(sequence(0, {n_replicas - 1}))"))
    )


class Vectors(NamedTuple):
    """Vectors of the same dimension, stored as matrices."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    unit: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Vectors":
        flat = table["embedding"].combine_chunks().flatten().to_numpy()
        values = flat.astype(np.float64).reshape(len(table), -1)
        # Scaling by a power of two preserves cosines and avoids overflow or underflow when squaring.
        values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1))[1][:, None])
        norms = np.sqrt((values * values).sum(axis=1))
        return cls(table["vec_id"].to_numpy(), values, norms, values / norms[:, None])


class Branch(NamedTuple):
    """A node that splits points at ``radius`` from a vantage point. Leaves are row index arrays."""

    vantage: np.ndarray
    radius: float
    inner: "Branch | np.ndarray"
    outer: "Branch | np.ndarray"


def build_tree(
    points: np.ndarray, indices: np.ndarray, leaf_rows: int
) -> Branch | np.ndarray:
    """Build a vantage-point tree over the unit vectors at ``indices``.

    Each node splits at the median distance from the point farthest from its centroid.
    """
    if len(indices) <= leaf_rows:
        return indices
    node_points = points[indices]
    vantage = node_points[np.argmin(node_points @ node_points.mean(axis=0))].copy()
    distances = _cosine_to_euclidean(node_points @ vantage)
    inner, outer = np.array_split(np.argsort(distances, kind="stable"), 2)
    subtrees = (build_tree(points, indices[half], leaf_rows) for half in (inner, outer))
    return Branch(vantage, distances[outer[0]], *subtrees)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class TreeSearch:
    """Batched k-NN search over one tree, using a single matrix product per leaf scan."""

    def __init__(self, points: Vectors, queries: Vectors, k: int, relaxation: float):
        self._points = points
        self._queries = queries
        self._relaxation = relaxation
        self._ids = np.zeros((len(queries.ids), k), np.int64)
        self._scores = np.full(self._ids.shape, -np.inf)
        self.comparisons = 0

    def run(self, tree: Branch | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's neighbour ids and scores, best first. Empty slots score ``-inf``."""
        all_query_indices = np.arange(len(self._ids))
        # Scan the leaf containing each query first, to get a search radius that prunes the others.
        for first_pass in (True, False):
            initial_bounds = np.full(len(all_query_indices), -np.inf)
            for leaf, query_indices in self._leaves(
                tree, all_query_indices, initial_bounds, first_pass
            ):
                self._scan(leaf, query_indices)
        return self._ids, self._scores

    def _leaves(
        self,
        node: Branch | np.ndarray,
        query_indices: np.ndarray,
        lower_bounds: np.ndarray,
        first_pass: bool,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf to scan, with the indices of the queries that need it.

        ``lower_bounds`` bounds each query's distance to the node and is negative inside the node.
        """
        search_radii = (
            _cosine_to_euclidean(self._scores[query_indices, -1]) / self._relaxation
            + _DISTANCE_TOLERANCE
        )
        should_visit = lower_bounds < 0 if first_pass else lower_bounds <= search_radii
        query_indices = query_indices[should_visit]
        lower_bounds = lower_bounds[should_visit]
        if not len(query_indices):
            return
        if isinstance(node, np.ndarray):
            yield node, query_indices[(lower_bounds < 0) == first_pass]
            return
        # A query on the boundary must fall in exactly one subtree, and the same one in both passes.
        margins = (
            _cosine_to_euclidean(
                (self._queries.unit[query_indices] * node.vantage).sum(axis=1)
            )
            - node.radius
        )
        margins[margins == 0] = np.finfo(float).tiny
        yield from self._leaves(
            node.inner, query_indices, np.maximum(lower_bounds, margins), first_pass
        )
        yield from self._leaves(
            node.outer, query_indices, np.maximum(lower_bounds, -margins), first_pass
        )

    def _scan(self, leaf: np.ndarray, query_indices: np.ndarray) -> None:
        points = self._points
        query_vectors = self._queries
        self.comparisons += len(leaf) * len(query_indices)
        cosines = query_vectors.unit[query_indices] @ points.unit[leaf].T
        is_candidate = cosines >= self._scores[query_indices, -1:] - _COSINE_TOLERANCE
        is_candidate &= query_vectors.ids[query_indices, None] != points.ids[leaf]
        has_candidates = is_candidate.any(axis=1)
        query_indices = query_indices[has_candidates]
        is_candidate = is_candidate[has_candidates]
        # Matrix product rounding varies by position. Rescore each pair so equal vectors tie exactly.
        rows, cols = np.nonzero(is_candidate)
        pair_queries = query_indices[rows]
        pair_points = leaf[cols]
        dot_products = (
            query_vectors.values[pair_queries] * points.values[pair_points]
        ).sum(axis=1)
        exact_scores = np.full(is_candidate.shape, -np.inf)
        exact_scores[is_candidate] = dot_products / (
            query_vectors.norms[pair_queries] * points.norms[pair_points]
        )
        scores = np.hstack([self._scores[query_indices], exact_scores])
        ids = np.hstack(
            [
                self._ids[query_indices],
                np.broadcast_to(points.ids[leaf], is_candidate.shape),
            ]
        )
        top_k = np.lexsort((ids, -scores))[:, : self._ids.shape[1]]
        self._scores[query_indices] = np.take_along_axis(scores, top_k, axis=1)
        self._ids[query_indices] = np.take_along_axis(ids, top_k, axis=1)
