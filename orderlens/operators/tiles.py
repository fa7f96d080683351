"""Message passing that sums values along the edges of a static graph over many iterations.

Vertex ids are integers, grouped into *blocks* of consecutive ids. The edges from one block to
another are packed into a single row, a *tile*, which isn't reshuffled. Each iteration shuffles one
row of partial sums per tile instead of one per edge. A block with many edges, such as one
containing a best seller, is split into *shards* that run as separate tasks.

Each *message* (a row of ``packets``) holds a destination ``block``, its number of ``shards``, and
the ``sums`` to add at the vertex offsets in ``places``.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Offsets within a block of this size fit in a smallint.
BLOCK_SIZE = 1 << 15
EDGES_PER_SHARD = 1 << 19
_SHARD_KEYS = ["block", "shard"]
_TILE_SCHEMA = """block long, shard long, target_block long, target_shards long,
    sources array<smallint>, places array<smallint>, counts array<int>"""
_MESSAGE_SCHEMA = "block long, shards long, places array<smallint>, sums array<double>"


def add_shard_counts(
    vertices: DataFrame, id_col: str, links: str, edges_per_shard: int
) -> DataFrame:
    """Add each block's shard count to materialized ``vertices`` as ``<id_col>_shards``.

    ``links`` names the column that holds each vertex's edge count.
    """
    with_block = vertices.selectExpr("*", f"{id_col} DIV {BLOCK_SIZE} AS block")
    shard_count = F.ceil(F.sum(links) / edges_per_shard).alias(f"{id_col}_shards")
    return with_block.join(with_block.groupBy("block").agg(shard_count), "block").drop(
        "block"
    )


def build_tiles(links: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Pack edges into tiles, partitioned and sorted for :func:`send_messages`.

    ``links`` must be materialized and include the shard counts of both endpoints.
    """
    num_partitions = max(links.rdd.getNumPartitions(), 1)
    sharded_edges = links.selectExpr(
        f"{source_col} DIV {BLOCK_SIZE} AS block",
        f"pmod(hash({target_col}), {source_col}_shards) AS shard",
        f"smallint({source_col} % {BLOCK_SIZE}) AS source",
        f"{target_col} AS target",
        f"{target_col}_shards AS target_shards",
    )
    tiles = sharded_edges.groupBy(_SHARD_KEYS).applyInArrow(_pack_tiles, _TILE_SCHEMA)
    return tiles.repartition(num_partitions, *_SHARD_KEYS).sortWithinPartitions(
        *_SHARD_KEYS
    )


def group_by_block(vertices: DataFrame, id_col: str, *value_cols: str) -> DataFrame:
    """Return one row per ``block`` with its ``shards``, ``places`` and an array per value column."""
    entry = F.struct(
        F.expr(f"smallint({id_col} % {BLOCK_SIZE}) AS places"), *value_cols
    )
    return (
        vertices.groupBy(
            F.expr(f"{id_col} DIV {BLOCK_SIZE} AS block"),
            F.expr(f"{id_col}_shards AS shards"),
        )
        .agg(F.collect_list(entry).alias("entries"))
        .select(
            "block", "shards", *(f"entries.{name}" for name in ("places", *value_cols))
        )
    )


def explode_blocks(blocks: DataFrame, id_col: str, *value_cols: str) -> DataFrame:
    """Explode blocks into one row per vertex, reversing :func:`group_by_block`."""
    entries = blocks.select("block", F.inline(F.arrays_zip("places", *value_cols)))
    return entries.selectExpr(f"block * {BLOCK_SIZE} + places AS {id_col}", *value_cols)


def send_messages(packets: DataFrame, tiles: DataFrame) -> DataFrame:
    """Propagate the source values in ``packets`` along each edge, returning messages to targets."""
    replicated = packets.selectExpr(
        "block", "explode(sequence(0, shards - 1)) AS shard", "places", "sums"
    )
    return (
        tiles.groupBy(_SHARD_KEYS)
        .cogroup(replicated.groupBy(_SHARD_KEYS))
        .applyInArrow(_compute_messages, _MESSAGE_SCHEMA)
    )


def aggregate_messages(blocks: DataFrame, packets: DataFrame) -> DataFrame:
    """Sum ``packets`` into a ``received`` array aligned with each block's ``places``.

    ``blocks`` must have exactly one row per block.
    """
    block_schema = ", ".join(f"{name} {dtype}" for name, dtype in blocks.dtypes)
    cogrouped = blocks.groupBy("block").cogroup(packets.groupBy("block"))
    return cogrouped.applyInArrow(
        _append_received_sums, f"{block_schema}, received array<double>"
    )


def _pack_tiles(links: pa.Table) -> pa.Table:
    """Pack edges into tiles of target offsets (``places``), edge ``counts`` and ``sources``."""
    links = links.sort_by("target")
    targets, edge_counts = np.unique(links["target"].to_numpy(), return_counts=True)
    target_blocks, target_starts = np.unique(targets // BLOCK_SIZE, return_index=True)
    edge_starts = _start_offsets(edge_counts)[target_starts]
    return pa.table(
        {
            **{name: links[name].take(edge_starts) for name in _SHARD_KEYS},
            "target_block": target_blocks,
            "target_shards": links["target_shards"].take(edge_starts),
            "sources": _to_list_array(links["source"].to_numpy(), edge_starts),
            "places": _to_list_array(
                (targets % BLOCK_SIZE).astype(np.int16), target_starts
            ),
            "counts": _to_list_array(edge_counts.astype(np.int32), target_starts),
        }
    )


def _compute_messages(tiles: pa.Table, packets: pa.Table) -> pa.Table:
    edge_values = _sum_messages(packets)[_flatten_to_numpy(tiles["sources"])]
    sums = np.add.reduceat(
        edge_values, _start_offsets(_flatten_to_numpy(tiles["counts"]))
    )
    return pa.table(
        {
            "block": tiles["target_block"],
            "shards": tiles["target_shards"],
            "places": tiles["places"],
            "sums": _to_list_array(
                sums, _start_offsets(pc.list_value_length(tiles["places"]).to_numpy())
            ),
        }
    )


def _append_received_sums(block: pa.Table, packets: pa.Table) -> pa.Table:
    received = _sum_messages(packets)[_flatten_to_numpy(block["places"])]
    return block.append_column("received", pa.array([received]))


def _sum_messages(packets: pa.Table) -> np.ndarray:
    """Sum one block's messages into a dense array indexed by vertex offset."""
    return np.bincount(
        _flatten_to_numpy(packets["places"]),
        _flatten_to_numpy(packets["sums"]),
        BLOCK_SIZE,
    ).astype(float)


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _to_list_array(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )
