"""Repeated sparse matrix-vector multiplication over a fixed set of weighted edges.

Edges are packed into tiles once instead of being processed row by row. Each tile holds the edges
from one block of source nodes to one block of target nodes. Cached tiles are not reshuffled: only
block values and per-tile partial sums are shuffled, as arrays. The edges of a high-degree node are
distributed across as many tiles as there are blocks.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TILE = 2_000_000

_TILE_SCHEMA = (
    "tile int, target_block int, senders binary, places binary, weights binary,"
    " targets binary, starts binary"
)
_BLOCK_SCHEMA = "block int, nodes binary, amounts binary"


@contextmanager
def tiled_flows(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that computes each node's incoming `flow` as the sum of `sent * weight`.

    `edges` has an integer source `node`, an integer `target` and a `weight`. The function requires
    one (`node`, `sent`) row for every source node. Lost cached tiles are recomputed from lineage.
    """
    num_blocks = math.isqrt(edges.count() // EDGES_PER_TILE) + 1
    num_partitions = min(
        num_blocks**2, 2 * edges.sparkSession.sparkContext.defaultParallelism
    )

    def hash_to_block(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(num_blocks)).cast("int")

    tiles = (
        edges.selectExpr("bigint(node) AS node", "bigint(target) AS target", "weight")
        .withColumn(
            "tile", hash_to_block("node") * num_blocks + hash_to_block("target")
        )
        .groupBy("tile")
        .applyInArrow(
            lambda tile_edges: _build_tile(tile_edges, num_blocks), _TILE_SCHEMA
        )
        .repartition(num_partitions, "tile")
        .persist()
    )

    def compute_flows(senders: DataFrame) -> DataFrame:
        first_tile = F.col("block") * num_blocks
        replicated_blocks = (
            senders.selectExpr("bigint(node) AS node", "double(sent) AS sent")
            .withColumn("block", hash_to_block("node"))
            .groupBy("block")
            .applyInArrow(_build_block, _BLOCK_SCHEMA)
            .withColumn(
                "tile", F.explode(F.sequence(first_tile, first_tile + num_blocks - 1))
            )
            .repartition(num_partitions, "tile")
        )
        sums = tiles.join(replicated_blocks.hint("shuffle_hash"), "tile").mapInArrow(
            _compute_tile_sums, _BLOCK_SCHEMA
        )
        return sums.groupBy("block").applyInArrow(
            _compute_block_totals, "node bigint, flow double"
        )

    try:
        # Spark reuses a cached DataFrame's partitioning only after the cache is materialized.
        tiles.count()
        yield compute_flows
    finally:
        tiles.unpersist()


def _build_tile(edges: pa.Table, num_blocks: int) -> pa.Table:
    """Pack edges into a tile, sorted by target and with dictionary-encoded source nodes."""
    edges = edges.take(np.argsort(edges["target"].to_numpy()))
    senders, sender_indices = np.unique(edges["node"].to_numpy(), return_inverse=True)
    targets, target_offsets = np.unique(edges["target"].to_numpy(), return_index=True)
    tile_id = edges["tile"][0].as_py()
    return pa.table(
        {
            "tile": np.int32([tile_id]),
            "target_block": np.int32([tile_id % num_blocks]),
            "senders": [senders.tobytes()],
            "places": [sender_indices.astype(np.int32).tobytes()],
            "weights": [edges["weight"].to_numpy().astype(np.float64).tobytes()],
            "targets": [targets.tobytes()],
            "starts": [target_offsets.astype(np.int32).tobytes()],
        }
    )


def _build_block(senders: pa.Table) -> pa.Table:
    senders = senders.take(np.argsort(senders["node"].to_numpy()))
    nodes, amounts = ([senders[name].to_numpy().tobytes()] for name in ("node", "sent"))
    return pa.table({"block": senders["block"][:1], "nodes": nodes, "amounts": amounts})


def _compute_tile_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile in batch.to_struct_array():
            node_indices = np.searchsorted(
                _unpack_array(tile["nodes"]), _unpack_array(tile["senders"])
            )
            contributions = _unpack_array(tile["amounts"], np.float64)[
                node_indices
            ].take(_unpack_array(tile["places"], np.int32))
            contributions *= _unpack_array(tile["weights"], np.float64)
            yield pa.record_batch(
                {
                    "block": np.int32([tile["target_block"].as_py()]),
                    "nodes": [tile["targets"].as_py()],
                    "amounts": [
                        np.add.reduceat(
                            contributions, _unpack_array(tile["starts"], np.int32)
                        ).tobytes()
                    ],
                }
            )


def _compute_block_totals(sums: pa.Table) -> pa.Table:
    nodes = pa.array(
        np.concatenate([_unpack_array(packed) for packed in sums["nodes"]])
    ).dictionary_encode()
    amounts = np.concatenate(
        [_unpack_array(packed, np.float64) for packed in sums["amounts"]]
    )
    return pa.table(
        {"node": nodes.dictionary, "flow": np.bincount(nodes.indices, amounts)}
    )


def _unpack_array(packed: pa.BinaryScalar, dtype: type = np.int64) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), dtype)
