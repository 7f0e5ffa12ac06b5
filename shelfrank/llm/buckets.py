"""Pairwise comparison within hash buckets of any size.

Pairs are never materialised as rows. Each task compares its members locally and emits only the edges needed to
connect similar ones. A bucket too large for one task is split into blocks, and each pair of blocks to compare is
assigned its own tile, so no pair is skipped and no task holds more than two blocks at once.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    xxhash64,
)

from shelfrank.functions.arrays import to_numpy, union_sets
from shelfrank.llm.documents import limit_arrow_batch_size
from shelfrank.operators.joins import skew_join

# Batches of (left, right) row indices of similar members.
PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]
# Takes a record batch of complete tiles and the end offset of each tile.
PairComparator = Callable[[pa.RecordBatch, np.ndarray], PairBatches]


def assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replace ``bucket`` and ``weight`` with ``tile``, replicating members of oversized buckets across tiles.

    Within a bucket or tile, only pairs with at least one ``lead`` member need to be compared. Buckets with no
    such pair are dropped. Members are assigned to blocks by hashing ``node``.
    """
    is_lead, weight = col("lead"), col("weight")
    block_counts = members.groupBy("bucket").agg(
        count("*").alias("size"),
        ceil(F.sum(weight * is_lead.cast("int")) / block_weight).alias("lead_blocks"),
        ceil(F.sum(weight * (~is_lead).cast("int")) / block_weight).alias(
            "other_blocks"
        ),
    )
    block_counts = block_counts.where("size > 1 AND lead_blocks > 0").drop("size")
    joined = skew_join(members.drop("weight"), block_counts, ["bucket"], origin=members)
    block = expr(
        "if(lead, pmod(xxhash64(node), lead_blocks), lead_blocks + pmod(xxhash64(node), other_blocks))"
    )
    partner_blocks = expr("sequence(0L, lead_blocks + if(lead, other_blocks, 0) - 1)")
    # A block's leads are compared with each other in any tile shared with a later block, so only the last block
    # needs to be paired with itself.
    tiles = joined.select(
        "*", block.alias("block"), explode(partner_blocks).alias("partner")
    ).where("partner != block OR block = lead_blocks + other_blocks - 1")
    tile_id = xxhash64(
        "bucket", least("block", "partner"), greatest("block", "partner")
    )
    return tiles.withColumns({"tile": tile_id, "lead": expr("block <= partner")}).drop(
        "bucket", "block", "partner", "lead_blocks", "other_blocks"
    )


def link_tiles(tiles: DataFrame, compare: PairComparator) -> DataFrame:
    """Return edges (``node``, ``other``) that connect all node pairs matched by ``compare``.

    ``compare`` receives each tile with its ``lead`` rows first.
    """
    limit_arrow_batch_size(tiles.sparkSession)

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in rebatch_by_tile(batches):
            tile_ends = np.append(
                np.flatnonzero(np.diff(to_numpy(members["tile"]))) + 1, len(members)
            )
            nodes, node_indices = np.unique(
                to_numpy(members["node"]), return_inverse=True
            )
            roots = np.arange(len(nodes))
            for left, right in compare(members, tile_ends):
                if (roots[node_indices[left]] != roots[node_indices[right]]).any():
                    roots = union_sets(roots, node_indices[left], node_indices[right])
            non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"node": nodes[non_root], "other": nodes[roots][non_root]}
            )

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", desc("lead"))
    return sorted_tiles.mapInArrow(build_edges, "node long, other long")


def rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile spans multiple batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        tile_ids = to_numpy(batch["tile"])
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if last_tile_start or (
            buffer and buffer[-1]["tile"][-1].as_py() != tile_ids[-1]
        ):
            yield pa.concat_batches([*buffer, batch[:last_tile_start]])
            buffer = []
        buffer.append(batch[last_tile_start:])
    if buffer:
        yield pa.concat_batches(buffer)
