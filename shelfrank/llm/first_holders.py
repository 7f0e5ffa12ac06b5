"""Find text in excerpts that duplicates earlier text in the same group (all excerpts with the same ``key``).

Whole excerpts are shuffled, and their hashes are compared within each task. A group too large for one task is salted
into multiple tiles. The global first occurrence of each hash shared between tiles is then replicated to every tile
that needs it, so the result is independent of how a group is partitioned.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, struct, xxhash64

from shelfrank.functions.arrays import (
    positions_in_segments,
    segment_offsets,
    segment_sums,
    to_numpy,
)
from shelfrank.limits import BLOCK_ROWS
from shelfrank.llm.buckets import rebatch_by_tile
from shelfrank.llm.documents import ROW_KEY
from shelfrank.llm.packing import pack_runs, unpack_values
from shelfrank.operators.joins import skew_join, union_all
from shelfrank.sources.scratch import materialize

_RANGES_SCHEMA = "doc long, variant int, start int, end int"


class _TileHashes:
    """Flattened hashes for a batch of complete tiles. ``spots`` encodes their positions in corpus order.

    Equal hashes within a tile have equal ``codes``, and ``first_spots`` holds the position of their first occurrence.
    """

    def __init__(self, excerpts: pa.RecordBatch):
        self.excerpts = excerpts
        self.sizes = to_numpy(excerpts["size"]).astype(np.int64)
        self.owners, self.offsets = np.repeat(
            np.arange(len(excerpts)), self.sizes
        ), positions_in_segments(self.sizes)
        self.places = to_numpy(excerpts["start"])[self.owners] + self.offsets
        self.values = unpack_values(excerpts["hashes"])
        is_new_doc = np.any(
            [np.diff(to_numpy(excerpts[name]), prepend=0) != 0 for name in ROW_KEY],
            axis=0,
        )
        self.spots = (np.cumsum(is_new_doc)[self.owners] << 32) + self.places
        self.codes, unique_hashes = pd.factorize(
            self.values ^ to_numpy(excerpts["tile"])[self.owners]
        )
        min_positions = np.full(len(unique_hashes), np.iinfo(np.int64).max)
        np.minimum.at(min_positions, self.codes, self.spots)
        self.first_spots = min_positions[self.codes]

    def ranges(
        self, first_indices: np.ndarray, last_indices: np.ndarray, width: int
    ) -> pa.RecordBatch:
        """Convert inclusive ranges of hash indices to word ranges that extend to the end of the last window."""
        row_keys = self.excerpts.select(ROW_KEY).take(self.owners[first_indices])
        starts = self.places[first_indices].astype(np.int32)
        ends = (self.places[last_indices] + width).astype(np.int32)
        return row_keys.append_column("start", pa.array(starts)).append_column(
            "end", pa.array(ends)
        )


def find_duplicate_windows(excerpts: DataFrame, width: int) -> DataFrame:
    """Return the word ranges of all duplicate windows that do not overlap their first occurrence."""

    def find_ranges(hashes: _TileHashes) -> pa.RecordBatch:
        is_duplicate = hashes.first_spots + width <= hashes.spots
        continues_run = is_duplicate & np.roll(is_duplicate, 1) & (hashes.offsets > 0)
        first_indices = np.flatnonzero(is_duplicate & ~continues_run)
        last_indices = np.flatnonzero(is_duplicate & ~np.roll(continues_run, -1))
        return hashes.ranges(first_indices, last_indices, width)

    return _map_tiles(_assign_tiles(excerpts), find_ranges, _RANGES_SCHEMA)


def find_duplicate_blocks(
    excerpts: DataFrame, width: int, min_duplicate_ratio: float
) -> DataFrame:
    """Return each excerpt's word range from its first to its last duplicate shingle.

    A shingle is a duplicate if it occurs in the group before the excerpt. Only excerpts in which at least
    ``min_duplicate_ratio`` of the distinct shingles are duplicates are returned.
    """

    def find_ranges(hashes: _TileHashes) -> pa.RecordBatch:
        is_duplicate = hashes.first_spots + width <= hashes.spots - hashes.offsets
        is_first_in_excerpt = ~pd.Index(
            (hashes.owners << 32) + hashes.codes
        ).duplicated()
        ratios = segment_sums(
            is_first_in_excerpt & is_duplicate, hashes.sizes, np.int64
        ) / segment_sums(is_first_in_excerpt, hashes.sizes, np.int64)
        duplicate_indices = np.flatnonzero(is_duplicate)
        starts = segment_offsets(hashes.sizes)
        meets_threshold = ratios >= min_duplicate_ratio
        lower, upper = np.searchsorted(
            duplicate_indices,
            [starts[meets_threshold], (starts + hashes.sizes)[meets_threshold]],
        )
        return hashes.ranges(
            duplicate_indices[lower], duplicate_indices[upper - 1], width
        )

    return _map_tiles(_assign_tiles(excerpts), find_ranges, _RANGES_SCHEMA)


def _assign_tiles(excerpts: DataFrame) -> DataFrame:
    """Assign each materialized excerpt a ``tile`` and replicate first occurrences to other tiles sharing the hash."""
    n_tiles = ceil(F.sum("size") / BLOCK_ROWS.of(excerpts.sparkSession)).alias(
        "n_tiles"
    )
    large_groups = materialize(
        excerpts.groupBy("key").agg(n_tiles).where("n_tiles > 1")
    )
    tile = xxhash64("key", pmod(xxhash64(*ROW_KEY, "start"), "n_tiles"))
    tiled_excerpts = skew_join(
        excerpts, large_groups, ["key"], "left", origin=excerpts
    ).withColumn("tile", tile)
    if large_groups.isEmpty():
        return tiled_excerpts

    def find_first_occurrences(hashes: _TileHashes) -> pa.RecordBatch:
        first_indices = np.flatnonzero(hashes.spots == hashes.first_spots)
        first_indices = first_indices[
            ~pd.Index(hashes.codes[first_indices]).duplicated()
        ]
        occurrences = hashes.excerpts.select(["tile", "key", *ROW_KEY]).take(
            hashes.owners[first_indices]
        )
        occurrences = occurrences.append_column(
            "start", pa.array(hashes.places[first_indices], pa.int32())
        )
        return occurrences.append_column(
            "hashes",
            pack_runs(hashes.values[first_indices], np.ones_like(first_indices)),
        )

    schema = "tile long, key long, doc long, variant int, start int, hashes binary"
    position = struct(*ROW_KEY, "start")
    first_per_tile = materialize(
        _map_tiles(tiled_excerpts.where("n_tiles > 1"), find_first_occurrences, schema)
    )
    shared_hashes = (
        first_per_tile.groupBy("key", "hashes")
        .agg(F.min(position).alias("first"), count("*").alias("n"))
        .where("n > 1")
    )
    replicas = skew_join(
        first_per_tile, shared_hashes, ["key", "hashes"], origin=first_per_tile
    ).where(position != col("first"))
    return union_all(
        [
            tiled_excerpts,
            replicas.selectExpr("tile", "key", "first.*", "1 AS size", "hashes"),
        ]
    )


def _map_tiles(
    tiles: DataFrame, func: Callable[[_TileHashes], pa.RecordBatch], schema: str
) -> DataFrame:
    def apply_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (func(_TileHashes(excerpts)) for excerpts in rebatch_by_tile(batches))

    projected = tiles.select("tile", "key", *ROW_KEY, "start", "size", "hashes")
    return (
        projected.repartition("tile")
        .sortWithinPartitions("tile", *ROW_KEY)
        .mapInArrow(apply_to_tiles, schema)
    )
