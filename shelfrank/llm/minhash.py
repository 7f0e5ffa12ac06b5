"""Link similar shingle sets: generate candidates with MinHash LSH, then verify them by exact Jaccard similarity.

Sets that collide in a band are not joined pairwise. Each is first verified against its bucket's pivot, which
resolves any number of near-duplicates of the pivot in linear time. Every remaining edge has an endpoint that failed
this check and an endpoint with few unique shingles. The smaller of these two groups in each bucket is compared with
the rest of the bucket inside Spark tasks, so no connection between colliding sets is lost.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    max_by,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from shelfrank.functions.arrays import (
    segment_offsets,
    chunk_slices,
    to_numpy,
    weighted_chunk_slices,
)
from shelfrank.limits import Limit
from shelfrank.llm.buckets import PairBatches, assign_tiles, link_tiles
from shelfrank.llm.words import GOLDEN_RATIO_64, mix64
from shelfrank.operators.joins import skew_join
from shelfrank.sources.scratch import materialize

# A bucket with more sets than this, or with 256 times as many shingles, is split across several tasks.
BLOCK_SETS = Limit("spark.shelfrank.llm.blockSets", 512)
_SHINGLES_PER_SET = 256
_MATRIX_COLUMNS = 4_096
_PAIRS_PER_STEP = 2**16


class Banding(NamedTuple):
    """LSH parameters: ``bands`` hash tables, each keyed by ``rows`` MinHash values."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at ``similarity``."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError("similarity must be in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach recall {recall} at similarity {similarity}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one row of band keys per set, given the concatenated shingle hashes of non-empty sets."""
        return np.column_stack(
            [*self.keys_by_band(shingles, segment_offsets(sizes), np.cumsum(sizes))]
        )

    def keys_by_band(
        self, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each band's keys for the given non-empty shingle ranges. Ranges may overlap and are never copied."""
        values = np.append(shingles >> 32, np.uint64(0)).astype(np.uint32) | 1
        bounds = np.c_[starts, ends].ravel()
        factors = (
            mix64(np.arange(1, math.prod(self) + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
            >> 32
        ).astype(np.uint32) | 1
        for band, band_factors in enumerate(factors.reshape(self.rows, self.bands).T):
            keys = np.full(len(starts), band, np.uint64)
            for factor in band_factors:
                keys = mix64(
                    keys * GOLDEN_RATIO_64
                    + np.minimum.reduceat(values * factor, bounds)[::2]
                )
            yield keys.view(np.int64)


def get_bucket_members(collisions: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple sets, given one (``band``, ``node``) row per copy of a set in a band.

    Each output row has a ``node``, its ``bucket`` and that bucket's ``pivot``: the set with the most copies, which is
    the most likely source of the others. Buckets with identical members are deduplicated.
    """
    copy_counts = materialize(
        collisions.groupBy("band", "node").agg(count("*").alias("copies"))
    )
    priority = shiftleft(least("copies", lit(2**22)), 40) + shiftrightunsigned(
        xxhash64("node"), 24
    )
    buckets = copy_counts.groupBy("band").agg(
        bit_xor(xxhash64("node")).alias("bucket"),
        max_by("node", priority).alias("pivot"),
    )
    # Drop singleton buckets, whose id equals the hash of their pivot.
    buckets = buckets.where(col("bucket") != xxhash64("pivot"))
    return (
        skew_join(copy_counts, buckets, ["band"], origin=copy_counts)
        .select("node", "bucket", "pivot")
        .distinct()
    )


def find_verified_edges(
    members: DataFrame,
    shingles: DataFrame,
    min_jaccard: float,
    unique_counts: DataFrame | None = None,
    pivot_shingles: DataFrame | None = None,
) -> DataFrame:
    """Return edges connecting all similar sets in each bucket. ``shingles`` has each ``node``'s distinct ``hashes``.

    ``unique_counts`` optionally gives the number of shingles (``n_own``) a node shares with no relevant candidate. If
    ``pivot_shingles`` supplies the pivots' shingles, ``shingles`` may omit nodes that only appear as pivots.
    """
    pairs = members.where("node != pivot").select("node", "pivot").distinct()
    pivots = (shingles if pivot_shingles is None else pivot_shingles).selectExpr(
        "node AS pivot", "hashes AS others"
    )
    pairs = skew_join(pairs.join(shingles, "node"), pivots, ["pivot"], origin=members)
    n_shared = F.size(array_intersect("hashes", "others"))
    jaccard = n_shared / (F.size("hashes") + F.size("others") - n_shared)
    matches_pivot = (jaccard >= min_jaccard).alias("settled")
    pivot_checks = materialize(
        pairs.select("node", "pivot", matches_pivot, F.size("hashes").alias("size"))
    )

    if unique_counts is None:
        unique_counts = _count_unique_shingles(
            shingles.join(pivot_checks, "node", "left_semi")
        )
    checked_members = members.join(pivot_checks, ["node", "pivot"]).join(
        unique_counts, "node", "left"
    )
    tiles = assign_tiles(
        _mark_leads(checked_members, min_jaccard), BLOCK_SETS.of(members.sparkSession)
    )
    tile_edges = link_tiles(
        skew_join(tiles, shingles, ["node"]),
        partial(_find_similar_pairs, min_jaccard=min_jaccard),
    )
    return pivot_checks.where("settled").select("node", "pivot").union(tile_edges)


def _count_unique_shingles(shingles: DataFrame) -> DataFrame:
    """Count the shingles unique to each set (``n_own``), omitting sets that have none."""
    exploded = shingles.select("node", explode("hashes").alias("hash"))
    frequencies = exploded.groupBy("hash").agg(
        count("*").alias("n"), F.min("node").alias("node")
    )
    return frequencies.where("n = 1").groupBy("node").agg(count("*").alias("n_own"))


def _mark_leads(members: DataFrame, min_jaccard: float) -> DataFrame:
    """Return members that may be missing an edge, flagged so that every such edge has a ``lead`` endpoint.

    A set with too many unique shingles cannot match, e.g. when it collided only on boilerplate. A set is ``plain`` if
    it could match a set with as many unique shingles as itself. Of two similar sets, the one with fewer is always
    ``plain``, whereas templated documents that differ from each other in several fields are not.
    """
    size = col("size")
    n_unique = coalesce("n_own", lit(0))
    candidates = members.where((size - n_unique) / size >= min_jaccard).select(
        "bucket",
        "node",
        ceil(size / _SHINGLES_PER_SET).alias("weight"),
        (~col("settled")).alias("unsettled"),
        ((size - n_unique) / (size + n_unique) >= min_jaccard).alias("plain"),
    )
    candidates = materialize(candidates)
    counts = candidates.groupBy("bucket").agg(
        *(count_if(flag).alias(f"n_{flag}") for flag in ("unsettled", "plain"))
    )
    with_counts = skew_join(
        candidates,
        counts.where("least(n_unsettled, n_plain) > 0"),
        ["bucket"],
        origin=candidates,
    )
    lead_expr = "if(n_plain < n_unsettled, plain, unsettled) AS lead"
    return materialize(with_counts.selectExpr("bucket", "node", "weight", lead_expr))


def _find_similar_pairs(
    members: pa.RecordBatch, ends: np.ndarray, min_jaccard: float
) -> PairBatches:
    """Yield each tile's similar (lead, member) pairs, counting shared shingles with an incidence matrix product."""
    is_lead = to_numpy(members["lead"])
    sizes = to_numpy(members["hashes"].value_lengths())
    rows = np.repeat(np.arange(len(members)), sizes)
    codes, _ = pd.factorize(
        to_numpy(members["hashes"].flatten()) ^ to_numpy(members["tile"])[rows]
    )
    is_shared = np.bincount(codes) > 1
    # Codes are assigned in order of appearance, so the shared shingles of each tile get consecutive columns.
    rows, columns = (
        rows[is_shared[codes]],
        (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]],
    )

    tile_offsets = np.append(0, ends)
    cell_offsets = np.searchsorted(rows, tile_offsets)

    def find_tile_pairs(tile: int) -> np.ndarray:
        (start, end), cells = tile_offsets[tile : tile + 2], slice(
            *cell_offsets[tile : tile + 2]
        )
        tile_rows = rows[cells] - start
        tile_columns = columns[cells] - columns[cells][:1]
        set_sizes = sizes[start:end]
        n_leads = np.count_nonzero(is_lead[start:end])
        n_shared = np.zeros((n_leads, end - start))
        for span in chunk_slices(tile_columns.max(initial=-1) + 1, _MATRIX_COLUMNS):
            in_span = (tile_columns >= span.start) & (tile_columns < span.stop)
            incidence = np.zeros((end - start, span.stop - span.start), np.float32)
            incidence[tile_rows[in_span], tile_columns[in_span] - span.start] = 1
            n_shared += incidence[:n_leads] @ incidence.T
        return start + np.array(
            np.nonzero(
                n_shared / (set_sizes[:n_leads, None] + set_sizes - n_shared)
                >= min_jaccard
            )
        )

    for tiles in weighted_chunk_slices(
        np.square(np.diff(tile_offsets)), _PAIRS_PER_STEP
    ):
        yield tuple(np.hstack([*map(find_tile_pairs, range(tiles.start, tiles.stop))]))
