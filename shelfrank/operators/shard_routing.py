"""Shard routing and pruning for exact search over a large catalogue.

Items are clustered, and each cluster is kept in a single shard where it fits. A user probes the shard with the highest
estimated score first. After that, shards whose cone bounds are below the user's current k-th best score are pruned
before the shuffle. The cost therefore scales with the items near each user rather than with all user-item pairs.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, xxhash64

from shelfrank.functions.arrays import (
    row_norms,
    chunk_slices,
    to_lists,
    to_matrix,
    to_numpy,
    normalize_rows,
)
from shelfrank.functions.cones import RING_WIDTH, Cones
from shelfrank.functions.matching import COSINE
from shelfrank.limits import ceil_div, collect_bounded
from shelfrank.operators.clustering import fit_clusters, snap_to_grid
from shelfrank.sources.scratch import materialize

# Capped because the cones are sent to every task. There are a few per cluster and shard.
MAX_CONES = 2**21
_BOUNDS_PER_STEP = 2**20


class ShardMap(NamedTuple):
    """Routing table with the bounding cones sorted by shard and the offset of each shard's first cone."""

    cones: Cones
    shards: np.ndarray
    first_cones: np.ndarray

    def visits(self, metric: str, start: int, count: int) -> Column:
        """Select ``count`` shards from offset ``start`` in each user's priority order.

        Shards whose score upper bound is below the user's threshold (``floor``) are pruned.
        """
        cones, shards, cone_offsets = self

        def select_shards(vectors: np.ndarray, thresholds: np.ndarray) -> pa.ListArray:
            # Products of quantized values are exact, so the order is the same in every round regardless of batching.
            priorities, bounds = cones.reach(snap_to_grid(normalize_rows(vectors)))
            if metric != COSINE:
                priorities, bounds = (
                    priorities * cones.longest,
                    np.maximum(bounds, 0) * cones.longest,
                )
                bounds *= row_norms(vectors)[:, None]
            priorities, bounds = (
                np.maximum.reduceat(values, cone_offsets, axis=1)
                for values in (priorities, bounds)
            )
            candidate_idx = np.argsort(-priorities, axis=1, kind="stable")[
                :, start : start + count
            ]
            should_probe = (
                np.take_along_axis(bounds, candidate_idx, axis=1) >= thresholds[:, None]
            )
            return to_lists(
                pa.StructArray.from_arrays(
                    [shards[candidate_idx[should_probe]]], ["shard"]
                ),
                should_probe.sum(axis=1),
            )

        @arrow_udf("array<struct<shard: int>>")
        def route_queries(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            chunks = chunk_slices(
                len(vectors), ceil_div(_BOUNDS_PER_STEP, len(cones.axis_of))
            )
            return pa.concat_arrays(
                [
                    select_shards(
                        to_matrix(vectors[chunk]), to_numpy(thresholds[chunk])
                    )
                    for chunk in chunks
                ]
            )

        return route_queries("vec", "floor")


def shard_by_cluster(
    items: DataFrame, items_per_shard: int
) -> tuple[DataFrame, ShardMap]:
    """Materialize the items with a ``shard`` column and build the routing table. ``items`` must not be empty."""
    clustering = fit_clusters(
        items.withColumn("item_id", xxhash64("space", "item_id")), max_moved=0.1
    )
    axes = snap_to_grid(normalize_rows(clustering.means))

    @arrow_udf("cosine double, length double")
    def compute_cosine_and_norm(vectors: pa.Array, cells: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        cosines = np.einsum("ij,ij->i", normalize_rows(matrix), axes[to_numpy(cells)])
        return pa.StructArray.from_arrays(
            [cosines, row_norms(matrix)], ["cosine", "length"]
        )

    sharded_items = materialize(clustering.in_shards(items, items_per_shard))
    cosine_buckets = sharded_items.select(
        "shard", "cell", compute_cosine_and_norm("vec", "cell").alias("at")
    )
    cosine_buckets = cosine_buckets.groupBy(
        "shard", "cell", floor(col("at.cosine") / RING_WIDTH)
    )
    cone_stats = cosine_buckets.agg(
        F.min("at.cosine").alias("cosine"), F.max("at.length").alias("length")
    )
    cone_stats = collect_bounded(cone_stats, MAX_CONES, "cones of items").sort_by(
        "shard"
    )
    cones = Cones(
        axes, *(to_numpy(cone_stats[name]) for name in ("cell", "cosine", "length"))
    )
    return sharded_items.drop("cell"), ShardMap(
        cones, *np.unique(to_numpy(cone_stats["shard"]), return_index=True)
    )
