"""k-means over L2-normalised item vectors, deterministic regardless of partitioning.

Coordinates are quantized to a binary grid with negligible loss of precision. Products and sums of these values are
exact in double precision, so neither batching nor summation order can change an item's cluster assignment.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, pmod, xxhash64

from shelfrank.functions.arrays import (
    scatter_add_rows,
    segment_offsets,
    chunk_slices,
    to_matrix,
    to_numpy,
    to_vectors,
    normalize_rows,
)
from shelfrank.limits import compute_block_count, collect_bounded
from shelfrank.operators.quantiles import OrderStatistics
from shelfrank.sources.scratch import materialize

# Centres are sent to every task. This limit supports 17 billion items at the default cluster count.
MAX_CLUSTERS = 131_072
_GRID = 2.0**24
_DISTANCES_PER_PRODUCT = 2**22


def snap_to_grid(values: np.ndarray) -> np.ndarray:
    return np.rint(values * _GRID) / _GRID


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_sq_norms = np.square(centres).sum(axis=1) / 2
    batches = chunk_slices(len(points), max(_DISTANCES_PER_PRODUCT // len(centres), 1))
    return np.concatenate(
        [
            (points[batch] @ centres.T - half_sq_norms).argmax(axis=1)
            for batch in batches
        ]
    )


class Clustering(NamedTuple):
    """A k-means model: the ``centres`` used to assign items, and the resulting cluster ``means`` and ``sizes``."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray

    def assign(
        self, item_vectors: DataFrame, keep: Sequence[str] = ("item_id", "vec")
    ) -> DataFrame:
        """Return each item with its ``cluster`` and squared ``distance`` to that cluster's mean."""
        centres, means = self.centres, self.means

        def assign_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                points = normalize_rows(to_matrix(batch["vec"]))
                clusters = _find_nearest_centres(snap_to_grid(points), centres)
                distances = np.square(points - means[clusters]).sum(axis=1)
                batch = batch.append_column("cluster", pa.array(clusters, pa.int32()))
                yield batch.append_column("distance", pa.array(distances))

        items = item_vectors.select(*keep)
        return items.mapInArrow(
            assign_partition, f"{items.schema.toDDL()}, cluster int, distance double"
        )

    def in_shards(self, items: DataFrame, items_per_shard: int) -> DataFrame:
        """Add ``cell`` and ``shard`` columns. Cells are laid out contiguously, so large cells span multiple shards."""
        layout = {
            "cell": np.arange(len(self.sizes), dtype=np.int32),
            "_size": self.sizes,
        }
        layout = items.sparkSession.createDataFrame(
            pa.table({**layout, "_start": segment_offsets(self.sizes)})
        )
        position = col("_start") + pmod(xxhash64("space", "item_id"), "_size")
        assigned = self.assign(items, items.columns).withColumnRenamed(
            "cluster", "cell"
        )
        assigned = assigned.join(broadcast(layout), "cell")
        return assigned.select(
            *items.columns,
            "cell",
            floor(position / items_per_shard).cast("int").alias("shard"),
        )

    def mean_table(self, spark: SparkSession) -> DataFrame:
        nonempty = np.flatnonzero(self.sizes)
        columns = {
            "cluster": nonempty.astype(np.int32),
            "n_items": self.sizes[nonempty],
            "mean": to_vectors(self.means[nonempty]),
        }
        return spark.createDataFrame(pa.table(columns))


def fit_clusters(
    item_vectors: DataFrame,
    n_clusters: int | None = None,
    max_moved: float = 0.02,
    max_passes: int = 1_000,
) -> Clustering:
    """Run Lloyd's algorithm, seeded with the vectors of the smallest item ids, with ceil(sqrt(n)) clusters by default.

    Converges when the fraction of items closer to another cluster's mean is at most ``max_moved``. Raises an error
    if it does not converge within ``max_passes`` iterations or if the cluster count exceeds ``MAX_CLUSTERS``.
    """
    id_stats = OrderStatistics(item_vectors, col("item_id"))
    n_items = id_stats.count
    if not n_items:
        return Clustering(np.empty((0, 0)), np.empty((0, 0)), np.empty(0, np.int64))
    n_clusters = min(n_clusters or math.isqrt(n_items - 1) + 1, n_items)
    if n_clusters > MAX_CLUSTERS:
        raise ValueError(
            f"{n_clusters} centres do not fit a task; ask for at most {MAX_CLUSTERS} clusters"
        )
    n_partitions = compute_block_count(item_vectors.sparkSession, n_items)
    items = materialize(
        item_vectors.select("item_id", "vec").repartition(n_partitions, "item_id")
    )

    seed_items = items.where(
        col("item_id") <= id_stats.at([n_clusters - 1])[n_clusters - 1]
    )
    seeds = snap_to_grid(
        normalize_rows(
            to_matrix(
                collect_bounded(seed_items, n_clusters, "seeds").sort_by("item_id")[
                    "vec"
                ]
            )
        )
    )
    current, _ = _run_lloyd_iteration(items, seeds, seeds)
    for _ in range(max_passes):
        updated, n_reassigned = _run_lloyd_iteration(
            items, snap_to_grid(current.means), current.centres
        )
        if n_reassigned <= max_moved * n_items:
            return current
        current = updated
    raise RuntimeError(
        f"over {max_moved:.0%} of the items still change cluster after {max_passes} passes"
    )


def assign_to_clusters(item_vectors: DataFrame, mean_table: DataFrame) -> Clustering:
    """Cluster items in a single pass, using the stored means of a previous clustering as centres."""
    means = collect_bounded(mean_table, MAX_CLUSTERS, "cluster means").sort_by(
        "cluster"
    )
    centres = snap_to_grid(to_matrix(means["mean"]))
    return _run_lloyd_iteration(item_vectors, centres, centres[:1])[0]


def _run_lloyd_iteration(
    items: DataFrame, centres: np.ndarray, previous: np.ndarray
) -> tuple[Clustering, int]:
    """Return the clustering for ``centres`` and the number of items reassigned since the ``previous`` centres."""
    n_clusters, n_dims = centres.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_clusters, n_dims + 2))
        for batch in filter(len, batches):
            points = snap_to_grid(normalize_rows(to_matrix(batch["vec"])))
            clusters = _find_nearest_centres(points, centres)
            is_reassigned = clusters != _find_nearest_centres(points, previous)
            scatter_add_rows(
                sums,
                clusters,
                np.column_stack([points, np.ones(len(points)), is_reassigned]),
            )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": sums.ravel()[nonzero_indices]}
        )

    partial_sums = items.select("vec").mapInArrow(
        compute_partial_sums, "cell long, value double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros((n_clusters, n_dims + 2))
    sums.ravel()[to_numpy(totals["cell"])] = to_numpy(totals["value"])
    sizes = sums[:, n_dims].astype(np.int64)
    means = np.where(
        sizes[:, None] > 0, sums[:, :n_dims] / np.maximum(sizes, 1)[:, None], centres
    )
    return Clustering(centres, means, sizes), int(sums[:, n_dims + 1].sum())
