"""Connected components for arbitrary edge lists and for the user-item graph.

Applies the large-star and small-star steps from Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014), until every node points to the smallest node in its component. Neighbourhoods are only aggregated to
their minimum, never collected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least

from shelfrank.functions.arrays import to_numpy, union_sets
from shelfrank.limits import BLOCK_ROWS, ceil_div
from shelfrank.operators.joins import skew_join
from shelfrank.operators.splits import get_distinct_pairs
from shelfrank.sources.scratch import IterationCheckpoint, materialize


def interaction_components(interactions: DataFrame) -> DataFrame:
    """Return each connected (side, id) with its ``component`` (the smallest item id in it) and the component size."""
    pairs = materialize(get_distinct_pairs(interactions))
    anchors = materialize(
        pairs.groupBy("user_id").agg(F.min("item_id").alias("anchor"))
    )
    edges = skew_join(pairs, anchors, ["user_id"], origin=pairs).select(
        "item_id", "anchor"
    )
    roots = find_component_roots(edges).withColumnRenamed("node", "anchor")

    users = anchors.selectExpr("'user' AS side", "user_id AS id", "anchor")
    items = (
        pairs.select("item_id")
        .distinct()
        .selectExpr("'item' AS side", "item_id AS id", "item_id AS anchor")
    )
    nodes = skew_join(users.unionByName(items), roots, ["anchor"], "left", origin=users)
    nodes = materialize(
        nodes.selectExpr("side", "id", "coalesce(root, anchor) AS component")
    )
    sizes = nodes.groupBy("component").agg(
        count_if(col("side") == "user").alias("n_users"),
        count_if(col("side") == "item").alias("n_items"),
    )
    return skew_join(nodes, sizes, ["component"], origin=nodes)


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to the ``root`` (smallest node) of its component. Root nodes are omitted.

    ``edges`` has two columns of 64-bit ids. Edges are undirected and may contain duplicates.
    """
    endpoints = greatest(*edges.columns).alias("high"), least(*edges.columns).alias(
        "low"
    )
    checkpoint = IterationCheckpoint(edges.select(*endpoints).where("high != low"))
    n_partitions = max(
        ceil_div(checkpoint.rows.count(), BLOCK_ROWS.of(edges.sparkSession)), 1
    )
    checkpoint.advance(_contract_edges(checkpoint.rows, n_partitions))
    while not _is_star_forest(checkpoint.rows):
        checkpoint.advance(_large_star(checkpoint.rows))
        checkpoint.advance(_contract_edges(_small_star(checkpoint.rows), n_partitions))
    return checkpoint.rows.selectExpr("high AS node", "low AS root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join(edges, min_neighbours, ["low"], "left", origin=edges).selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = skew_join(edges, _find_min_neighbours(edges), ["high"], origin=edges)
    return joined.selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("as_high"), count("*").alias("degree")
    )
    return degrees.where("as_high > 0 AND degree > 1").isEmpty()


def _contract_edges(edges: DataFrame, n_partitions: int) -> DataFrame:
    """Deduplicate edges and contract them within each partition, which avoids most global iterations."""
    block_rows = BLOCK_ROWS.of(edges.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= block_rows:
                yield _build_local_stars(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _build_local_stars(pa.Table.from_batches(buffer))

    return (
        edges.where("high != low")
        .distinct()
        .coalesce(n_partitions)
        .mapInArrow(contract_partition, "high long, low long")
    )


def _build_local_stars(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.stack([to_numpy(edges["high"]), to_numpy(edges["low"])]), return_inverse=True
    )
    root_indices = union_sets(np.arange(len(nodes)), *endpoints)
    is_non_root = nodes != nodes[root_indices]
    return pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[root_indices][is_non_root]}
    )
