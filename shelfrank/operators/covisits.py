"""Co-visitation candidates generated from consecutive item interactions, without embeddings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, collect_list, count, inline, struct

from shelfrank.limits import compute_block_count
from shelfrank.operators.joins import skew_join
from shelfrank.operators.lambdas import ListsByLength
from shelfrank.operators.ordering import (
    BEFORE,
    score_desc_order,
    max_agg,
    with_running_aggregates_by_time,
    top_k_per_group,
)
from shelfrank.operators.search import N_CANDIDATES
from shelfrank.operators.splits import get_distinct_pairs, drop_null_ids
from shelfrank.schemas import PAIR_KEY
from shelfrank.sources.scratch import materialize

N_NEIGHBOURS = 50
# Each user-item pair fans out to all of the item's neighbours, so aggregating a block in memory takes this many tasks.
_TASKS_PER_BLOCK = 4


def compute_item_neighbours(
    interactions: DataFrame, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Return the top ``k`` co-visited items for each item, as ``neighbour_id``, ``weight`` and ``rank``.

    An edge's weight is the number of distinct users who moved directly between the two items. A crawler therefore
    adds at most 1 to any weight, and the number of edges it adds is linear in its event count, not quadratic.
    """
    order_cols = ["timestamp", "item_id"]
    events = drop_null_ids(interactions).select(*PAIR_KEY, "timestamp")
    transitions = with_running_aggregates_by_time(
        events, "user_id", order_cols, BEFORE, previous=max_agg(struct(*order_cols))
    )
    edges = transitions.where("previous.item_id != item_id").selectExpr(
        "user_id",
        "least(item_id, previous.item_id) AS low",
        "greatest(item_id, previous.item_id) AS high",
    )
    weights = edges.distinct().groupBy("low", "high").agg(count("*").alias("weight"))
    symmetric_edges = weights.selectExpr(
        "stack(2, low, high, high, low) AS (item_id, neighbour_id)", "weight"
    )
    return top_k_per_group(
        symmetric_edges, ["item_id"], score_desc_order("weight", "neighbour_id"), k
    )


def covisit_candidates(
    interactions: DataFrame, neighbours: DataFrame, k: int = N_CANDIDATES
) -> DataFrame:
    """Return the top ``k`` neighbours of each user's distinct items by total weight, including already seen items.

    An item's neighbours are shuffled as arrays in a single row and only exploded in the task that aggregates and
    ranks them. Very long histories, such as a crawler's, are aggregated across tasks. Each user's candidates are
    co-located in one output partition.
    """
    adjacency = neighbours.groupBy("item_id").agg(
        collect_list(struct("neighbour_id", "weight")).alias("links")
    )
    adjacency = materialize(
        adjacency.select("item_id", "links.neighbour_id", "links.weight")
    )
    pairs = materialize(get_distinct_pairs(interactions))
    histories = ListsByLength.of(pairs)

    def join_neighbours(df: DataFrame) -> DataFrame:
        return skew_join(df, adjacency, ["item_id"], origin=pairs).drop("item_id")

    def rank_candidates(df: DataFrame) -> DataFrame:
        df = df.select("user_id", inline(arrays_zip("neighbour_id", "weight")))
        scored = (
            df.groupBy("user_id", "neighbour_id")
            .agg(F.sum("weight"))
            .toDF(*PAIR_KEY, "score")
        )
        return top_k_per_group(
            scored, ["user_id"], score_desc_order("score"), k, together=True
        )

    n_partitions = compute_block_count(
        pairs.sparkSession, _TASKS_PER_BLOCK * histories.n_rows
    )
    candidates = rank_candidates(
        join_neighbours(histories.short).repartition(n_partitions, "user_id")
    )
    return (
        candidates
        if histories.long is None
        else candidates.unionByName(rank_candidates(join_neighbours(histories.long)))
    )
