"""Behavioural features for the re-ranker: view counts, purchase counts and buy rates of users and items."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from shelfrank.functions.events import PURCHASE, VIEW, buy_rate, is_event
from shelfrank.operators.embeddings import Embeddings
from shelfrank.operators.joins import join_users_and_items
from shelfrank.operators.ordering import as_of_join, sum_agg
from shelfrank.operators.search import N_CANDIDATES, nearest_items
from shelfrank.operators.splits import drop_null_ids
from shelfrank.schemas import FEATURES, ITEM, SIDES, STATISTICS, USER, Side
from shelfrank.session import run_in_parallel
from shelfrank.sources.scratch import materialize


def filter_views_and_buys(interactions: DataFrame, side: Side) -> DataFrame:
    """Return the view and purchase events with a non-null id for the given side."""
    return interactions.where(is_event(VIEW, PURCHASE) & col(side.id).isNotNull())


def event_counts(interactions: DataFrame, side: Side, *extra_keys: Column) -> DataFrame:
    """Count views and purchases per id. Ids without views are kept so counts can be summed across batches."""
    return (
        filter_views_and_buys(interactions, side)
        .groupBy(side.id, *extra_keys)
        .agg(
            count_if(is_event(VIEW)).alias(side.views),
            count_if(is_event(PURCHASE)).alias(side.buys),
        )
    )


def sum_by_key(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every other column."""
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in counts.columns if name not in keys)
    )


def to_statistics(counts: DataFrame, side: Side) -> DataFrame:
    """Add the buy rate, dropping ids without views because their rate is undefined."""
    return counts.where(col(side.views) > 0).withColumn(
        side.buy_rate, buy_rate(side.buys, side.views)
    )


def statistics(interactions: DataFrame, side: Side) -> DataFrame:
    return to_statistics(event_counts(interactions, side), side)


def join_statistics(
    candidates: DataFrame, user_stats: DataFrame, item_stats: DataFrame
) -> DataFrame:
    """Left-join user and item statistics on raw id; unmatched ids get nulls."""
    return join_users_and_items(candidates, user_stats, item_stats, "left")


def with_features(candidates: DataFrame, interactions: DataFrame) -> DataFrame:
    return join_statistics(
        candidates, statistics(interactions, USER), statistics(interactions, ITEM)
    )


def retrieve_with_features(
    model: Embeddings, interactions: DataFrame, k: int = N_CANDIDATES
) -> DataFrame:
    """Retrieve ranked candidates with statistics, pre-joined to the vectors to avoid shuffling the candidates."""
    enriched_vectors = (
        vectors.join(statistics(interactions, side), side.id, "left")
        for side, vectors in zip(SIDES, model, strict=True)
    )
    materialized = run_in_parallel(
        interactions.sparkSession,
        (partial(materialize, vectors) for vectors in enriched_vectors),
    )
    return nearest_items(Embeddings(*materialized), k, carry=STATISTICS)


def fill_features(candidates: DataFrame) -> DataFrame:
    """Set missing features to 0. A real view count is at least 1, so 0 still marks them as missing."""
    return candidates.fillna(0, list(FEATURES))


def compact_features(candidates: DataFrame) -> DataFrame:
    """Cast features to 32-bit floats to halve their size. Ids remain exact integers."""
    return candidates.withColumns({name: col(name).cast("float") for name in FEATURES})


def point_in_time_statistics(interactions: DataFrame) -> DataFrame:
    """Add the six statistics to events with non-null ids and timestamps, using strictly earlier events to avoid leakage."""
    timestamped = interactions.where("timestamp IS NOT NULL")
    events = drop_null_ids(timestamped)
    for side in SIDES:
        count_aggs = {
            side.views: sum_agg(is_event(VIEW).cast("int")),
            side.buys: sum_agg(is_event(PURCHASE).cast("int")),
        }
        events = (
            as_of_join(
                events,
                filter_views_and_buys(timestamped, side),
                side.id,
                inclusive=False,
                origin=timestamped,
                **count_aggs
            )
            .fillna(0, list(count_aggs))
            .withColumn(side.buy_rate, buy_rate(side.buys, side.views))
        )
    return events
