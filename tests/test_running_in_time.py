"""Test running aggregates over an event log with hot keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, expr, lit, when

from shelfrank import limits
from shelfrank.operators import ordering
from shelfrank.operators.covisits import compute_item_neighbours
from shelfrank.operators.ordering import (
    BEFORE,
    THROUGH,
    max_agg,
    with_running_aggregates_by_time,
    sum_agg,
)
from tests.helpers import assert_rows_equal, max_partition_size, inject_failure

EVENT_LOG_SCHEMA = "user_id long, item_id long, timestamp long"
ORDER_COLUMNS = ["timestamp", "item_id"]
SMALL_SLICES_CONF = {
    limits.SLICE_ROWS.key: 100,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
NO_SLICES_CONF = {limits.SLICE_ROWS.key: 10**6}


def make_event_log(crawler_timestamp_fn):
    """Generate events for two crawlers (hot keys) and regular users, with duplicates, nulls and extreme timestamps."""
    rng = random.Random(1)
    crawler_events = [
        (user_id, rng.randrange(40), crawler_timestamp_fn(i))
        for user_id in (7, -3)
        for i in range(1_000)
    ]
    regular_events = [
        (rng.randrange(100, 200), rng.choice([None, *range(40)]), i // 3)
        for i in range(600)
    ]
    edge_cases = [
        (7, 1, -(2**63)),
        (7, None, 5),
        (7, 2, 2**63 - 1),
        (7, 3, None),
        (100, 3, None),
    ]
    return (
        crawler_events
        + crawler_events[::10]
        + regular_events
        + regular_events[:50]
        + edge_cases
    )


@pytest.mark.parametrize("frame", [BEFORE, THROUGH])
@pytest.mark.parametrize(
    "time_of_crawl",
    [lambda i: i // 2, lambda _: 9, lambda _: None],
    ids=["spread", "one instant", "untimed"],
)
def test_running_aggregates_split_hot_keys_and_match_plain_window(
    table, configured, frame, time_of_crawl
):
    events_df = table(make_event_log(time_of_crawl), EVENT_LOG_SCHEMA)
    # Most of a crawler's time buckets contain no non-null input for the "early" aggregate.
    aggs = {
        "n": sum_agg(lit(1)),
        "early": max_agg(when(col("timestamp") < 20, col("item_id"))),
    }
    window = Window.partitionBy("user_id").orderBy(*ORDER_COLUMNS).rowsBetween(*frame)
    expected = events_df.withColumns(
        {name: agg.aggregate(agg.value).over(window) for name, agg in aggs.items()}
    )
    with configured(SMALL_SLICES_CONF):
        actual = with_running_aggregates_by_time(
            events_df, "user_id", ORDER_COLUMNS, frame, **aggs
        )
        assert_rows_equal(actual, expected)
        assert max_partition_size(actual.where("user_id = 7")) < 1_000


def test_plan_size_is_bounded_with_many_time_buckets(spark, configured):
    with configured({"spark.sql.shuffle.partitions": 1_000, limits.SLICE_ROWS.key: 1}):
        events_df = spark.range(0, 8_000, 1, 1).selectExpr(
            "0L AS user_id", "id AS timestamp"
        )
        counts_df = with_running_aggregates_by_time(
            events_df, "user_id", ["timestamp"], n=sum_agg(lit(1))
        ).where("n > 1")
        assert len(counts_df._jdf.queryExecution().optimizedPlan().toString()) < 100_000


def test_empty_event_log_returns_no_rows(table):
    assert_rows_equal(
        with_running_aggregates_by_time(
            table([], EVENT_LOG_SCHEMA), "user_id", ORDER_COLUMNS, n=sum_agg(lit(1))
        ),
        [],
    )


@pytest.mark.parametrize(
    "time", ["timestamp", "CAST(timestamp_micros(timestamp % 10000) AS timestamp_ntz)"]
)
def test_compute_item_neighbours_does_not_materialize_skewed_events(
    table, configured, monkeypatch, time
):
    events_df = table(
        [*make_event_log(lambda i: i // 2), *((None, 1, i) for i in range(2_000))],
        EVENT_LOG_SCHEMA,
    )
    events_df = events_df.withColumn("timestamp", expr(time))
    with configured(NO_SLICES_CONF):
        expected = compute_item_neighbours(events_df).collect()
    inject_failure(monkeypatch, ordering, "materialize")
    with configured(SMALL_SLICES_CONF):
        assert_rows_equal(compute_item_neighbours(events_df), expected)
