"""Tests for point-in-time statistics on an event log skewed by one hot user and one hot item."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfrank import limits
from shelfrank.operators import ordering
from shelfrank.plans.features import point_in_time_stats
from shelfrank.plans.features_sql import POINT_IN_TIME_STATS_SQL
from shelfrank.schemas import EVENTS
from tests.helpers import assert_matches_sql, inject_failure

SMALL_SLICES_CONF = {limits.SLICE_ROWS.key: 200}


@pytest.fixture
def skewed_dir(tmp_path):
    """Write a synthetic skewed log with null IDs, event types and timestamps, duplicate rows, and timestamp ties."""
    rng = random.Random(5)
    users = [None, *range(10), *[7] * 10]
    items = [None, *range(10), *[3] * 10]
    event_types = ["view", "view", "transaction", "addtocart", "View", None]
    timestamps = [None, *range(-300, 300)]
    rows = [
        tuple(map(rng.choice, (timestamps, users, event_types, items)))
        for _ in range(2_000)
    ]
    # At the end of the log, the hot user and hot item only have events that do not affect the statistics.
    rows += [(ts, 7, "addtocart", 3) for ts in range(300, 600)]
    records = [dict(zip(EVENTS.names, row, strict=True)) for row in rows + rows[:200]]
    schema = pa.schema(
        (name, pa.string() if name == "event" else pa.int64()) for name in EVENTS.names
    )
    pq.write_table(
        pa.Table.from_pylist(records, schema), tmp_path / "visitor_events.parquet"
    )
    return str(tmp_path)


def test_hot_key_statistics_are_exact_without_materializing_log(
    spark, skewed_dir, configured, monkeypatch
):
    inject_failure(monkeypatch, ordering, "materialize")
    with configured(SMALL_SLICES_CONF):
        statistics = point_in_time_stats(spark, skewed_dir)
        plan = statistics._jdf.queryExecution().executedPlan().toString()
        assert_matches_sql(statistics, POINT_IN_TIME_STATS_SQL, skewed_dir)
    # One scan for events, plus two each for users and items (changes and carry-over totals): no window is recomputed.
    assert plan.count("FileScan parquet") == 5
