"""Test scalability properties of query plans that checking results on small data would miss."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfrank import limits
from shelfrank.jobs import features
from shelfrank.jobs.features import merge_features, write_statistics
from shelfrank.operators.joins import skew_join
from shelfrank.plans.registry import QUERIES
from shelfrank.schemas import SIDES, STATISTICS
from shelfrank.sources.versioned import VersionedTables
from tests.helpers import (
    assert_rows_equal,
    read_user_partitioned_files,
    max_partition_size,
    shuffled_columns,
    inject_failure,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1_000,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1_000,
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def facts(spark):
    """Skewed fact table where two thirds of the rows have user_id 0 and some have a null user_id."""
    user_id_expr = "CASE WHEN id % 3 > 0 THEN 0 WHEN id % 50 > 0 THEN id END AS user_id"
    return spark.range(0, 30_000, 1, 8).selectExpr(
        user_id_expr, "xxhash64(id) AS item_id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_splits_hot_key(facts, configured, how):
    dimension_df = facts.where("user_id % 2 = 0").groupBy("user_id").count()
    with configured({**NO_BROADCAST_CONF, limits.SLICE_ROWS.key: 100}):
        salted_df = skew_join(facts, dimension_df, ["user_id"], how, origin=facts)
        assert_rows_equal(salted_df, facts.join(dimension_df, "user_id", how))
        assert max_partition_size(salted_df) < 9_000


def test_aqe_splits_skewed_join_between_two_aggregations(facts, configured):
    with configured(
        {**SKEW_JOIN_CONF, "spark.sql.adaptive.forceOptimizeSkewedJoin": False}
    ):
        joined_df = skew_join(
            facts, facts.groupBy("user_id").count(), ["user_id"], "left"
        )
        result_df = joined_df.groupBy("user_id").agg(F.max("item_id"), F.max("count"))
        result_df.collect()
        assert "skew=true" in get_executed_plan(result_df)


@pytest.mark.parametrize("late_broadcast_bytes", [-1, 10**8])
def test_aqe_does_not_split_user_across_feature_files(
    spark, facts, tmp_path, out_dir, configured, late_broadcast_bytes
):
    paths = [str(tmp_path / name) for name in ("lists", "users", "items")]
    facts.dropna().withColumn("score", lit(0.5)).write.parquet(paths[0])
    for side, path in zip(SIDES, paths[1:], strict=True):
        write_statistics(facts.withColumn("event", lit("view")), side, path)
    with configured(
        {
            **SKEW_JOIN_CONF,
            "spark.sql.adaptive.autoBroadcastJoinThreshold": late_broadcast_bytes,
        }
    ):
        merge_features(spark, *paths, out_dir)
    assert len(read_user_partitioned_files(out_dir)) > 1


def test_repeated_user_item_pair_is_salted_by_timestamp(spark, configured):
    timestamp_expr = "CAST(timestamp_seconds(id) AS timestamp_ntz) AS timestamp"
    events_df = spark.range(8_000).selectExpr(
        "0L AS user_id", "0L AS item_id", timestamp_expr
    )
    with configured({**NO_BROADCAST_CONF, limits.SLICE_ROWS.key: 100}):
        assert (
            max_partition_size(
                skew_join(
                    events_df,
                    spark.range(5).toDF("user_id"),
                    ["user_id"],
                    origin=events_df,
                )
            )
            < 3_000
        )


def test_build_labels_distributes_hot_user_positive_pairs_across_partitions(
    spark, facts, tmp_path, out_dir, configured, monkeypatch
):
    candidates_path = str(tmp_path / "lists")
    events_path = str(tmp_path / "log.parquet")
    plans = []
    facts.dropna().limit(50).withColumns(
        dict.fromkeys(["score", *STATISTICS], lit(0.5))
    ).write.parquet(candidates_path)
    events_df = facts.selectExpr(
        "0L AS timestamp",
        "user_id AS visitorid",
        "'view' AS event",
        "item_id AS itemid",
    )
    events_df.write.parquet(events_path)
    inject_failure(
        monkeypatch,
        features,
        "write_user_parts",
        lambda df, _: plans.append(get_executed_plan(df)),
    )
    with configured(NO_BROADCAST_CONF):
        assert (
            features.build_labels(spark, candidates_path, events_path, out_dir)
            .where("label = 1")
            .count()
            == 50
        )
    partition_keys = re.findall(r"hashpartitioning\((.*?)\)", plans[0])
    assert partition_keys and all("item_id" in key for key in partition_keys)


@pytest.mark.parametrize("name", ["stream_candidate_labels", "stream_daily_hit_rate"])
def test_stream_does_not_shuffle_static_candidates(
    spark, small_dir, configured, monkeypatch, name
):
    def record_shuffled_columns(_self, tables, _metadata):
        shuffled_names.update(*map(shuffled_columns, tables.values()))

    shuffled_names = set()
    inject_failure(monkeypatch, VersionedTables, "append", record_shuffled_columns)
    with configured(NO_BROADCAST_CONF):
        QUERIES[name](spark, small_dir)
    assert "item_id" in shuffled_names and not {"score", "top_ten"} & shuffled_names


def test_skew_join_rejects_mismatched_join_key_types(table):
    with pytest.raises(TypeError, match="user_id"):
        skew_join(table([], "user_id int"), table([], "user_id long"), ["user_id"])


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 5 numbers"):
        limits.collect_bounded(spark.range(6), 5, "numbers")
