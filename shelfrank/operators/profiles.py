"""Profiles of the event log and ranking features, for job sizing and drift monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    create_map,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    stddev_pop,
    struct,
)

from shelfrank.functions.events import utc_day
from shelfrank.operators.encoding import id_occurrences
from shelfrank.operators.ordering import MergeableAggregate, with_running_aggregates
from shelfrank.schemas import FEATURES, SIDES
from shelfrank.sources.parquet import create_local_table

N_BINS = 255
HEAVY_SHARE = 0.001
# 2 ** 15 HyperLogLog registers give distinct counts a standard error of 0.6%.
_SKETCH_BITS = 15


def profile_features(labelled: DataFrame) -> DataFrame:
    """Compute the row count, null count, min, max, mean and standard deviation per feature and label."""

    def build_profile(name: str):
        value = col(name).cast("double")
        return struct(
            lit(name).alias("feature"),
            col("label"),
            count("*").alias("n_rows"),
            count_if(value.isNull()).alias("n_missing"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_pop(value).alias("std_value"),
        )

    return (
        labelled.groupBy("label")
        .agg(array(*map(build_profile, FEATURES)).alias("rows"))
        .select(inline("rows"))
    )


def compute_feature_bins(
    filled_features: DataFrame, n_bins: int = N_BINS, relative_error: float = 0.0005
) -> DataFrame:
    """Compute each feature's approximate quantile bin edges in one pass, using tree-aggregated sketches."""
    probabilities = [edge / n_bins for edge in range(1, n_bins)]
    quantiles = filled_features.approxQuantile(
        list(FEATURES), probabilities, relative_error
    )
    rows = [
        (feature, edge, boundary)
        for feature, boundaries in zip(FEATURES, quantiles, strict=True)
        for edge, boundary in enumerate(boundaries, start=1)
    ]
    return create_local_table(
        filled_features.sparkSession, rows, "feature string, edge int, boundary double"
    )


def heavy_hitters(interactions: DataFrame, min_share: float = HEAVY_SHARE) -> DataFrame:
    """Return the users and items that account for at least ``min_share`` of their side's events, with exact counts."""
    totals = interactions.agg(
        create_map(*(c for side in SIDES for c in (lit(side.name), count(side.id))))
    )
    counts = (
        id_occurrences(interactions)
        .groupBy("side", "id")
        .agg(count("*").alias("n_events"))
    )
    counts = counts.withColumn("n_total", totals.scalar()[col("side")])
    return counts.where(f"n_events >= n_total * {min_share:.12f}BD")


def estimate_vocab_growth(interactions: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct user and item counts by UTC day.

    The log is reduced to one HyperLogLog sketch per day and side; the cumulative counts merge those sketches.
    """
    daily_sketches = (
        interactions.where("timestamp IS NOT NULL")
        .groupBy(utc_day(col("timestamp")).alias("day"))
        .agg(
            count("*").alias("n_events"),
            *(
                hll_sketch_agg(side.id, _SKETCH_BITS).alias(f"n_{side.name}s")
                for side in SIDES
            ),
        )
    )
    cumulative_aggs = {
        f"{side.name}s_so_far": MergeableAggregate(
            col(f"n_{side.name}s"), hll_union_agg, lambda a, b: hll_union(a, b, True)
        )
        for side in SIDES
    }
    sketches = with_running_aggregates(daily_sketches, [], ["day"], **cumulative_aggs)
    return sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in sketches.columns[2:]}
    )
