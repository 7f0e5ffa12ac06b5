"""Interactions and their temporal split into train, validation and test periods."""

from collections.abc import Sequence
from fractions import Fraction
from math import floor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from shelfrank.operators.joins import fill_missing_groups, skew_join, union_all
from shelfrank.operators.quantiles import OrderStatistics
from shelfrank.schemas import ITEM, PAIR_KEY, SPLITS, USER, Side
from shelfrank.sources.parquet import create_local_table

# Cumulative percentage of events at or before the end of the train and validation periods.
SPLIT_PERCENTS = (70, 85)
# 2 ** 43 milliseconds is about 278 years.
_TIME_SPAN_BITS = 43


def to_interactions(events: DataFrame) -> DataFrame:
    """Map the raw event log to the column names used by all operators. No rows are dropped."""
    return events.selectExpr(
        "visitorid AS user_id", "itemid AS item_id", "event", "timestamp"
    )


def get_distinct_ids(interactions: DataFrame, side: Side) -> DataFrame:
    return interactions.select(side.id).where(col(side.id).isNotNull()).distinct()


def drop_null_ids(interactions: DataFrame) -> DataFrame:
    return interactions.where("user_id IS NOT NULL AND item_id IS NOT NULL")


def get_distinct_pairs(interactions: DataFrame) -> DataFrame:
    return drop_null_ids(interactions).select(*PAIR_KEY).distinct()


def compute_time_quantiles(
    interactions: DataFrame, percentiles: Sequence[float]
) -> list[Fraction | None]:
    order_stats = OrderStatistics(interactions, col("timestamp"), _TIME_SPAN_BITS)
    return order_stats.quantiles(
        [Fraction(str(percentile)) / 100 for percentile in percentiles]
    )


def compute_cutoff_millis(
    interactions: DataFrame, percentiles: Sequence[float]
) -> list[int]:
    """Return each timestamp quantile rounded down to a whole millisecond, or 0 if the log has no timestamps."""
    return [
        floor(cutoff or 0)
        for cutoff in compute_time_quantiles(interactions, percentiles)
    ]


class Periods(NamedTuple):
    """Inclusive end timestamps of the train and validation periods, in milliseconds.

    Events with equal timestamps fall in the same split. Events with a null timestamp belong to no split.
    """

    train_end: int
    valid_end: int

    @classmethod
    def of(
        cls, interactions: DataFrame, percentiles: Sequence[float] = SPLIT_PERCENTS
    ) -> "Periods":
        return cls(*compute_cutoff_millis(interactions, percentiles))

    def holds(self, split: str) -> Column:
        """Return a predicate for the events in ``split`` that can be pushed down to the Parquet scan."""
        timestamp = col("timestamp")
        if split == "train":
            return timestamp <= self.train_end
        if split == "valid":
            return (timestamp > self.train_end) & (timestamp <= self.valid_end)
        if split == "test":
            return timestamp > self.valid_end
        raise ValueError(f"unknown split {split!r}")

    def assign(self, interactions: DataFrame) -> DataFrame:
        """Add a ``split`` column, dropping events with a null timestamp."""
        split = (
            when(self.holds("train"), "train")
            .when(self.holds("valid"), "valid")
            .otherwise("test")
        )
        return interactions.where("timestamp IS NOT NULL").withColumn("split", split)


class Splits(NamedTuple):
    train: DataFrame
    valid: DataFrame
    test: DataFrame

    def together(self, names: Sequence[str] = SPLITS) -> DataFrame:
        """Union the named splits, tagging each row with its ``split``."""
        return union_all(
            getattr(self, name).withColumn("split", lit(name)) for name in names
        )


def temporal_split(
    interactions: DataFrame, percentiles: Sequence[float] = SPLIT_PERCENTS
) -> Splits:
    """Split the log at exact, global quantiles of its event timestamps."""
    return split_at(interactions, Periods.of(interactions, percentiles))


def split_at(interactions: DataFrame, periods: Periods) -> Splits:
    return Splits(*(interactions.where(periods.holds(split)) for split in SPLITS))


def with_split(
    interactions: DataFrame, percentiles: Sequence[float] = SPLIT_PERCENTS
) -> DataFrame:
    return Periods.of(interactions, percentiles).assign(interactions)


def time_cutoffs(
    interactions: DataFrame, percentiles: Sequence[int] = SPLIT_PERCENTS
) -> DataFrame:
    """Return each exact timestamp quantile with the number of events at or before it."""
    cutoffs = compute_time_quantiles(interactions, percentiles)
    cutoff_structs = (
        struct(
            lit(percentile).alias("percent"),
            lit(None if cutoff is None else float(cutoff))
            .cast("double")
            .alias("cutoff_ms"),
            count_if(col("timestamp") <= floor(cutoff or 0)).alias("n_at_or_before"),
        )
        for percentile, cutoff in zip(percentiles, cutoffs, strict=True)
    )
    return interactions.agg(array(*cutoff_structs).alias("rows")).select(inline("rows"))


def approx_time_cutoffs(
    interactions: DataFrame,
    percentiles: Sequence[int] = SPLIT_PERCENTS,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate timestamp quantiles in one pass with a mergeable sketch, to within a relative ``rank_error``."""
    timestamps = interactions.select("timestamp").where("timestamp IS NOT NULL")
    estimates = timestamps.approxQuantile(
        "timestamp", [percentile / 100 for percentile in percentiles], rank_error
    )
    cutoffs = [int(estimate) for estimate in estimates] or [None] * len(percentiles)
    n_events = timestamps.count()
    rows = [
        (percentile, cutoff, n_events)
        for percentile, cutoff in zip(percentiles, cutoffs, strict=True)
    ]
    return create_local_table(
        interactions.sparkSession, rows, "percent int, cutoff_ms long, n_events long"
    )


def split_sizes(split_events: DataFrame) -> DataFrame:
    sizes = split_events.groupBy("split").agg(count("*").alias("n_events"))
    return fill_missing_groups(sizes, "split", SPLITS, ["n_events"])


def interaction_summary(interactions: DataFrame, periods: Periods) -> DataFrame:
    """Count the events in each split, and those a model fitted on train must drop due to null or cold-start ids."""
    pair_counts = (
        periods.assign(interactions)
        .groupBy("split", *PAIR_KEY)
        .agg(count("*").alias("n"))
    )
    for side in (USER, ITEM):
        train_ids = get_distinct_ids(interactions.where(periods.holds("train")), side)
        train_ids = train_ids.withColumn(f"known_{side.name}", lit(True))
        pair_counts = skew_join(
            pair_counts, train_ids, [side.id], "left", origin=interactions
        )
    status = (
        when(col("user_id").isNull() | col("item_id").isNull(), "null_id")
        .when(col("known_user").isNull(), "cold_user")
        .when(col("known_item").isNull(), "cold_item")
        .otherwise("kept")
    )
    summary = pair_counts.groupBy("split").agg(
        F.sum("n").alias("n_events"),
        *(
            F.sum(when(status == name, col("n"))).alias(f"n_{name}")
            for name in ("null_id", "cold_user", "cold_item", "kept")
        ),
        count_distinct(when(status == "kept", col("user_id"))).alias("n_users"),
        count_distinct(when(status == "kept", col("item_id"))).alias("n_items"),
    )
    return fill_missing_groups(summary, "split", SPLITS, summary.columns[1:])
