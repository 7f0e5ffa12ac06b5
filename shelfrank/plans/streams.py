"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from shelfrank.operators.joins import union_all
from shelfrank.sources.inputs import (
    CANDIDATE_LISTS,
    DELIVERIES,
    EVENT_LOG,
    PROPERTY_EXPORTS,
)
from shelfrank.sources.parquet import table_path
from shelfrank.sources.scratch import resolve_output_folder
from shelfrank.streaming import jobs


def stream_event_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest event files as a stream and count the valid and quarantined lines per file."""
    tables = jobs.stream_event_files(
        spark, table_path(data_dir, DELIVERIES), resolve_output_folder(spark, out_dir)
    )
    lines = union_all([tables.read("events"), tables.read("quarantine")])
    return lines.groupBy("file_name").agg(
        count_if(col("reason").isNull()).alias("n_ok"),
        count("reason").alias("n_rejected"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def stream_user_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate views, purchases and buy rate per user from the event stream."""
    return jobs.stream_user_stats(
        spark, table_path(data_dir, EVENT_LOG), resolve_output_folder(spark, out_dir)
    )


def stream_item_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate daily views, purchases and buy rate per item from the event stream."""
    return jobs.stream_item_windows(
        spark, table_path(data_dir, EVENT_LOG), resolve_output_folder(spark, out_dir)
    )


def stream_latest_properties(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream both property exports and return the latest value of each item property."""
    export_paths = [table_path(data_dir, name) for name in PROPERTY_EXPORTS]
    return jobs.stream_latest_properties(
        spark, export_paths, resolve_output_folder(spark, out_dir)
    )


def stream_candidate_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the stored candidates that have a positive interaction in the event stream."""
    events_path = table_path(data_dir, EVENT_LOG)
    candidates_path = table_path(data_dir, CANDIDATE_LISTS)
    return jobs.stream_candidate_labels(
        spark, events_path, candidates_path, resolve_output_folder(spark, out_dir)
    )


def stream_rerank(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Re-rank the candidate stream and return the top ten items per user."""
    events_path = table_path(data_dir, EVENT_LOG)
    candidates_path = table_path(data_dir, CANDIDATE_LISTS)
    return jobs.stream_rerank(
        spark,
        candidates_path,
        events_path,
        data_dir,
        resolve_output_folder(spark, out_dir),
    )


def stream_daily_hit_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the daily hit rate of the stored candidate lists against the event stream."""
    events_path = table_path(data_dir, EVENT_LOG)
    candidates_path = table_path(data_dir, CANDIDATE_LISTS)
    return jobs.stream_daily_hit_rate(
        spark, events_path, candidates_path, resolve_output_folder(spark, out_dir)
    )
