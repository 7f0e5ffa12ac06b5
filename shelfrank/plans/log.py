"""Queries that load, split and encode the click log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfrank.functions.events import ms_to_timestamp
from shelfrank.jobs import ingestion, preparation, updates
from shelfrank.operators import components, encoding, labels, retrieval_metrics, splits
from shelfrank.operators.deliveries import LINE_KEY, STATUS_OK
from shelfrank.operators.joins import union_all
from shelfrank.schemas import EVENTS, PAIR_KEY, SPLITS, USER
from shelfrank.sources.inputs import DELIVERIES, EVENT_LOG, Inputs
from shelfrank.sources.models import load_encoders, save_encoders
from shelfrank.sources.parquet import table_path
from shelfrank.sources.scratch import resolve_output_folder


def ingest_event_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the incoming event files, and return each line's validation status and, if accepted, parsed values."""
    tables = ingestion.ingest_event_files(
        spark, table_path(data_dir, DELIVERIES), resolve_output_folder(spark, out_dir)
    )
    accepted = tables.read("events").select(
        *LINE_KEY, lit(STATUS_OK).alias("status"), *EVENTS.names
    )
    return union_all(
        [accepted, tables.read("quarantine").selectExpr(*LINE_KEY, "reason AS status")]
    )


def to_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full log as (user_id, item_id, event, UTC timestamp), including rows with null timestamps."""
    return Inputs(spark, data_dir).interactions.withColumn(
        "timestamp", ms_to_timestamp(col("timestamp"))
    )


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user IDs in the event log."""
    return splits.get_distinct_ids(Inputs(spark, data_dir).interactions, USER)


def time_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact event-time quantiles that separate the train, validation and test splits."""
    return splits.time_cutoffs(Inputs(spark, data_dir).interactions)


def approx_time_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the split cutoffs with a quantile sketch."""
    return splits.approx_time_cutoffs(Inputs(spark, data_dir).interactions)


def temporal_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write separate train, validation and test tables, and return their union with a split column."""
    return preparation.split_events(
        spark, table_path(data_dir, EVENT_LOG), resolve_output_folder(spark, out_dir)
    ).together()


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events in each split."""
    return splits.split_sizes(splits.with_split(Inputs(spark, data_dir).interactions))


def interaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's size and the number of events dropped for null IDs or cold-start users and items."""
    interactions = Inputs(spark, data_dir).interactions
    return splits.interaction_summary(interactions, splits.Periods.of(interactions))


def fit_id_encoders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save dense, order-preserving user and item ID encoders on the train split."""
    fitted_encoders = encoding.fit_encoders(Inputs(spark, data_dir).splits.train)
    encoders = save_encoders(fitted_encoders, resolve_output_folder(spark, out_dir))
    return encoding.with_vocab_size(encoders, encoders)


def _encode_splits(
    spark: SparkSession, data_dir: str, out_dir: str | None, keep_unknown: bool
) -> DataFrame:
    interactions = Inputs(spark, data_dir).interactions
    folder = resolve_output_folder(spark, out_dir)
    periods = splits.Periods.of(interactions)
    save_encoders(
        encoding.fit_encoders(interactions.where(periods.holds("train"))), folder
    )
    encoded = encoding.apply_encoders(
        periods.assign(interactions), *load_encoders(spark, folder), keep_unknown
    )
    return encoded.select("split", *PAIR_KEY, "userid", "itemid", "event", "timestamp")


def encode_interactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode the IDs in all splits, dropping events whose user or item is not in the training vocabulary."""
    return _encode_splits(spark, data_dir, out_dir, keep_unknown=False)


def apply_encoders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode all timestamped events using the training vocabulary; cold-start users and items get null codes."""
    return _encode_splits(spark, data_dir, out_dir, keep_unknown=True)


def extend_id_encoders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save encoders on the train split, then append new IDs from the validation and test splits."""
    folder = resolve_output_folder(spark, out_dir)
    for split_name, interactions in zip(
        SPLITS, Inputs(spark, data_dir).splits, strict=True
    ):
        encoders = updates.append_codes(interactions, split_name, folder)
    return encoders


def positive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct user-item pairs with a view, add-to-cart or purchase; `strong` flags the latter two."""
    return labels.positive_pairs(Inputs(spark, data_dir).interactions)


def ground_truth_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct test items per user, limited to users and items seen in training."""
    return retrieval_metrics.ground_truth_sets(Inputs(spark, data_dir).splits)


def interaction_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the train interaction graph. Embeddings are not comparable across components."""
    return components.interaction_components(Inputs(spark, data_dir).splits.train)
