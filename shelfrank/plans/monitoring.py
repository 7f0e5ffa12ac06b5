"""Queries that audit input data quality and monitor changes in the data."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import audits, profiles
from shelfrank.operators.features import fill_features, with_features
from shelfrank.operators.labels import build_ranking_rows
from shelfrank.sources.inputs import Inputs


def audit_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues that would silently distort splits, statistics or the item table."""
    inputs = Inputs(spark, data_dir)
    return audits.audit_raw_inputs(inputs.events, inputs.history, inputs.categories)


def audit_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ID overlap between the event log, the saved model and the stored candidate lists."""
    inputs = Inputs(spark, data_dir)
    return audits.audit_id_coverage(
        inputs.interactions, inputs.model, inputs.candidates
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, min, max, mean and standard deviation of the seven features, by label."""
    inputs = Inputs(spark, data_dir)
    return profiles.profile_features(
        build_ranking_rows(inputs.candidates, inputs.interactions)
    )


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantile edges that divide each zero-filled feature into 255 bins."""
    inputs = Inputs(spark, data_dir)
    return profiles.compute_feature_bins(
        fill_features(with_features(inputs.candidates, inputs.interactions))
    )


def approx_vocab_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct user and item counts, to size the model for any training cutoff."""
    return profiles.estimate_vocab_growth(Inputs(spark, data_dir).interactions)


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and items with a large share of all events, such as crawlers and best sellers."""
    return profiles.heavy_hitters(Inputs(spark, data_dir).interactions)
