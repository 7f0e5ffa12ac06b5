"""Queries that search, evaluate and extend the saved retrieval model."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.matching import DOT
from shelfrank.jobs import retrieval, updates
from shelfrank.operators import cold_start, retrieval_metrics, search
from shelfrank.operators.approximate_search import approximate_nearest_items
from shelfrank.sources.inputs import CANDIDATE_LISTS, EVENT_LOG, Inputs
from shelfrank.sources.parquet import table_path
from shelfrank.sources.scratch import resolve_output_folder


def build_candidates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each user's exact top 300 items by cosine similarity."""
    return retrieval.build_candidates(
        spark, data_dir, resolve_output_folder(spark, out_dir)
    )


def refresh_candidates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the stored candidate lists, then regenerate those of recently active users from the model."""
    folder = resolve_output_folder(spark, out_dir)
    updates.import_candidates(spark, table_path(data_dir, CANDIDATE_LISTS), folder)
    return updates.refresh_candidates(
        spark, data_dir, table_path(data_dir, EVENT_LOG), folder
    )


def approx_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve each user's top 300 items by approximate nearest neighbour search, without scoring all pairs."""
    return approximate_nearest_items(Inputs(spark, data_dir).model).select(
        "user_id", "rank", "item_id", "score"
    )


def covisit_candidates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each training user's top 300 co-visitation candidates, based on consecutive item interactions."""
    return retrieval.write_covisit_candidates(
        Inputs(spark, data_dir).splits, resolve_output_folder(spark, out_dir)
    )


def top_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test user's top 50 items by raw dot product (the score used in training), with hits flagged."""
    inputs = Inputs(spark, data_dir)
    return retrieval_metrics.lists_with_hits(
        inputs.splits.test, inputs.model, metric=DOT
    )


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 50 nearest neighbours, excluding the item itself."""
    return search.similar_items(Inputs(spark, data_dir).item_vectors)


def export_item_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the item embeddings for a cosine similarity search service."""
    return retrieval.export_item_vectors(
        spark, data_dir, resolve_output_folder(spark, out_dir)
    ).drop("vec")


def item_vector_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each item's cluster assignment and squared distance to the centroid."""
    return retrieval.cluster_items(
        spark, data_dir, resolve_output_folder(spark, out_dir)
    )


def cold_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive embeddings for cold-start users from the items they interacted with."""
    inputs = Inputs(spark, data_dir)
    return cold_start.cold_user_vectors(inputs.interactions, inputs.model)


def cold_item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive embeddings for cold-start items from their category."""
    inputs = Inputs(spark, data_dir)
    return cold_start.cold_item_vectors(inputs.versions, inputs.item_vectors)


def evaluate_recall(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure and record the model's mean recall@50 on the test split."""
    inputs = Inputs(spark, data_dir)
    return retrieval.record_recall(
        inputs.splits.test, inputs.model, resolve_output_folder(spark, out_dir)
    )


def recall_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test user's ground-truth size, hit count and recall@50, for error analysis."""
    inputs = Inputs(spark, data_dir)
    ground_truth = retrieval_metrics.known_truth(inputs.splits.test, inputs.model)
    return retrieval_metrics.user_recall(
        retrieval_metrics.truth_ranks(ground_truth, inputs.model, search.RECALL_K)
    )


def recall_by_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall@50 on the test split for each model snapshot."""
    inputs = Inputs(spark, data_dir)
    return retrieval_metrics.recall_by_epoch(inputs.splits.test, inputs.snapshots)


def recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retrieval metrics at several values of k, to choose how many candidates to keep."""
    inputs = Inputs(spark, data_dir)
    return retrieval_metrics.recall_curve(inputs.splits.test, inputs.model)


def baseline_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall@50 for two untrained baselines, on the same test users as the model."""
    inputs = Inputs(spark, data_dir)
    return retrieval_metrics.baseline_recall(inputs.splits, inputs.model)


def candidate_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored candidates' recall of views, add-to-carts and purchases: an upper bound for any re-ranker."""
    inputs = Inputs(spark, data_dir)
    return retrieval_metrics.candidate_recall(inputs.candidates, inputs.interactions)


def checkpoint_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure churn in the top 50 lists between consecutive model snapshots."""
    return retrieval_metrics.checkpoint_churn(Inputs(spark, data_dir).snapshots)
