"""Queries that build the re-ranker's training data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shelfrank.jobs import features as jobs
from shelfrank.jobs import updates
from shelfrank.operators import sampling
from shelfrank.operators.chunks import QUICK_CHUNKS
from shelfrank.operators.features import (
    point_in_time_statistics,
    retrieve_with_features,
)
from shelfrank.operators.labels import (
    label_candidates,
    build_leak_free_rows,
    list_sizes,
    positive_pairs,
    build_ranking_rows,
)
from shelfrank.schemas import ITEM, SIDES, USER, Side
from shelfrank.session import run_in_parallel
from shelfrank.sources.filesystem import join
from shelfrank.sources.inputs import CANDIDATE_LISTS, DELIVERIES, EVENT_LOG, Inputs
from shelfrank.sources.parquet import table_path, write_table
from shelfrank.sources.scratch import resolve_output_folder


def build_labelled_candidates(inputs: Inputs) -> DataFrame:
    """Label the stored candidates using the full event log."""
    return label_candidates(inputs.candidates, positive_pairs(inputs.interactions))


def write_ranking_rows(inputs: Inputs, folder: str) -> str:
    """Run the statistics, feature and label stages as one plan, write the result and return its path."""
    labelled_dir = join(folder, "labelled")
    write_table(
        build_ranking_rows(inputs.candidates, inputs.interactions), labelled_dir
    )
    return labelled_dir


def _export_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None, side: Side
) -> DataFrame:
    folder = resolve_output_folder(spark, out_dir)
    jobs.write_statistics(Inputs(spark, data_dir).interactions, side, folder)
    return jobs.read_statistics(spark, side, folder)


def user_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each user's view count, purchase count and buy rate to CSV, and read them back."""
    return _export_statistics(spark, data_dir, out_dir, USER)


def item_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each item's view count, purchase count and buy rate to CSV, and read them back."""
    return _export_statistics(spark, data_dir, out_dir, ITEM)


def merge_item_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write per-item counts from the event log, then update them incrementally from the incoming event files."""
    folder = resolve_output_folder(spark, out_dir)
    updates.count_item_events(spark, table_path(data_dir, EVENT_LOG), folder)
    return updates.merge_item_stats(spark, table_path(data_dir, DELIVERIES), folder)


def merge_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    float32: bool = False,
) -> DataFrame:
    """Export the user and item statistics, join them to the stored candidates and write the result."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    paths = {side: join(folder, f"{side.name}_stats") for side in SIDES}
    run_in_parallel(
        spark,
        (
            partial(jobs.write_statistics, inputs.interactions, *entry)
            for entry in paths.items()
        ),
    )
    candidates_path = inputs.path(CANDIDATE_LISTS)
    return jobs.merge_features(
        spark,
        candidates_path,
        *paths.values(),
        join(folder, "featured"),
        float32=float32,
    )


def compact_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run `merge_features` with all features stored as 32-bit floats."""
    return merge_features(spark, data_dir, out_dir, float32=True)


def build_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the candidate feature table, add labels and write the result."""
    folder = resolve_output_folder(spark, out_dir)
    merge_features(spark, data_dir, folder)
    return jobs.build_labels(
        spark,
        join(folder, "featured"),
        table_path(data_dir, EVENT_LOG),
        join(folder, "labelled"),
    )


def labeled_candidates_from_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full re-ranker training table in one plan: retrieve candidates, join statistics and add labels."""
    inputs = Inputs(spark, data_dir)
    candidates = retrieve_with_features(inputs.model, inputs.interactions).drop("rank")
    return label_candidates(candidates, positive_pairs(inputs.interactions))


def leak_free_ranking_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ranking data with statistics from the train split and labels from the validation and test splits."""
    inputs = Inputs(spark, data_dir)
    return build_leak_free_rows(inputs.candidates, inputs.splits)


def point_in_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the six user and item statistics computed from strictly earlier events."""
    return point_in_time_statistics(Inputs(spark, data_dir).interactions)


def user_chunk_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write candidates chunked by user, and return each user's chunk, row count and quick-evaluation flag."""
    chunks = jobs.chunk_candidates(
        spark,
        table_path(data_dir, CANDIDATE_LISTS),
        resolve_output_folder(spark, out_dir),
    )
    user_counts = chunks.groupBy("user_id", "chunk").agg(count("*").alias("n_rows"))
    return user_counts.withColumn("evaluated", col("chunk") < QUICK_CHUNKS)


def downsample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all positive candidates and a seeded 5% sample of the negatives."""
    return sampling.downsample_negatives(
        build_labelled_candidates(Inputs(spark, data_dir))
    )


def holdout_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write labelled candidates as train and validation folds, and return each user's fold and list size."""
    folds = jobs.write_folds(
        build_labelled_candidates(Inputs(spark, data_dir)),
        resolve_output_folder(spark, out_dir),
    )
    return list_sizes(folds, ["user_id", "fold"])


def ranking_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled, zero-filled rows used to train and validate the re-ranker, with their fold."""
    inputs = Inputs(spark, data_dir)
    return sampling.training_sample(
        build_ranking_rows(inputs.candidates, inputs.interactions)
    )
