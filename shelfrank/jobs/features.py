"""Jobs that build labelled ranking data from stored candidates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.functions.draws import SEED
from shelfrank.functions.events import POSITIVE_EVENTS
from shelfrank.operators.chunks import USERS_PER_CHUNK, with_chunk
from shelfrank.operators.features import compact_features, statistics
from shelfrank.operators.joins import skew_join
from shelfrank.operators.labels import label_candidates, positive_pairs
from shelfrank.operators.sampling import HOLDOUT_SHARE, holdout_fold
from shelfrank.schemas import (
    CANDIDATES,
    FEATURED_COLUMNS,
    ITEM,
    LABELLED_COLUMNS,
    USER,
    Side,
    statistics_file_schema,
)
from shelfrank.sources.csv_files import read_csv, write_csv
from shelfrank.sources.filesystem import join, find_last_match
from shelfrank.sources.metrics import record
from shelfrank.sources.parquet import (
    PARQUET_FILES,
    read_parts,
    write_table,
    write_user_parts,
)
from shelfrank.sources.raw import read_interactions
from shelfrank.sources.scratch import materialize

CHUNKS_FOLDER = "chunks"


def user_stats(spark: SparkSession, events_path: str, out_dir: str) -> None:
    """Compute views, purchases and buy rate per user from a CSV or Parquet event log and write them as CSV."""
    write_statistics(read_interactions(spark, events_path), USER, out_dir)


def item_stats(spark: SparkSession, events_path: str, out_dir: str) -> None:
    """Compute views, purchases and buy rate per item from a CSV or Parquet event log and write them as CSV."""
    write_statistics(read_interactions(spark, events_path), ITEM, out_dir)


def write_statistics(interactions: DataFrame, side: Side, path: str) -> None:
    write_csv(
        statistics(interactions, side).withColumnRenamed(side.id, side.log_id), path
    )


def read_statistics(spark: SparkSession, side: Side, path: str) -> DataFrame:
    return read_csv(spark, path, statistics_file_schema(side)).withColumnRenamed(
        side.log_id, side.id
    )


def merge_features(
    spark: SparkSession,
    candidates_dir: str,
    user_stats_path: str,
    item_stats_path: str,
    out_dir: str,
    pattern: str = PARQUET_FILES,
    float32: bool = False,
) -> DataFrame:
    """Join stored user and item statistics to the candidates in files matching a glob pattern."""
    candidates = read_parts(spark, candidates_dir, CANDIDATES.names, pattern).select(
        CANDIDATES.names
    )
    features = skew_join(
        candidates,
        read_statistics(spark, ITEM, item_stats_path),
        [ITEM.id],
        "left",
        origin=candidates,
    )
    # The write needs each user in a single partition, so it shares one shuffle with the last join. Repartition
    # explicitly: adaptive query execution may split a join's own shuffle partitions, spreading a user across tasks.
    user_features = read_statistics(spark, USER, user_stats_path)
    features = (
        features.repartition(USER.id)
        .join(user_features, USER.id, "left")
        .select(*FEATURED_COLUMNS)
    )
    return write_user_parts(
        compact_features(features) if float32 else features, out_dir
    )


def build_labels(
    spark: SparkSession,
    features_dir: str,
    events_path: str,
    out_dir: str,
    positive_events: Sequence[str] = POSITIVE_EVENTS,
    pattern: str = PARQUET_FILES,
) -> DataFrame:
    """Label candidate feature rows from positive user-item interactions and record the number of positive pairs."""
    positives = materialize(
        positive_pairs(read_interactions(spark, events_path), positive_events)
    )
    candidates = read_parts(spark, features_dir, FEATURED_COLUMNS, pattern)
    labelled = write_user_parts(label_candidates(candidates, positives), out_dir)
    summary = {
        "positive_events": list(positive_events),
        "n_positive_pairs": positives.count(),
    }
    record(spark, out_dir, "labels", [summary])
    return labelled


def read_labelled(
    spark: SparkSession, labelled_dir: str, pattern: str = PARQUET_FILES
) -> DataFrame:
    return read_parts(spark, labelled_dir, LABELLED_COLUMNS, pattern).select(
        *LABELLED_COLUMNS
    )


def holdout_users(
    spark: SparkSession,
    labelled_dir: str,
    out_dir: str,
    share: float = HOLDOUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Write labelled candidates to ``fold=train`` and ``fold=valid`` partitions with disjoint users."""
    return write_folds(read_labelled(spark, labelled_dir), out_dir, share, seed)


def write_folds(
    labelled: DataFrame, out_dir: str, share: float = HOLDOUT_SHARE, seed: int = SEED
) -> DataFrame:
    return write_table(
        labelled.withColumn("fold", holdout_fold(labelled, share, seed)),
        out_dir,
        ["fold"],
    )


def chunk_candidates(
    spark: SparkSession,
    candidates_dir: str,
    out_dir: str,
    users_per_chunk: int = USERS_PER_CHUNK,
) -> DataFrame:
    """Write stored candidates to ``chunks/chunk=N`` partitions of one file each, without splitting any user.

    A rerun overwrites ``chunks`` and leaves the rest of ``out_dir`` unchanged.
    """
    chunked = with_chunk(
        read_parts(spark, candidates_dir, CANDIDATES.names), users_per_chunk
    )
    path = join(out_dir, CHUNKS_FOLDER)
    written = write_table(
        chunked.repartition("chunk").sortWithinPartitions("chunk", "user_id"),
        path,
        ["chunk"],
    )
    return (
        read_chunks(spark, out_dir)
        if find_last_match(spark, join(path, "chunk=*"))
        else written
    )


def read_chunks(spark: SparkSession, out_dir: str, chunks: str = "*") -> DataFrame:
    """Read the chunks whose number matches a glob pattern, ignoring anything else in the directory."""
    path = join(out_dir, CHUNKS_FOLDER)
    reader = spark.read.options(basePath=path, pathGlobFilter=PARQUET_FILES)
    return reader.parquet(join(path, f"chunk={chunks}")).withColumn(
        "chunk", col("chunk").cast("int")
    )
