"""Incremental updates to stored tables. Every update is atomic and idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfrank.functions.events import DAY_MS
from shelfrank.jobs.ingestion import INGESTED_FILES_TABLE, Arrivals
from shelfrank.jobs.preparation import read_split
from shelfrank.operators.deliveries import get_accepted_events, validate_lines
from shelfrank.operators.embeddings import Embeddings
from shelfrank.operators.encoding import fit_encoders, new_codes
from shelfrank.operators.features import sum_by_key, event_counts, to_statistics
from shelfrank.operators.joins import skew_join
from shelfrank.operators.properties import (
    PROPERTY_KEY,
    latest_properties,
    detect_upserts,
    to_versions,
)
from shelfrank.operators.search import N_CANDIDATES, nearest_items
from shelfrank.operators.splits import get_distinct_ids, to_interactions
from shelfrank.schemas import CANDIDATES, ITEM, PAIR_KEY, USER
from shelfrank.sources.models import load_embeddings
from shelfrank.sources.parquet import by_user, read_parts, create_local_table
from shelfrank.sources.raw import read_interactions, read_property_export
from shelfrank.sources.scratch import materialize
from shelfrank.sources.versioned import VersionedTables

ACTIVE_DAYS = 7


def latest_properties_table(spark: SparkSession, table_dir: str) -> VersionedTables:
    """Open the versioned ``latest`` table, which holds the most recent value per item and property."""
    return VersionedTables(spark, table_dir, {"latest": latest_properties})


def upsert_item_properties(
    spark: SparkSession, export_path: str, table_dir: str
) -> DataFrame:
    """Upsert a property export into the table of latest values; stale rows never overwrite newer ones.

    Only the changed keys are written. Returns the whole table with each key's ``action`` in this merge.
    """
    tables = latest_properties_table(spark, table_dir)
    incoming = latest_properties(to_versions(read_property_export(spark, export_path)))
    if not tables.parts:
        tables.append({"latest": incoming})
        return tables.read("latest").withColumn("action", lit("insert"))
    upserts = materialize(detect_upserts(tables.read_unmerged("latest"), incoming))
    tables.append({"latest": upserts.drop("action")})
    return (
        tables.read("latest")
        .join(upserts.select(*PROPERTY_KEY, "action"), PROPERTY_KEY, "left")
        .fillna("keep", ["action"])
    )


def item_counts_table(spark: SparkSession, table_dir: str) -> VersionedTables:
    """Open the versioned tables holding ``counts`` (views and purchases per item) and the ingested file names."""
    return VersionedTables(
        spark, table_dir, {"counts": lambda counts: sum_by_key(counts, [ITEM.id])}
    )


def count_item_events(spark: SparkSession, events_path: str, table_dir: str) -> None:
    """Write per-item view and purchase counts from the event log as the baseline for ``merge_item_stats``."""
    counts = event_counts(read_interactions(spark, events_path), ITEM)
    item_counts_table(spark, table_dir).replace(
        {
            "counts": counts,
            INGESTED_FILES_TABLE: create_local_table(spark, [], "file_name string"),
        }
    )


def merge_item_stats(spark: SparkSession, source: str, table_dir: str) -> DataFrame:
    """Merge unprocessed event files into the stored item counts without rereading the event log.

    Returns statistics for all items, including the ``new_views`` and ``new_buys`` from these files.
    """
    tables = item_counts_table(spark, table_dir)
    arrivals = Arrivals.at(source, tables)
    events = to_interactions(
        get_accepted_events(materialize(validate_lines(arrivals.lines)))
    )
    new_counts = event_counts(events, ITEM)
    tables.append({"counts": new_counts, INGESTED_FILES_TABLE: arrivals.files})
    deltas = new_counts.toDF(ITEM.id, "new_views", "new_buys")
    return (
        to_statistics(tables.read("counts"), ITEM)
        .join(deltas, ITEM.id, "left")
        .fillna(0, ["new_views", "new_buys"])
    )


def extend_id_encoders(
    spark: SparkSession, splits_dir: str, period: str, table_dir: str
) -> DataFrame:
    """Assign the next available codes to unseen ids in a stored split; the first call fits the encoders."""
    return append_codes(read_split(spark, splits_dir, period), period, table_dir)


def append_codes(interactions: DataFrame, period: str, table_dir: str) -> DataFrame:
    """Append codes for unseen ids and return the encoder table (side, id, code, added_in).

    The table is append-only, so existing codes never change.
    """
    tables = VersionedTables(interactions.sparkSession, table_dir)
    added_codes = (
        new_codes(tables.read("encoders"), interactions)
        if tables.parts
        else fit_encoders(interactions)
    )
    tables.append({"encoders": added_codes.withColumn("added_in", lit(period))})
    return tables.read("encoders")


def import_candidates(spark: SparkSession, candidates_dir: str, table_dir: str) -> None:
    """Copy stored candidate lists into a versioned table that ``refresh_candidates`` can update."""
    candidates = _to_candidate_rows(
        read_parts(spark, candidates_dir, CANDIDATES.names), refreshed=False
    )
    VersionedTables(spark, table_dir).replace({"lists": by_user(candidates)})


def refresh_candidates(
    spark: SparkSession,
    model_dir: str,
    events_path: str,
    table_dir: str,
    active_days: int = ACTIVE_DAYS,
    k: int = N_CANDIDATES,
) -> DataFrame:
    """Regenerate full candidate lists from the model for users active in the event log's last ``active_days`` days."""
    tables = VersionedTables(spark, table_dir)
    model = load_embeddings(spark, model_dir)
    interactions = read_interactions(spark, events_path)
    max_timestamp = interactions.agg(F.max("timestamp")).first()[0] or 0
    active_ids = get_distinct_ids(
        interactions.where(col("timestamp") > max_timestamp - active_days * DAY_MS),
        USER,
    )
    active_users = materialize(model.users.join(active_ids, "user_id", "left_semi"))

    new_candidates = _to_candidate_rows(
        nearest_items(Embeddings(active_users, model.items), k), refreshed=True
    )
    existing = tables.read("lists")
    inactive = skew_join(
        existing,
        active_users.select("user_id"),
        ["user_id"],
        "left_anti",
        origin=existing,
    )
    retained_candidates = _to_candidate_rows(inactive, refreshed=False)
    tables.replace({"lists": by_user(retained_candidates.unionByName(new_candidates))})
    return tables.read("lists")


def _to_candidate_rows(candidates: DataFrame, refreshed: bool) -> DataFrame:
    return candidates.select(
        *PAIR_KEY, col("score").cast("double"), lit(refreshed).alias("refreshed")
    )
