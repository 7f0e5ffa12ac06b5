"""Streaming jobs whose results are independent of arrival order, batch boundaries and restarts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit

from shelfrank.functions.events import POSITIVE_EVENTS, buy_rate, utc_day
from shelfrank.jobs.ingestion import Arrivals, append_arrivals
from shelfrank.limits import shuffle_partitions
from shelfrank.operators.features import (
    sum_by_key,
    event_counts,
    join_statistics,
    statistics,
    to_statistics,
)
from shelfrank.operators.joins import union_all
from shelfrank.operators.labels import positive_events
from shelfrank.operators.properties import latest_properties, to_versions
from shelfrank.operators.scoring import top_per_user, with_gbm_score
from shelfrank.operators.splits import get_distinct_ids, to_interactions
from shelfrank.schemas import (
    CANDIDATES,
    DELIVERIES,
    EVENTS,
    ITEM,
    PAIR_KEY,
    PROPERTIES,
    SIDES,
    USER,
)
from shelfrank.sources.buckets import Buckets
from shelfrank.sources.models import load_ranker
from shelfrank.sources.parquet import read_table
from shelfrank.sources.raw import read_interactions
from shelfrank.sources.scratch import materialize, create_scratch_folder
from shelfrank.sources.versioned import VersionedTables
from shelfrank.streaming.runner import LiveTable, TriggerConfig, read_stream, run_stream


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    event_priority = array_position(lit(list(POSITIVE_EVENTS)), col("strongest_event"))
    strongest_event = get(
        lit(list(POSITIVE_EVENTS)), F.max(event_priority).cast("int") - 1
    )
    keys = [name for name in matches.columns if name in CANDIDATES.names]
    first_timestamp = F.min("first_timestamp")
    return matches.groupBy(*keys).agg(
        strongest_event.alias("strongest_event"),
        first_timestamp.alias("first_timestamp"),
    )


# Downstream consumers read the streaming output through these tables, e.g. ``USER_STATS.read(spark, out_dir)``.
USER_STATS = LiveTable(
    "user_counts",
    lambda df: sum_by_key(df, [USER.id]),
    lambda df: to_statistics(df, USER),
)
ITEM_DAYS = LiveTable(
    "item_days",
    lambda df: sum_by_key(df, [ITEM.id, "day"]),
    lambda df: df.withColumn("buy_rate", buy_rate("n_buys", "n_views")),
)
LATEST_PROPERTIES = LiveTable("latest", latest_properties)
POSITIVES = LiveTable("positives", _aggregate_matches)
TOP_RECOMMENDATIONS = LiveTable(
    "top_tens",
    top_per_user,
    lambda df: df.select(*PAIR_KEY, "rank", "score", "gbm_score"),
)
DAILY_HITS = LiveTable(
    "daily_hits",
    lambda df: sum_by_key(df, ["day", "event"]),
    lambda df: df.withColumn("hit_rate", col("n_top_ten") / col("n_events")),
)


def _read_interaction_stream(
    spark: SparkSession, events_path: str, pace: TriggerConfig
) -> DataFrame:
    return to_interactions(read_stream(spark, events_path, EVENTS, pace))


def _bucket_static_table(static_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Bucket the static side of a stream-static join once, so that only the micro-batches are shuffled."""
    buckets = Buckets.about(join_keys, shuffle_partitions(static_df.sparkSession))
    return buckets.store(
        create_scratch_folder(static_df.sparkSession, "fixed"),
        buckets.arrange(static_df),
    )


def stream_event_files(
    spark: SparkSession,
    deliveries_path: str,
    out_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> VersionedTables:
    """Ingest each line of the incoming event files into the ``events`` or ``quarantine`` table exactly once."""
    tables = VersionedTables(spark, out_dir)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        append_arrivals(Arrivals.among(batch_df, tables), tables)

    run_stream(
        read_stream(spark, deliveries_path, DELIVERIES, pace),
        tables,
        process_batch,
        pace,
    )
    return tables


def stream_user_stats(
    spark: SparkSession,
    events_path: str,
    out_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update each user's view count, purchase count and buy rate."""
    stream_df = _read_interaction_stream(spark, events_path, pace)
    return USER_STATS.follow(
        stream_df, lambda batch_df: event_counts(batch_df, USER), out_dir, pace
    )


def stream_item_windows(
    spark: SparkSession,
    events_path: str,
    out_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain view and purchase counts per item and UTC day, including arbitrarily late events."""

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        daily_counts = event_counts(
            batch_df.where("timestamp IS NOT NULL"), ITEM, utc_day(col("timestamp"))
        )
        return daily_counts.toDF(ITEM.id, "day", "n_views", "n_buys")

    return ITEM_DAYS.follow(
        _read_interaction_stream(spark, events_path, pace),
        compute_updates,
        out_dir,
        pace,
    )


def stream_latest_properties(
    spark: SparkSession,
    export_paths: Sequence[str],
    out_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the latest value of each item property from multiple streams of out-of-order updates."""
    stream_df = to_versions(
        union_all(read_stream(spark, path, PROPERTIES, pace) for path in export_paths)
    )
    return LATEST_PROPERTIES.follow(stream_df, latest_properties, out_dir, pace)


def stream_candidate_labels(
    spark: SparkSession,
    events_path: str,
    candidates_path: str,
    out_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Label stored candidates positive as matching events arrive, tracking the strongest event and first timestamp."""
    candidates = _bucket_static_table(
        read_table(spark, candidates_path, CANDIDATES).select(CANDIDATES.names),
        PAIR_KEY,
    )

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        matches = positive_events(batch_df).selectExpr(
            *PAIR_KEY, "event AS strongest_event", "timestamp AS first_timestamp"
        )
        return candidates.join(_aggregate_matches(matches), PAIR_KEY)

    return POSITIVES.follow(
        _read_interaction_stream(spark, events_path, pace),
        compute_updates,
        out_dir,
        pace,
    )


def stream_rerank(
    spark: SparkSession,
    candidates_path: str,
    events_path: str,
    ranker_dir: str,
    out_dir: str,
    score_type: str = "float",
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score incoming candidates and maintain each user's top ten recommendations.

    ``score_type`` is the data type of the input files' ``score`` column; ``build_candidates`` writes 'double'.
    """
    interactions = read_interactions(spark, events_path)
    forest = load_ranker(spark, ranker_dir)
    user_stats, item_stats = (
        materialize(statistics(interactions, side)) for side in SIDES
    )

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        scored_df = with_gbm_score(
            join_statistics(batch_df, user_stats, item_stats), forest
        )
        return top_per_user(scored_df.select(*CANDIDATES.names, "gbm_score"))

    stream_df = read_stream(
        spark, candidates_path, f"user_id long, item_id long, score {score_type}", pace
    )
    return TOP_RECOMMENDATIONS.follow(stream_df, compute_updates, out_dir, pace)


def stream_daily_hit_rate(
    spark: SparkSession,
    events_path: str,
    candidates_path: str,
    out_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count hits on users' stored candidate lists and top ten candidates, per UTC day and event type."""
    candidates = read_table(spark, candidates_path, CANDIDATES).select(CANDIDATES.names)
    top_candidates = materialize(
        top_per_user(candidates, "score").select(*PAIR_KEY, "rank")
    )
    flagged_candidates = _bucket_static_table(
        candidates.join(top_candidates, PAIR_KEY, "left").selectExpr(
            *PAIR_KEY, "rank IS NOT NULL AS top_ten"
        ),
        PAIR_KEY,
    )
    candidate_users = _bucket_static_table(
        get_distinct_ids(top_candidates, USER), [USER.id]
    )
    group_keys = ["day", "event"]

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        timestamped_events = positive_events(batch_df).where("timestamp IS NOT NULL")
        pair_counts = timestamped_events.groupBy(
            utc_day(col("timestamp")).alias("day"), "event", *PAIR_KEY
        ).count()
        # Both joins are inner joins, so a small batch can be broadcast and the static side needs no sort.
        hits = pair_counts.join(flagged_candidates, PAIR_KEY).selectExpr(
            *group_keys, "count AS n_listed", "if(top_ten, count, 0) AS n_top_ten"
        )
        # Pre-aggregate to one row per user, day and event type so that crawlers cannot skew the join on user.
        user_counts = pair_counts.groupBy(*group_keys, USER.id).agg(
            F.sum("count").alias("n_events")
        )
        return sum_by_key(
            union_all([user_counts.join(candidate_users, USER.id).drop(USER.id), hits]),
            group_keys,
        ).fillna(0)

    return DAILY_HITS.follow(
        _read_interaction_stream(spark, events_path, pace),
        compute_updates,
        out_dir,
        pace,
    )
