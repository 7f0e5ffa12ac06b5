"""DuckDB reference SQL for the streaming results after all input has been processed."""

from shelfrank.plans.shared_sql import with_shared_ctes

STREAM_EVENT_FILES_SQL = with_shared_ctes("""
SELECT file_name, count(*) FILTER (status = 'ok') AS n_ok, count(*) FILTER (status <> 'ok') AS n_rejected,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM judged GROUP BY file_name
""")

STREAM_USER_STATS_SQL = with_shared_ctes("FROM user_totals")

STREAM_ITEM_WINDOWS_SQL = with_shared_ctes("""
SELECT item_id, epoch_ms(timestamp)::DATE AS day, count(*) FILTER (event = 'view') AS n_views,
       count(*) FILTER (event = 'transaction') AS n_buys, n_buys / nullif(n_views, 0) AS buy_rate
FROM log WHERE timestamp IS NOT NULL AND item_id IS NOT NULL AND event IN ('view', 'transaction')
GROUP BY item_id, day
""")

STREAM_LATEST_PROPERTIES_SQL = with_shared_ctes("FROM newest")

STREAM_CANDIDATE_LABELS_SQL = with_shared_ctes("""
SELECT user_id, item_id, score,
       CASE WHEN bool_or(event = 'transaction') THEN 'transaction'
            WHEN bool_or(event = 'addtocart') THEN 'addtocart' ELSE 'view' END AS strongest_event,
       min(timestamp) AS first_timestamp
FROM candidate_lists JOIN positive_log USING (user_id, item_id) GROUP BY user_id, item_id, score
""")

STREAM_RERANK_SQL = with_shared_ctes(
    "SELECT user_id, item_id, rank, score, gbm_score FROM scored WHERE rank <= 10"
)

STREAM_DAILY_HIT_RATE_SQL = with_shared_ctes("""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM candidate_lists
)
SELECT epoch_ms(timestamp)::DATE AS day, event, count(*) AS n_events, count(rank) AS n_listed,
       count(*) FILTER (rank <= 10) AS n_top_ten, n_top_ten / n_events AS hit_rate
FROM positive_log LEFT JOIN ranked USING (user_id, item_id)
WHERE timestamp IS NOT NULL AND user_id IN (SELECT user_id FROM candidate_lists) GROUP BY day, event
""")
