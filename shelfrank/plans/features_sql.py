"""DuckDB reference SQL for the ranking data queries."""

from shelfrank.plans.shared_sql import with_shared_ctes

USER_STATS_SQL = with_shared_ctes("FROM user_totals")

ITEM_STATS_SQL = with_shared_ctes("FROM item_totals")

MERGE_ITEM_STATS_SQL = with_shared_ctes("""
SELECT item_id, count(*) FILTER (event = 'view') AS item_total_views,
       count(*) FILTER (event = 'transaction') AS item_total_buys,
       item_total_buys / nullif(item_total_views, 0) AS item_buy_rate,
       count(*) FILTER (is_new AND event = 'view') AS new_views,
       count(*) FILTER (is_new AND event = 'transaction') AS new_buys
FROM (SELECT item_id, event, false AS is_new FROM log UNION ALL SELECT itemid, event, true FROM judged)
WHERE item_id IS NOT NULL GROUP BY item_id HAVING item_total_views > 0
""")

MERGE_FEATURES_SQL = with_shared_ctes("SELECT * EXCLUDE (label) FROM labelled")

COMPACT_FEATURES_SQL = with_shared_ctes(
    "SELECT user_id, item_id, score, COLUMNS('_total_|_rate')::FLOAT FROM labelled"
)

BUILD_LABELS_SQL = with_shared_ctes("FROM labelled")

LABELED_CANDIDATES_FROM_VECTORS_SQL = with_shared_ctes("""
SELECT * EXCLUDE (rank, strong), (strong IS NOT NULL)::TINYINT AS label
FROM cosine_lists
LEFT JOIN user_totals USING (user_id)
LEFT JOIN item_totals USING (item_id)
LEFT JOIN positives USING (user_id, item_id)
WHERE rank <= 300
""")

LEAK_FREE_RANKING_DATASET_SQL = with_shared_ctes("""
WITH train AS (FROM split_log WHERE split = 'train'),
touches AS (FROM split_log WHERE event IN ('view', 'addtocart', 'transaction')),
by_user AS (
    SELECT user_id, count(*) FILTER (event = 'view') AS views, count(*) FILTER (event = 'transaction') AS buys
    FROM train GROUP BY user_id HAVING views > 0
), by_item AS (
    SELECT item_id, count(*) FILTER (event = 'view') AS views, count(*) FILTER (event = 'transaction') AS buys
    FROM train GROUP BY item_id HAVING views > 0
), by_pair AS (SELECT user_id, item_id, list(split) AS splits FROM touches GROUP BY ALL)
SELECT user_id, item_id, score,
       coalesce(u.views, 0) AS user_total_views, coalesce(u.buys, 0) AS user_total_buys,
       coalesce(u.buys / u.views, 0) AS user_buy_rate,
       coalesce(i.views, 0) AS item_total_views, coalesce(i.buys, 0) AS item_total_buys,
       coalesce(i.buys / i.views, 0) AS item_buy_rate,
       coalesce(list_contains(splits, 'valid'), false)::TINYINT AS valid_label,
       coalesce(list_contains(splits, 'test'), false)::TINYINT AS test_label
FROM candidate_lists
LEFT JOIN by_user u USING (user_id)
LEFT JOIN by_item i USING (item_id)
LEFT JOIN by_pair USING (user_id, item_id)
""")

POINT_IN_TIME_STATS_SQL = with_shared_ctes("""
SELECT *, count(*) FILTER (event = 'view') OVER user_past AS user_total_views,
       count(*) FILTER (event = 'transaction') OVER user_past AS user_total_buys,
       user_total_buys / nullif(user_total_views, 0) AS user_buy_rate,
       count(*) FILTER (event = 'view') OVER item_past AS item_total_views,
       count(*) FILTER (event = 'transaction') OVER item_past AS item_total_buys,
       item_total_buys / nullif(item_total_views, 0) AS item_buy_rate
FROM log WHERE timestamp IS NOT NULL
WINDOW user_past AS (PARTITION BY user_id ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       item_past AS (PARTITION BY item_id ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY user_id IS NOT NULL AND item_id IS NOT NULL
""")

USER_CHUNK_FILES_SQL = """
SELECT user_id, ((row_number() OVER (ORDER BY user_id) - 1) // 1024)::INT AS chunk, count(*) AS n_rows,
       chunk < 300 AS evaluated
FROM candidate_lists GROUP BY user_id
"""
