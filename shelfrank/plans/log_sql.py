"""DuckDB reference SQL for the click log queries."""

from shelfrank.plans.shared_sql import with_shared_ctes

INGEST_EVENT_FILES_SQL = with_shared_ctes("FROM judged")

TO_INTERACTIONS_SQL = with_shared_ctes(
    "SELECT * REPLACE (epoch_ms(timestamp) AS timestamp) FROM log"
)

DISTINCT_USERS_SQL = with_shared_ctes(
    "SELECT DISTINCT user_id FROM log WHERE user_id IS NOT NULL"
)

TIME_CUTOFFS_SQL = with_shared_ctes("""
SELECT percent, hundredths / 100 AS cutoff_ms,
       (SELECT count(*) FROM log WHERE 100 * timestamp <= hundredths) AS n_at_or_before
FROM cutoffs
""")

TEMPORAL_SPLIT_SQL = with_shared_ctes(
    "SELECT * REPLACE (epoch_ms(timestamp) AS timestamp) FROM split_log"
)

SPLIT_SIZES_SQL = with_shared_ctes("""
SELECT split, count(timestamp) AS n_events FROM split_names LEFT JOIN split_log USING (split) GROUP BY split
""")

INTERACTION_SUMMARY_SQL = with_shared_ctes("""
WITH outcomes AS (
    SELECT *, CASE WHEN user_id IS NULL OR item_id IS NULL THEN 'null_id' WHEN userid IS NULL THEN 'cold_user'
                   WHEN itemid IS NULL THEN 'cold_item' ELSE 'kept' END AS outcome
    FROM coded_log
)
SELECT split, count(outcome) AS n_events,
       count(*) FILTER (outcome = 'null_id') AS n_null_id,
       count(*) FILTER (outcome = 'cold_user') AS n_cold_user,
       count(*) FILTER (outcome = 'cold_item') AS n_cold_item,
       count(*) FILTER (outcome = 'kept') AS n_kept,
       count(DISTINCT user_id) FILTER (outcome = 'kept') AS n_users,
       count(DISTINCT item_id) FILTER (outcome = 'kept') AS n_items
FROM split_names LEFT JOIN outcomes USING (split) GROUP BY split
""")

FIT_ID_ENCODERS_SQL = with_shared_ctes(
    "SELECT *, count(*) OVER (PARTITION BY side) AS vocab_size FROM codes"
)

ENCODE_INTERACTIONS_SQL = with_shared_ctes(
    "FROM coded_log WHERE userid IS NOT NULL AND itemid IS NOT NULL"
)

APPLY_ENCODERS_SQL = with_shared_ctes("FROM coded_log")

EXTEND_ID_ENCODERS_SQL = with_shared_ctes("""
SELECT side, id, (row_number() OVER (PARTITION BY side ORDER BY period, id) - 1)::INT AS code,
       ['train', 'valid', 'test'][period] AS added_in
FROM (SELECT side, id, min(list_position(['train', 'valid', 'test'], split)) AS period FROM split_ids GROUP BY ALL)
""")

POSITIVE_PAIRS_SQL = with_shared_ctes("FROM positives")

GROUND_TRUTH_SETS_SQL = with_shared_ctes("""
SELECT user_id, list(DISTINCT item_id ORDER BY item_id) AS item_ids, count(DISTINCT item_id)::INT AS n_items
FROM coded_log WHERE split = 'test' AND userid IS NOT NULL AND itemid IS NOT NULL GROUP BY user_id
""")

INTERACTION_COMPONENTS_SQL = with_shared_ctes("""
WITH RECURSIVE pairs AS (
    SELECT DISTINCT user_id, item_id FROM split_log
    WHERE split = 'train' AND user_id IS NOT NULL AND item_id IS NOT NULL
), links AS (
    SELECT 'item' AS side, item_id AS id, 'user' AS next_side, user_id AS next_id FROM pairs
    UNION ALL SELECT 'user', user_id, 'item', item_id FROM pairs
), reached(side, id, origin) AS (
    SELECT 'item', item_id, item_id FROM pairs
    UNION
    SELECT next_side, next_id, origin FROM reached JOIN links USING (side, id)
    WHERE next_side = 'user' OR next_id > origin
)
SELECT *, count(*) FILTER (side = 'user') OVER island AS n_users, count(*) FILTER (side = 'item') OVER island AS n_items
FROM (SELECT side, id, min(origin) AS component FROM reached GROUP BY ALL)
WINDOW island AS (PARTITION BY component)
""")
