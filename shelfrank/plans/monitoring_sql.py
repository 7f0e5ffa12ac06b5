"""DuckDB reference SQL for the monitoring queries."""

from shelfrank.plans.shared_sql import with_shared_ctes

AUDIT_RAW_INPUTS_SQL = with_shared_ctes("""
WITH event_counts AS (
    SELECT 'events' AS source, count(*) AS n_rows,
           count(*) - count(timestamp) AS null_timestamp,
           count(*) - count(user_id) AS null_visitorid,
           count(*) - count(item_id) AS null_itemid,
           count(*) - count(*) FILTER (event IN ('view', 'addtocart', 'transaction')) AS unknown_event,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM visitor_events)) AS repeated_row,
           (SELECT count(item_id) FROM log ANTI JOIN history USING (item_id)) AS unlisted_item
    FROM log
), property_counts AS (
    SELECT 'properties' AS source, count(*) AS n_rows,
           count(*) - count(timestamp) AS null_timestamp,
           count(*) - count(item_id) AS null_itemid,
           count(*) - count(property) AS null_property,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM history)) AS repeated_row,
           (SELECT count(*) FROM (
               SELECT 1 FROM history WHERE item_id IS NOT NULL AND property IS NOT NULL AND timestamp IS NOT NULL
               GROUP BY item_id, property, timestamp HAVING count(DISTINCT value) > 1
           )) AS conflicting_version
    FROM history
), category_counts AS (
    SELECT 'categories' AS source, count(*) AS n_rows,
           count(parentid) FILTER (parentid NOT IN (SELECT categoryid FROM category_tree)) AS missing_parent
    FROM category_tree
)
SELECT source, rule, n_found, n_rows
FROM (
    UNPIVOT (FROM event_counts UNION ALL BY NAME FROM property_counts UNION ALL BY NAME FROM category_counts)
    ON COLUMNS(* EXCLUDE (source, n_rows)) INTO NAME rule VALUE n_found
)
""")

AUDIT_ID_COVERAGE_SQL = with_shared_ctes("""
WITH found(side, id, origin) AS (
    SELECT 'user', user_id, 'log' FROM log UNION ALL SELECT 'item', item_id, 'log' FROM log
    UNION ALL SELECT 'user', user_id, 'model' FROM users UNION ALL SELECT 'item', item_id, 'model' FROM items
    UNION ALL SELECT 'user', user_id, 'lists' FROM candidate_lists
    UNION ALL SELECT 'item', item_id, 'lists' FROM candidate_lists
), ids AS (
    SELECT side, id, bool_or(origin = 'model') AS in_model,
           count(*) FILTER (origin = 'log') AS logged, count(*) FILTER (origin = 'lists') AS listed
    FROM found WHERE id IS NOT NULL GROUP BY ALL
)
SELECT side, logged > 0 AS in_log, in_model, listed > 0 AS in_lists, count(*) AS n_ids,
       sum(logged)::BIGINT AS n_events, sum(listed)::BIGINT AS n_candidates
FROM ids GROUP BY ALL
""")

FEATURE_PROFILE_SQL = with_shared_ctes("""
SELECT feature, label, count(*) AS n_rows, count(*) - count(value) AS n_missing, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value, stddev_pop(value) AS std_value
FROM (
    SELECT feature, label, [score::DOUBLE, user_total_views, user_total_buys, user_buy_rate,
                            item_total_views, item_total_buys, item_buy_rate][place] AS value
    FROM labelled, feature_names
)
GROUP BY feature, label
""")

HEAVY_HITTERS_SQL = with_shared_ctes("""
SELECT side, id, count(*) AS n_events, (sum(count(*)) OVER (PARTITION BY side))::BIGINT AS n_total
FROM (SELECT 'user' AS side, user_id AS id FROM log UNION ALL SELECT 'item', item_id FROM log)
WHERE id IS NOT NULL GROUP BY side, id QUALIFY 1000 * n_events >= n_total
""")
