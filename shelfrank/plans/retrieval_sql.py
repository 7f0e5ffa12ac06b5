"""DuckDB reference SQL for the retrieval queries, using brute-force scoring of all pairs."""

from shelfrank.plans.shared_sql import with_shared_ctes

BUILD_CANDIDATES_SQL = with_shared_ctes("FROM cosine_lists WHERE rank <= 300")

TOP_INNER_PRODUCT_SQL = with_shared_ctes("""
SELECT user_id, item_id, list_dot_product(u, v) AS score,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank,
       truth.item_id IS NOT NULL AS hit
FROM users CROSS JOIN items LEFT JOIN truth USING (user_id, item_id)
WHERE user_id IN (SELECT user_id FROM truth) QUALIFY rank <= 50
""")

SIMILAR_ITEMS_SQL = with_shared_ctes("""
SELECT a.item_id, b.item_id AS neighbor_id,
       coalesce(round(list_dot_product(a.v, b.v) / nullif(a.item_norm * b.item_norm, 0), 6), 0) + 0.0 AS score,
       row_number() OVER (PARTITION BY a.item_id ORDER BY score DESC, b.item_id)::INT AS rank
FROM items a JOIN items b ON a.item_id <> b.item_id QUALIFY rank <= 50
""")

EXPORT_ITEM_VECTORS_SQL = with_shared_ctes("""
SELECT item_id, (row_number() OVER (ORDER BY item_id) - 1)::INT AS code, item_norm AS norm,
       list_transform(v, lambda value: coalesce(value / nullif(item_norm, 0), 0)::FLOAT) AS unit_vec
FROM items
""")

_UNIT_CELLS = """
unit_cells AS (
    SELECT item_id, dimension, coalesce(value / nullif(item_norm, 0), 0) AS unit
    FROM (SELECT item_id, item_norm, generate_subscripts(v, 1) AS dimension, unnest(v) AS value FROM items)
)"""

COLD_USER_VECTORS_SQL = with_shared_ctes(f"""
WITH {_UNIT_CELLS}
SELECT user_id, n_items, list(mean ORDER BY dimension) AS vec
FROM (
    SELECT user_id, dimension, count(*) AS n_items, avg(unit) AS mean
    FROM (SELECT DISTINCT user_id, item_id FROM log WHERE user_id IS NOT NULL)
    ANTI JOIN users USING (user_id) JOIN unit_cells USING (item_id) GROUP BY ALL
)
GROUP BY ALL
""")

COLD_ITEM_VECTORS_SQL = with_shared_ctes(f"""
WITH {_UNIT_CELLS}, members AS (
    SELECT item_id, value AS categoryid FROM newest WHERE property = 'categoryid'
), means AS (
    SELECT categoryid, dimension, count(*) AS n_peers, avg(unit) AS mean
    FROM members JOIN unit_cells USING (item_id) GROUP BY ALL
)
SELECT item_id, categoryid, n_peers, list(mean ORDER BY dimension) AS vec
FROM members ANTI JOIN items USING (item_id) JOIN means USING (categoryid) GROUP BY ALL
""")

_USER_RECALL = """
SELECT user_id, count(*) AS n_truth, count(*) FILTER (rank <= 50) AS n_hits, n_hits / n_truth AS recall
FROM truth JOIN cosine_lists USING (user_id, item_id) GROUP BY user_id
"""

RECALL_PER_USER_SQL = with_shared_ctes(_USER_RECALL)

EVALUATE_RECALL_SQL = with_shared_ctes(f"""
SELECT count(*) AS n_users, coalesce(sum(n_truth), 0)::BIGINT AS n_truth,
       coalesce(sum(n_hits), 0)::BIGINT AS n_hits, avg(recall) AS recall
FROM ({_USER_RECALL})
""")

RECALL_CURVE_SQL = with_shared_ctes("""
WITH lengths(k) AS (VALUES (1), (10), (20), (50), (100), (300)), per_user AS (
    SELECT k, user_id, count(*) AS n_truth, count(*) FILTER (rank <= k) AS n_hits
    FROM truth JOIN cosine_lists USING (user_id, item_id), lengths GROUP BY k, user_id
)
SELECT k, count(user_id) AS n_users, avg(n_hits / n_truth) AS recall, avg(n_hits / k) AS "precision",
       avg((n_hits > 0)::INT) AS hit_rate
FROM lengths LEFT JOIN per_user USING (k) GROUP BY k
""")

_EPOCH_LISTS = """
epoch_lists AS (
    SELECT epoch, user_id, item_id, row_number() OVER (
        PARTITION BY epoch, user_id
        ORDER BY coalesce(round(list_dot_product(u, v) / nullif(user_norm * item_norm, 0), 6), 0) DESC, item_id
    ) AS rank
    FROM (SELECT epoch, user_id, vec::DOUBLE[] AS u, sqrt(list_dot_product(u, u)) AS user_norm FROM user_snapshots)
    JOIN (SELECT epoch, item_id, vec::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS item_norm FROM item_snapshots)
    USING (epoch)
)"""

RECALL_BY_EPOCH_SQL = with_shared_ctes(f"""
WITH {_EPOCH_LISTS}, per_user AS (
    SELECT epoch, user_id, count(*) AS n_truth, count(*) FILTER (rank <= 50) AS hits
    FROM epoch_lists SEMI JOIN (FROM split_log WHERE split = 'test') USING (user_id, item_id) GROUP BY ALL
)
SELECT epoch, count(user_id) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits, avg(hits / n_truth) AS recall
FROM epochs LEFT JOIN per_user USING (epoch) GROUP BY epoch
""")

CHECKPOINT_CHURN_SQL = with_shared_ctes(f"""
WITH {_EPOCH_LISTS}, tops AS (
    SELECT epoch, user_id, list(item_id ORDER BY rank) AS top FROM epoch_lists WHERE rank <= 50 GROUP BY ALL
), steps AS (
    SELECT epoch, lag(epoch) OVER (ORDER BY epoch) AS previous_epoch FROM epochs QUALIFY previous_epoch IS NOT NULL
), changes AS (
    SELECT steps.epoch, len(list_intersect(a.top, b.top)) AS on_both, len(list_distinct(a.top || b.top)) AS on_either,
           a.top[1] <> b.top[1] AS top_changed
    FROM steps JOIN tops a USING (epoch) JOIN tops b ON b.epoch = previous_epoch AND b.user_id = a.user_id
)
SELECT epoch, previous_epoch, count(on_both) AS n_users, coalesce(sum(on_both), 0)::BIGINT AS n_kept,
       avg(on_both / on_either) AS jaccard, count(*) FILTER (top_changed) AS n_top_changed
FROM steps LEFT JOIN changes USING (epoch) GROUP BY epoch, previous_epoch
""")

BASELINE_RECALL_SQL = with_shared_ctes("""
WITH train AS (FROM split_log SEMI JOIN items USING (item_id) WHERE split = 'train'),
baselines(baseline) AS (VALUES ('popular'), ('recent')),
lists AS (
    SELECT 'popular' AS baseline, user_id, item_id
    FROM users, (SELECT item_id FROM train GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 50)
    UNION ALL
    SELECT 'recent', user_id, item_id FROM train GROUP BY user_id, item_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY max(timestamp) DESC, item_id) <= 50
), per_user AS (
    SELECT baseline, user_id, count(*) AS n_truth, count(lists.item_id) AS hits
    FROM truth CROSS JOIN baselines LEFT JOIN lists USING (baseline, user_id, item_id) GROUP BY ALL
)
SELECT baseline, count(user_id) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits, avg(hits / n_truth) AS recall
FROM baselines LEFT JOIN per_user USING (baseline) GROUP BY baseline
""")

CANDIDATE_RECALL_SQL = with_shared_ctes("""
WITH kinds(event) AS (VALUES ('view'), ('addtocart'), ('transaction'), ('any')), pairs AS (
    SELECT event, user_id, item_id FROM positive_log UNION SELECT 'any', user_id, item_id FROM positive_log
), per_user AS (
    SELECT event, user_id, count(*) AS own_pairs, count(score) AS own_listed
    FROM pairs LEFT JOIN candidate_lists USING (user_id, item_id)
    WHERE user_id IN (SELECT user_id FROM candidate_lists) GROUP BY ALL
)
SELECT event, count(user_id) AS n_users, coalesce(sum(own_pairs), 0)::BIGINT AS n_pairs,
       coalesce(sum(own_listed), 0)::BIGINT AS n_listed, n_listed / nullif(n_pairs, 0) AS pair_recall,
       avg(own_listed / own_pairs) AS user_recall
FROM kinds LEFT JOIN per_user USING (event) GROUP BY event
""")

REFRESH_CANDIDATES_SQL = with_shared_ctes("""
WITH active AS (
    SELECT user_id FROM users
    WHERE user_id IN (SELECT user_id FROM log WHERE timestamp > (SELECT max(timestamp) FROM log) - 7 * 86400000)
)
SELECT user_id, item_id, score, true AS refreshed FROM cosine_lists SEMI JOIN active USING (user_id) WHERE rank <= 300
UNION ALL
SELECT user_id, item_id, score::DOUBLE, false FROM candidate_lists ANTI JOIN active USING (user_id)
""")

COVISIT_CANDIDATES_SQL = with_shared_ctes("""
WITH steps AS (
    SELECT user_id, item_id, lag(item_id) OVER (PARTITION BY user_id ORDER BY timestamp, item_id) AS other_id
    FROM split_log WHERE split = 'train' AND user_id IS NOT NULL AND item_id IS NOT NULL
), neighbours AS (
    SELECT item_id, other_id, count(DISTINCT user_id) AS weight
    FROM (FROM steps UNION ALL SELECT user_id, other_id, item_id FROM steps)
    WHERE item_id <> other_id GROUP BY item_id, other_id
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY weight DESC, other_id) <= 50
)
SELECT user_id, other_id AS item_id, sum(weight)::BIGINT AS score,
       row_number() OVER (PARTITION BY user_id ORDER BY sum(weight) DESC, other_id)::INT AS rank
FROM (SELECT DISTINCT user_id, item_id FROM steps) JOIN neighbours USING (item_id)
GROUP BY user_id, other_id QUALIFY rank <= 300
""")
