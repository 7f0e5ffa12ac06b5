"""DuckDB common table expressions (CTEs) shared by the reference queries."""

SHARED_SQL = r"""
log AS (SELECT visitorid AS user_id, itemid AS item_id, event, timestamp FROM visitor_events),
times AS (
    SELECT timestamp, row_number() OVER (ORDER BY timestamp) - 1 AS place, count(*) OVER () AS n,
           lead(timestamp, 1, timestamp) OVER (ORDER BY timestamp) AS next_timestamp
    FROM log WHERE timestamp IS NOT NULL
),
cutoffs AS (
    SELECT percent, 100 * timestamp + (n - 1) * percent % 100 * (next_timestamp - timestamp) AS hundredths
    FROM (VALUES (70), (85)) AS wanted(percent) LEFT JOIN times ON place = (n - 1) * percent // 100
),
split_names(split) AS (VALUES ('train'), ('valid'), ('test')),
split_log AS (
    SELECT *, CASE WHEN 100 * timestamp <= (SELECT hundredths FROM cutoffs WHERE percent = 70) THEN 'train'
                   WHEN 100 * timestamp <= (SELECT hundredths FROM cutoffs WHERE percent = 85) THEN 'valid'
                   ELSE 'test' END AS split
    FROM log WHERE timestamp IS NOT NULL
),
split_ids AS (
    SELECT split, 'user' AS side, user_id AS id FROM split_log WHERE user_id IS NOT NULL
    UNION SELECT split, 'item', item_id FROM split_log WHERE item_id IS NOT NULL
),
codes AS (
    SELECT side, id, (row_number() OVER (PARTITION BY side ORDER BY id) - 1)::INT AS code
    FROM split_ids WHERE split = 'train'
),
coded_log AS (
    SELECT split, user_id, item_id, u.code AS userid, i.code AS itemid, event, timestamp
    FROM split_log
    LEFT JOIN codes u ON u.side = 'user' AND u.id = user_id
    LEFT JOIN codes i ON i.side = 'item' AND i.id = item_id
),

history AS (
    SELECT timestamp, itemid AS item_id, property, value
    FROM (FROM item_props_a UNION ALL BY NAME FROM item_props_b)
),
newest AS (
    SELECT item_id, property, value, timestamp FROM history WHERE item_id IS NOT NULL AND property IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY item_id, property ORDER BY timestamp DESC NULLS LAST, value DESC NULLS LAST) = 1
),

users AS (SELECT user_id, vec::DOUBLE[] AS u, sqrt(list_dot_product(u, u)) AS user_norm FROM user_vectors),
items AS (SELECT item_id, vec::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS item_norm FROM item_vectors),
cosine_lists AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank
    FROM (
        SELECT user_id, item_id,
               coalesce(round(list_dot_product(u, v) / nullif(user_norm * item_norm, 0), 6), 0) + 0.0 AS score
        FROM users, items
    )
),
modelled_log AS (FROM split_log SEMI JOIN users USING (user_id) SEMI JOIN items USING (item_id)),
truth AS (SELECT DISTINCT user_id, item_id FROM modelled_log WHERE split = 'test'),
epochs AS (SELECT epoch FROM user_snapshots INTERSECT SELECT epoch FROM item_snapshots),

user_totals AS (
    SELECT user_id, count(*) FILTER (event = 'view') AS user_total_views,
           count(*) FILTER (event = 'transaction') AS user_total_buys,
           user_total_buys / nullif(user_total_views, 0) AS user_buy_rate
    FROM log WHERE user_id IS NOT NULL GROUP BY user_id HAVING user_total_views > 0
),
item_totals AS (
    SELECT item_id, count(*) FILTER (event = 'view') AS item_total_views,
           count(*) FILTER (event = 'transaction') AS item_total_buys,
           item_total_buys / nullif(item_total_views, 0) AS item_buy_rate
    FROM log WHERE item_id IS NOT NULL GROUP BY item_id HAVING item_total_views > 0
),
positive_log AS (
    FROM log WHERE event IN ('view', 'addtocart', 'transaction') AND user_id IS NOT NULL AND item_id IS NOT NULL
),
positives AS (SELECT user_id, item_id, bool_or(event <> 'view') AS strong FROM positive_log GROUP BY ALL),
labelled AS (
    SELECT * EXCLUDE (strong), (strong IS NOT NULL)::TINYINT AS label
    FROM candidate_lists
    LEFT JOIN user_totals USING (user_id)
    LEFT JOIN item_totals USING (item_id)
    LEFT JOIN positives USING (user_id, item_id)
),
filled AS (SELECT user_id, item_id, score, coalesce(COLUMNS('_total_|_rate'), 0), label FROM labelled),
list_sizes AS (SELECT user_id, count(*) AS n_rows, sum(label)::BIGINT AS n_positive FROM labelled GROUP BY ALL),
feature_rows AS (
    SELECT user_id, item_id, [score::DOUBLE, user_total_views, user_total_buys, user_buy_rate,
                              item_total_views, item_total_buys, item_buy_rate] AS x
    FROM filled
),
feature_names(feature, place) AS (
    VALUES ('score', 1), ('user_total_views', 2), ('user_total_buys', 3), ('user_buy_rate', 4),
           ('item_total_views', 5), ('item_total_buys', 6), ('item_buy_rate', 7)
),
tests AS (FROM ranker_nodes JOIN feature_names USING (feature)),
walk AS (
    SELECT user_id, item_id, x, tree, node FROM feature_rows, ranker_nodes WHERE node = 0
    UNION ALL
    SELECT user_id, item_id, x, tree, if(x[place] <= threshold, left_child, right_child)
    FROM walk JOIN tests USING (tree, node)
),
leaves AS (
    SELECT user_id, item_id, tree, value FROM walk JOIN ranker_nodes USING (tree, node) WHERE feature = 'leaf'
),
scored AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY gbm_score DESC, item_id)::INT AS rank
    FROM filled
    JOIN (SELECT user_id, item_id, sum(value ORDER BY tree) AS gbm_score FROM leaves GROUP BY ALL)
    USING (user_id, item_id)
),

delivered AS (
    SELECT file_name, line_no::INT AS line_no, line,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) END AS fields
    FROM (
        SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT file_name, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM event_files)
    )
),
judged AS (
    SELECT file_name, line_no, status,
           if(status = 'ok', texts[1], NULL)::BIGINT AS timestamp,
           if(status = 'ok', texts[2], NULL)::BIGINT AS visitorid,
           if(status = 'ok', texts[4], NULL) AS event,
           if(status = 'ok', texts[3], NULL)::BIGINT AS itemid
    FROM (
        SELECT body.file_name, body.line_no,
               list_transform(['timestamp', 'visitorid', 'itemid', 'event'],
                              lambda name: list_position(head.fields, name)) AS places,
               list_transform(places, lambda place: body.fields[place]) AS texts,
               CASE WHEN list_count(places) < 4 THEN 'bad_header'
                    WHEN len(body.fields) IS DISTINCT FROM len(head.fields) THEN 'bad_fields'
                    WHEN len(list_filter(texts[1:3], lambda text: text IS NOT NULL AND NOT (
                        regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL))) > 0
                    THEN 'bad_number'
                    ELSE 'ok' END AS status
        FROM delivered body JOIN delivered head ON head.file_name = body.file_name AND head.line_no = 1
        WHERE body.line_no > 1 AND body.line <> ''
    )
)
"""


def with_shared_ctes(query: str) -> str:
    """Wrap ``query`` in a complete statement that defines the shared CTEs."""
    return f"WITH RECURSIVE {SHARED_SQL} SELECT * FROM ({query})"
