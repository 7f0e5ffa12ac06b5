"""DuckDB reference SQL for the catalogue queries."""

from shelfrank.plans.shared_sql import with_shared_ctes

LATEST_ITEM_PROPERTIES_SQL = with_shared_ctes("FROM newest")

ITEM_CATALOG_SQL = with_shared_ctes("""
WITH wide AS (
    SELECT item_id,
           map_from_entries(coalesce(list((property, value)) FILTER (value IS NOT NULL), [])) AS properties
    FROM (SELECT DISTINCT item_id FROM history WHERE item_id IS NOT NULL) LEFT JOIN newest USING (item_id)
    GROUP BY item_id
)
SELECT item_id, properties['categoryid'] AS categoryid, properties['available'] AS available,
       properties['price'] AS price, properties['brand'] AS brand, properties['color'] AS color,
       properties, tree.categoryid IS NOT NULL AS category_found, parentid
FROM wide LEFT JOIN category_tree tree ON tree.categoryid::VARCHAR = properties['categoryid']
""")

WIDE_ITEM_TABLE_SQL = with_shared_ctes("""
WITH parents AS (
    SELECT item_id, parentid FROM newest JOIN category_tree ON value = categoryid::VARCHAR WHERE property = 'categoryid'
)
SELECT property, (SELECT count(DISTINCT item_id) FROM history) AS n_rows, count(value) AS n_values,
       count(DISTINCT value) AS n_distinct, count(value) FILTER (parentid IS NOT NULL) AS n_with_parent,
       min(item_id) FILTER (value IS NOT NULL) AS first_item, arg_min(value, item_id) AS first_value,
       max(value) AS max_value
FROM newest LEFT JOIN parents USING (item_id) GROUP BY property
""")

_TIMED_VERSIONS_CTE = """
timed_versions AS (
    SELECT item_id, property, timestamp, max(value) AS value FROM history
    WHERE item_id IS NOT NULL AND property IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
)"""

PROPERTY_HISTORY_SQL = with_shared_ctes(f"""
WITH {_TIMED_VERSIONS_CTE}, changes AS (
    FROM timed_versions
    WINDOW own AS (PARTITION BY item_id, property ORDER BY timestamp)
    QUALIFY row_number() OVER own = 1 OR value IS DISTINCT FROM lag(value) OVER own
)
SELECT item_id, property, timestamp AS valid_from,
       lead(timestamp) OVER (PARTITION BY item_id, property ORDER BY timestamp) AS valid_to, value
FROM changes
""")

EVENTS_WITH_ITEM_STATE_SQL = with_shared_ctes(f"""
WITH {_TIMED_VERSIONS_CTE}
SELECT e.*, c.value AS categoryid, a.value AS available, p.value AS price
FROM log e
ASOF LEFT JOIN (FROM timed_versions WHERE property = 'categoryid') c
    ON c.item_id = e.item_id AND c.timestamp <= e.timestamp
ASOF LEFT JOIN (FROM timed_versions WHERE property = 'available') a
    ON a.item_id = e.item_id AND a.timestamp <= e.timestamp
ASOF LEFT JOIN (FROM timed_versions WHERE property = 'price') p
    ON p.item_id = e.item_id AND p.timestamp <= e.timestamp
""")

UPSERT_ITEM_PROPERTIES_SQL = with_shared_ctes("""
WITH stored AS (
    FROM item_props_a
    QUALIFY row_number() OVER (
        PARTITION BY itemid, property ORDER BY timestamp DESC NULLS LAST, value DESC NULLS LAST) = 1
)
SELECT n.*, CASE WHEN s.itemid IS NULL THEN 'insert'
                 WHEN s.value IS DISTINCT FROM n.value OR s.timestamp IS DISTINCT FROM n.timestamp THEN 'update'
                 ELSE 'keep' END AS action
FROM newest n LEFT JOIN stored s ON s.itemid = n.item_id AND s.property = n.property
""")

_CATEGORY_CHAINS_CTE = """
chains AS (
    SELECT item_id, categoryid, parentid, [categoryid] AS visited
    FROM newest JOIN category_tree ON value = categoryid::VARCHAR WHERE property = 'categoryid'
    UNION ALL
    SELECT item_id, above.categoryid, above.parentid, list_append(visited, above.categoryid)
    FROM chains JOIN category_tree above ON above.categoryid = chains.parentid
    WHERE NOT list_contains(visited, above.categoryid)
)"""

CATEGORY_ANCESTORS_SQL = with_shared_ctes(f"""
WITH RECURSIVE {_CATEGORY_CHAINS_CTE}
SELECT item_id, categoryid AS ancestor_id, (len(visited) - 1)::INT AS distance, parentid IS NULL AS is_root
FROM chains
""")

CATEGORY_ROLLUP_STATS_SQL = with_shared_ctes(f"""
WITH RECURSIVE {_CATEGORY_CHAINS_CTE}
SELECT categoryid, count(DISTINCT item_id) AS n_items, count(*) FILTER (event = 'view') AS n_views,
       count(*) FILTER (event = 'transaction') AS n_buys, n_buys / nullif(n_views, 0) AS buy_rate
FROM category_tree LEFT JOIN chains USING (categoryid) LEFT JOIN log USING (item_id) GROUP BY categoryid
""")
