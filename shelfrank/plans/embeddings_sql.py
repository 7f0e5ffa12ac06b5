"""DuckDB reference SQL for the embedding training queries."""

from shelfrank.plans.shared_sql import with_shared_ctes

SCORE_PAIRS_SQL = with_shared_ctes("""
SELECT user_id, item_id, list_dot_product(u, v) AS dot_product
FROM (SELECT DISTINCT user_id, item_id FROM log) JOIN users USING (user_id) JOIN items USING (item_id)
""")

# Expects an "examples" table with columns (sequence, timestamp, user_id, item_id, u, v).
_ROW_LOSSES_CTE = """
batched AS (
    SELECT *, row_number() OVER (PARTITION BY sequence ORDER BY timestamp, user_id, item_id) - 1 AS place FROM examples
), logits AS (
    SELECT a.sequence, a.place // 512 AS batch, a.place, a.place = b.place AS own, a.user_id, b.item_id,
           list_dot_product(a.u, b.v) AS logit, max(logit) OVER (PARTITION BY a.sequence, a.place) AS top
    FROM batched a JOIN batched b ON a.sequence = b.sequence AND a.place // 512 = b.place // 512
), row_losses AS (
    SELECT sequence, batch, place, count(*) AS batch_size, max(top) + ln(sum(exp(logit - top))) AS log_total,
           log_total - max(logit) FILTER (own) AS loss
    FROM logits GROUP BY sequence, batch, place
)"""

_HELD_OUT_EXAMPLES_CTE = """
examples AS (
    SELECT split AS sequence, * FROM modelled_log JOIN users USING (user_id) JOIN items USING (item_id)
    WHERE split <> 'train'
)"""

IN_BATCH_LOSS_SQL = with_shared_ctes(f"""
WITH {_HELD_OUT_EXAMPLES_CTE}, {_ROW_LOSSES_CTE}
SELECT sequence AS split, batch::INT AS batch, count(*)::INT AS n_rows, avg(loss) AS loss
FROM row_losses GROUP BY ALL
""")

EVALUATE_LOSS_SQL = with_shared_ctes(f"""
WITH {_HELD_OUT_EXAMPLES_CTE}, {_ROW_LOSSES_CTE}
SELECT sequence AS split, count(*) AS n_rows, avg(loss) AS loss FROM row_losses GROUP BY ALL
""")

BEST_CHECKPOINT_SQL = with_shared_ctes(f"""
WITH examples AS (
    SELECT epoch AS sequence, timestamp, user_id, item_id, a.vec::DOUBLE[] AS u, b.vec::DOUBLE[] AS v
    FROM split_log JOIN user_snapshots a USING (user_id) JOIN item_snapshots b USING (item_id, epoch)
    WHERE split = 'valid'
), {_ROW_LOSSES_CTE}
SELECT *, val_loss IS NOT NULL AND row_number() OVER (ORDER BY val_loss NULLS LAST, epoch) = 1 AS is_best
FROM (
    SELECT epoch, count(loss) AS n_rows, avg(loss) AS val_loss
    FROM epochs LEFT JOIN row_losses ON sequence = epoch GROUP BY epoch
)
""")

TWO_TOWER_STEP_SQL = with_shared_ctes(f"""
WITH examples AS (
    SELECT 0 AS sequence, * FROM modelled_log JOIN users USING (user_id) JOIN items USING (item_id)
    WHERE split = 'train'
), {_ROW_LOSSES_CTE}, pair_errors AS (
    SELECT user_id, item_id,
           sum((exp(logit - log_total) - own::INT) / batch_size) / (SELECT max(batch) + 1 FROM row_losses) AS error
    FROM logits JOIN row_losses USING (place) GROUP BY user_id, item_id
), cells AS (
    SELECT 'user' AS side, user_id AS id, generate_subscripts(u, 1) AS dimension, unnest(u) AS value FROM users
    UNION ALL SELECT 'item', item_id, generate_subscripts(v, 1), unnest(v) FROM items
), gradients AS (
    SELECT 'user' AS side, user_id AS id, dimension, sum(error * value) AS g
    FROM pair_errors JOIN cells ON cells.side = 'item' AND cells.id = item_id GROUP BY user_id, dimension
    UNION ALL
    SELECT 'item', item_id, dimension, sum(error * value)
    FROM pair_errors JOIN cells ON cells.side = 'user' AND cells.id = user_id GROUP BY item_id, dimension
)
SELECT side, id, list(coalesce(g, 0) ORDER BY dimension) AS grad,
       list(value - coalesce(0.001 * g / (abs(g) + 1e-8), 0) ORDER BY dimension) AS new_vec
FROM cells LEFT JOIN gradients USING (side, id, dimension) GROUP BY side, id
""")
