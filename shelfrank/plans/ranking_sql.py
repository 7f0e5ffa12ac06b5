"""DuckDB reference SQL for the re-ranking queries, using explicit tree traversal and exhaustive pair enumeration."""

from shelfrank.plans.shared_sql import with_shared_ctes

_TOP_TEN_GAIN = "if(rank <= 10, label / log2(rank + 1), 0)"
_IDEAL_TOP_TEN = "list_sum(list_transform(range(1, least(n_positive, 10) + 1), lambda r: 1 / log2(r + 1)))"

SCORE_CANDIDATES_SQL = with_shared_ctes("FROM scored")

LAMBDA_GRADIENTS_SQL = with_shared_ctes("""
WITH ranked AS (
    SELECT user_id, item_id, label, score::DOUBLE AS score,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank
    FROM labelled
), ideals AS (
    SELECT user_id, list_sum(list_transform(range(1, n_positive + 1), lambda r: 1 / log2(r + 1))) AS ideal
    FROM list_sizes
), pairs AS (
    SELECT user_id, good.item_id AS good_id, bad.item_id AS bad_id, 1 / (1 + exp(good.score - bad.score)) AS rho,
           abs(1 / log2(1 + good.rank) - 1 / log2(1 + bad.rank)) / ideal AS delta
    FROM ranked good JOIN ranked bad USING (user_id) JOIN ideals USING (user_id) WHERE good.label > bad.label
), shares AS (
    SELECT user_id, good_id AS item_id, -rho * delta AS pull, rho * (1 - rho) * delta AS curvature FROM pairs
    UNION ALL SELECT user_id, bad_id, rho * delta, rho * (1 - rho) * delta FROM pairs
)
SELECT user_id, item_id, label, rank, coalesce(sum(pull), 0) AS gradient, coalesce(sum(curvature), 0) AS hessian
FROM ranked LEFT JOIN shares USING (user_id, item_id) GROUP BY user_id, item_id, label, rank
""")

RECOMMEND_FROM_SAVED_MODELS_SQL = with_shared_ctes("""
WITH RECURSIVE retrieved AS (
    SELECT user_id, item_id, rank AS retrieval_rank, score,
           list_transform([score, user_total_views, user_total_buys, user_buy_rate,
                           item_total_views, item_total_buys, item_buy_rate], lambda value: coalesce(value, 0)) AS x
    FROM cosine_lists LEFT JOIN user_totals USING (user_id) LEFT JOIN item_totals USING (item_id) WHERE rank <= 300
), steps AS (
    SELECT user_id, item_id, x, tree, node FROM retrieved, ranker_nodes WHERE node = 0
    UNION ALL
    SELECT user_id, item_id, x, tree, if(x[place] <= threshold, left_child, right_child)
    FROM steps JOIN tests USING (tree, node)
), sums AS (
    SELECT user_id, item_id, sum(value ORDER BY tree) AS gbm_score
    FROM steps JOIN ranker_nodes USING (tree, node) WHERE feature = 'leaf' GROUP BY ALL
)
SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY gbm_score DESC, item_id)::INT AS rank,
       retrieval_rank, score, gbm_score
FROM retrieved JOIN sums USING (user_id, item_id) QUALIFY rank <= 10
""")

SERVABLE_RECOMMENDATIONS_SQL = with_shared_ctes("""
SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY gbm_score DESC, item_id)::INT AS rank,
       gbm_score
FROM (SELECT * EXCLUDE (rank) FROM scored)
ANTI JOIN (FROM log WHERE event = 'transaction') USING (user_id, item_id)
ANTI JOIN (FROM newest WHERE property = 'available' AND value = '0') USING (item_id)
QUALIFY rank <= 10
""")

TOP_N_PER_USER_SQL = """
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank
FROM candidate_lists QUALIFY rank <= 10
"""

CANDIDATE_PROMPTS_SQL = with_shared_ctes("""
SELECT user_id, item_id, printf(
    'The user viewed %d items and purchased %d (buy-rate %.2f). '
    || 'The candidate item was viewed %d times with buy-rate %.2f. Two-Tower score %.3f, GBM score %.3f.',
    user_total_views, user_total_buys, user_buy_rate, item_total_views, item_buy_rate, score::DOUBLE, gbm_score
) AS input
FROM scored
""")

# Requires a "top_tens" CTE with columns (user_id, rank, label, value).
_TIE_AVERAGED = f"""
tie_averaged AS (
    SELECT *, coalesce(dcg / {_IDEAL_TOP_TEN}, 0) AS ndcg
    FROM (
        SELECT user_id, count(*) AS n_rows, sum(label)::BIGINT AS n_positive, sum(gain / log2(rank + 1)) AS dcg
        FROM (SELECT *, avg(label) OVER (PARTITION BY user_id, value) AS gain FROM top_tens) GROUP BY user_id
    )
)"""
_ELIGIBLE = "n_rows >= 10 AND n_positive BETWEEN 1 AND n_rows - 1"

ELIGIBLE_GROUPS_SQL = with_shared_ctes(f"FROM list_sizes WHERE {_ELIGIBLE}")

RETRIEVAL_NDCG_SQL = with_shared_ctes(f"""
WITH top_tens AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank, label, score AS value
    FROM labelled QUALIFY rank <= 10
), {_TIE_AVERAGED}
SELECT count(*) AS n_users, coalesce(avg(ndcg), 0) AS ndcg
FROM tie_averaged SEMI JOIN (FROM list_sizes WHERE {_ELIGIBLE}) USING (user_id)
""")

RERANKER_NDCG_SQL = with_shared_ctes(f"""
WITH top_tens AS (SELECT user_id, rank, label, gbm_score AS value FROM scored WHERE rank <= 10), {_TIE_AVERAGED}
SELECT count(*) AS n_users, coalesce(avg(ndcg), 0) AS ndcg FROM tie_averaged WHERE {_ELIGIBLE}
""")

NDCG_PER_USER_SQL = with_shared_ctes(f"""
SELECT user_id, n_rows, n_positive, {_ELIGIBLE} AS eligible, coalesce(dcg / {_IDEAL_TOP_TEN}, 1) AS ndcg
FROM list_sizes JOIN (SELECT user_id, sum({_TOP_TEN_GAIN}) AS dcg FROM scored GROUP BY user_id) USING (user_id)
""")

EARLY_STOPPING_CURVE_SQL = with_shared_ctes(f"""
WITH staged AS (
    SELECT user_id, item_id, tree, sum(value) OVER (PARTITION BY user_id, item_id ORDER BY tree) AS total FROM leaves
), ranked AS (
    SELECT tree, user_id, label, row_number() OVER (PARTITION BY tree, user_id ORDER BY total DESC, item_id) AS rank
    FROM staged JOIN labelled USING (user_id, item_id)
), curve AS (
    SELECT row_number() OVER (ORDER BY tree)::INT AS round, avg(coalesce(dcg / {_IDEAL_TOP_TEN}, 1)) AS ndcg
    FROM (SELECT tree, user_id, sum({_TOP_TEN_GAIN}) AS dcg FROM ranked GROUP BY ALL) JOIN list_sizes USING (user_id)
    GROUP BY tree
), followed AS (
    SELECT *, (SELECT earlier.round FROM curve earlier WHERE earlier.round <= curve.round
               ORDER BY round(earlier.ndcg, 9) DESC, earlier.round LIMIT 1) AS best_round
    FROM curve
)
FROM followed WHERE round <= coalesce((SELECT min(round) FROM followed WHERE round - best_round = 30), round)
""")

COMPARE_RANKERS_SQL = with_shared_ctes(f"""
WITH rankers(ranker) AS (VALUES ('retrieval'), ('reranker'), ('popularity')), ranked AS (
    SELECT ranker, user_id, label,
           CASE ranker WHEN 'retrieval' THEN score::DOUBLE WHEN 'reranker' THEN gbm_score
                       ELSE item_total_views END AS value,
           row_number() OVER (PARTITION BY ranker, user_id ORDER BY value DESC, item_id) AS rank
    FROM scored, rankers
), orders AS (
    SELECT ranker, user_id, sum({_TOP_TEN_GAIN}) AS dcg, count(*) FILTER (rank <= 10 AND label = 1) AS hits,
           min(rank) FILTER (label = 1) AS first_hit
    FROM ranked GROUP BY ALL
), pairs AS (
    SELECT ranker, user_id, avg((sign(good.value - bad.value) + 1) / 2) AS own_auc
    FROM ranked good JOIN ranked bad USING (ranker, user_id) WHERE good.label > bad.label GROUP BY ALL
), per_user AS (FROM orders JOIN pairs USING (ranker, user_id) JOIN list_sizes USING (user_id))
SELECT ranker, count(user_id) AS n_users, avg(dcg / {_IDEAL_TOP_TEN}) AS ndcg, avg(hits / n_positive) AS recall,
       avg(1 / first_hit) AS mrr, avg(own_auc) AS auc
FROM rankers LEFT JOIN per_user USING (ranker) GROUP BY ranker
""")

FEATURE_ABLATION_SQL = with_shared_ctes(f"""
WITH RECURSIVE variants AS (SELECT feature AS variant, place AS missing FROM feature_names UNION ALL SELECT 'none', 0),
steps AS (
    SELECT missing, user_id, item_id, x, tree, node FROM feature_rows, variants, ranker_nodes WHERE node = 0
    UNION ALL
    SELECT missing, user_id, item_id, x, tree,
           if(if(place = missing, 0, x[place]) <= threshold, left_child, right_child)
    FROM steps JOIN tests USING (tree, node)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY missing, user_id ORDER BY total DESC, item_id) AS rank
    FROM (
        SELECT missing, user_id, item_id, sum(value ORDER BY tree) AS total
        FROM steps JOIN ranker_nodes USING (tree, node) WHERE feature = 'leaf' GROUP BY ALL
    )
), per_user AS (
    SELECT missing, user_id, sum({_TOP_TEN_GAIN}) AS dcg, arg_min(item_id, rank) AS top
    FROM ranked JOIN labelled USING (user_id, item_id) GROUP BY ALL
), compared AS (
    SELECT per_user.*, n_positive, per_user.top <> usual.top AS top_changed
    FROM per_user JOIN list_sizes USING (user_id) JOIN (FROM per_user WHERE missing = 0) usual USING (user_id)
)
SELECT variant AS feature, count(*) FILTER (n_positive > 0) AS n_users, avg(dcg / {_IDEAL_TOP_TEN}) AS ndcg,
       count(*) FILTER (top_changed) AS n_top_changed
FROM variants LEFT JOIN compared USING (missing) GROUP BY variant
""")

CATALOG_COVERAGE_SQL = with_shared_ctes("""
WITH rankers(ranker) AS (VALUES ('retrieval'), ('reranker')), places AS (
    SELECT 'retrieval' AS ranker, item_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank
    FROM candidate_lists
    UNION ALL SELECT 'reranker', item_id, rank FROM scored
), exposures AS (
    SELECT ranker, count(*) FILTER (rank <= 10) AS exposure,
           row_number() OVER (PARTITION BY ranker ORDER BY exposure) AS i, count(*) OVER (PARTITION BY ranker) AS n
    FROM places GROUP BY ranker, item_id
)
SELECT ranker, count(exposure) AS n_items, count(*) FILTER (exposure > 0) AS n_shown,
       n_shown / nullif(n_items, 0) AS coverage, coalesce(max(exposure), 0) AS max_exposure,
       sum((2 * i - n - 1) * exposure) / (n_items * sum(exposure)) AS gini
FROM rankers LEFT JOIN exposures USING (ranker) GROUP BY ranker
""")
