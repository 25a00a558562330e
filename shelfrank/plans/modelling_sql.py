"""DuckDB reference queries for the saved-model jobs, using brute-force scoring of every user-product pair."""

# Dot product of user and product factors. Expects the aliases u (saved_user_factors) and p (saved_product_factors).
SCORE_EXPR = "list_dot_product(u.features::DOUBLE[], p.features::DOUBLE[])"

TOP_SCORED_PRODUCTS = f"""
WITH best AS (
    SELECT user_id, min({{'loss': -{SCORE_EXPR}, 'product_id': product_id}}, 5) AS picks
    FROM saved_user_factors u, saved_product_factors p GROUP BY user_id
)
SELECT user_id, slot::INT AS slot, pick.product_id, 0 - pick.loss AS score
FROM (SELECT user_id, unnest(picks) AS pick, generate_subscripts(picks, 1) AS slot FROM best)
"""
