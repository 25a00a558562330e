"""DuckDB reference queries for the product family jobs."""

from shelfrank.plans.preparation_sql import LOG_CTE, PREPARED_CTES

_FAMILY_EXPR = "left(split_part(product_id, '-', 1), 2) AS family"

_RANKED_CTES = f"""
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY family ORDER BY n DESC, product_id) AS pool_rank
    FROM (SELECT product_id, {_FAMILY_EXPR}, count(*) AS n FROM core GROUP BY product_id)
),
visits AS (SELECT user_id, {_FAMILY_EXPR}, count(*) AS n_rows FROM recent GROUP BY ALL)"""

FAMILY_AFFINITY = f"""
WITH {LOG_CTE},
members AS (SELECT *, count(*) OVER (PARTITION BY family) AS n FROM (SELECT DISTINCT user_id, {_FAMILY_EXPR} FROM log))
SELECT a.family AS family_a, b.family AS family_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT user_id) FROM log) / (a.n * b.n) AS lift
FROM members a JOIN members b ON a.user_id = b.user_id AND a.family < b.family
GROUP BY a.family, b.family, a.n, b.n
"""

WITHIN_FAMILY_PICKS = f"""
WITH {PREPARED_CTES}, {_RANKED_CTES},
favourites AS (FROM visits QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n_rows DESC, family) = 1)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY pool_rank)::INT AS slot, family, product_id
FROM favourites JOIN ranked USING (family) ANTI JOIN recent USING (user_id, product_id)
WHERE pool_rank <= 25 QUALIFY slot <= 5
"""

ACROSS_FAMILY_PICKS = f"""
WITH {PREPARED_CTES}, {_RANKED_CTES},
offers AS (FROM (SELECT DISTINCT user_id FROM log), ranked WHERE pool_rank = 1)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, product_id)::INT AS slot, family, product_id
FROM offers ANTI JOIN visits USING (user_id, family) QUALIFY slot <= 5
"""
