"""DuckDB reference queries for the co-purchase and repeat-purchase recommendation jobs."""

from shelfrank.plans.preparation_sql import PREPARED_CTES
from shelfrank.plans.recommendation_sql import build_served_slots_ctes

CO_PURCHASE_PICKS = f"""
WITH {PREPARED_CTES},
bought AS (SELECT DISTINCT user_id, product_id FROM recent),
pools AS (
    SELECT a.product_id AS because_of, b.product_id, count(DISTINCT user_id) AS overlap
    FROM core a JOIN core b USING (user_id) WHERE a.product_id <> b.product_id GROUP BY a.product_id, b.product_id
    QUALIFY row_number() OVER (PARTITION BY a.product_id ORDER BY overlap DESC, b.product_id) <= 25
),
scored AS (
    SELECT user_id, p.product_id, sum(overlap)::BIGINT AS score,
           first(because_of ORDER BY overlap DESC, because_of) AS because_of
    FROM bought b JOIN pools p ON p.because_of = b.product_id GROUP BY user_id, p.product_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id)::INT AS slot,
       product_id, score, because_of
FROM scored ANTI JOIN bought USING (user_id, product_id) QUALIFY slot <= 5
"""

BUY_AGAIN_LISTS = f"""
WITH {PREPARED_CTES}, audience AS (FROM log), {build_served_slots_ctes()},
again AS (
    SELECT user_id, product_id, count(DISTINCT ts) AS n_times,
           row_number() OVER (PARTITION BY user_id ORDER BY count(DISTINCT ts) DESC, max(ts) DESC, product_id) AS slot
    FROM recent GROUP BY user_id, product_id QUALIFY slot <= 2
)
SELECT user_id, slot::INT AS slot, 'again' AS source, product_id, n_times FROM again
UNION ALL
SELECT user_id, (slot + coalesce(n, 0))::INT, pool, product_id, NULL
FROM segment_slots LEFT JOIN (SELECT user_id, count(*) AS n FROM again GROUP BY user_id) USING (user_id)
WHERE slot + coalesce(n, 0) <= 5
"""
