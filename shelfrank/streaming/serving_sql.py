"""DuckDB reference query for the final output of the serving stream."""

from shelfrank.plans.incremental_sql import FEED_CTE
from shelfrank.plans.recommendation_sql import RESPONSE_CTES

LIVE_RESPONSES = f"""
WITH {RESPONSE_CTES}, {FEED_CTE},
offers AS (
    SELECT *, product_id IS NOT NULL AND NOT EXISTS (
        FROM feed f WHERE f.user_id = a.user_id AND f.product_id = a.product_id AND f.sent_at <= a.requested_at
    ) AS is_shown
    FROM answers a WHERE status = 'ok'
)
SELECT request_id, user_id, coalesce(list(product_id ORDER BY slot) FILTER (is_shown), []) AS products
FROM offers GROUP BY request_id, user_id
"""
