"""DuckDB reference queries for the campaign jobs."""

from shelfrank.plans.modelling_sql import SCORE_EXPR
from shelfrank.plans.preparation_sql import PREPARED_CTES, SEGMENTS_CTE
from shelfrank.plans.recommendation_sql import RESPONSE_CTES

PRODUCT_AUDIENCES = f"""
WITH {PREPARED_CTES}, audience AS (FROM log), {SEGMENTS_CTE},
scores AS (
    SELECT product_id, user_id, segment, {SCORE_EXPR} AS score
    FROM segments JOIN saved_user_factors u USING (user_id), saved_product_factors p
    WHERE segment IN ('active', 'inactive')
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY score DESC, user_id)::INT AS audience_rank,
       user_id, segment, score
FROM scores ANTI JOIN recent USING (user_id, product_id) QUALIFY audience_rank <= 100
"""

DAILY_CONVERSIONS = f"""
WITH {RESPONSE_CTES},
credited AS (
    SELECT feed_id, first(request_id ORDER BY requested_at DESC, request_id DESC) AS request_id
    FROM purchase_feed JOIN answers USING (user_id, product_id)
    WHERE feed_id IS NOT NULL AND sent_at IS NOT NULL AND requested_at < make_timestamp(epoch_s * 1000000)
    GROUP BY feed_id
)
SELECT requested_at::DATE AS request_date, coalesce(strategy, 'saved_model') AS model_name, count(*) AS n_requests,
       count(DISTINCT user_id) AS n_users, count(n) AS n_converted, coalesce(sum(n), 0)::BIGINT AS n_purchases,
       count(n) / count(*) AS conversion_rate
FROM audience LEFT JOIN (SELECT request_id, count(*) AS n FROM credited GROUP BY request_id) USING (request_id)
GROUP BY request_date, model_name
"""
