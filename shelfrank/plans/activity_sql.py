"""DuckDB reference queries for the activity jobs."""

from shelfrank.plans.preparation_sql import LOG_CTE, build_active_users_sql

# Requires a table named log.
ACTIVITY_CTES = f"""
active AS ({build_active_users_sql("log")}),
labelled AS (
    SELECT CASE WHEN user_id IN (SELECT user_id FROM active) THEN 'active' ELSE 'inactive' END AS segment, *,
           dense_rank() OVER (PARTITION BY user_id ORDER BY ts DESC, product_id DESC) AS place,
           CASE WHEN ts >= (SELECT date_trunc('month', max(ts)) FROM log) THEN 0
                WHEN ts >= (SELECT date_trunc('year', max(ts)) FROM log) THEN 1
                ELSE 2 END AS recency
    FROM log
)"""

_WITH_CLAUSE = f"WITH {LOG_CTE}, {ACTIVITY_CTES}"

LAST_PURCHASES = f"{_WITH_CLAUSE} SELECT DISTINCT user_id, ts, product_id, recency FROM labelled WHERE place = 1"

USERS_BY_RECENCY = f"""
{_WITH_CLAUSE} SELECT recency, count(DISTINCT user_id) AS n_users FROM labelled WHERE place = 1 GROUP BY recency
"""

ACTIVE_USERS = f"{_WITH_CLAUSE} SELECT * FROM active"

ACTIVITY_SUMMARY = f"""
{_WITH_CLAUSE}
SELECT segment, count(DISTINCT user_id) AS n_users, count(*) FILTER (recency < 2) AS n_purchases
FROM (VALUES ('active'), ('inactive')) AS segments (segment) LEFT JOIN labelled USING (segment) GROUP BY segment
"""

PURCHASES_BY_ACTIVITY = (
    f"{_WITH_CLAUSE} SELECT segment, ts, user_id, product_id FROM labelled"
)

RECENT_BUYER_HISTORY = f"""
WITH {LOG_CTE}
SELECT ts, user_id, product_id FROM log
WHERE user_id IN (SELECT user_id FROM log WHERE ts > (SELECT max(ts) - INTERVAL 3 MONTH FROM log))
"""

PURCHASES_BEFORE_LAST = (
    f"{_WITH_CLAUSE} SELECT ts, user_id, product_id FROM labelled WHERE place > 1"
)

THIRD_LATEST_PURCHASES = f"{_WITH_CLAUSE} SELECT DISTINCT user_id, ts, product_id FROM labelled WHERE place = 3"

REPURCHASE_RATES = f"""
WITH {LOG_CTE}, buyers AS (SELECT product_id, user_id, count(DISTINCT ts) AS n_times FROM log GROUP BY ALL)
SELECT product_id, count(*) AS n_buyers, count(*) FILTER (n_times > 1) AS n_repeat_buyers,
       count(*) FILTER (n_times > 1) / count(*) AS repurchase_rate
FROM buyers GROUP BY product_id
"""
