"""DuckDB reference queries for the preparation jobs, and the CTEs shared with other queries."""

# Purchases with no null required fields.
LOG_CTE = """
log AS (
    SELECT make_timestamp(epoch_s * 1000000) AS ts, epoch_s, user_id, product_id
    FROM purchases
    WHERE epoch_s IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
)"""

# Outlier (heavy buyer) thresholds, based on the standard deviation and on the interquartile range.
SIGMA_THRESHOLD_EXPR = "avg(n) + 7 * stddev_pop(n)"
QUARTILE_THRESHOLD_EXPR = (
    "quantile_cont(n, 0.75) + 5 * (quantile_cont(n, 0.75) - quantile_cont(n, 0.25))"
)

# Requires a table or CTE named log.
FILTER_CTES = f"""
recent AS (SELECT * FROM log WHERE ts >= (SELECT max(ts) - INTERVAL 1 YEAR FROM log)),
recent_counts AS (SELECT user_id, count(*) AS n FROM recent GROUP BY user_id),
cut AS (SELECT {SIGMA_THRESHOLD_EXPR} AS threshold FROM recent_counts),
outliers AS (SELECT * FROM recent_counts WHERE n > (SELECT threshold FROM cut)),
core AS (SELECT * FROM recent WHERE user_id NOT IN (SELECT user_id FROM outliers))"""

PREPARED_CTES = f"{LOG_CTE}, {FILTER_CTES}"


def build_active_users_sql(table: str, min_pairs: int = 3, n_months: int = 3) -> str:
    """Build a query for users with at least ``min_pairs`` distinct purchases in the table's last ``n_months``."""
    return f"""
    SELECT user_id, count(*) AS n_pairs
    FROM (SELECT DISTINCT user_id, ts, product_id FROM {table})
    WHERE ts > (SELECT max(ts) - INTERVAL {n_months} MONTH FROM {table})
    GROUP BY user_id HAVING count(*) >= {min_pairs}"""


def build_pools_sql(
    table: str, as_of: str = "TIMESTAMP '2014-06-25'", size: int = 25
) -> str:
    """Build a query for the three best-seller pools (A, Q and W) of a purchase table."""
    return f"""
    SELECT pool, row_number() OVER (PARTITION BY pool ORDER BY count(*) DESC, product_id)::INT AS pool_rank,
           product_id, count(*) AS n_purchases
    FROM (
        SELECT 'A' AS pool, product_id FROM {table}
        UNION ALL SELECT 'Q', product_id FROM {table} WHERE ts > {as_of} - INTERVAL 3 MONTH
        UNION ALL SELECT 'W', product_id FROM {table} WHERE ts > {as_of} - INTERVAL 7 DAY
    )
    GROUP BY pool, product_id QUALIFY pool_rank <= {size}"""


SEGMENTS_CTE = f"""
segments AS (
    SELECT user_id,
           CASE WHEN user_id IN (SELECT user_id FROM outliers) THEN 'outlier'
                WHEN n IS NULL THEN 'new_user'
                WHEN user_id IN (SELECT user_id FROM ({build_active_users_sql("core")})) THEN 'active'
                ELSE 'inactive' END AS segment,
           coalesce(n, 0) AS n_recent
    FROM (SELECT DISTINCT user_id FROM audience) LEFT JOIN recent_counts USING (user_id)
)"""

DICTIONARY_CTE = """
dictionary AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS item FROM log GROUP BY product_id)"""

PRODUCT_CODES = f"WITH {LOG_CTE}, {DICTIONARY_CTE} SELECT * FROM dictionary"

PREPARED_PURCHASES = f"""
WITH {PREPARED_CTES}, {DICTIONARY_CTE}
SELECT ts, user_id, product_id, item, 1 AS rating,
       CASE WHEN ts < (SELECT max(ts) - INTERVAL 1 YEAR FROM log) THEN 'expired'
            WHEN user_id IN (SELECT user_id FROM outliers) THEN 'outlier'
            ELSE 'core' END AS status
FROM log JOIN dictionary USING (product_id)
"""

USER_SEGMENTS = f"WITH {PREPARED_CTES}, audience AS (FROM log), {SEGMENTS_CTE} SELECT * FROM segments"

OUTLIER_USERS = f"""
WITH {PREPARED_CTES}
SELECT user_id, n AS n_purchases, (SELECT threshold FROM cut) AS threshold FROM outliers
"""

DORMANT_USERS = f"""
WITH {PREPARED_CTES}
SELECT user_id, max(ts) AS last_ts FROM log WHERE user_id NOT IN (SELECT user_id FROM recent) GROUP BY user_id
"""

USER_HISTORIES = f"""
WITH {PREPARED_CTES}
SELECT user_id, list(product_id ORDER BY product_id) AS products, count(*) AS n_products
FROM (SELECT DISTINCT user_id, product_id FROM recent) GROUP BY user_id
"""

BEST_SELLER_POOLS = f"WITH {PREPARED_CTES} {build_pools_sql('core')}"

OUTLIER_RULE_EFFECTS = f"""
WITH {PREPARED_CTES},
spread AS (
    SELECT avg(n) AS mean, stddev_pop(n) AS std, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.75) AS q3
    FROM recent_counts
),
rules AS (
    SELECT 'sigma_' || sigma AS rule, mean + sigma * std AS threshold
    FROM (SELECT *, unnest([2, 3, 5, 7]) AS sigma FROM spread)
    UNION ALL SELECT 'quartile', q3 + 5 * (q3 - q1) FROM spread
)
SELECT rule, threshold, count(n) AS n_outliers,
       100.0 * count(n) / nullif((SELECT count(*) FROM recent_counts), 0) AS pct_outliers,
       coalesce(sum(n), 0)::BIGINT AS n_rows_removed
FROM rules LEFT JOIN recent_counts ON n > threshold GROUP BY rule, threshold
"""
