"""DuckDB reference queries for the exploration jobs."""

from shelfrank.plans.activity_sql import ACTIVITY_CTES
from shelfrank.plans.preparation_sql import LOG_CTE, build_pools_sql

# id_order preserves the numeric sort order of user ids after they are cast to strings.
_COUNTS_CTES = """
counts AS (
    SELECT 'user' AS entity, user_id::VARCHAR AS id, user_id AS id_order, count(*) AS n FROM log GROUP BY user_id
    UNION ALL SELECT 'product', product_id, 0, count(*) FROM log GROUP BY product_id
),
histograms AS (
    SELECT entity, n AS n_purchases, count(*) AS n_ids FROM counts
    WHERE n <= CASE entity WHEN 'user' THEN 10 ELSE 20 END GROUP BY entity, n
)"""

_FEATURES_CTE = """
features AS (
    SELECT product_id, left(split_part(product_id, '-', 1), 2) AS prefix,
           right(split_part(product_id, '-', 1), 4) AS suffix
    FROM log
)"""

LOG_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
               count(DISTINCT {name}) AS n_distinct FROM purchases"""
    for name in ("epoch_s", "user_id", "product_id")
)

FIRST_PURCHASES = f"""
WITH {LOG_CTE}
SELECT row_number() OVER (ORDER BY epoch_s, user_id, product_id)::INT AS row_no, epoch_s, ts, user_id, product_id
FROM log QUALIFY row_no <= 2
"""

PURCHASES_PER_USER = (
    f"WITH {LOG_CTE} SELECT user_id, count(*) AS n_purchases FROM log GROUP BY user_id"
)

PURCHASES_PER_PRODUCT = f"WITH {LOG_CTE} SELECT product_id, count(*) AS n_purchases FROM log GROUP BY product_id"

COUNT_STATISTICS = f"""
WITH {LOG_CTE}, {_COUNTS_CTES}
SELECT entity, count(n) AS n_ids, avg(n) AS mean_n, stddev_samp(n) AS std_n, min(n) AS min_n,
       quantile_cont(n, 0.25) AS q25, quantile_cont(n, 0.5) AS q50, quantile_cont(n, 0.75) AS q75, max(n) AS max_n
FROM (VALUES ('user'), ('product')) AS entities (entity) LEFT JOIN counts USING (entity) GROUP BY entity
"""

OUTLIER_SHARE = f"""
WITH {LOG_CTE},
counts AS (SELECT count(*) AS n FROM log GROUP BY user_id),
users AS (SELECT n, avg(n) OVER () + 7 * stddev_pop(n) OVER () AS cut FROM counts)
SELECT count(*) AS n_users, max(cut) AS threshold, count(*) FILTER (n > cut) AS n_outliers,
       100.0 * count(*) FILTER (n > cut) / nullif(count(*), 0) AS pct_outliers
FROM users
"""

COUNT_HISTOGRAMS = f"WITH {LOG_CTE}, {_COUNTS_CTES} SELECT * FROM histograms"

TOP_USERS_AND_PRODUCTS = f"""
WITH {LOG_CTE}, {_COUNTS_CTES}
SELECT entity, row_number() OVER (PARTITION BY entity ORDER BY n DESC, id_order, id)::INT AS place, id,
       n AS n_purchases, count(*) OVER (PARTITION BY entity) AS n_distinct, greatest(n_distinct - 10, 0) AS n_others
FROM counts QUALIFY place <= 10
"""

TOP_SELLERS_BY_PERIOD = f"""
WITH {LOG_CTE}
SELECT CASE pool WHEN 'A' THEN 'all_time' WHEN 'Q' THEN 'three_months' ELSE 'one_week' END AS period,
       pool_rank AS place, product_id, n_purchases
FROM ({build_pools_sql("log", size=5)})
"""

PRODUCT_FAMILIES = f"WITH {LOG_CTE}, {_FEATURES_CTE} SELECT DISTINCT * FROM features"

TOP_PRODUCT_FAMILIES = f"""
WITH {LOG_CTE}, {_FEATURES_CTE},
families AS (
    SELECT 'prefix' AS feature, prefix AS family, count(*) AS n_purchases FROM features GROUP BY prefix
    UNION ALL SELECT 'suffix', suffix, count(*) FROM features GROUP BY suffix
)
SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY n_purchases DESC, family)::INT AS place, family,
       n_purchases, count(*) OVER (PARTITION BY feature) AS n_distinct, greatest(n_distinct - 10, 0) AS n_others
FROM families QUALIFY place <= 10
"""

TIME_STATISTICS = f"""
WITH {LOG_CTE}, busiest AS (SELECT ts, count(*) AS n FROM log GROUP BY ts ORDER BY n DESC, ts LIMIT 1)
SELECT count(*) AS n_purchases, count(DISTINCT ts) AS n_distinct, (SELECT ts FROM busiest) AS top_ts,
       (SELECT n FROM busiest) AS top_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM log
"""

PURCHASES_BY_MONTH = f"""
WITH {LOG_CTE} SELECT year(ts)::INT AS year, month(ts)::INT AS month, count(*) AS n_purchases FROM log GROUP BY ALL
"""

PURCHASES_BY_WEEKDAY = f"""
WITH {LOG_CTE} SELECT (isodow(ts) - 1)::INT AS weekday, count(*) AS n_purchases FROM log GROUP BY ALL
"""

PURCHASES_BY_HOUR = f"WITH {LOG_CTE} SELECT hour(ts)::INT AS hour, count(*) AS n_purchases FROM log GROUP BY ALL"

CHART_FIGURES = f"""
WITH {LOG_CTE}, {_COUNTS_CTES}, {ACTIVITY_CTES},
figures (section, label, n) AS (
    SELECT 'total', 'purchases', count(*) FROM log
    UNION ALL SELECT 'total', entity || 's', count(*) FROM counts GROUP BY entity
    UNION ALL SELECT 'month', strftime(ts, '%Y-%m'), count(*) FROM log GROUP BY 2
    UNION ALL SELECT 'weekday', (isodow(ts) - 1)::VARCHAR, count(*) FROM log GROUP BY 2
    UNION ALL SELECT 'hour', hour(ts)::VARCHAR, count(*) FROM log GROUP BY 2
    UNION ALL SELECT entity || '_histogram', n_purchases::VARCHAR, n_ids FROM histograms
    UNION ALL SELECT 'recency', recency::VARCHAR, count(DISTINCT user_id) FROM labelled WHERE place = 1 GROUP BY 2
    UNION ALL SELECT 'activity_users', segment, count(DISTINCT user_id) FROM labelled GROUP BY 2
    UNION ALL SELECT 'activity_purchases', segment, count(*) FROM labelled WHERE recency < 2 GROUP BY 2
)
SELECT * FROM figures WHERE n > 0
"""
