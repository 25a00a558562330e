"""DuckDB reference queries for the final output of the streaming sales aggregations."""

from shelfrank.plans.incremental_sql import FEED_CTE

HOURLY_PURCHASES = f"""
WITH {FEED_CTE}
SELECT date_trunc('hour', ts) AS hour_start,
       count(*) FILTER (sent_at <= ts + INTERVAL 24 HOUR) AS n_on_time,
       count(*) FILTER (sent_at > ts + INTERVAL 24 HOUR) AS n_late
FROM feed GROUP BY hour_start
"""

WEEKLY_BEST_SELLERS = f"""
WITH {FEED_CTE}
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, product_id)::INT AS pool_rank,
       product_id, count(*) AS n_purchases
FROM (SELECT ts::DATE + unnest([1, 2, 3, 4, 5, 6, 7]) AS window_end, product_id FROM feed)
GROUP BY window_end, product_id QUALIFY pool_rank <= 25
"""
