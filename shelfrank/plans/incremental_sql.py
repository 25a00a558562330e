"""DuckDB reference queries that recompute the results of the incremental jobs from scratch."""

from shelfrank.plans.preparation_sql import FILTER_CTES, LOG_CTE
from shelfrank.plans.recommendation_sql import build_served_slots_ctes

# Deduplicated feed purchases with no null required fields.
FEED_CTE = """
feed AS (
    SELECT DISTINCT *, make_timestamp(epoch_s * 1000000) AS ts FROM purchase_feed
    WHERE epoch_s IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
)"""

_MERGED_CTES = f"""
{FEED_CTE},
merged AS (
    SELECT NULL::BIGINT AS feed_id, ts, user_id, product_id FROM (WITH {LOG_CTE} FROM log)
    UNION ALL SELECT feed_id, ts, user_id, product_id FROM feed
)"""

MERGED_LOG = f"WITH {_MERGED_CTES} SELECT * FROM merged"

USER_ACTIVITY = f"""
WITH {_MERGED_CTES}
SELECT user_id, count(*) AS n_purchases, max(ts) AS last_ts,
       last(product_id ORDER BY ts, product_id) AS last_product_id,
       CASE count(feed_id) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS change
FROM merged GROUP BY user_id
"""

CHANGED_SLOTS = f"""
WITH {_MERGED_CTES},
old_slots AS (
    WITH log AS (FROM merged WHERE feed_id IS NULL), {FILTER_CTES}, audience AS (FROM log), {build_served_slots_ctes()}
    FROM segment_slots
),
new_slots AS (
    WITH log AS (FROM merged), {FILTER_CTES}, audience AS (FROM log),
    {build_served_slots_ctes("(SELECT date_trunc('day', max(ts)) FROM log)")}
    FROM segment_slots
)
SELECT n.user_id, n.slot, CASE WHEN o.slot IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       o.product_id AS old_product_id, n.product_id AS new_product_id
FROM new_slots n LEFT JOIN old_slots o ON o.user_id = n.user_id AND o.slot = n.slot
WHERE o.slot IS NULL OR o.product_id IS DISTINCT FROM n.product_id
"""
