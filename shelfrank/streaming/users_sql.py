"""DuckDB reference query for the final output of the user activity stream."""

from shelfrank.plans.activity_sql import ACTIVITY_CTES
from shelfrank.plans.preparation_sql import LOG_CTE

ACTIVITY_BY_USER = f"""
WITH {LOG_CTE}, {ACTIVITY_CTES}
SELECT user_id, max(ts) AS last_ts, max(ts) FILTER (place = 3) AS third_ts, bool_or(segment = 'active') AS is_active
FROM labelled GROUP BY user_id
"""
