"""DuckDB reference queries for the comparison jobs."""

from shelfrank.plans.evaluation_sql import (
    NO_TRAINING_STRATEGIES,
    build_average_precision_sql,
    build_strategy_slots_ctes,
)
from shelfrank.plans.preparation_sql import FILTER_CTES, LOG_CTE
from shelfrank.plans.recommendation_sql import (
    build_best_seller_slots_sql,
    build_served_slots_ctes,
)

HIT_RATES_BY_SLOT = f"""
WITH {build_strategy_slots_ctes()}
SELECT slot, source, count(s.product_id) AS n_shown, count(a.product_id) AS n_hits,
       count(a.product_id) / nullif(count(s.product_id), 0) AS hit_rate
FROM saved_model s LEFT JOIN actual a ON a.user_id = s.user_id AND a.product_id = s.product_id GROUP BY slot, source
"""

_PRECISION_QUERIES = [
    f"SELECT '{name}' AS model_name, * FROM ({build_average_precision_sql(name)})"
    for name in NO_TRAINING_STRATEGIES
]

SCORES_BY_SEGMENT = f"""
WITH {build_strategy_slots_ctes()},
scored AS ({" UNION ALL ".join(_PRECISION_QUERIES)}),
summary AS (
    SELECT model_name, coalesce(segment, 'all') AS segment, count(*) AS n_users, sum(n_hits)::BIGINT AS n_hits,
           avg(ap) AS cohort_map
    FROM scored JOIN segments USING (user_id) GROUP BY model_name, ROLLUP (segments.segment)
)
SELECT s.*, s.cohort_map / nullif(b.cohort_map, 0) AS lift
FROM summary s JOIN summary b ON b.segment = s.segment AND b.model_name = 'baseline'
"""


def _build_repurchase_score_sql(strategy: str, allow_repurchases: bool) -> str:
    slots_table = f"{strategy}_again" if allow_repurchases else strategy
    return f"""
    SELECT '{strategy}' AS model_name, {allow_repurchases} AS allow_bought, count(*) AS n_users,
           coalesce(sum(n_hits), 0)::BIGINT AS n_hits,
           (SELECT count(*) FROM {slots_table} SEMI JOIN rebought USING (user_id, product_id)) AS n_rebought_hits,
           avg(ap) AS cohort_map
    FROM ({build_average_precision_sql(slots_table)})"""


REPURCHASE_SCORES = f"""
WITH {build_strategy_slots_ctes()},
no_history AS (FROM train WHERE false),
rebought AS (FROM actual SEMI JOIN train USING (user_id, product_id)),
baseline_again AS ({build_best_seller_slots_sql("baseline_users", "no_history", "FROM pools")}),
only_custom_BS_again AS ({build_best_seller_slots_sql("only_custom_BS_users", "no_history", "FROM pools")})
{" UNION ALL ".join(_build_repurchase_score_sql(name, allow) for name in NO_TRAINING_STRATEGIES[:2] for allow in (False, True))}
"""


def _build_month_scores_sql(month: str) -> str:
    month_start = f"TIMESTAMP '{month}'"
    return f"""(
    WITH log AS (FROM whole_log WHERE ts < {month_start}),
    {FILTER_CTES},
    actual AS (SELECT DISTINCT user_id, product_id FROM whole_log WHERE date_trunc('month', ts) = {month_start}),
    audience AS (FROM actual SEMI JOIN log USING (user_id)),
    {build_served_slots_ctes(month_start)}
    SELECT DATE '{month}' AS month_start, 'baseline' AS model_name, count(*) AS n_users, avg(ap) AS cohort_map
    FROM ({build_average_precision_sql("baseline_slots")})
    UNION ALL SELECT DATE '{month}', 'only_custom_BS', count(*), avg(ap) FROM ({build_average_precision_sql("segment_slots")})
    )"""


MONTHLY_BACKTEST = f"""
WITH whole_log AS (WITH {LOG_CTE} FROM log)
{" UNION ALL ".join(_build_month_scores_sql(f"2014-{month:02d}-01") for month in range(1, 7))}
"""
