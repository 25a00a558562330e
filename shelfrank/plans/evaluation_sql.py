"""DuckDB reference queries for the evaluation jobs that do not train a model."""

from shelfrank.plans.holdout_sql import holdout
from shelfrank.plans.preparation_sql import build_active_users_sql, build_pools_sql
from shelfrank.plans.recommendation_sql import (
    build_best_seller_slots_sql,
    build_blended_slots_sql,
)

# Number of dormant users to include in MAP: 15% of the aggregated users, or 0 if the log has no dormant users.
N_DORMANT = "CASE WHEN EXISTS (FROM log ANTI JOIN recent USING (user_id)) THEN count(*) * 15 // 100 ELSE 0 END"


def build_average_precision_sql(
    slots_table: str, key: str = "user_id", actual_table: str = "actual"
) -> str:
    """Build SQL for (key, n_actual, n_hits, ap) per list, from one row per slot and distinct ground-truth pairs."""
    return f"""
    WITH hits AS (
        SELECT {key}, row_number() OVER (PARTITION BY {key} ORDER BY min(slot)) / min(slot) AS precision
        FROM {slots_table} SEMI JOIN {actual_table} USING (user_id, product_id) GROUP BY {key}, product_id
    ),
    lists AS (
        SELECT DISTINCT {key}, coalesce(n, 0) AS n_actual
        FROM {slots_table} LEFT JOIN (SELECT user_id, count(*) AS n FROM {actual_table} GROUP BY user_id) USING (user_id)
    )
    SELECT {key}, n_actual, count(precision)::INT AS n_hits, coalesce(sum(precision) / least(n_actual, 5), 0) AS ap
    FROM lists LEFT JOIN hits USING ({key}) GROUP BY {key}, n_actual"""


def build_strategy_slots_ctes(
    split: str = "eval", as_of: str = "TIMESTAMP '2014-06-25'"
) -> str:
    """Build the cohort's recommendation slots as one CTE per strategy, named after that strategy."""
    return f"""
    {holdout(split)},
    pools AS ({build_pools_sql("core_train", as_of)}),
    segments AS (
        SELECT user_id,
               CASE WHEN is_outlier THEN 'outlier'
                    WHEN user_id IN (SELECT user_id FROM ({build_active_users_sql("core_train")})) THEN 'active'
                    ELSE 'inactive' END AS segment
        FROM cohort
    ),
    baseline_users AS (SELECT user_id, 'baseline' AS segment FROM cohort),
    only_custom_BS_users AS (SELECT user_id, replace(segment, 'outlier', 'new_user') AS segment FROM segments),
    baseline AS ({build_best_seller_slots_sql("baseline_users", "core_train", "FROM pools")}),
    only_custom_BS AS ({build_best_seller_slots_sql("only_custom_BS_users", "core_train", "FROM pools")}),
    before_blend AS ({build_best_seller_slots_sql("segments", "train", "FROM pools")}),
    saved_model AS ({build_blended_slots_sql("before_blend", "train")})"""


def _build_cohort_score_sql(strategy: str) -> str:
    return f"""
    SELECT '{strategy}' AS model_name, count(*) AS n_users, avg(ap) AS cohort_map, {N_DORMANT} AS n_dormant
    FROM ({build_average_precision_sql(strategy)})"""


def _build_strategy_scores_sql(*strategies: str) -> str:
    scores_sql = " UNION ALL ".join(map(_build_cohort_score_sql, strategies))
    return f"SELECT *, cohort_map * n_users / (n_users + n_dormant) AS map_at_5 FROM ({scores_sql})"


NO_TRAINING_STRATEGIES = ("baseline", "only_custom_BS", "saved_model")

BASELINE_SCORE = (
    f"WITH {build_strategy_slots_ctes()} {_build_strategy_scores_sql('baseline')}"
)

SEGMENT_SCORE = (
    f"WITH {build_strategy_slots_ctes()} {_build_strategy_scores_sql('only_custom_BS')}"
)

SAVED_MODEL_SCORE = f"""
WITH {build_strategy_slots_ctes()}
SELECT model_name, n_users, (SELECT count(DISTINCT user_id) FROM saved_model WHERE source = 'model') AS n_modelled,
       cohort_map, n_dormant, map_at_5
FROM ({_build_strategy_scores_sql("saved_model")})
"""

SHORT_SPLIT_SCORES = f"WITH {build_strategy_slots_ctes('shorteval')} {_build_strategy_scores_sql(*NO_TRAINING_STRATEGIES)}"

FRESH_POOL_SCORES = f"""
WITH {build_strategy_slots_ctes(as_of="TIMESTAMP '2014-05-15'")} {_build_strategy_scores_sql(*NO_TRAINING_STRATEGIES)}
"""

STATIC_LIST_SCORE = f"""
WITH {holdout()},
leaders AS (FROM ({build_pools_sql("core_train", size=5)}) WHERE pool = 'A'),
shown AS (SELECT user_id, pool_rank AS slot, product_id FROM cohort LEFT JOIN leaders ON true)
SELECT (SELECT coalesce(list(product_id ORDER BY pool_rank), []) FROM leaders) AS products,
       count(*) AS n_users, avg(ap) AS cohort_map
FROM ({build_average_precision_sql("shown")})
"""
