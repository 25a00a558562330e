"""DuckDB reference queries for the jobs that compare list rules."""

from itertools import product

from shelfrank.plans.evaluation_sql import (
    N_DORMANT,
    build_average_precision_sql,
    build_strategy_slots_ctes,
)
from shelfrank.plans.holdout_sql import holdout
from shelfrank.plans.modelling_sql import SCORE_EXPR
from shelfrank.plans.preparation_sql import (
    QUARTILE_THRESHOLD_EXPR,
    SIGMA_THRESHOLD_EXPR,
    build_active_users_sql,
    build_pools_sql,
)
from shelfrank.plans.recommendation_sql import (
    build_best_seller_slots_sql,
    build_blended_slots_sql,
)


def _build_slot_score_sql(n_slots: int) -> str:
    return f"""(
    WITH shown AS ({build_blended_slots_sql("before_blend", "train", n_slots)})
    SELECT {n_slots} AS n_model_slots, count(*) AS n_users,
           (SELECT count(DISTINCT user_id) FROM shown WHERE source = 'model') AS n_modelled,
           coalesce(sum(n_hits), 0)::BIGINT AS n_hits, avg(ap) AS cohort_map, {N_DORMANT} AS n_dormant
    FROM ({build_average_precision_sql("shown")}))"""


MODEL_SLOT_SCORES = f"""
WITH {build_strategy_slots_ctes()}, tried AS MATERIALIZED ({" UNION ALL ".join(map(_build_slot_score_sql, range(6)))})
SELECT *, cohort_map * n_users / (n_users + n_dormant) AS map_at_5,
       n_model_slots = (
           SELECT coalesce(min(n_model_slots), 0) FROM tried
           WHERE cohort_map >= (SELECT max(cohort_map) FROM tried) - 1e-9
       ) AS is_best
FROM tried
"""


def _build_segment_rule_score_sql(
    min_pairs: int, n_months: int, outliers_as_new: bool
) -> str:
    active_users_sql = build_active_users_sql("core_train", min_pairs, n_months)
    return f"""(
    WITH segments AS (
        SELECT user_id, CASE WHEN is_outlier THEN '{"new_user" if outliers_as_new else "outlier"}'
                             WHEN user_id IN (SELECT user_id FROM ({active_users_sql})) THEN 'active'
                             ELSE 'inactive' END AS segment
        FROM cohort
    ),
    shown AS ({build_best_seller_slots_sql("segments", "core_train" if outliers_as_new else "train", "FROM pools")})
    SELECT {min_pairs} AS min_pairs, {n_months} AS n_months, {outliers_as_new} AS outliers_as_new,
           (SELECT count(*) FROM outliers) AS n_outliers, count(*) AS n_users,
           (SELECT count(*) FROM segments WHERE segment = 'active') AS n_active,
           avg(ap) AS cohort_map, sum(ap) / (count(*) + {N_DORMANT}) AS map_at_5
    FROM ({build_average_precision_sql("shown")}))"""


def _build_outlier_rule_scores_sql(rule: str, threshold_expr: str) -> str:
    scores_sql = " UNION ALL ".join(
        _build_segment_rule_score_sql(*params)
        for params in product((2, 3), (1, 3), (True, False))
    )
    return f"""(
    WITH {holdout().replace(SIGMA_THRESHOLD_EXPR, threshold_expr)}, pools AS ({build_pools_sql("core_train", "TIMESTAMP '2014-05-15'")})
    SELECT '{rule}' AS outlier_rule, * FROM ({scores_sql}))"""


SEGMENT_RULE_SCORES = f"""
SELECT * FROM ({_build_outlier_rule_scores_sql("sigma_7", SIGMA_THRESHOLD_EXPR)} UNION ALL {_build_outlier_rule_scores_sql("quartile", QUARTILE_THRESHOLD_EXPR)})
"""

QUALITY_CURVES = f"""
WITH {holdout()},
candidates AS (
    SELECT 'best_sellers' AS model_name, user_id, product_id, n_purchases AS score
    FROM cohort, ({build_pools_sql("core_train", size=100)}) WHERE pool = 'A'
    UNION ALL
    SELECT 'model_only', user_id, product_id, {SCORE_EXPR}
    FROM cohort JOIN saved_user_factors u USING (user_id), saved_product_factors p
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, user_id ORDER BY score DESC, product_id) AS place
    FROM candidates ANTI JOIN train USING (user_id, product_id) QUALIFY place <= 100
),
hits AS (
    SELECT model_name, place, n_actual, row_number() OVER (PARTITION BY model_name, user_id ORDER BY place) AS so_far
    FROM ranked JOIN (SELECT *, count(*) OVER (PARTITION BY user_id) n_actual FROM actual) USING (user_id, product_id)
),
points AS (
    FROM (VALUES ('best_sellers'), ('model_only')) m(model_name), (VALUES (1), (5), (10), (25), (100)) l(k),
         (SELECT count(*) AS n_users FROM cohort)
)
SELECT p.model_name, k, n_users, count(place) AS n_hits,
       count(place) / k / nullif(n_users, 0) AS precision_at_k,
       coalesce(sum(1 / n_actual), 0) / nullif(n_users, 0) AS recall_at_k,
       coalesce(sum(so_far / place / least(k, n_actual)), 0) / nullif(n_users, 0) AS map_at_k
FROM points p LEFT JOIN hits h ON h.model_name = p.model_name AND place <= k GROUP BY p.model_name, k, n_users
"""
