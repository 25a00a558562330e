"""DuckDB reference queries for the recommendation jobs."""

from shelfrank.plans.modelling_sql import SCORE_EXPR
from shelfrank.plans.preparation_sql import PREPARED_CTES, SEGMENTS_CTE, build_pools_sql


def build_best_seller_slots_sql(
    users_table: str, history_table: str, pools_sql: str
) -> str:
    """Build a query that fills the best-seller slots in order for each (user_id, segment) row.

    The query returns (user_id, slot, segment, pool, product_id).
    """
    slot_ctes = [f"""slot_{slot} AS (
            SELECT * FROM slot_{slot - 1}
            UNION ALL
            SELECT user_id, slot, segment, pool, arg_min(product_id, pool_rank)
            FROM wanted
            LEFT JOIN (FROM unbought ANTI JOIN slot_{slot - 1} USING (user_id, product_id)) USING (user_id, pool)
            WHERE slot = {slot} GROUP BY ALL
        )""" for slot in range(1, 6)]
    return f"""
    WITH wanted AS (
        SELECT user_id, slot, segment,
               CASE WHEN segment = 'baseline' OR slot = 1 THEN 'A'
                    WHEN segment IN ('active', 'outlier') AND slot = 3 THEN 'W' ELSE 'Q' END AS pool
        FROM (SELECT user_id, segment, unnest([1, 2, 3, 4, 5]) AS slot FROM {users_table})
    ),
    unbought AS (FROM (SELECT user_id, p.* FROM {users_table}, ({pools_sql}) p) ANTI JOIN {history_table} USING (user_id, product_id)),
    slot_0 AS (SELECT *, '' AS product_id FROM wanted WHERE false),
    {", ".join(slot_ctes)}
    SELECT * FROM slot_5"""


def build_blended_slots_sql(
    best_sellers_table: str, history_table: str, n_slots: int = 2
) -> str:
    """Build a query that puts the saved model's top products ahead of the best-seller slots.

    The query returns (user_id, slot, segment, source, product_id, score).
    """
    return f"""
    WITH scores AS (
        SELECT user_id, product_id, {SCORE_EXPR} AS score FROM saved_user_factors u, saved_product_factors p
        WHERE user_id IN (SELECT user_id FROM {best_sellers_table} WHERE segment IN ('active', 'inactive'))
    ),
    barred AS (SELECT user_id, product_id FROM {history_table} UNION SELECT user_id, product_id FROM {best_sellers_table}),
    picks AS (
        SELECT user_id, min({{'loss': -score, 'product_id': product_id}}, 5)[:{n_slots}] AS picks
        FROM scores ANTI JOIN barred USING (user_id, product_id) GROUP BY user_id
    ),
    slots AS (
        SELECT user_id, slot, segment, picks[slot] AS pick, slot - coalesce(len(picks), 0) AS taken_from
        FROM {best_sellers_table} LEFT JOIN picks USING (user_id)
    )
    SELECT s.user_id, s.slot, s.segment, coalesce(b.pool, 'model') AS source,
           coalesce(pick.product_id, b.product_id) AS product_id, 0 - pick.loss AS score
    FROM slots s LEFT JOIN {best_sellers_table} b ON b.user_id = s.user_id AND b.slot = s.taken_from"""


def build_served_slots_ctes(as_of: str = "TIMESTAMP '2014-06-25'") -> str:
    """Build the baseline_slots and segment_slots CTEs. Requires the prepared-log CTEs and an audience table of users."""
    return f"""
    {SEGMENTS_CTE},
    everybody AS (SELECT user_id, 'baseline' AS segment FROM segments),
    baseline_slots AS ({build_best_seller_slots_sql("everybody", "log", build_pools_sql("log"))}),
    segment_slots AS ({build_best_seller_slots_sql("segments", "recent", build_pools_sql("core", as_of))})"""


_STRATEGY_CTES = f"""
{build_served_slots_ctes()},
blend_slots AS ({build_blended_slots_sql("segment_slots", "recent")}),
all_slots AS (
    SELECT 'baseline' AS model_name, user_id, slot, product_id FROM baseline_slots
    UNION ALL SELECT 'only_custom_BS', user_id, slot, product_id FROM segment_slots
    UNION ALL SELECT 'saved_model', user_id, slot, product_id FROM blend_slots
)"""

_ALL_USERS_WITH_CLAUSE = (
    f"WITH {PREPARED_CTES}, audience AS (FROM log), {_STRATEGY_CTES}"
)

BASELINE_LISTS = (
    f"{_ALL_USERS_WITH_CLAUSE} SELECT user_id, slot, product_id FROM baseline_slots"
)

SEGMENT_LISTS = f"{_ALL_USERS_WITH_CLAUSE} SELECT * FROM segment_slots"

SAVED_MODEL_LISTS = f"{_ALL_USERS_WITH_CLAUSE} SELECT * FROM blend_slots"

RESPONSE_CTES = f"""
{PREPARED_CTES},
requests AS (
    SELECT DISTINCT *,
           CASE WHEN user_id IS NULL THEN 'no_user'
                WHEN strategy IS NULL OR strategy IN ('baseline', 'only_custom_BS') THEN 'ok'
                ELSE 'unknown_strategy' END AS status
    FROM rec_requests
),
audience AS (FROM requests WHERE status = 'ok'),
{_STRATEGY_CTES},
answers AS (
    SELECT request_id, coalesce(slot, 0) AS slot, r.user_id, status, product_id, requested_at
    FROM requests r LEFT JOIN all_slots s
    ON s.user_id = r.user_id AND model_name = CASE WHEN status = 'ok' THEN coalesce(strategy, 'saved_model') END
)"""

REQUEST_RESPONSES = f"WITH {RESPONSE_CTES} SELECT * EXCLUDE (requested_at) FROM answers"

UNSEEN_CANDIDATES = f"""
WITH {PREPARED_CTES},
entries AS (
    SELECT list_id, user_id, unnest(products) AS product_id, generate_subscripts(products, 1) AS place FROM ranked_lists
)
SELECT list_id, row_number() OVER (PARTITION BY list_id ORDER BY min(place))::INT AS slot, product_id,
       min(place)::INT AS list_position
FROM entries ANTI JOIN recent USING (user_id, product_id)
WHERE product_id IS NOT NULL GROUP BY list_id, product_id QUALIFY slot <= 5
"""

STRATEGY_DIVERSITY = f"""
{_ALL_USERS_WITH_CLAUSE},
per_user AS (
    SELECT model_name, count(*) - count(product_id) AS n_empty,
           count(DISTINCT left(split_part(product_id, '-', 1), 2)) FILTER (product_id IS NOT NULL) AS n_families
    FROM all_slots GROUP BY model_name, user_id
),
per_product AS (
    SELECT model_name, count(*) AS n FROM all_slots WHERE product_id IS NOT NULL GROUP BY model_name, product_id
)
SELECT model_name, count(*) AS n_users, sum(n_empty)::BIGINT AS n_empty_slots,
       (SELECT count(*) FROM per_product p WHERE p.model_name = u.model_name) AS n_products,
       (SELECT coalesce(max(n), 0) FROM per_product p WHERE p.model_name = u.model_name) AS top_product_users,
       avg(n_families) AS mean_families
FROM per_user u GROUP BY model_name
"""
