"""DuckDB reference queries for the jobs that evaluate externally supplied predictions."""

from shelfrank.plans.evaluation_sql import build_average_precision_sql
from shelfrank.plans.holdout_sql import holdout
from shelfrank.plans.modelling_sql import SCORE_EXPR
from shelfrank.plans.preparation_sql import LOG_CTE

_TEST_PAIRS_CTES = f"""
{holdout()},
pairs AS (
    SELECT user_id, product_id, n_purchases, {SCORE_EXPR} AS prediction,
           CASE WHEN prediction < 0 THEN 0 WHEN prediction > 1 THEN 1 ELSE prediction END AS clipped
    FROM (SELECT user_id, product_id, count(*) AS n_purchases FROM core_test GROUP BY ALL)
    LEFT JOIN saved_user_factors u USING (user_id) LEFT JOIN saved_product_factors p USING (product_id)
),
scored AS (FROM pairs WHERE prediction IS NOT NULL)"""

TEST_PAIR_PREDICTIONS = f"WITH {_TEST_PAIRS_CTES} SELECT * FROM scored"

PREDICTION_ERROR = f"""
WITH {_TEST_PAIRS_CTES}
SELECT count(*) AS n_pairs, (SELECT count(*) FROM pairs) - count(*) AS n_dropped,
       sqrt(sum(n_purchases ** 2 * (1 - clipped) ** 2) / sum(n_purchases ** 2)) AS rmse,
       sqrt(sum(n_purchases * (1 - clipped) ** 2) / sum(n_purchases)) AS rmse_per_row
FROM scored
"""

_RANKED_LISTS_CTES = f"""
{LOG_CTE},
actual AS (SELECT DISTINCT user_id, product_id FROM log WHERE ts >= TIMESTAMP '2014-05-15'),
shown AS (
    SELECT list_id, user_id, slot, products[slot] AS product_id
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS slot FROM ranked_lists)
),
scored AS ({build_average_precision_sql("shown", key="list_id")})"""

LIST_PRECISIONS = f"WITH {_RANKED_LISTS_CTES} SELECT * FROM scored"

RANKER_SCORES = f"""
WITH {_RANKED_LISTS_CTES}
SELECT ranker, count(*) AS n_lists, avg(ap) AS map_at_5 FROM scored JOIN ranked_lists USING (list_id) GROUP BY ranker
"""
