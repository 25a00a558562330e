"""DuckDB reference queries for the holdout jobs."""

from shelfrank.plans.preparation_sql import PREPARED_CTES

# (train, test) filter predicates for each split.
SPLIT_PREDICATES = {
    "eval": ("ts < TIMESTAMP '2014-05-15'", "ts >= TIMESTAMP '2014-05-15'"),
    "shorteval": (
        "ts >= TIMESTAMP '2014-01-01' AND ts < TIMESTAMP '2014-06-05'",
        "ts >= TIMESTAMP '2014-06-01'",
    ),
}


def holdout(split: str = "eval") -> str:
    """Build the train, test, core_train, core_test, cohort, cold and actual CTEs for a split."""
    train_predicate, test_predicate = SPLIT_PREDICATES[split]
    return f"""
    {PREPARED_CTES},
    train AS (FROM recent WHERE {train_predicate}), core_train AS (FROM core WHERE {train_predicate}),
    test AS (FROM recent WHERE {test_predicate}), core_test AS (FROM core WHERE {test_predicate}),
    cohort AS (
        SELECT user_id, user_id IN (SELECT user_id FROM outliers) AS is_outlier, n_train, n_test
        FROM (SELECT user_id, count(*) AS n_train FROM train GROUP BY user_id)
        JOIN (SELECT user_id, count(*) AS n_test FROM test GROUP BY user_id) USING (user_id)
    ),
    cold AS (SELECT product_id, count(*) AS n_test FROM core_test ANTI JOIN core_train USING (product_id) GROUP BY 1),
    actual AS (
        SELECT DISTINCT user_id, product_id FROM test SEMI JOIN cohort USING (user_id) ANTI JOIN cold USING (product_id)
    )"""


SPLIT_SIDES = f"WITH {PREPARED_CTES} " + " UNION ALL ".join(
    f"""SELECT '{split}' AS split_name, '{side}' AS side, ts, user_id, product_id,
               user_id IN (SELECT user_id FROM outliers) AS is_outlier FROM recent WHERE {predicate}"""
    for split, predicates in SPLIT_PREDICATES.items()
    for side, predicate in zip(("train", "test"), predicates)
)

COHORT = f"WITH {holdout()} SELECT * FROM cohort"

COLD_PRODUCTS = f"WITH {holdout()} SELECT * FROM cold"

GROUND_TRUTH = f"""
WITH {holdout()}
SELECT user_id, coalesce(list(product_id ORDER BY product_id) FILTER (product_id IS NOT NULL), []) AS actual
FROM cohort LEFT JOIN actual USING (user_id) GROUP BY user_id
"""
