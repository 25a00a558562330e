"""Tests that the exploration report persists the result of each individual report."""

from shelfrank.plans import exploration, exploration_sql
from shelfrank.sources.tables import Workspace
from tests.helpers import assert_matches_sql

SQL_BY_TABLE = {
    "count_statistics": exploration_sql.COUNT_STATISTICS,
    "time_statistics": exploration_sql.TIME_STATISTICS,
    "outlier_share": exploration_sql.OUTLIER_SHARE,
    "top_users_and_products": exploration_sql.TOP_USERS_AND_PRODUCTS,
    "top_product_families": exploration_sql.TOP_PRODUCT_FAMILIES,
    "top_sellers_by_period": exploration_sql.TOP_SELLERS_BY_PERIOD,
}


def test_writes_all_report_tables(spark, odd_shop, tmp_path):
    exploration.exploration_report(spark, odd_shop, tmp_path)
    for table_name, sql in SQL_BY_TABLE.items():
        assert (
            assert_matches_sql(
                Workspace(spark, tmp_path).table(table_name).read(), odd_shop, sql
            )
            > 0
        )
