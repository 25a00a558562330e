"""Map each deterministic job to its reference SQL query."""

from shelfrank.plans import (
    activity,
    activity_sql,
    campaigns,
    campaigns_sql,
    comparisons,
    comparisons_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    families,
    families_sql,
    habits,
    habits_sql,
    holdout,
    holdout_sql,
    incremental,
    incremental_sql,
    ingestion,
    ingestion_sql,
    list_rules,
    list_rules_sql,
    predictions,
    predictions_sql,
    preparation,
    preparation_sql,
)
from shelfrank.streaming import (
    log_files,
    log_files_sql,
    sales,
    sales_sql,
    serving,
    serving_sql,
    users,
    users_sql,
)

SQL_BY_JOB = {
    ingestion.audit_log_files: ingestion_sql.LOG_FILE_AUDIT,
    ingestion.read_ratings_files: ingestion_sql.PARSED_RATINGS,
    ingestion.export_ratings_files: ingestion_sql.EXPORTED_RATINGS,
    preparation.prepare_purchases: preparation_sql.PREPARED_PURCHASES,
    preparation.encode_products: preparation_sql.PRODUCT_CODES,
    preparation.classify_users: preparation_sql.USER_SEGMENTS,
    preparation.outlier_users: preparation_sql.OUTLIER_USERS,
    preparation.dormant_users: preparation_sql.DORMANT_USERS,
    preparation.user_history: preparation_sql.USER_HISTORIES,
    preparation.best_seller_pools: preparation_sql.BEST_SELLER_POOLS,
    preparation.outlier_rule_sweep: preparation_sql.OUTLIER_RULE_EFFECTS,
    families.family_affinity: families_sql.FAMILY_AFFINITY,
    families.recommend_within_family: families_sql.WITHIN_FAMILY_PICKS,
    families.recommend_across_families: families_sql.ACROSS_FAMILY_PICKS,
    habits.recommend_by_co_purchase: habits_sql.CO_PURCHASE_PICKS,
    habits.recommend_buy_again: habits_sql.BUY_AGAIN_LISTS,
    campaigns.product_audiences: campaigns_sql.PRODUCT_AUDIENCES,
    campaigns.attribute_sales_to_requests: campaigns_sql.DAILY_CONVERSIONS,
    list_rules.tune_model_slots: list_rules_sql.MODEL_SLOT_SCORES,
    list_rules.compare_segment_rules: list_rules_sql.SEGMENT_RULE_SCORES,
    list_rules.ranking_quality_curves: list_rules_sql.QUALITY_CURVES,
    holdout.split_train_test: holdout_sql.SPLIT_SIDES,
    holdout.evaluation_cohort: holdout_sql.COHORT,
    holdout.cold_products: holdout_sql.COLD_PRODUCTS,
    holdout.build_ground_truth: holdout_sql.GROUND_TRUTH,
    evaluation.evaluate_baseline: evaluation_sql.BASELINE_SCORE,
    evaluation.evaluate_by_segment: evaluation_sql.SEGMENT_SCORE,
    evaluation.evaluate_saved_model: evaluation_sql.SAVED_MODEL_SCORE,
    evaluation.evaluate_short_split: evaluation_sql.SHORT_SPLIT_SCORES,
    comparisons.evaluate_with_repurchases: comparisons_sql.REPURCHASE_SCORES,
    evaluation.evaluate_with_fresh_pools: evaluation_sql.FRESH_POOL_SCORES,
    comparisons.hit_rates_by_slot: comparisons_sql.HIT_RATES_BY_SLOT,
    evaluation.static_baseline_map: evaluation_sql.STATIC_LIST_SCORE,
    comparisons.compare_strategies_by_segment: comparisons_sql.SCORES_BY_SEGMENT,
    comparisons.rolling_backtest: comparisons_sql.MONTHLY_BACKTEST,
    predictions.score_test_pairs: predictions_sql.TEST_PAIR_PREDICTIONS,
    predictions.clipped_rmse: predictions_sql.PREDICTION_ERROR,
    predictions.average_precision_per_list: predictions_sql.LIST_PRECISIONS,
    predictions.map_by_ranker: predictions_sql.RANKER_SCORES,
    exploration.exploration_report: exploration_sql.CHART_FIGURES,
    exploration.log_profile: exploration_sql.LOG_PROFILE,
    exploration.preview_purchases: exploration_sql.FIRST_PURCHASES,
    exploration.purchases_per_user: exploration_sql.PURCHASES_PER_USER,
    exploration.purchases_per_product: exploration_sql.PURCHASES_PER_PRODUCT,
    exploration.describe_purchase_counts: exploration_sql.COUNT_STATISTICS,
    exploration.outlier_share: exploration_sql.OUTLIER_SHARE,
    exploration.purchase_count_histograms: exploration_sql.COUNT_HISTOGRAMS,
    exploration.top_users_and_products: exploration_sql.TOP_USERS_AND_PRODUCTS,
    exploration.top_sellers_by_period: exploration_sql.TOP_SELLERS_BY_PERIOD,
    exploration.product_families: exploration_sql.PRODUCT_FAMILIES,
    exploration.top_product_families: exploration_sql.TOP_PRODUCT_FAMILIES,
    exploration.describe_purchase_times: exploration_sql.TIME_STATISTICS,
    exploration.purchases_by_month: exploration_sql.PURCHASES_BY_MONTH,
    exploration.purchases_by_weekday: exploration_sql.PURCHASES_BY_WEEKDAY,
    exploration.purchases_by_hour: exploration_sql.PURCHASES_BY_HOUR,
    activity.last_purchase_recency: activity_sql.LAST_PURCHASES,
    activity.users_by_recency: activity_sql.USERS_BY_RECENCY,
    activity.active_users: activity_sql.ACTIVE_USERS,
    activity.activity_summary: activity_sql.ACTIVITY_SUMMARY,
    activity.split_by_activity: activity_sql.PURCHASES_BY_ACTIVITY,
    activity.recent_buyer_history: activity_sql.RECENT_BUYER_HISTORY,
    activity.drop_latest_purchase: activity_sql.PURCHASES_BEFORE_LAST,
    activity.third_latest_purchase: activity_sql.THIRD_LATEST_PURCHASES,
    activity.repurchase_rates: activity_sql.REPURCHASE_RATES,
    incremental.merge_feed_into_log: incremental_sql.MERGED_LOG,
    incremental.upsert_user_activity: incremental_sql.USER_ACTIVITY,
    incremental.refresh_recommendations: incremental_sql.CHANGED_SLOTS,
    log_files.stream_log_files: log_files_sql.VALID_LINES,
    sales.stream_hourly_purchases: sales_sql.HOURLY_PURCHASES,
    sales.stream_weekly_best_sellers: sales_sql.WEEKLY_BEST_SELLERS,
    users.stream_active_users: users_sql.ACTIVITY_BY_USER,
    serving.stream_answer_requests: serving_sql.LIVE_RESPONSES,
}
