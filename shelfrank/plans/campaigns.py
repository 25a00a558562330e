"""Campaign jobs: audience targeting per product and sales attribution for served recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from shelfrank.functions.aggregates import sum_or_zero
from shelfrank.operators.attribution import attribute_purchases
from shelfrank.operators.counts import count_by
from shelfrank.operators.requests import filter_accepted_requests, validate_requests
from shelfrank.operators.scoring import get_top_users
from shelfrank.plans.preparation import open_log
from shelfrank.plans.recommendation import serve_requests
from shelfrank.scratch import materialize
from shelfrank.settings import ACTIVE, CLOSED_LOG, HYBRID, INACTIVE, SAVED_MODEL, Rules
from shelfrank.sources.inputs import deduplicate_feed, read_input
from shelfrank.sources.models import read_saved_model
from shelfrank.sources.tables import Workspace


def product_audiences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: int = 100,
    rules: Rules = Rules()
) -> DataFrame:
    """For each product in the saved model, write the top-scoring current customers who have not bought it."""
    log = open_log(spark, data_dir, rules)
    model = read_saved_model(spark, data_dir)
    customers = (
        log.segments()
        .filter(col("segment").isin(ACTIVE, INACTIVE))
        .join(model.users, "user_id")
    )
    ranked = get_top_users(model.products, customers, size, log.recent)
    audiences = ranked.select(
        "product_id", col("slot").alias("audience_rank"), "user_id", "segment", "score"
    )
    return Workspace(spark, output_dir).table("audiences").replace(audiences)


def attribute_sales_to_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = CLOSED_LOG
) -> DataFrame:
    """Report daily requests and conversions per strategy, using last-touch attribution of feed purchases.

    Writes each attributed purchase, with its request and slot, to ``credited_purchases``.
    """
    requests = materialize(
        filter_accepted_requests(
            validate_requests(read_input(spark, data_dir, "rec_requests"))
        )
    )
    responses = serve_requests(
        requests, open_log(spark, data_dir, rules), read_saved_model(spark, data_dir)
    )
    impressions = responses.join(
        requests.select("request_id", "requested_at"), "request_id"
    )
    attributed = attribute_purchases(
        deduplicate_feed(read_input(spark, data_dir, "purchase_feed")), impressions
    )
    sales = count_by(
        Workspace(spark, output_dir).table("credited_purchases").replace(attributed),
        "request_id",
    )

    outcomes = requests.replace(HYBRID, SAVED_MODEL, "strategy").join(
        sales, "request_id", "left"
    )
    request_date = col("requested_at").cast("date").alias("request_date")
    return outcomes.groupBy(request_date, col("strategy").alias("model_name")).agg(
        count("*").alias("n_requests"),
        count_distinct("user_id").alias("n_users"),
        count("n_purchases").alias("n_converted"),
        sum_or_zero("n_purchases").alias("n_purchases"),
        (count("n_purchases") / count("*")).alias("conversion_rate"),
    )
