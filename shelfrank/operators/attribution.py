"""Last-touch attribution of purchases to recommendations, using an as-of join on user and product."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, hour, isnotnull, struct, unix_date

from shelfrank.functions.times import utc_time
from shelfrank.operators.joins import skew_aware_join
from shelfrank.scratch import materialize

USER_PRODUCT_KEYS = ["user_id", "product_id"]


def attribute_purchases(purchases: DataFrame, offers: DataFrame) -> DataFrame:
    """Return (feed_id, user_id, product_id, ts, request_id, slot) for each purchase with a strictly earlier offer.

    ``offers`` holds (request_id, requested_at, user_id, slot, product_id). Each purchase is attributed to the latest
    prior offer, with ties broken by the highest request_id. Offers and purchases are unioned and windowed in hourly
    buckets, with the last offer from earlier hours carried forward. This avoids a many-to-many join and spreads a
    high-volume user's events across tasks.
    """
    offer = struct("requested_at", "request_id", "slot").alias("offer")
    events = offers.select(
        *USER_PRODUCT_KEYS, col("requested_at").alias("ts"), offer
    ).dropna()
    events = events.unionByName(
        purchases.select(*USER_PRODUCT_KEYS, utc_time().alias("ts"), "feed_id"),
        allowMissingColumns=True,
    )
    events = materialize(
        events.withColumn("hour", unix_date(col("ts").cast("date")) * 24 + hour("ts"))
    )

    def preceding_window(*order_by: str, partition_by: list[str]) -> WindowSpec:
        return (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    bucket_keys = [*USER_PRODUCT_KEYS, "hour"]
    hourly_offers = events.groupBy(*bucket_keys).agg(F.max("offer").alias("offer"))
    prior_offers = hourly_offers.select(
        *bucket_keys,
        F.max("offer")
        .over(preceding_window("hour", partition_by=USER_PRODUCT_KEYS))
        .alias("carried")
    )
    # Purchase rows have a null offer, so they sort before offers with the same timestamp.
    filled_events = events.withColumn(
        "offer",
        F.max("offer").over(preceding_window("ts", "offer", partition_by=bucket_keys)),
    )
    joined = skew_aware_join(
        filled_events.filter(isnotnull("feed_id")), prior_offers, bucket_keys
    )
    attributed = joined.withColumn("offer", coalesce("offer", "carried")).filter(
        isnotnull("offer")
    )
    return attributed.select(
        "feed_id", *USER_PRODUCT_KEYS, "ts", "offer.request_id", "offer.slot"
    )
