"""SparkSession setup tuned for these jobs. Every job also accepts a caller-provided session."""

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # User rows are only a few bytes until scored and expanded to five slots, so avoid coalescing small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Jobs that loop over months, batches or iterations reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Use Kryo because ALS shuffles JVM objects.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master and ``spark.checkpoint.dir`` come from ``conf`` or spark-submit."""
    return (
        SparkSession.builder.appName("shelfrank")
        .config(map=RECOMMENDED_CONF | (conf or {}))
        .getOrCreate()
    )
