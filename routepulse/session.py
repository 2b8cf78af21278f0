"""SparkSession builder with the default configuration for RoutePulse jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Results do not depend on the session time zone; this only makes timestamps display as stored.
    "spark.sql.session.timeZone": "UTC",
    # Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams create a checkpoint per micro-batch; let Spark delete each one once it is unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One refresh overflows the default codegen cache, so a stream would recompile its classes every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression adds significant overhead to short jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "routepulse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partition count are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
