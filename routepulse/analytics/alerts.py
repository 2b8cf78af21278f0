"""Alerts for routes whose buses are mostly delayed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse.functions.times import MINUTE_SEC, add_seconds, time_bucket_start
from routepulse.transforms.positions import filter_identified

WINDOW_SEC = 15 * MINUTE_SEC
SLIDE_SEC = 5 * MINUTE_SEC


def explode_window_starts(timestamp: Column) -> Column:
    """Generate one ``window_start`` row for each sliding window that contains ``timestamp``."""
    starts = (
        add_seconds(time_bucket_start(timestamp, SLIDE_SEC), -offset)
        for offset in range(0, WINDOW_SEC, SLIDE_SEC)
    )
    return F.explode(F.array(*starts)).alias("window_start")


def delay_alerts(positions: DataFrame, min_observations: int = 5) -> DataFrame:
    """Return one row per route and 15-minute sliding window in which at least half the readings were delayed."""
    # Pre-aggregate per slide interval so that only counts are replicated across the overlapping windows.
    slide_counts = (
        filter_identified(positions)
        .filter(F.col("route").isNotNull())
        .groupBy(
            "route", time_bucket_start("vehicle_timestamp", SLIDE_SEC).alias("slide")
        )
        .agg(F.count("*").alias("readings"), F.count_if("is_delayed").alias("delayed"))
    )
    observation_count = F.col("observation_count")
    delayed_count = F.col("delayed_obs_count")
    return (
        slide_counts.groupBy(
            "route", F.window("slide", f"{WINDOW_SEC} seconds", f"{SLIDE_SEC} seconds")
        )
        .agg(
            F.sum("readings").alias("observation_count"),
            F.sum("delayed").alias("delayed_obs_count"),
        )
        .filter(
            (observation_count >= min_observations)
            & (2 * delayed_count >= observation_count)
        )
        .select(
            "route",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            observation_count,
            delayed_count,
        )
    )
