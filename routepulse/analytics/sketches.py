"""Fixed-size, mergeable sketches that can be stored per period and rolled up later.

Medians and distinct counts are not additive, so without sketches each coarser period would require
another scan of the positions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.analytics.speed_patterns import route_speeds
from routepulse.functions.times import day_of, hour_of
from routepulse.transforms.positions import filter_identified
from routepulse.transforms.speed import with_speed

# KLL sketch: about 0.4% rank error at 99% confidence, using at most about 20 kB.
_QUANTILE_SKETCH_SIZE = 800
# HLL sketch: about 0.8% standard error, using at most 16 kB.
_DISTINCT_SKETCH_BITS = 14


def approximate_medians(positions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the median speed per hour and route, with a relative rank error of at most ``1 / accuracy``."""
    return (
        with_speed(positions)
        .groupBy(hour_of("vehicle_timestamp").alias("hour"), "route")
        .agg(
            F.count("derived_speed_mph").alias("speed_count"),
            F.percentile_approx("derived_speed_mph", 0.5, accuracy).alias(
                "median_speed_mph"
            ),
        )
    )


def daily_speed_sketches(positions: DataFrame) -> DataFrame:
    """Build a KLL quantile sketch of speeds per route and day."""
    return (
        route_speeds(positions)
        .groupBy("route", day_of("vehicle_timestamp").alias("day"))
        .agg(
            F.count("*").alias("speed_count"),
            F.kll_sketch_agg_double("derived_speed_mph", _QUANTILE_SKETCH_SIZE).alias(
                "speeds"
            ),
        )
    )


def speed_percentiles(
    sketches: DataFrame, percentiles: tuple[int, ...] = (10, 50, 90)
) -> DataFrame:
    """Merge the given ``daily_speed_sketches`` and estimate speed percentiles per route."""
    merged = sketches.groupBy("route").agg(
        F.sum("speed_count").alias("speed_count"),
        F.kll_merge_agg_double("speeds", _QUANTILE_SKETCH_SIZE).alias("speeds"),
    )
    percentile_cols = (
        F.kll_sketch_get_quantile_double("speeds", F.lit(p / 100)).alias(f"p{p}_mph")
        for p in percentiles
    )
    return merged.select("route", "speed_count", *percentile_cols)


def hourly_vehicle_sketches(readings: DataFrame) -> DataFrame:
    """Build an HLL sketch of distinct vehicles per route and hour. Duplicate readings have no effect."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("vehicle_id"), _DISTINCT_SKETCH_BITS)
    by_route_hour = filter_identified(readings).groupBy(
        "route", hour_of("vehicle_timestamp").alias("hour")
    )
    return by_route_hour.agg(sketch.alias("vehicles"))


def active_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct vehicle counts from ``hourly_vehicle_sketches``."""
    daily_sketches = sketches.groupBy(day_of("hour").alias("seen_on")).agg(
        F.hll_union_agg("vehicles").alias("vehicles")
    )
    same_day_count = F.when(F.col("days_later") == 0, F.hll_sketch_estimate("vehicles"))
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        .groupBy(F.date_add("seen_on", "days_later").alias("day"))
        .agg(
            F.max(same_day_count).alias("vehicles_day"),
            F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicles_7d"),
        )
        .filter(F.col("vehicles_day").isNotNull())
    )
