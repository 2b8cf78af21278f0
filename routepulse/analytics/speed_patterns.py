"""Route speed and delay trends over time, based on the speeds derived by ``with_speed``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routepulse.functions.numbers import lower_median, percent_true, round_to_tenths
from routepulse.functions.times import (
    DAY_SEC,
    HOUR_SEC,
    day_of,
    hour_of,
    hour_of_day,
    time_bucket_index,
    time_bucket_start,
    weekday_of,
)
from routepulse.transforms.positions import filter_identified
from routepulse.transforms.speed import with_speed

# The (period, route) grouping columns of each rollup level. None means that dimension is rolled up.
_ROLLUP_LEVELS = {
    "route_day": ("day", "route"),
    "route": (None, "route"),
    "network_hour": ("hour", None),
    "network_day": ("day", None),
    "network": (None, None),
}


def route_speeds(positions: DataFrame) -> DataFrame:
    """Return identified readings with a non-null route and derived speed."""
    speeds = with_speed(filter_identified(positions))
    return speeds.filter(
        F.col("route").isNotNull() & F.col("derived_speed_mph").isNotNull()
    )


def hourly_medians(speeds: DataFrame) -> DataFrame:
    """Aggregate ``route_speeds`` to a count and median speed per route and hour."""
    return speeds.groupBy("route", hour_of("vehicle_timestamp").alias("hour")).agg(
        F.count("*").alias("speed_count"),
        lower_median("derived_speed_mph").alias("median_speed_mph"),
    )


def performance_rollup(positions: DataFrame) -> DataFrame:
    """Roll up metrics per route (daily and overall) and for the network (hourly, daily and overall).

    Unlike the dashboard's network metrics, readings are weighted equally and each vehicle counts once.
    Readings are pre-aggregated by vehicle, route and hour before being exploded across the levels.
    """
    vehicle_hourly_totals = (
        with_speed(filter_identified(positions))
        .groupBy("vehicle_id", "route", hour_of("vehicle_timestamp").alias("hour"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if("is_delayed").alias("delayed"),
            F.count("derived_speed_mph").alias("speeds"),
            F.sum(F.rint(F.col("derived_speed_mph") * 10)).alias("tenths"),
        )
        .withColumn("day", time_bucket_start("hour", DAY_SEC))
    )
    grouping_keys = (
        F.struct(
            F.lit(level).alias("level"),
            (F.col(period_col) if period_col else F.lit(None)).alias("period"),
            (F.col(route_col) if route_col else F.lit(None)).alias("route"),
        )
        for level, (period_col, route_col) in _ROLLUP_LEVELS.items()
    )
    return (
        vehicle_hourly_totals.withColumn("group", F.explode(F.array(*grouping_keys)))
        .groupBy("group.level", "group.period", "group.route")
        .agg(
            F.sum("readings").alias("observation_count"),
            F.count_distinct("vehicle_id").alias("unique_vehicles"),
            F.try_divide(F.sum("tenths"), F.sum("speeds") * 10).alias("avg_speed_mph"),
            (100 * F.sum("delayed") / F.sum("readings")).alias("delay_rate_pct"),
        )
    )


def weekly_profile(positions: DataFrame) -> DataFrame:
    """Compute each route's median speed and delay rate by weekday and hour of day, across all weeks."""
    timestamp_col = "vehicle_timestamp"
    return (
        with_speed(filter_identified(positions))
        .filter(F.col("route").isNotNull())
        .groupBy(
            "route",
            weekday_of(timestamp_col).alias("weekday"),
            hour_of_day(timestamp_col).alias("hour_of_day"),
        )
        .agg(
            F.count_distinct(day_of(timestamp_col)).alias("days"),
            F.count("*").alias("observation_count"),
            lower_median("derived_speed_mph").alias("median_speed_mph"),
            percent_true("is_delayed").alias("delay_rate_pct"),
        )
    )


def speed_changes(
    positions: DataFrame, lag_hours: tuple[int, ...] = (1, 24, 168)
) -> DataFrame:
    """Compute each route's hourly median speed and its change at each exact offset in ``lag_hours``."""
    route_window = Window.partitionBy("route").orderBy("hour_number")
    median = F.col("median_speed_mph")
    change_cols = (
        round_to_tenths(
            median - F.max(median).over(route_window.rangeBetween(-lag, -lag))
        ).alias(f"change_{lag}h_mph")
        for lag in lag_hours
    )
    hourly_speeds = hourly_medians(route_speeds(positions)).withColumn(
        "hour_number", time_bucket_index("hour", HOUR_SEC)
    )
    return hourly_speeds.select("route", "hour", median, *change_cols)


def find_chronic_slow_routes(
    hourly_metrics: DataFrame, num_slowest: int = 10, min_observations: int = 5
) -> DataFrame:
    """Compute each route's total hours and longest streak among the ``num_slowest`` slowest routes.

    ``hourly_metrics`` comes from ``compute_hourly_metrics``, so the window functions only process one
    row per route and hour.
    """
    eligible_metrics = hourly_metrics.filter(
        F.col("observation_count") >= min_observations
    ).dropna(subset=["hour", "route", "avg_speed_mph"])
    speed_rank = F.row_number().over(
        Window.partitionBy("hour").orderBy("avg_speed_mph", "route")
    )
    # Gaps and islands: the hour index minus the row number is constant across consecutive hours.
    streak_id = time_bucket_index("hour", HOUR_SEC) - F.row_number().over(
        Window.partitionBy("route", "slow").orderBy("hour")
    )
    slow_hours = F.when(F.col("slow"), F.col("hours")).otherwise(0)
    return (
        eligible_metrics.withColumn("slow", speed_rank <= num_slowest)
        .withColumn("streak", streak_id)
        .groupBy("route", "slow", "streak")
        .agg(F.count("*").alias("hours"))
        .groupBy("route")
        .agg(
            F.sum("hours").alias("ranked_hours"),
            F.sum(slow_hours).alias("slow_hours"),
            F.max(slow_hours).alias("longest_streak"),
        )
    )


def detect_slowdowns(
    positions: DataFrame, min_speed_count: int = 5, max_speed_ratio: float = 0.5
) -> DataFrame:
    """Find hours when a route's median speed was at most ``max_speed_ratio`` times its all-time median."""
    speeds = route_speeds(positions)
    baseline_speeds = speeds.groupBy("route").agg(
        lower_median("derived_speed_mph").alias("usual_speed_mph")
    )
    return (
        hourly_medians(speeds)
        .filter(F.col("speed_count") >= min_speed_count)
        .join(baseline_speeds, "route")
        .filter(F.col("median_speed_mph") <= F.col("usual_speed_mph") * max_speed_ratio)
    )
