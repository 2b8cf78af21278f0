"""Route service metrics: headways, bunching, peak fleet size and service gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routepulse.analytics.moves import moves
from routepulse.functions.geo import FEET_PER_MILE
from routepulse.functions.numbers import is_finite
from routepulse.functions.times import (
    DAY_SEC,
    MINUTE_SEC,
    POLL_INTERVAL_SEC,
    day_of,
    hour_of,
    add_seconds,
    seconds_between,
    time_bucket_start,
    wall_time_to_instant,
)
from routepulse.operators.dedupe import deduplicate_by_key
from routepulse.operators.neighbours import with_adjacent_rows
from routepulse.transforms.positions import filter_identified


def interpolate_mile_crossings(positions: DataFrame) -> DataFrame:
    """Return one row each time a bus crosses a route mile marker, with the interpolated epoch ``second``."""
    first_mile = F.floor(F.col("from_ft") / FEET_PER_MILE).cast("int") + 1
    last_mile = F.floor(F.col("pattern_dist_ft") / FEET_PER_MILE).cast("int")
    mile_markers = F.when(first_mile <= last_mile, F.sequence(first_mile, last_mile))
    offset_sec = (
        (F.col("mile") * FEET_PER_MILE - F.col("from_ft"))
        * F.col("seconds")
        / F.col("gain_ft")
    )
    return (
        moves(positions)
        .withColumn("mile", F.explode(mile_markers))
        .select(
            "route",
            "destination",
            "mile",
            (F.unix_seconds("started") + F.floor(offset_sec)).alias("second"),
        )
    )


def headways(positions: DataFrame) -> DataFrame:
    """Compute headways (the time between buses) per route, direction, mile marker and day.

    ``expected_wait_sec`` is the mean wait of a rider who arrives at random, which grows with bunching.
    Crossings are pre-aggregated per second, so a window partition has at most one row per second of the day.
    """
    group_cols = ("route", "destination", "mile", "day")
    headway = F.col("headway")
    return (
        interpolate_mile_crossings(positions)
        .withColumn("day", day_of(F.timestamp_seconds("second")))
        .groupBy(*group_cols, "second")
        .agg(F.count("*").alias("passes"))
        .withColumn(
            "headway",
            F.col("second")
            - F.lag("second").over(Window.partitionBy(*group_cols).orderBy("second")),
        )
        .fillna(0, ["headway"])
        .groupBy(*group_cols)
        .agg(
            F.sum("passes").alias("passes"),
            F.try_divide(F.sum(headway), F.sum("passes") - 1).alias("mean_headway_sec"),
            F.max(headway).alias("max_headway_sec"),
            F.try_divide(F.sum(headway * headway), 2 * F.sum(headway)).alias(
                "expected_wait_sec"
            ),
        )
        .filter(F.col("passes") >= 2)
    )


def bunching(positions: DataFrame, within_ft: int = FEET_PER_MILE // 4) -> DataFrame:
    """Count the bus pairs at each poll and those at most ``within_ft`` apart, aggregated by route and hour.

    Only buses adjacent along the route are paired. A window partition has one row per bus for a
    given route, direction and poll. Every step is keyed by hour, so they share one shuffle.
    """
    distance = F.col("pattern_dist_ft")
    valid_positions = (
        filter_identified(positions)
        .dropna(subset=["route", "destination"])
        .filter((distance > 0) & is_finite(distance))
    )
    latest_positions = deduplicate_by_key(
        valid_positions.select(
            "vehicle_id", "vehicle_timestamp", "route", "destination", "pattern_dist_ft"
        )
        .withColumn("hour", hour_of("vehicle_timestamp"))
        .repartition("hour")
        .withColumn("slot", time_bucket_start("vehicle_timestamp", POLL_INTERVAL_SEC)),
        ["slot", "hour", "vehicle_id"],
        first_by=-F.unix_micros("vehicle_timestamp"),
    )
    route_window = Window.partitionBy("slot", "hour", "route", "destination").orderBy(
        distance
    )
    return (
        latest_positions.withColumn(
            "gap", distance - F.lag(distance).over(route_window)
        )
        .filter(F.col("gap").isNotNull())
        .groupBy("route", "hour")
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(F.col("gap") <= within_ft).alias("bunched_pairs"),
            F.min("gap").alias("min_gap_ft"),
        )
    )


def peak_fleet(positions: DataFrame, timeout_sec: int = 10 * MINUTE_SEC) -> DataFrame:
    """Compute the peak number of buses concurrently in service per route and day, and when it was first reached.

    A bus counts as in service from one reading until the next, for at most ``timeout_sec`` and not past
    midnight. Start (+1) and end (-1) events are summed per timestamp before computing the running total.
    """
    start_time = F.col("vehicle_timestamp")
    end_time = F.least(
        F.col("next.vehicle_timestamp"),
        add_seconds(start_time, timeout_sec),
        add_seconds(time_bucket_start(start_time, DAY_SEC), DAY_SEC),
    )
    events = F.array(
        F.struct(start_time.alias("at"), F.lit(1).alias("step")),
        F.struct(end_time.alias("at"), F.lit(-1).alias("step")),
    )
    cumulative_window = (
        Window.partitionBy("route", "day")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        with_adjacent_rows(
            filter_identified(positions),
            ["vehicle_id"],
            "vehicle_timestamp",
            timeout_sec,
        )
        .filter(F.col("route").isNotNull())
        .select("route", day_of(start_time).alias("day"), F.inline(events))
        .groupBy("route", "day", "at")
        .agg(F.sum("step").alias("step"))
        .withColumn("buses", F.sum("step").over(cumulative_window))
        .groupBy("route", "day")
        .agg(
            F.max("buses").alias("peak_buses"),
            F.min(F.struct(-F.col("buses"), "at"))["at"].alias("peak_at"),
        )
    )


def find_service_gaps(
    positions: DataFrame, min_gap_sec: int = 30 * MINUTE_SEC
) -> DataFrame:
    """Find gaps longer than ``min_gap_sec`` in which no bus on a route reported, including overnight breaks.

    Gap boundaries are wall-clock times but durations are elapsed time, so the spring DST change is not a gap.
    """
    timestamps = F.struct("instant", "vehicle_timestamp")
    # A qualifying gap cannot fit inside a bucket of min_gap_sec, so one row per route and bucket is enough.
    buckets = (
        filter_identified(positions)
        .filter(F.col("route").isNotNull())
        .withColumn("instant", wall_time_to_instant("vehicle_timestamp"))
        .groupBy("route", time_bucket_start("instant", min_gap_sec).alias("slot"))
        .agg(F.min(timestamps).alias("first"), F.max(timestamps).alias("last"))
    )
    return (
        buckets.withColumn(
            "before", F.lag("last").over(Window.partitionBy("route").orderBy("slot"))
        )
        .select(
            "route",
            F.col("before.vehicle_timestamp").alias("gap_start"),
            F.col("first.vehicle_timestamp").alias("gap_end"),
            seconds_between("before.instant", "first.instant").alias("gap_sec"),
        )
        .filter(F.col("gap_sec") > min_gap_sec)
    )
