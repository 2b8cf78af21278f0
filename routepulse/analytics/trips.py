"""Sessionize each vehicle's readings into trips, delay episodes and standstills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.analytics.moves import MAX_GAP_SEC
from routepulse.functions.numbers import is_finite, discrete_percentile
from routepulse.functions.times import MINUTE_SEC, hour_of_day, seconds_between
from routepulse.operators.neighbours import with_adjacent_rows
from routepulse.operators.runs import Measure, find_runs
from routepulse.transforms.positions import filter_identified

MAX_TRIP_GAP_SEC = 30 * MINUTE_SEC
# The feed's sentinel trip ID for a bus that is not on a trip.
NO_TRIP = "N/A"

_VEHICLE_PARTITION_AND_ORDER = (["vehicle_id"], "vehicle_timestamp")


def on_trips(positions: DataFrame) -> DataFrame:
    """Return identified readings whose trip ID is neither null nor ``NO_TRIP``."""
    return filter_identified(positions).filter(F.col("trip_id") != NO_TRIP)


def trip_summaries(positions: DataFrame) -> DataFrame:
    """Aggregate readings to one row per trip.

    Trip IDs are reused across days, so a trip is a vehicle's consecutive readings with the same ID.
    It is ``finished`` if the vehicle started another soon after; otherwise the vehicle may simply have
    stopped reporting.
    """
    odometer = F.when(
        F.col("pattern_dist_ft").isNotNull(),
        F.struct("vehicle_timestamp", "pattern_dist_ft"),
    )
    measures = {
        "first": _first_reading_measure("route", "destination"),
        "readings": Measure(F.sum, F.lit(1)),
        "delayed_readings": Measure(F.sum, F.when(F.col("is_delayed"), 1).otherwise(0)),
        "first_odometer": Measure(F.min, odometer),
        "last_odometer": Measure(F.max, odometer),
    }
    trips = find_runs(
        on_trips(positions),
        *_VEHICLE_PARTITION_AND_ORDER,
        "trip_id",
        MAX_TRIP_GAP_SEC,
        measures
    )
    has_next_trip = seconds_between("run_end", "next_run.run_start") <= MAX_TRIP_GAP_SEC
    return trips.select(
        "vehicle_id",
        F.col("run_start").alias("trip_start"),
        F.col("run_end").alias("trip_end"),
        "trip_id",
        "first.route",
        "first.destination",
        "readings",
        "delayed_readings",
        (
            F.col("last_odometer.pattern_dist_ft")
            - F.col("first_odometer.pattern_dist_ft")
        ).alias("distance_ft"),
        F.coalesce(has_next_trip, F.lit(False)).alias("finished"),
    )


def runtime_distribution(trips: DataFrame) -> DataFrame:
    """Compute median and p90 runtimes of finished ``trip_summaries`` by route, destination and start hour."""
    return (
        trips.filter(F.col("finished") & (F.col("readings") >= 2))
        .withColumn("runtime", seconds_between("trip_start", "trip_end"))
        .groupBy("route", "destination", hour_of_day("trip_start").alias("hour_of_day"))
        .agg(
            F.count("*").alias("trips"),
            discrete_percentile("runtime", 0.5)
            .cast("long")
            .alias("median_runtime_sec"),
            discrete_percentile("runtime", 0.9).cast("long").alias("p90_runtime_sec"),
        )
    )


def find_delay_episodes(positions: DataFrame) -> DataFrame:
    """Return one row per run of consecutive delayed readings, with the recovery time if one was reported."""
    measures = {
        "first": _first_reading_measure("route"),
        "readings": Measure(F.sum, F.lit(1)),
    }
    episodes = find_runs(
        filter_identified(positions),
        *_VEHICLE_PARTITION_AND_ORDER,
        "is_delayed",
        MAX_GAP_SEC,
        measures,
        keep=F.col("is_delayed")
    )
    next_run = F.col("next_run")
    has_recovered = ~next_run["is_delayed"] & (
        seconds_between("run_end", next_run["run_start"]) <= MAX_GAP_SEC
    )
    return episodes.select(
        "vehicle_id",
        F.col("run_start").alias("episode_start"),
        F.col("run_end").alias("episode_end"),
        "first.route",
        "readings",
        F.when(has_recovered, next_run["run_start"]).alias("recovered_at"),
    )


def delay_carryover(positions: DataFrame) -> DataFrame:
    """Measure delay propagation between a vehicle's consecutive trips, per route pair.

    ``carryover_pct`` is the percentage of delayed arrivals whose next trip also started delayed.
    A high value means the layover is too short to recover from delays.
    """
    with_previous = with_adjacent_rows(
        on_trips(positions),
        *_VEHICLE_PARTITION_AND_ORDER,
        MAX_TRIP_GAP_SEC,
        ["trip_id", "route", "is_delayed"]
    )
    arrived_delayed = F.col("previous.is_delayed")
    left_delayed = F.col("is_delayed")
    return (
        with_previous.filter(F.col("trip_id") != F.col("previous.trip_id"))
        .groupBy(
            F.col("previous.route").alias("from_route"),
            F.col("route").alias("to_route"),
        )
        .agg(
            F.count("*").alias("turnarounds"),
            F.count_if(arrived_delayed).alias("arrived_delayed"),
            F.count_if(left_delayed).alias("left_delayed"),
            F.count_if(arrived_delayed & left_delayed).alias("carried_over"),
        )
        .withColumn(
            "carryover_pct",
            F.try_divide(100 * F.col("carried_over"), "arrived_delayed"),
        )
    )


def find_standstills(
    positions: DataFrame, min_duration_sec: int = 10 * MINUTE_SEC
) -> DataFrame:
    """Find periods of at least ``min_duration_sec`` when a vehicle's distance along its route was unchanged."""
    measures = {"first": _first_reading_measure("route", "latitude", "longitude")}
    duration = seconds_between("run_start", "run_end")
    is_standstill = is_finite("pattern_dist_ft") & (duration >= min_duration_sec)
    standstills = find_runs(
        filter_identified(positions),
        *_VEHICLE_PARTITION_AND_ORDER,
        "pattern_dist_ft",
        MAX_GAP_SEC,
        measures,
        keep=is_standstill
    )
    return standstills.select(
        "vehicle_id",
        F.col("run_start").alias("stand_start"),
        F.col("run_end").alias("stand_end"),
        duration.alias("duration_sec"),
        "first.route",
        "pattern_dist_ft",
        "first.latitude",
        "first.longitude",
    )


def _first_reading_measure(*columns: str) -> Measure:
    """Build a measure that returns ``columns`` from a run's first reading as a struct, preserving nulls."""
    return Measure(F.min, F.struct("vehicle_timestamp", *columns))
