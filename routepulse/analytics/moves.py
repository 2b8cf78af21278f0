"""Travel speed and distance from consecutive readings, including stationary time and excluding implausible pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.functions.geo import FEET_PER_MILE, mph
from routepulse.functions.times import day_of, hour_of, seconds_between
from routepulse.operators.neighbours import with_adjacent_rows
from routepulse.transforms.positions import filter_identified

# Movement cannot be inferred between readings further apart than this.
MAX_GAP_SEC = 900
MAX_DISTANCE_FT = 1_000_000
MAX_FEET_PER_SEC = 100


def with_moves(positions: DataFrame) -> DataFrame:
    """Return the identified readings with a ``move`` struct for the move ending at each, or null if there is none.

    A move is a plausible transition from the bus's previous reading: within ``MAX_GAP_SEC``, on the same
    route and direction, and neither backward nor impossibly fast. Zero-distance moves are valid. The struct has
    ``started``, ``from_ft``, ``gain_ft`` and ``seconds``.
    """
    carry_cols = ["route", "destination", "pattern_dist_ft"]
    paired = with_adjacent_rows(
        filter_identified(positions),
        ["vehicle_id"],
        "vehicle_timestamp",
        MAX_GAP_SEC,
        carry_cols,
    )
    previous = F.col("previous")
    distance = F.col("pattern_dist_ft")
    elapsed_sec = seconds_between(previous["vehicle_timestamp"], "vehicle_timestamp")
    delta_ft = distance - previous["pattern_dist_ft"]
    is_plausible = (
        (F.col("route") == previous["route"])
        & (F.col("destination") == previous["destination"])
        & distance.between(0, MAX_DISTANCE_FT)
        & previous["pattern_dist_ft"].between(0, MAX_DISTANCE_FT)
        & delta_ft.between(0, elapsed_sec * MAX_FEET_PER_SEC)
    )
    move = F.struct(
        previous["vehicle_timestamp"].alias("started"),
        previous["pattern_dist_ft"].alias("from_ft"),
        delta_ft.alias("gain_ft"),
        elapsed_sec.alias("seconds"),
    )
    return paired.withColumn("move", F.when(is_plausible, move)).drop(
        "previous", "next"
    )


def moves(positions: DataFrame) -> DataFrame:
    """Return one row per move, with the later reading's columns and the flattened ``move`` fields."""
    return (
        with_moves(positions)
        .filter(F.col("move").isNotNull())
        .select("*", "move.*")
        .drop("move")
    )


def travel_speeds(positions: DataFrame) -> DataFrame:
    """Compute distance, elapsed time, stationary time and travel speed per route and hour."""
    return (
        moves(positions)
        .groupBy("route", hour_of("vehicle_timestamp").alias("hour"))
        .agg(
            F.count("*").alias("moves"),
            F.sum("gain_ft").alias("distance_ft"),
            F.sum("seconds").alias("elapsed_sec"),
            F.sum(F.when(F.col("gain_ft") == 0, F.col("seconds")).otherwise(0)).alias(
                "standing_sec"
            ),
        )
        .withColumn("travel_speed_mph", mph(F.col("distance_ft"), F.col("elapsed_sec")))
    )


def segment_speeds(
    positions: DataFrame, segment_ft: int = FEET_PER_MILE // 2
) -> DataFrame:
    """Compute travel speed per route, direction and segment. Moves are assigned to segments by their midpoint."""
    segment = F.floor(
        (F.col("from_ft") + F.col("pattern_dist_ft")) / 2 / segment_ft
    ).cast("int")
    return (
        moves(positions)
        .groupBy("route", "destination", segment.alias("segment"))
        .agg(
            F.count("*").alias("moves"),
            F.count_if("is_delayed").alias("delayed_moves"),
            mph(F.sum("gain_ft"), F.sum("seconds")).alias("travel_speed_mph"),
        )
    )


def vehicle_daily_use(positions: DataFrame) -> DataFrame:
    """Compute daily utilization per bus: first and last reading times, route count, service time and mileage."""
    return (
        with_moves(positions)
        .groupBy("vehicle_id", day_of("vehicle_timestamp").alias("day"))
        .agg(
            F.min("vehicle_timestamp").alias("first_seen"),
            F.max("vehicle_timestamp").alias("last_seen"),
            F.count_distinct("route").alias("routes"),
            F.sum("move.seconds").alias("service_sec"),
            (F.sum("move.gain_ft") / FEET_PER_MILE).alias("miles"),
        )
        .fillna(0, ["service_sec", "miles"])
    )
