"""Derive speed from the distance travelled along the route, since most vehicles do not report it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse.functions.geo import forward_distance, rounded_mph
from routepulse.functions.times import (
    DAY_SEC,
    FEED_TIME_ZONE,
    seconds_between,
    wall_time_to_instant,
)
from routepulse.operators.neighbours import with_previous


def with_speed(
    positions: DataFrame,
    block_sec: int | None = DAY_SEC,
    only: Column | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``derived_speed_mph`` and its intermediate columns to deduplicated positions.

    Each reading is compared with the same vehicle's previous one, across routes, trips and gaps of
    any length. If the distance does not increase, the speed is null rather than 0, because the
    distance also resets at the start of each trip. Averages therefore reflect moving speed.
    ``within`` lists additional partition columns; readings are never compared across them. See
    ``with_previous`` for the other options.
    """
    time_col = "vehicle_timestamp"
    partition_cols = ["vehicle_id", *within]
    lagged = with_previous(
        positions,
        partition_cols,
        time_col,
        ["pattern_dist_ft"],
        block_sec=block_sec,
        only=only,
    )
    return _derive_speed(lagged, time_col)


def with_local_time_speed(
    positions: DataFrame, time_zone: str = FEED_TIME_ZONE
) -> DataFrame:
    """Derive speed like ``with_speed``, but from ``reading_utc``, so DST transitions do not distort it."""
    utc_positions = positions.withColumn(
        "reading_utc", wall_time_to_instant("vehicle_timestamp", time_zone)
    )
    lagged = with_previous(
        utc_positions,
        ["vehicle_id"],
        "reading_utc",
        ["pattern_dist_ft"],
        then_by=["vehicle_timestamp"],
    )
    return _derive_speed(lagged, "reading_utc")


def _derive_speed(lagged: DataFrame, time_col: str) -> DataFrame:
    previous = F.col("previous")
    deltas = {
        "prev_pdist": previous["pattern_dist_ft"],
        "prev_tmstmp": previous[time_col],
        "pdist_delta_ft": forward_distance(
            previous["pattern_dist_ft"], F.col("pattern_dist_ft")
        ),
        "time_delta_sec": seconds_between(previous[time_col], time_col),
    }
    speed = rounded_mph(F.col("pdist_delta_ft"), F.col("time_delta_sec"))
    return (
        lagged.withColumns(deltas)
        .withColumn("derived_speed_mph", speed)
        .drop("previous")
    )
