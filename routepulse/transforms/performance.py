"""Hourly speed, delay and vehicle metrics per route for the gold table."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routepulse import schemas
from routepulse.functions.numbers import lower_median, mean_of_tenths, rounded_ratio
from routepulse.functions.times import HOUR_SEC, hour_of, in_hours, time_bucket_index
from routepulse.operators.dedupe import deduplicate_by_key
from routepulse.transforms.positions import columns_through
from routepulse.transforms.speed import with_speed

_ROUTE_NAME_COLUMNS = ["route_name", "route_color"]


def compute_route_performance(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute the gold route performance rows for all ``positions``."""
    return attach_route_names(compute_hourly_metrics(with_speed(positions)), routes)


def compute_hourly_metrics(speeds: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate readings by hour and route. Null timestamps and null routes form their own groups.

    Each speed is attributed to the hour and route of the later of its two readings. A null delay
    flag counts as not delayed. ``within`` lists additional grouping columns.
    """
    return speeds.groupBy(
        hour_of("vehicle_timestamp").alias("hour"), "route", *within
    ).agg(
        F.count("*").alias("observation_count"),
        F.count_distinct("vehicle_id").alias("unique_vehicles"),
        mean_of_tenths("derived_speed_mph").alias("avg_speed_mph"),
        lower_median("derived_speed_mph").alias("median_speed_mph"),
        rounded_ratio(100 * F.count_if("is_delayed"), F.count("*")).alias(
            "delay_rate_pct"
        ),
        F.count_if("is_delayed").alias("delayed_obs_count"),
    )


def attach_route_names(metrics: DataFrame, routes: DataFrame) -> DataFrame:
    """Add each route's name and colour. Duplicate ids in ``routes`` fan out the matching rows.

    The join runs after the aggregation, so high-volume routes do not skew it.
    """
    route_lookup = routes.select(F.col("route_id").alias("route"), *_ROUTE_NAME_COLUMNS)
    return metrics.join(route_lookup, "route", "left").select(
        *schemas.ROUTE_PERFORMANCE.fieldNames()
    )


def detach_route_names(gold: DataFrame) -> DataFrame:
    """Drop the columns added by ``attach_route_names`` and deduplicate to one row per hour and route."""
    return gold.drop(*_ROUTE_NAME_COLUMNS).distinct()


def compute_latest_hour_performance(
    readings: DataFrame, routes: DataFrame
) -> DataFrame:
    """Compute the gold rows for the latest hour directly from readings that may contain duplicates.

    Only each vehicle's last reading before that hour is needed from history. A scan of ids and
    timestamps finds the earliest of these, so the other columns are read only from that point on.
    Map-side aggregation then makes the shuffle scale with fleet size rather than history length.
    """
    event_time = F.col("vehicle_timestamp")
    in_latest_hour = F.col("time_in_hour").isNotNull()
    hour_start = readings.agg(hour_of(F.max(event_time))).scalar()
    tagged = readings.select(
        *columns_through("is_delayed"),
        F.when(event_time >= hour_start, event_time).alias("time_in_hour")
    )
    lookback_start = (
        tagged.groupBy("vehicle_id")
        .agg(
            F.min("time_in_hour").alias("time_in_hour"),
            F.max(F.when(~in_latest_hour, event_time)).alias("time_before"),
        )
        .filter(in_latest_hour)
        .agg(F.min(F.least("time_before", "time_in_hour")))
        .scalar()
    )
    recent = tagged.filter(event_time >= lookback_start)
    deduplicated = deduplicate_by_key(
        recent, ["vehicle_id", "time_in_hour"], first_by=-F.unix_micros(event_time)
    )
    return attach_route_names(
        compute_hourly_metrics(
            with_speed(deduplicated, block_sec=None, only=in_latest_hour)
        ),
        routes,
    )


def handovers(readings: DataFrame, is_new: Column | None = None) -> DataFrame:
    """Return each vehicle's last reading per hour, with the ``next_hour`` it reports in (null if none yet).

    That reading is the only state the next hour needs. If ``is_new`` flags some readings, the
    ``affects_own`` and ``affects_next`` structs hold the indices of the hours whose metrics they
    change. The output rows can be used in place of the readings they were derived from.
    """
    event_time = F.col("vehicle_timestamp")
    last_new_micros = F.col("last_new")
    event_micros = F.coalesce(F.unix_micros(event_time), F.lit(0))
    # No speed can be derived from a null timestamp, so sort nulls last to give them no next hour.
    next_hour_index = F.lead("hour").over(
        Window.partitionBy("vehicle_id").orderBy(F.asc_nulls_last("hour"))
    )
    return (
        readings.groupBy(
            "vehicle_id", time_bucket_index(event_time, HOUR_SEC).alias("hour")
        )
        .agg(
            F.max(event_time).alias("vehicle_timestamp"),
            F.max_by("pattern_dist_ft", event_time).alias("pattern_dist_ft"),
            F.max(
                F.when(F.lit(False) if is_new is None else is_new, event_micros)
            ).alias("last_new"),
        )
        .withColumns(
            {
                "next_hour": F.timestamp_seconds(next_hour_index * HOUR_SEC),
                "affects_own": F.when(last_new_micros.isNotNull(), F.struct("hour")),
                "affects_next": F.when(
                    (last_new_micros == event_micros) & next_hour_index.isNotNull(),
                    F.struct(next_hour_index),
                ),
            }
        )
    )


def compute_metrics_for_hours(
    readings: DataFrame, hour_indices: Collection[int | None]
) -> DataFrame:
    """Run ``compute_hourly_metrics`` for the given hours only. None selects readings with a null timestamp.

    ``readings`` must contain every position in these hours and the predecessor of each. Outside
    these hours, only each vehicle's last reading per hour is shuffled.
    """
    in_target_hours = in_hours("vehicle_timestamp", hour_indices)
    return compute_hourly_metrics(
        with_speed(readings, block_sec=HOUR_SEC, only=in_target_hours)
    )
