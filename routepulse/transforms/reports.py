"""Dashboard datasets and validation summaries for each layer.

The rankings take the gold rows for one hour, usually ``latest_hour(gold)``. Nulls sort first, so a
route with no speed ranks as the slowest. Every sort includes tie-breakers to make it deterministic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routepulse.functions.numbers import mean_of_tenths, rounded_mean
from routepulse.functions.payloads import get_response_field

_ROUTE_ORDER = ("route", "route_name", "route_color")
_SPEED_METRICS = (
    "avg_speed_mph",
    "median_speed_mph",
    "delay_rate_pct",
    "unique_vehicles",
    "observation_count",
)


def latest_hour(gold: DataFrame) -> DataFrame:
    """Return the rows for the table's latest hour, which is usually incomplete."""
    max_hour = gold.agg(F.max("hour")).scalar()
    return gold.filter(F.col("hour") == max_hour)


def slowest_routes(hour_metrics: DataFrame, limit: int = 10) -> DataFrame:
    """Return the routes with the lowest mean speed, regardless of observation count."""
    slowest = hour_metrics.orderBy("avg_speed_mph", *_ROUTE_ORDER).limit(limit)
    return slowest.select("route", "route_name", *_SPEED_METRICS)


def speed_ranking(hour_metrics: DataFrame, min_observations: int = 5) -> DataFrame:
    """Rank the routes with at least ``min_observations`` readings from slowest to fastest.

    The unpartitioned window holds one row per route for a single hour, so it does not grow with reading volume.
    """
    rank = F.row_number().over(Window.orderBy("avg_speed_mph", *_ROUTE_ORDER))
    eligible_routes = hour_metrics.filter(
        F.col("observation_count") >= min_observations
    )
    return eligible_routes.select(
        rank.alias("rank"), *_ROUTE_ORDER, *_SPEED_METRICS
    ).orderBy("rank")


def most_delayed_routes(
    hour_metrics: DataFrame, limit: int = 15, min_observations: int = 5
) -> DataFrame:
    """Return the routes with the highest delay rate among those with at least ``min_observations`` readings."""
    return (
        hour_metrics.filter(F.col("observation_count") >= min_observations)
        .orderBy(F.desc("delay_rate_pct"), *_ROUTE_ORDER)
        .limit(limit)
        .select(
            "route",
            "route_name",
            "delay_rate_pct",
            "delayed_obs_count",
            "observation_count",
            "avg_speed_mph",
        )
    )


def busiest_routes(hour_metrics: DataFrame, limit: int = 10) -> DataFrame:
    """Return the routes with the most distinct vehicles."""
    busiest = hour_metrics.orderBy(F.desc("unique_vehicles"), *_ROUTE_ORDER).limit(
        limit
    )
    return busiest.select(
        "route", "route_name", "unique_vehicles", "avg_speed_mph", "delay_rate_pct"
    )


def network_overview(hour_metrics: DataFrame) -> DataFrame:
    """Return exactly one row of network-wide metrics. A vehicle that ran on two routes is counted twice."""
    return hour_metrics.agg(
        F.max("hour").alias("as_of_hour"),
        F.count_distinct("route").alias("routes_active"),
        F.sum("unique_vehicles").alias("total_buses"),
        *_network_means(),
    )


def network_trend(gold: DataFrame) -> DataFrame:
    """Return network speed, delay rate and vehicle count per hour, in chronological order."""
    vehicle_count = F.sum("unique_vehicles").alias("total_active_buses")
    return gold.groupBy("hour").agg(*_network_means(), vehicle_count).orderBy("hour")


def speed_heatmap(gold: DataFrame, min_observations: int = 3) -> DataFrame:
    """Return long-format heatmap rows for each hour and named route with at least ``min_observations`` readings."""
    return (
        gold.filter(
            F.col("route_name").isNotNull()
            & (F.col("observation_count") >= min_observations)
        )
        .orderBy("hour", "route_name", "route")
        .select(
            "hour", "route_name", "avg_speed_mph", "delay_rate_pct", "unique_vehicles"
        )
    )


def ingestion_summary(envelopes: DataFrame) -> DataFrame:
    """Return the envelope count and latest ingestion time per endpoint, including failed requests."""
    return envelopes.groupBy("endpoint").agg(
        F.count("*").alias("batch_rows"), F.max("ingested_at").alias("latest_ingestion")
    )


def snapshot_history(raw_routes: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest route snapshots with their route counts. The count is null if there is no route list."""
    latest_snapshots = raw_routes.orderBy(
        F.desc("ingested_at"), "raw_json", "http_status"
    ).limit(limit)
    route_count = F.array_size(
        get_response_field("raw_json", "routes", "array<string>")
    )
    return latest_snapshots.select(
        "ingested_at", "http_status", route_count.alias("route_count")
    )


def route_profile(positions: DataFrame, limit: int = 20) -> DataFrame:
    """Return row count, time range, reported speed and delay count for the routes with the most positions.

    ``delayed_count`` is null for a route that never reports the flag, distinguishing it from one with no delays.
    """
    profiles = positions.groupBy("route").agg(
        F.count("*").alias("position_records"),
        F.min("vehicle_timestamp").alias("earliest"),
        F.max("vehicle_timestamp").alias("latest"),
        rounded_mean("speed_mph").alias("avg_speed_mph"),
        F.when(F.count("is_delayed") > 0, F.count_if("is_delayed")).alias(
            "delayed_count"
        ),
    )
    return profiles.orderBy(F.desc("position_records"), "route").limit(limit)


def route_listing(routes: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` routes of the dimension by id. Ids are strings, so "10" sorts before "9"."""
    columns = ("route_id", "route_name", "route_color")
    return routes.select(*columns).orderBy(*columns).limit(limit)


def _network_means() -> list[Column]:
    """Return expressions for the unweighted mean speed and delay rate across routes."""
    return [
        mean_of_tenths(name).alias(f"network_{name}")
        for name in ("avg_speed_mph", "delay_rate_pct")
    ]
