"""Daily service scorecard for each route."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.analytics.moves import travel_speeds
from routepulse.analytics.service import bunching, peak_fleet
from routepulse.analytics.trips import find_delay_episodes, trip_summaries
from routepulse.functions.geo import FEET_PER_MILE
from routepulse.functions.times import day_of


def daily_scorecard(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """Report route name, peak fleet, trips, delay episodes, mileage and bunching per route and day in service.

    Trips and episodes count on their starting day and route. Duplicate route listings use the first name by code point.
    """
    # Union the inputs and aggregate once: this takes one shuffle, where joins would take five.
    metric_dfs = [
        peak_fleet(positions).select("route", "day", "peak_buses"),
        trip_summaries(positions).select(
            "route", day_of("trip_start").alias("day"), "finished"
        ),
        find_delay_episodes(positions).select(
            "route", day_of("episode_start").alias("day"), "episode_start"
        ),
        travel_speeds(positions).select(
            "route", day_of("hour").alias("day"), "elapsed_sec", "distance_ft"
        ),
        bunching(positions).select(
            "route", day_of("hour").alias("day"), "pairs", "bunched_pairs"
        ),
    ]
    agg_exprs = {
        "peak_buses": F.max("peak_buses"),
        "trips": F.count("finished"),
        "finished_trips": F.count_if("finished"),
        "episodes": F.count("episode_start"),
        "service_sec": F.zeroifnull(F.sum("elapsed_sec")),
        "miles": F.zeroifnull(F.sum("distance_ft")) / FEET_PER_MILE,
        "bunched_pct": 100 * F.sum("bunched_pairs") / F.sum("pairs"),
    }
    route_names = routes.groupBy(F.col("route_id").alias("route")).agg(
        F.min("route_name").alias("route_name")
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
        .groupBy("route", "day")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .filter(F.col("peak_buses").isNotNull())
        .join(route_names, "route", "left")
        .select("route", "day", "route_name", *agg_exprs)
    )
