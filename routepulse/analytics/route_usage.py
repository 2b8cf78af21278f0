"""Reconcile the route list with the routes that buses actually report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse.functions.times import day_of
from routepulse.operators.components import connected_components
from routepulse.operators.joins import join_as_of
from routepulse.sources.scratch import checkpoint_with_metrics
from routepulse.transforms.positions import filter_identified


def route_coverage(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """Return every listed or observed route with its listing, reading and vehicle counts."""
    observed_routes = (
        filter_identified(positions)
        .groupBy("route")
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.max("vehicle_timestamp").alias("last_seen"),
        )
    )
    listed_routes = routes.groupBy(F.col("route_id").alias("route")).agg(
        F.count("*").alias("listed_times")
    )
    return (
        listed_routes.join(observed_routes, "route", "full")
        .filter(F.col("route").isNotNull())
        .fillna(0)
    )


def activity_by_historic_name(positions: DataFrame, versions: DataFrame) -> DataFrame:
    """Count daily readings per route, using the name from ``build_route_versions`` as of ingestion time."""
    # Readings from the same route and poll share a name, so pre-aggregate to look it up only once.
    poll_counts = (
        filter_identified(positions)
        .groupBy(day_of("vehicle_timestamp").alias("day"), "route", "ingested_at")
        .agg(F.count("*").alias("readings"), F.count_if("is_delayed").alias("delayed"))
    )
    route_names = versions.select(
        F.col("route_id").alias("route"), "valid_from", "valid_to", "route_name"
    )
    is_valid = F.col("valid_to").isNull() | (F.col("ingested_at") < F.col("valid_to"))
    return (
        join_as_of(poll_counts, route_names, ["route"], "ingested_at", "valid_from")
        .groupBy(
            "day", "route", F.when(is_valid, F.col("route_name")).alias("route_name")
        )
        .agg(
            F.sum("readings").alias("observation_count"),
            F.sum("delayed").alias("delayed_obs_count"),
        )
    )


def find_interlined_routes(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """Group routes that are both listed and observed into pools that share buses, directly or transitively."""
    vehicle_routes, _ = checkpoint_with_metrics(
        filter_identified(positions)
        .select("vehicle_id", "route")
        .distinct()
        .join(routes.select(F.col("route_id").alias("route")), "route", "left_semi")
    )
    # Linking a bus's routes to its minimum route id (the anchor) gives the same components as linking all pairs.
    anchors = vehicle_routes.groupBy("vehicle_id").agg(F.min("route").alias("anchor"))
    edges = vehicle_routes.join(anchors, "vehicle_id").select(
        F.col("route").alias("a"), F.col("anchor").alias("b")
    )

    # Every bus has exactly one anchor, so counting anchors gives a pool's distinct bus count.
    pool_members, _ = checkpoint_with_metrics(
        edges.groupBy(F.col("a").alias("node"))
        .agg(F.count_if(F.col("a") == F.col("b")).alias("anchored"))
        .join(connected_components(edges), "node", "left")
        .select(
            F.col("node").alias("route"),
            F.coalesce("component", "node").alias("pool"),
            "anchored",
        )
    )
    pools = pool_members.groupBy("pool").agg(
        F.min("route").alias("pool_id"),
        F.count("*").alias("pool_routes"),
        F.sum("anchored").alias("pool_vehicles"),
    )
    return pool_members.join(pools, "pool").select(
        "route", "pool_id", "pool_routes", "pool_vehicles"
    )


def suggest_route_id_corrections(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """Suggest a listed id for each observed route that is missing from the route list.

    Ids match if they differ only in case, whitespace or leading zeros. ``listed_id`` is null
    if there is no match or the match is ambiguous.
    """

    def normalize_route_id(col_name: str) -> Column:
        return F.regexp_replace(
            F.upper(F.regexp_replace(col_name, r"\s", "")), r"^0+(\d)", "$1"
        )

    unambiguous_id = F.when(F.min("route_id") == F.max("route_id"), F.min("route_id"))
    id_lookup = routes.groupBy(normalize_route_id("route_id").alias("spelling")).agg(
        unambiguous_id.alias("listed_id")
    )
    return (
        route_coverage(positions, routes)
        .filter(F.col("listed_times") == 0)
        .withColumn("spelling", normalize_route_id("route"))
        .join(id_lookup, "spelling", "left")
        .select("route", "listed_id", "readings", "vehicles", "last_seen")
    )
