"""Detect terminals and other layover sites where buses regularly wait."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse.analytics.city_map import with_connected_components
from routepulse.analytics.moves import MAX_GAP_SEC
from routepulse.analytics.trips import NO_TRIP
from routepulse.functions.geo import FIX_ERROR_FT, feet_between, grid_cell, has_fix
from routepulse.functions.times import seconds_between
from routepulse.operators.neighbours import with_adjacent_rows
from routepulse.sources.scratch import checkpoint_with_metrics
from routepulse.transforms.positions import filter_identified

# Each grid cell is roughly one city block.
_CELLS_PER_DEGREE = 1000
_CELL_COLUMNS = ["cell_y", "cell_x"]


def find_layover_sites(
    positions: DataFrame, min_stops: int = 3, min_route_share: float = 0.08
) -> DataFrame:
    """Return one row per site where some route makes at least ``min_route_share`` of its stops.

    Incidental stops occur everywhere, so over a long history a count threshold alone would flag every
    street. A share threshold does not have this drift. A site is a ``terminal`` if most of its stops
    coincide with a trip change, and a ``waiting_place`` otherwise.
    """
    dwell_stats, _ = checkpoint_with_metrics(_aggregate_dwell_times(positions))
    stops_by_cell = dwell_stats.groupBy("route", *_CELL_COLUMNS).agg(
        F.sum("stops").alias("stops")
    )
    stops_by_route = dwell_stats.groupBy("route").agg(
        F.sum("stops").alias("route_stops")
    )

    # Include stops from adjacent cells so that a site on a cell boundary is not split.
    def explode_neighbourhood(axis: str) -> Column:
        return F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))

    layover_cells = (
        stops_by_cell.withColumn("cell_y", explode_neighbourhood("cell_y"))
        .withColumn("cell_x", explode_neighbourhood("cell_x"))
        .groupBy("route", *_CELL_COLUMNS)
        .agg(F.sum("stops").alias("stops"))
        .join(stops_by_route, "route")
        .filter(
            F.col("stops")
            >= F.greatest(F.lit(min_stops), F.col("route_stops") * min_route_share)
        )
        .select(*_CELL_COLUMNS)
        .distinct()
    )

    total_stops = F.sum("stops")
    trip_change_share = F.least(F.try_divide(F.sum("turns"), total_stops), F.lit(1.0))
    return (
        dwell_stats.join(with_connected_components(layover_cells), _CELL_COLUMNS)
        .groupBy("patch")
        .agg(
            *(
                F.round(F.sum(axis) / F.sum("readings") / 1e6, 5).alias(axis)
                for axis in ("latitude", "longitude")
            ),
            F.when(trip_change_share > 0.5, "terminal")
            .otherwise("waiting_place")
            .alias("kind"),
            total_stops.alias("stops"),
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.count_distinct("route").alias("routes"),
            F.try_divide(F.sum("waited_sec"), total_stops).alias("mean_wait_sec"),
            trip_change_share.alias("trip_change_share"),
        )
        .drop("patch")
    )


def _aggregate_dwell_times(positions: DataFrame) -> DataFrame:
    """Aggregate stops started, dwell time and trip changes per vehicle, route and grid cell.

    Stops are detected from GPS coordinates. Distance along the route is unreliable here: it resets to 0
    during a layover, and some buses never update it.
    """
    time_col = "vehicle_timestamp"
    fixes = (
        filter_identified(positions)
        .filter(has_fix())
        .withColumn("trip", F.nullif("trip_id", F.lit(NO_TRIP)))
    )
    paired = with_adjacent_rows(
        fixes, ["vehicle_id"], time_col, MAX_GAP_SEC, ["latitude", "longitude", "trip"]
    )

    def is_same_location(adjacent_col: str) -> Column:
        return (
            feet_between(F.struct("latitude", "longitude"), F.col(adjacent_col))
            <= FIX_ERROR_FT
        ).eqNullSafe(True)

    def is_trip_boundary(adjacent_col: str) -> Column:
        return F.col(adjacent_col).isNull() | (
            F.col(f"{adjacent_col}.trip") != F.col("trip")
        )

    stationary_after = F.col("stays")
    stationary_before = F.col("stayed")
    return (
        paired.withColumns(
            {"stays": is_same_location("next"), "stayed": is_same_location("previous")}
        )
        .filter(stationary_after | stationary_before)
        .withColumns(grid_cell(_CELLS_PER_DEGREE))
        .groupBy("vehicle_id", "route", *_CELL_COLUMNS)
        .agg(
            F.count("*").alias("readings"),
            F.count_if(~stationary_before).alias("stops"),
            F.sum(
                F.when(stationary_after, seconds_between(time_col, f"next.{time_col}"))
            ).alias("waited_sec"),
            F.count_if(
                is_trip_boundary("next")
                | (~stationary_before & is_trip_boundary("previous"))
            ).alias("turns"),
            # Round to whole microdegrees so the floating-point sum does not depend on row order.
            *(
                F.sum(F.rint(F.col(axis) * 1e6)).alias(axis)
                for axis in ("latitude", "longitude")
            ),
        )
    )
