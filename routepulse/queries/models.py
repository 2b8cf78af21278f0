"""Model queries. Predictive models train on the first 80% of the hours and score the remaining holdout set."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routepulse.analytics.speed_patterns import hourly_medians, route_speeds
from routepulse.models import route_clusters, route_shapes
from routepulse.models.delay import DelayModel
from routepulse.models.layovers import find_layover_sites
from routepulse.models.speed_forecast import SpeedForecast
from routepulse.models.training import get_holdout_cutoff
from routepulse.models.trip_end import TripEndModel, compute_trip_progress
from routepulse.queries.inputs import read_positions
from routepulse.sources.feed import read_feed
from routepulse.sources.scratch import checkpoint_with_metrics


def _read_holdout_cutoff(spark: SparkSession, data_dir: str) -> datetime:
    return get_holdout_cutoff(read_feed(spark, data_dir, "vehicle_readings"))


def predict_next_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that a bus is delayed at its next reading, with the actual outcome."""
    positions = read_positions(spark, data_dir, through="is_delayed")
    cutoff = _read_holdout_cutoff(spark, data_dir)
    predictions = DelayModel.fit(positions, before=cutoff).predict(
        positions, since=cutoff
    )
    return predictions.filter(F.col("next_delayed").isNotNull())


def forecast_route_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's hour-ahead forecast and actual median speed, for hours with at least five speed samples."""
    speeds = route_speeds(read_positions(spark, data_dir, through="pattern_dist_ft"))
    medians, _ = checkpoint_with_metrics(
        hourly_medians(speeds).filter(F.col("speed_count") >= 5)
    )
    cutoff = _read_holdout_cutoff(spark, data_dir)
    return SpeedForecast.fit(medians, before=cutoff).predict(medians, since=cutoff)


def predict_trip_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual time remaining in each bus's trip."""
    progress, _ = checkpoint_with_metrics(
        compute_trip_progress(read_positions(spark, data_dir, through="trip_id"))
    )
    cutoff = _read_holdout_cutoff(spark, data_dir)
    return TripEndModel.fit(progress, before=cutoff).predict(progress, since=cutoff)


def cluster_route_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's speed profile over four periods of the day and assign it to one of four clusters."""
    positions = read_positions(spark, data_dir, through="pattern_dist_ft")
    return route_clusters.cluster_profiles(route_clusters.speed_profiles(positions))


def infer_route_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer route shapes from GPS fixes and detect off-route episodes.

    Rows with ``kind`` set to ``path`` form a polyline per route and direction when ordered by
    ``distance_ft``. Each ``detour`` or ``stray_fix`` row identifies a bus, when it was off route,
    and its farthest fix from the path. A ``no_path`` row identifies a route with too few fixes
    to infer a path, so its buses cannot be checked.
    """
    fixes = route_shapes.select_route_fixes(
        read_positions(spark, data_dir, through="pattern_dist_ft")
    )
    fixes, _ = checkpoint_with_metrics(fixes)
    paths, _ = checkpoint_with_metrics(route_shapes.learn_paths(fixes))
    episodes = route_shapes.find_off_route_episodes(
        route_shapes.find_off_route_fixes(fixes, paths)
    )
    unmapped = route_shapes.find_routes_without_path(fixes, paths).withColumn(
        "kind", F.lit("no_path")
    )
    path_points = paths.select(F.lit("path").alias("kind"), "*")
    return path_points.unionByName(episodes, allowMissingColumns=True).unionByName(
        unmapped, allowMissingColumns=True
    )


def infer_layover_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer terminals and other regular layover sites, with their usage and layover durations."""
    return find_layover_sites(read_positions(spark, data_dir, through="trip_id"))
