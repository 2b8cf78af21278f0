"""Dashboard datasets, queried individually from the exports or published together as tables."""

from pyspark.sql import DataFrame, SparkSession

from routepulse.plans.dashboard import publish_dashboard
from routepulse.queries import shared_sql as sql
from routepulse.queries.gold import LATEST_HOUR_SQL
from routepulse.queries.inputs import read_positions, create_scratch_warehouse
from routepulse.sources.feed import read_feed
from routepulse.transforms import reports
from routepulse.transforms.performance import (
    compute_latest_hour_performance,
    compute_route_performance,
)

_ROUTE_ORDER = sql.ascending("route", "route_name", "route_color")
_NETWORK_MEANS = f"""
    {sql.mean_of_tenths("avg_speed_mph")} AS network_avg_speed_mph,
    {sql.mean_of_tenths("delay_rate_pct")} AS network_delay_rate_pct"""


def _compute_all_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    positions = read_positions(spark, data_dir, through="is_delayed")
    return compute_route_performance(
        positions, read_feed(spark, data_dir, "stored_routes")
    )


def _compute_latest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_feed(spark, data_dir, "vehicle_readings")
    return compute_latest_hour_performance(
        readings, read_feed(spark, data_dir, "stored_routes")
    )


def network_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide summary metrics for the latest hour."""
    return reports.network_overview(_compute_latest_hour(spark, data_dir))


NETWORK_OVERVIEW_SQL = f"""
SELECT max("hour") AS as_of_hour, count(DISTINCT route) AS routes_active,
       sum(unique_vehicles)::BIGINT AS total_buses, {_NETWORK_MEANS}
FROM ({LATEST_HOUR_SQL})"""


def speed_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes with at least five readings in the latest hour from slowest to fastest."""
    return reports.speed_ranking(_compute_latest_hour(spark, data_dir))


SPEED_RANKING_SQL = f"""
SELECT (row_number() OVER (ORDER BY avg_speed_mph NULLS FIRST, {_ROUTE_ORDER}))::INTEGER AS "rank", route, route_name,
       route_color, avg_speed_mph, median_speed_mph, delay_rate_pct, unique_vehicles, observation_count
FROM ({LATEST_HOUR_SQL}) WHERE observation_count >= 5 ORDER BY 1"""


def slowest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest routes in the latest hour."""
    return reports.slowest_routes(_compute_latest_hour(spark, data_dir))


SLOWEST_ROUTES_SQL = f"""
SELECT route, route_name, avg_speed_mph, median_speed_mph, delay_rate_pct, unique_vehicles, observation_count
FROM ({LATEST_HOUR_SQL}) ORDER BY avg_speed_mph NULLS FIRST, {_ROUTE_ORDER} LIMIT 10"""


def most_delayed_routes(
    spark: SparkSession, data_dir: str, limit: int = 15
) -> DataFrame:
    """Return the top routes by delay rate in the latest hour (15 on the dashboard, 10 in the gold job's report)."""
    return reports.most_delayed_routes(_compute_latest_hour(spark, data_dir), limit)


MOST_DELAYED_ROUTES_SQL = f"""
SELECT route, route_name, delay_rate_pct, delayed_obs_count, observation_count, avg_speed_mph
FROM ({LATEST_HOUR_SQL}) WHERE observation_count >= 5 ORDER BY delay_rate_pct DESC, {_ROUTE_ORDER} LIMIT 15"""


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten routes with the most buses in the latest hour."""
    return reports.busiest_routes(_compute_latest_hour(spark, data_dir))


BUSIEST_ROUTES_SQL = f"""
SELECT route, route_name, unique_vehicles, avg_speed_mph, delay_rate_pct
FROM ({LATEST_HOUR_SQL}) ORDER BY unique_vehicles DESC, {_ROUTE_ORDER} LIMIT 10"""


def network_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network speed, delay rate and active bus count by hour."""
    return reports.network_trend(_compute_all_hours(spark, data_dir))


NETWORK_TREND_SQL = f"""
SELECT "hour", {_NETWORK_MEANS}, sum(unique_vehicles)::BIGINT AS total_active_buses
FROM {sql.GOLD} GROUP BY 1 ORDER BY 1 NULLS FIRST"""


def speed_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average speed for each named route and hour with at least three readings."""
    return reports.speed_heatmap(_compute_all_hours(spark, data_dir))


SPEED_HEATMAP_SQL = f"""
SELECT "hour", route_name, avg_speed_mph, delay_rate_pct, unique_vehicles
FROM {sql.GOLD} WHERE route_name IS NOT NULL AND observation_count >= 3 ORDER BY 1 NULLS FIRST, 2, route"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six datasets from a single snapshot of the gold table and return their row counts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.performance.replace(_compute_all_hours(spark, data_dir))
    return publish_dashboard(warehouse)


PUBLISHED_PANELS_SQL = f"""
SELECT *, (SELECT max("hour") FROM {sql.GOLD}) AS as_of_hour FROM (
    SELECT 'network_overview' AS panel, count(*) AS row_count FROM ({NETWORK_OVERVIEW_SQL})
    UNION ALL SELECT 'speed_ranking', count(*) FROM ({SPEED_RANKING_SQL})
    UNION ALL SELECT 'most_delayed_routes', count(*) FROM ({MOST_DELAYED_ROUTES_SQL})
    UNION ALL SELECT 'network_trend', count(*) FROM ({NETWORK_TREND_SQL})
    UNION ALL SELECT 'busiest_routes', count(*) FROM ({BUSIEST_ROUTES_SQL})
    UNION ALL SELECT 'speed_heatmap', count(*) FROM ({SPEED_HEATMAP_SQL}))"""
