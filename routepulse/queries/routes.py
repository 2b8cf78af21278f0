"""Queries that compare the route dimension with the routes observed in service."""

from pyspark.sql import DataFrame, SparkSession

from routepulse.analytics import route_usage
from routepulse.analytics.transfers import transfer_waits
from routepulse.queries import shared_sql as sql
from routepulse.queries.inputs import read_positions
from routepulse.queries.stage import ROUTE_HISTORY_SQL
from routepulse.sources.feed import read_feed
from routepulse.sources.scratch import checkpoint_with_metrics
from routepulse.transforms.routes import build_route_versions


def route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every listed or observed route to identify unused routes and those missing from the dimension."""
    positions = read_positions(spark, data_dir, through="route")
    return route_usage.route_coverage(
        positions, read_feed(spark, data_dir, "stored_routes")
    )


ROUTE_COVERAGE_SQL = f"""
SELECT route, count(listed) AS listed_times, count(vehicle_id) AS readings, count(DISTINCT vehicle_id) AS vehicles,
       max(vehicle_timestamp) AS last_seen
FROM (SELECT * FROM {sql.IDENTIFIED_POSITIONS} UNION ALL BY NAME SELECT route_id AS route, true AS listed FROM stored_routes)
WHERE route IS NOT NULL GROUP BY route"""


def route_names_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily route activity, resolving route names with a point-in-time join."""
    versions, _ = checkpoint_with_metrics(
        build_route_versions(read_feed(spark, data_dir, "raw_routes"))
    )
    return route_usage.activity_by_historic_name(
        read_positions(spark, data_dir, through="is_delayed"), versions
    )


HISTORIC_NAME_ACTIVITY_SQL = f"""
SELECT vehicle_timestamp::DATE AS "day", route, route_name, count(*) AS observation_count,
       count(*) FILTER (is_delayed) AS delayed_obs_count
FROM {sql.IDENTIFIED_POSITIONS} LEFT JOIN ({ROUTE_HISTORY_SQL})
     ON route = route_id AND valid_from <= ingested_at AND ingested_at < coalesce(valid_to, 'infinity')
GROUP BY ALL"""


def interlined_route_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of routes that share vehicles and can therefore propagate delays to each other."""
    positions = read_positions(spark, data_dir, through="route")
    return route_usage.find_interlined_routes(
        positions, read_feed(spark, data_dir, "stored_routes")
    )


INTERLINED_POOLS_SQL = f"""
WITH RECURSIVE service AS (
    SELECT DISTINCT vehicle_id, route FROM {sql.IDENTIFIED_POSITIONS} WHERE route IN (SELECT route_id FROM stored_routes)),
links AS (SELECT DISTINCT a.route AS here, b.route AS there FROM service a JOIN service b USING (vehicle_id)),
reach(origin, here) AS (SELECT route, route FROM service UNION SELECT origin, there FROM reach JOIN links USING (here))
SELECT origin AS route, min(here) AS pool_id, count(DISTINCT here) AS pool_routes,
       count(DISTINCT vehicle_id) AS pool_vehicles
FROM reach JOIN service ON here = service.route GROUP BY origin"""


def route_id_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported route IDs missing from the dimension and suggest the most likely match for each."""
    positions = read_positions(spark, data_dir, through="route")
    return route_usage.suggest_route_id_corrections(
        positions, read_feed(spark, data_dir, "stored_routes")
    )


_NORMALIZED_ROUTE_ID = (
    r"regexp_replace(upper(regexp_replace({}, '\s', '', 'g')), '^0+(\d)', '\1')"
)
ROUTE_ID_CORRECTIONS_SQL = f"""
SELECT route, (SELECT min(route_id) FROM stored_routes
               WHERE {_NORMALIZED_ROUTE_ID.format("route_id")} = {_NORMALIZED_ROUTE_ID.format("route")}
               HAVING count(DISTINCT route_id) = 1) AS listed_id,
       readings, vehicles, last_seen
FROM ({ROUTE_COVERAGE_SQL}) WHERE listed_times = 0"""


def route_transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transfer wait times for route pairs that connect within a quarter mile and 30 minutes."""
    return transfer_waits(read_positions(spark, data_dir, through="longitude"))


TRANSFER_WAITS_SQL = f"""
WITH placed AS (
    SELECT *, epoch_us(vehicle_timestamp) AS micros, floor(micros / 1.8e9) AS half_hour
    FROM {sql.IDENTIFIED_POSITIONS} WHERE route IS NOT NULL AND {sql.HAS_FIX}),
waits AS (
    SELECT a.route AS from_route, b.route AS to_route, min(b.micros - a.micros) // 1000000 AS wait
    FROM (SELECT *, half_hour + unnest([0, 1]) AS reached FROM placed) a JOIN placed b ON b.half_hour = reached
    WHERE a.route <> b.route AND a.vehicle_id <> b.vehicle_id AND b.micros - a.micros BETWEEN 0 AND 1800000000
      AND sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * sin(radians(b.longitude - a.longitude) / 2) ** 2 <= sin(0.25 / 3958.8 / 2) ** 2
    GROUP BY 1, 2, a.vehicle_id, a.micros)
SELECT from_route, to_route, count(*) AS connections, {sql.discrete_quantile("wait", 1, 2)} AS median_wait_sec,
       {sql.discrete_quantile("wait", 9, 10)} AS p90_wait_sec
FROM waits GROUP BY ALL"""
