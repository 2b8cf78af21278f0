"""Streaming backfills that replay an export in micro-batches, restarting the job after each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routepulse.queries import shared_sql as sql
from routepulse.queries.inputs import create_scratch_warehouse
from routepulse.sources.feed import read_feed
from routepulse.streaming import layers, live
from routepulse.streaming.replay import replay
from routepulse.transforms.positions import columns_through


def stream_land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream captured API responses into the two raw tables exactly once and return their union."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    job = partial(
        layers.stream_responses,
        warehouse,
        read_runs=lambda: read_feed(spark, data_dir, "poll_runs"),
    )
    replay(read_feed(spark, data_dir, "api_responses"), "requested_at", job)
    return warehouse.raw_vehicles.read().unionByName(warehouse.raw_routes.read())


LANDED_ENVELOPES_SQL = (
    f"SELECT * FROM {sql.LANDED_VEHICLES} UNION ALL SELECT * FROM {sql.LANDED_ROUTES}"
)


def stream_stage_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the position table from a stream of envelopes. The result matches a single batch load."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay(
        read_feed(spark, data_dir, "raw_vehicles"),
        "ingested_at",
        partial(layers.stream_positions, warehouse),
    )
    return warehouse.positions.read()


STREAMED_POSITIONS_SQL = (
    f"SELECT * FROM {sql.deduplicate(sql.parse_envelopes(sql.RAW_VEHICLES))}"
)


def stream_route_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the route dimension in sync with the latest streamed snapshot and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay(
        read_feed(spark, data_dir, "raw_routes"),
        "ingested_at",
        partial(layers.stream_routes, warehouse),
    )
    return warehouse.routes.read()


STREAMED_ROUTES_SQL = f"SELECT * FROM {sql.route_rows(sql.newest(sql.RAW_ROUTES))}"


def stream_route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the gold table from a stream of envelopes. The result matches a full rebuild."""
    warehouse = create_scratch_warehouse(spark, data_dir, "stored_routes")
    replay(
        read_feed(spark, data_dir, "raw_vehicles"),
        "ingested_at",
        partial(layers.stream_performance, warehouse),
    )
    return warehouse.performance.read()


STREAMED_GOLD_SQL = (
    f"SELECT * FROM {sql.gold(f'({STREAMED_POSITIONS_SQL})', 'stored_routes')}"
)


def stream_last_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live table of each vehicle's latest position."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    readings = read_feed(spark, data_dir, "vehicle_readings")
    replay(readings, "ingested_at", partial(live.stream_last_positions, warehouse))
    return warehouse.last_positions.read()


LAST_POSITIONS_SQL = f"""
SELECT * FROM {sql.IDENTIFIED_POSITIONS} QUALIFY vehicle_timestamp = max(vehicle_timestamp) OVER (PARTITION BY vehicle_id)"""


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live table of routes with at least half their readings delayed in a 15-minute sliding window."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    readings = read_feed(spark, data_dir, "vehicle_readings").select(
        *columns_through("is_delayed")
    )
    replay(readings, "ingested_at", partial(live.stream_delay_alerts, warehouse))
    return warehouse.delay_alerts.read()


DELAY_ALERTS_SQL = f"""
SELECT route, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS observation_count,
       count(*) FILTER (is_delayed) AS delayed_obs_count
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, vehicle_timestamp) - to_minutes(unnest([0, 5, 10])) AS window_start
      FROM {sql.IDENTIFIED_POSITIONS} WHERE route IS NOT NULL)
GROUP BY ALL HAVING observation_count >= 5 AND 2 * delayed_obs_count >= observation_count"""


def stream_service_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live session table, recording when each vehicle entered and left service."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    readings = read_feed(spark, data_dir, "vehicle_readings").select(
        *columns_through("vehicle_timestamp")
    )
    replay(readings, "ingested_at", partial(live.stream_service_sessions, warehouse))
    return warehouse.service_sessions.read().drop("load_id")


SERVICE_SESSIONS_SQL = f"""
SELECT vehicle_id, min(vehicle_timestamp) AS session_start, max(vehicle_timestamp) AS session_end, count(*) AS readings
FROM {sql.with_run_number(sql.IDENTIFIED_POSITIONS, "vehicle_id", 1800)} GROUP BY vehicle_id, run"""
