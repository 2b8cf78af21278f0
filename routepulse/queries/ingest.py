"""Queries for planning poller requests, ingesting responses and inspecting the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routepulse import schemas
from routepulse.plans.ingest import land_routes, land_vehicles
from routepulse.plans.maintenance import scrub_access_keys
from routepulse.queries import shared_sql as sql
from routepulse.queries.inputs import CAPTURE_LOAD_ID, create_scratch_warehouse
from routepulse.sources.feed import read_feed
from routepulse.transforms import polling, reports
from routepulse.transforms.envelopes import to_envelopes


def resolve_route_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the routes to request for each poller run from its filter, defaulting to all listed routes."""
    return polling.requested_routes(
        read_feed(spark, data_dir, "poll_runs"),
        read_feed(spark, data_dir, "raw_routes"),
    )


REQUESTED_ROUTES_SQL = rf"""
WITH wanted AS (
    SELECT run_id, CASE WHEN routes_filter <> ''
        THEN [regexp_replace(item, '^\s+|\s+$', '', 'g') FOR item IN string_split(routes_filter, ',')
              IF regexp_matches(item, '\S')]
        ELSE (SELECT [item->>'rt' FOR item IN items IF (item->>'rt') IS NOT NULL]
              FROM {sql.with_json_items(sql.newest(sql.SNAPSHOTS_WITH_IDS), "routes")}) END AS ids
    FROM poll_runs)
SELECT run_id, (generate_subscripts(ids, 1) - 1)::INTEGER AS pos, unnest(ids) AS route_id FROM wanted"""


def route_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each run's routes into batches of up to ten, the feed's per-request limit."""
    return polling.build_request_batches(
        read_feed(spark, data_dir, "poll_runs"),
        read_feed(spark, data_dir, "raw_routes"),
    )


REQUEST_BATCHES_SQL = f"""
SELECT run_id, pos // 10 AS batch_no, string_agg(route_id, ',' ORDER BY pos) AS rt, count(*)::INTEGER AS route_count
FROM ({REQUESTED_ROUTES_SQL}) GROUP BY ALL"""


def ingest_vehicle_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the captured vehicle responses, including failures, and return the raw vehicle table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "raw_vehicles")
    responses = read_feed(spark, data_dir, "api_responses")
    runs = read_feed(spark, data_dir, "poll_runs")
    land_vehicles(warehouse, responses, runs, CAPTURE_LOAD_ID)
    return warehouse.raw_vehicles.read()


ALL_VEHICLE_ENVELOPES_SQL = (
    f"SELECT * FROM {sql.RAW_VEHICLES} UNION ALL SELECT * FROM {sql.LANDED_VEHICLES}"
)


def ingest_route_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the captured route snapshots, including failures, and return the raw route table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "raw_routes")
    land_routes(warehouse, read_feed(spark, data_dir, "api_responses"), CAPTURE_LOAD_ID)
    return warehouse.raw_routes.read()


ALL_ROUTE_ENVELOPES_SQL = (
    f"SELECT * FROM {sql.RAW_ROUTES} UNION ALL SELECT * FROM {sql.LANDED_ROUTES}"
)


def raw_append_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append responses with a body to the raw vehicle table, evolving its schema to add ``requested_routes``."""
    warehouse = create_scratch_warehouse(spark, data_dir, "raw_vehicles")
    responses_with_body = read_feed(spark, data_dir, "api_responses").filter(
        (F.col("endpoint") == schemas.VEHICLES_ENDPOINT) & F.col("body").isNotNull()
    )
    envelopes = to_envelopes(
        responses_with_body, F.col("requested_at"), extra=("requested_routes",)
    )
    warehouse.raw_vehicles.append_once(envelopes, CAPTURE_LOAD_ID)
    return warehouse.raw_vehicles.read()


WIDENED_ENVELOPES_SQL = f"""
SELECT *, NULL::VARCHAR AS requested_routes FROM {sql.RAW_VEHICLES}
UNION ALL
SELECT requested_at, endpoint, coalesce(status_code::VARCHAR, 'unknown'), body, requested_routes
FROM {sql.RESPONSES} WHERE endpoint = 'getvehicles' AND body IS NOT NULL"""


def scrub_raw_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact leaked access keys from both raw tables and return the affected envelopes."""
    return scrub_access_keys(
        create_scratch_warehouse(spark, data_dir, "raw_vehicles", "raw_routes")
    )


SCRUBBED_ENVELOPES_SQL = f"""
SELECT * REPLACE ({sql.redact_access_keys("raw_json")} AS raw_json)
FROM (SELECT 'raw_vehicles' AS table_name, * FROM {sql.RAW_VEHICLES}
      UNION ALL SELECT 'raw_routes', * FROM {sql.RAW_ROUTES})
WHERE {sql.redact_access_keys("raw_json")} <> raw_json"""


def ingestion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle envelope count and the latest ingestion timestamp."""
    return reports.ingestion_summary(read_feed(spark, data_dir, "raw_vehicles"))


INGESTION_SUMMARY_SQL = f"""
SELECT endpoint, count(*) AS batch_rows, max(ingested_at) AS latest_ingestion FROM {sql.RAW_VEHICLES} GROUP BY ALL"""


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest route snapshots with their route counts."""
    return reports.snapshot_history(read_feed(spark, data_dir, "raw_routes"))


SNAPSHOT_HISTORY_SQL = f"""
SELECT ingested_at, http_status,
       CASE WHEN json_type(doc, '$."bustime-response".routes') = 'ARRAY' THEN len(items)::INTEGER END AS route_count
FROM {sql.with_json_items(sql.RAW_ROUTES, "routes")}
ORDER BY ingested_at DESC, {sql.ascending("raw_json", "http_status")} LIMIT 5"""
