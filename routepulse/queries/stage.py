"""Queries that stage positions and routes and validate the staged tables."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from routepulse import schemas
from routepulse.plans.ingest import land_vehicles
from routepulse.plans.maintenance import backfill_field
from routepulse.plans.stage import (
    UntypableValuesError,
    stage_positions,
    stage_route_history,
    stage_routes,
)
from routepulse.queries import shared_sql as sql
from routepulse.queries.ingest import ALL_VEHICLE_ENVELOPES_SQL
from routepulse.queries.inputs import (
    CAPTURE_LOAD_ID,
    read_positions,
    read_vehicle_bodies,
    create_scratch_warehouse,
)
from routepulse.sources.feed import read_feed
from routepulse.transforms import reports
from routepulse.transforms.positions import parse_readings

log = logging.getLogger(__name__)

DEFAULT_AS_OF = datetime(2024, 3, 11, 12, tzinfo=timezone.utc)


def parse_vehicle_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw vehicle envelopes into typed readings, one per vehicle per poll."""
    return parse_readings(read_vehicle_bodies(spark, data_dir))


PARSED_READINGS_SQL = f"SELECT * FROM {sql.parse_envelopes(sql.RAW_VEHICLES)}"


def validate_readings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to stage positions in strict mode and return the quarantined values."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    try:
        stage_positions(
            warehouse, read_feed(spark, data_dir, "raw_vehicles"), strict=True
        )
    except UntypableValuesError as exc:
        log.warning("nothing was staged: %s", exc)
    return warehouse.quarantine.read()


UNTYPABLE_VALUES_SQL = f"WITH vehicles AS {sql.entries(sql.RAW_VEHICLES, 'vehicle')}" + " UNION ALL ".join(
    f"""
    SELECT ingested_at, pos::INTEGER AS pos, entry->>'vid' AS vehicle_id, '{field}' AS field,
           entry->>'{field}' AS raw_value
    FROM vehicles WHERE raw_value IS NOT NULL AND ({cast_expr}) IS NULL"""
    for field, cast_expr in sql.TYPED_FIELDS.items()
)


def dedupe_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate positions by vehicle and timestamp, keeping the earliest ingested reading."""
    return read_positions(spark, data_dir)


POSITIONS_SQL = f"SELECT * FROM {sql.POSITIONS}"


def stage_positions_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load from the raw vehicle table and return the position table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "raw_vehicles")
    stage_positions(warehouse)
    return warehouse.positions.read()


STAGED_POSITIONS_SQL = (
    f"SELECT * FROM {sql.deduplicate(sql.parse_envelopes(sql.RAW_VEHICLES))}"
)


def stage_positions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw envelopes into the existing position table twice and return the table.

    The merge is idempotent, so the second run inserts no rows.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, "vehicle_readings")
    envelopes = read_feed(spark, data_dir, "raw_vehicles")
    for attempt in ("first", "second"):
        log.info(
            "the %s merge inserted %d positions",
            attempt,
            stage_positions(warehouse, envelopes),
        )
    return warehouse.positions.read()


MERGED_POSITIONS_SQL = f"SELECT * EXCLUDE (arrival) FROM {sql.merged(sql.RAW_VEHICLES)}"


def backfill_position_field(
    spark: SparkSession,
    data_dir: str,
    field: str = "load",
    column: str = "passenger_load",
) -> DataFrame:
    """Return the position table with a new ``column``, backfilled from a ``field`` present only in the raw JSON."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "vehicle_readings", "raw_vehicles"
    )
    responses = read_feed(spark, data_dir, "api_responses")
    runs = read_feed(spark, data_dir, "poll_runs")
    land_vehicles(warehouse, responses, runs, CAPTURE_LOAD_ID)
    stage_positions(warehouse)
    backfill_field(warehouse, field, column)
    return warehouse.positions.read()


_QUOTED_LOAD = "CASE WHEN json_type(entry, '$.load') = 'VARCHAR' THEN entry->>'load' END AS passenger_load"
POSITIONS_WITH_LOAD_SQL = f"""
WITH envelopes AS ({ALL_VEHICLE_ENVELOPES_SQL})
SELECT p.* EXCLUDE (arrival), min(passenger_load) AS passenger_load
FROM {sql.merged("envelopes")} p LEFT JOIN {sql.parse_envelopes("envelopes", _QUOTED_LOAD)} r
ON {" AND ".join(f'p."{name}" IS NOT DISTINCT FROM r."{name}"' for name in schemas.POSITION.fieldNames())}
GROUP BY ALL"""


def stage_routes_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the route dimension with the latest snapshot and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir, "stored_routes")
    stage_routes(warehouse, read_feed(spark, data_dir, "raw_routes"))
    return warehouse.routes.read()


CURRENT_ROUTES_SQL = f"SELECT * FROM {sql.route_rows(sql.newest(sql.RAW_ROUTES))}"


def stage_routes_last_good(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the route dimension from the latest non-empty snapshot at or before ``as_of``."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    stage_routes(
        warehouse,
        read_feed(spark, data_dir, "raw_routes"),
        skip_failed=True,
        as_of=as_of,
    )
    return warehouse.routes.read()


LAST_GOOD_ROUTES_SQL = f"""
WITH usable AS (
    SELECT * FROM {sql.with_json_items(sql.RAW_ROUTES, "routes")}
    WHERE len(items) > 0 AND ingested_at <= TIMESTAMP '{DEFAULT_AS_OF:%Y-%m-%d %H:%M:%S}')
SELECT * FROM {sql.route_rows(sql.newest("usable"))}"""


def route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 route history, recording when each route was added, changed or removed."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    stage_route_history(warehouse, read_feed(spark, data_dir, "raw_routes"))
    return warehouse.route_history.read()


ROUTE_HISTORY_SQL = f"""
WITH snapshots AS (SELECT ingested_at, min(raw_json) AS raw_json FROM {sql.SNAPSHOTS_WITH_IDS} GROUP BY ALL),
timeline AS (
    SELECT ingested_at AS snapshot_at, row_number() OVER (ORDER BY ingested_at) AS number,
           lead(ingested_at) OVER (ORDER BY ingested_at) AS next_at
    FROM snapshots),
listings AS (
    SELECT * FROM {sql.route_rows("snapshots")} WHERE route_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_at, route_id
                               ORDER BY {sql.ascending("route_name", "route_color", "route_display")}) = 1),
spans AS (
    SELECT *, number - row_number() OVER (PARTITION BY route_id, route_name, route_color, route_display
                                          ORDER BY number) AS span
    FROM listings JOIN timeline USING (snapshot_at))
SELECT route_id, route_name, route_color, route_display, min(snapshot_at) AS valid_from,
       last(next_at ORDER BY number) AS valid_to
FROM spans GROUP BY route_id, route_name, route_color, route_display, span"""


def route_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize record count, time range, reported speed and delays for the top 20 routes by position count."""
    return reports.route_profile(read_positions(spark, data_dir, through="is_delayed"))


ROUTE_PROFILE_SQL = f"""
SELECT route, count(*) AS position_records, min(vehicle_timestamp) AS earliest, max(vehicle_timestamp) AS latest,
       round(sum(round(speed_mph * 1e6)) / (count(speed_mph) * 1e5)) / 10 AS avg_speed_mph,
       sum(is_delayed::INTEGER)::BIGINT AS delayed_count
FROM {sql.POSITIONS} GROUP BY route ORDER BY position_records DESC, route NULLS FIRST LIMIT 20"""


def route_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 routes in the stored route dimension."""
    return reports.route_listing(read_feed(spark, data_dir, "stored_routes"))


ROUTE_LISTING_SQL = "SELECT route_id, route_name, route_color FROM stored_routes ORDER BY ALL NULLS FIRST LIMIT 20"
