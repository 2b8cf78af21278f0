"""Queries for derived speed, the gold table and end-to-end refresh jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routepulse import schemas
from routepulse.functions.times import POLL_INTERVAL_SEC, time_bucket_index
from routepulse.plans.cycles import run_cycle
from routepulse.plans.gold import rebuild_gold
from routepulse.plans.refresh import catch_up, refresh
from routepulse.plans.sql import register_views
from routepulse.plans.status import table_status
from routepulse.queries import shared_sql as sql
from routepulse.queries.ingest import ALL_ROUTE_ENVELOPES_SQL, ALL_VEHICLE_ENVELOPES_SQL
from routepulse.queries.inputs import (
    CAPTURE_LOAD_ID,
    IMPORTABLE_EXPORTS,
    read_positions,
    create_scratch_warehouse,
)
from routepulse.sources.feed import read_feed
from routepulse.sources.scratch import checkpoint_with_metrics
from routepulse.transforms.performance import compute_route_performance
from routepulse.transforms.positions import filter_identified
from routepulse.transforms.speed import with_local_time_speed, with_speed


def derive_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the speed at each position from the distance traveled since the bus's previous reading."""
    return with_speed(
        read_positions(spark, data_dir, through="pattern_dist_ft")
    ).select(
        *schemas.POSITION_KEY,
        *("route", "pattern_dist_ft", "prev_pdist", "prev_tmstmp"),
        *("pdist_delta_ft", "time_delta_sec", "derived_speed_mph"),
    )


DERIVED_SPEED_SQL = f"""
SELECT vehicle_id, vehicle_timestamp, route, pattern_dist_ft, prev_pdist, prev_tmstmp, pdist_delta_ft,
       time_delta_sec, derived_speed_mph
FROM {sql.speeds(sql.POSITIONS)}"""


def derive_speed_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert local timestamps to UTC before deriving speed, so DST transitions do not distort it."""
    positions = filter_identified(
        read_positions(spark, data_dir, through="pattern_dist_ft")
    )
    return with_local_time_speed(positions).select(
        *schemas.POSITION_KEY, "reading_utc", "time_delta_sec", "derived_speed_mph"
    )


LOCAL_TIME_SPEED_SQL = f"""
WITH timed AS (SELECT *, {sql.CENTRAL_INSTANT} AS reading_utc FROM {sql.IDENTIFIED_POSITIONS})
SELECT vehicle_id, vehicle_timestamp, reading_utc, time_delta_sec, derived_speed_mph
FROM {sql.speeds("timed", "reading_utc")}"""


def gold_route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold table of hourly route metrics from the staged tables and return it."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "vehicle_readings", "stored_routes"
    )
    rebuild_gold(warehouse)
    return warehouse.performance.read()


ROUTE_PERFORMANCE_SQL = f"SELECT * FROM {sql.GOLD}"


def latest_hour_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = "SELECT * FROM gold WHERE hour = (SELECT max(hour) FROM gold)",
) -> DataFrame:
    """Run an ad hoc ``statement`` on the positions, routes and gold views; the default selects the latest hour."""
    routes = read_feed(spark, data_dir, "stored_routes")
    gold, _ = checkpoint_with_metrics(
        compute_route_performance(
            read_positions(spark, data_dir, through="is_delayed"), routes
        )
    )
    register_views(read_positions(spark, data_dir), routes, gold)
    return spark.sql(statement)


LATEST_HOUR_SQL = f'SELECT * FROM {sql.GOLD} QUALIFY "hour" = max("hour") OVER ()'


def gold_refresh_changed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh an existing gold table from the raw tables; the second refresh is a no-op."""
    warehouse = create_scratch_warehouse(spark, data_dir, *IMPORTABLE_EXPORTS)
    rebuild_gold(warehouse)
    catch_up(warehouse)
    catch_up(warehouse)
    return warehouse.performance.read()


INCREMENTAL_GOLD_SQL = f"""
SELECT * FROM {sql.gold(sql.merged(sql.RAW_VEHICLES), sql.route_rows(sql.newest(sql.RAW_ROUTES)))}"""


def refresh_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job to land, stage and aggregate the captured responses, and return the gold table."""
    warehouse = create_scratch_warehouse(spark, data_dir, *IMPORTABLE_EXPORTS)
    responses = read_feed(spark, data_dir, "api_responses")
    runs = read_feed(spark, data_dir, "poll_runs")
    refresh(warehouse, responses, runs, CAPTURE_LOAD_ID, rebuild=True)
    return warehouse.performance.read()


_REFRESHED_TABLES = f"""
WITH all_vehicles AS ({ALL_VEHICLE_ENVELOPES_SQL}),
all_snapshots AS ({ALL_ROUTE_ENVELOPES_SQL}),
positions AS {sql.merged("all_vehicles")},
routes AS {sql.route_rows(sql.newest("all_snapshots"))},
gold AS {sql.gold("positions", "routes")}"""

REFRESHED_GOLD_SQL = f"{_REFRESHED_TABLES} SELECT * FROM gold"


def refresh_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and resume the scheduled job twice, then return the row count and freshness of all five tables."""
    warehouse = create_scratch_warehouse(spark, data_dir, *IMPORTABLE_EXPORTS)
    responses = read_feed(spark, data_dir, "api_responses")
    runs = read_feed(spark, data_dir, "poll_runs")
    for stop_after in ("land_vehicles", "stage_positions", None):
        refresh(
            warehouse,
            responses,
            runs,
            CAPTURE_LOAD_ID,
            rebuild=True,
            stop_after=stop_after,
        )
    return table_status(warehouse)


REFRESHED_TABLE_STATUS_SQL = f"""{_REFRESHED_TABLES}
SELECT 'raw_vehicles' AS table_name, count(*) AS row_count, max(ingested_at) AS newest FROM all_vehicles
UNION ALL SELECT 'raw_routes', count(*), max(ingested_at) FROM all_snapshots
UNION ALL SELECT 'positions', count(*), max(vehicle_timestamp) FROM positions
UNION ALL SELECT 'routes', count(*), max(snapshot_at) FROM routes
UNION ALL SELECT 'gold', count(*), max("hour") FROM gold"""


def refresh_poll_cycles(
    spark: SparkSession, data_dir: str, polls: int = 3
) -> DataFrame:
    """Run a backfill cycle, then one cycle for each of the latest five-minute ``polls``, and return the cycle log."""
    warehouse = create_scratch_warehouse(spark, data_dir, *IMPORTABLE_EXPORTS)
    runs = read_feed(spark, data_dir, "poll_runs")
    responses = read_feed(spark, data_dir, "api_responses").join(
        runs.select("run_id", "started_at"), "run_id", "left"
    )
    responses = responses.withColumn(
        "slot",
        time_bucket_index(F.coalesce("started_at", "requested_at"), POLL_INTERVAL_SEC),
    )
    slots = sorted(
        slot
        for (slot,) in responses.select("slot")
        .distinct()
        .orderBy(F.desc("slot"))
        .take(polls + 1)
    )

    cycle_log = (
        spark.createDataFrame([], schemas.CYCLE)
        .limit(0)
        .select(F.lit(0).alias("cycle"), "*")
    )
    for cycle, slot in enumerate(slots, 1):
        batch = responses.filter(F.greatest("slot", F.lit(slots[0])) == slot).drop(
            "slot", "started_at"
        )
        cycle_log = cycle_log.unionByName(
            run_cycle(warehouse, batch, runs, f"poll-{slot}").withColumn(
                "cycle", F.lit(cycle)
            )
        )
    return cycle_log.drop("load_id", "finished_at")


def _cycle_sql(age: int) -> str:
    """Build CTEs for the table state after a poll slot, where ``age`` is the number of later slots."""
    envelopes_template = (
        f"(SELECT * FROM envelopes WHERE age >= {age} AND endpoint = '{{}}')"
    )
    return f"""
    positions_{age} AS {sql.merged(envelopes_template.format("getvehicles"))},
    gold_{age} AS {sql.gold(f"positions_{age}", sql.route_rows(sql.newest(envelopes_template.format("getroutes"))))},
    cycle_{age} AS (
        SELECT {age} AS age, (SELECT count(*) FROM envelopes WHERE age = {age}) AS envelopes_landed,
               (SELECT count(*) FROM positions_{age}) AS positions, (SELECT count(*) FROM gold_{age}) AS gold_rows,
               (SELECT list(to_json(g)::VARCHAR) FROM gold_{age} g) AS content,
               max("hour") AS as_of_hour, count(DISTINCT route) AS routes_active,
               sum(unique_vehicles)::BIGINT AS total_buses,
               {sql.mean_of_tenths("avg_speed_mph")} AS network_avg_speed_mph,
               {sql.mean_of_tenths("delay_rate_pct")} AS network_delay_rate_pct
        FROM gold_{age} WHERE "hour" = (SELECT max("hour") FROM gold_{age}))"""


POLL_CYCLES_SQL = f"""
WITH calls AS (
    SELECT *, least(dense_rank() OVER (
        ORDER BY time_bucket(INTERVAL 5 MINUTE, coalesce(started_at, requested_at)) DESC) - 1, 3) AS age
    FROM {sql.RESPONSES} LEFT JOIN {sql.POLL_RUNS} USING (run_id)),
envelopes AS (
    SELECT if(endpoint = 'getvehicles', coalesce(started_at, requested_at), requested_at) AS ingested_at, endpoint,
           coalesce(body, '{{"error":""}}') AS raw_json, age
    FROM calls WHERE endpoint IN ('getvehicles', 'getroutes')
    UNION ALL SELECT ingested_at, 'getvehicles', raw_json, 4 FROM {sql.RAW_VEHICLES}
    UNION ALL SELECT ingested_at, 'getroutes', raw_json, 4 FROM {sql.RAW_ROUTES}),
{",".join(map(_cycle_sql, range(4)))},
cycles AS (
    SELECT row_number() OVER in_turn::INTEGER AS "cycle", *, lag(content) OVER in_turn AS content_before,
           coalesce(lag(positions) OVER in_turn, (SELECT count(*) FROM {sql.POSITIONS})) AS positions_before
    FROM ({" UNION ALL ".join(f"FROM cycle_{age}" for age in range(4))})
    WHERE age IN (SELECT age FROM calls) WINDOW in_turn AS (ORDER BY age DESC))
SELECT "cycle", envelopes_landed, positions - positions_before AS positions_inserted, gold_rows,
       (SELECT count(*) FROM unnest(content) t(line) WHERE line NOT IN (SELECT unnest(content_before)))
           AS gold_rows_changed,
       as_of_hour, routes_active, total_buses, network_avg_speed_mph, network_delay_rate_pct
FROM cycles"""
