"""Queries for monitoring feed health and data quality."""

from pyspark.sql import DataFrame, SparkSession

from routepulse import schemas
from routepulse.analytics import feed_health, quality
from routepulse.queries import shared_sql as sql
from routepulse.queries.ingest import REQUEST_BATCHES_SQL
from routepulse.queries.inputs import read_positions, read_vehicle_bodies
from routepulse.sources.feed import read_feed
from routepulse.transforms.positions import parse_readings


def feed_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of envelopes with vehicle data and of those skipped by staging, by reason."""
    return feed_health.hourly_health(read_feed(spark, data_dir, "raw_vehicles"))


FEED_HEALTH_SQL = f"""
SELECT date_trunc('hour', ingested_at) AS "hour", count(DISTINCT ingested_at) AS polls, count(*) AS envelopes,
       count(*) FILTER (kind = 1) AS with_vehicles, count(*) FILTER (kind = 2) AS api_errors,
       count(*) FILTER (kind = 3) AS http_errors, count(*) FILTER (kind = 4) AS other,
       sum(len(items))::BIGINT AS readings
FROM (SELECT *, CASE WHEN len(items) > 0 THEN 1 WHEN json_type(doc, '$."bustime-response".error') <> 'NULL' THEN 2
                     WHEN json_type(doc, '$.error') <> 'NULL' THEN 3 ELSE 4 END AS kind
      FROM {sql.with_json_items(sql.RAW_VEHICLES, "vehicle")})
GROUP BY 1"""


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages during which the five-minute poll ingested no data."""
    return feed_health.find_poll_gaps(read_feed(spark, data_dir, "raw_vehicles"))


POLL_GAPS_SQL = f"""
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start) + 150000000) // 300000000 - 1 AS missed_polls
FROM (SELECT lag(ingested_at) OVER (ORDER BY ingested_at) AS gap_start, ingested_at AS gap_end FROM {sql.RAW_VEHICLES})
WHERE gap_end > gap_start + INTERVAL 450 SECOND"""


def poll_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the planned requests that were answered, failed or were never sent, per poller run."""
    tables = (
        read_feed(spark, data_dir, name)
        for name in ("poll_runs", "raw_routes", "api_responses")
    )
    return feed_health.poll_completeness(*tables)


POLL_COMPLETENESS_SQL = f"""
WITH batches AS (
    SELECT b.run_id, batch_no, count(c.run_id) AS calls, count(body) AS answers
    FROM ({REQUEST_BATCHES_SQL}) b
    LEFT JOIN api_responses c ON c.run_id = b.run_id AND requested_routes = rt AND endpoint = 'getvehicles'
    GROUP BY ALL)
SELECT run_id, count(batch_no) AS planned, count(*) FILTER (answers > 0) AS answered,
       count(*) FILTER (calls > 0 AND answers = 0) AS failed, count(*) FILTER (calls = 0) AS missing
FROM poll_runs LEFT JOIN batches USING (run_id) GROUP BY run_id"""


def api_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the API errors in response bodies by day, route and message."""
    return feed_health.api_errors(read_feed(spark, data_dir, "raw_vehicles"))


API_ERRORS_SQL = f"""
SELECT ingested_at::DATE AS "day", entry->>'rt' AS route, entry->>'msg' AS message, count(*) AS errors,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM {sql.entries(sql.RAW_VEHICLES, "error")} GROUP BY ALL"""


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and JSON type in vehicle entries to detect drift from the declared schema."""
    return feed_health.detect_schema_drift(read_vehicle_bodies(spark, data_dir))


FIELD_DRIFT_SQL = f"""
SELECT field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS occurrences, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
       field IN {tuple(schemas.VEHICLE_FIELDS)} AS declared
FROM (SELECT ingested_at, unnest(json_keys(entry)) AS field, unnest(json_type(entry, '$.*')) AS kind
      FROM {sql.entries(sql.RAW_VEHICLES, "vehicle")} WHERE json_type(entry) = 'OBJECT')
GROUP BY ALL"""


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly ingestion latency, with counts of late and future-dated readings."""
    return feed_health.hourly_latency(
        read_positions(spark, data_dir, through="vehicle_timestamp")
    )


FEED_LATENCY_SQL = f"""
SELECT date_trunc('hour', ingested_at) AS "hour", count(*) AS readings,
       count(*) FILTER (lag_sec > 600) AS late_readings, count(*) FILTER (lag_sec < 0) AS early_readings,
       {sql.discrete_quantile("lag_sec", 1, 2)} AS median_lag_sec, {sql.discrete_quantile("lag_sec", 99, 100)} AS p99_lag_sec,
       max(lag_sec) AS max_lag_sec
FROM (SELECT ingested_at, date_diff('second', {sql.CENTRAL_INSTANT}, ingested_at) AS lag_sec FROM {sql.IDENTIFIED_POSITIONS})
GROUP BY 1"""


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions that were redelivered with different values, which staging discards."""
    return quality.find_ignored_corrections(
        read_feed(spark, data_dir, "vehicle_readings")
    )


_VALUE_COLUMNS = schemas.POSITION.fieldNames()[3:]
_VERSION = ", ".join(f'"{name}"' for name in _VALUE_COLUMNS)
_CHANGED = ", ".join(
    f"""CASE WHEN count(DISTINCT ["{name}"]) > 1 THEN '{name}' END"""
    for name in _VALUE_COLUMNS
)
IGNORED_CORRECTIONS_SQL = f"""
SELECT vehicle_id, vehicle_timestamp, count(*) AS copies, count(DISTINCT ({_VERSION})) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       concat_ws(',', {_CHANGED}) AS changed_columns
FROM {sql.READINGS} WHERE vehicle_id IS NOT NULL AND vehicle_timestamp IS NOT NULL
GROUP BY 1, 2 HAVING versions > 1"""


def position_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of missing and invalid values that staging does not filter out."""
    readings = read_feed(spark, data_dir, "vehicle_readings")
    routes = read_feed(spark, data_dir, "stored_routes")
    return quality.daily_quality(readings, routes)


DAILY_QUALITY_SQL = f"""
SELECT ingested_at::DATE AS "day", count(*) AS readings,
       count(*) FILTER (vehicle_id IS NULL OR vehicle_timestamp IS NULL) AS missing_key,
       count(*) FILTER (route_id IS NULL) AS unknown_route,
       count(*) FILTER ({sql.HAS_FIX} IS NOT TRUE) AS bad_coordinates,
       count(*) FILTER ((heading_degrees BETWEEN 0 AND 359) IS NOT TRUE) AS bad_heading,
       count(*) FILTER ((pattern_dist_ft >= 0 AND isfinite(pattern_dist_ft)) IS NOT TRUE) AS bad_distance,
       count(*) FILTER (is_delayed IS NULL) AS missing_delay_flag
FROM {sql.READINGS} LEFT JOIN (SELECT DISTINCT route_id FROM stored_routes) ON route = route_id GROUP BY 1"""


def stage_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of raw readings that a merge would drop as duplicates, skip as already stored, or insert."""
    readings = parse_readings(read_vehicle_bodies(spark, data_dir))
    return quality.audit_merge(readings, read_feed(spark, data_dir, "vehicle_readings"))


MERGE_AUDIT_SQL = f"""
SELECT date_trunc('hour', ingested_at) AS "hour", count(*) AS readings, count(*) FILTER (place > 1) AS repeats,
       count(*) FILTER (place = 1 AND known) AS already_stored, count(*) FILTER (place = 1 AND NOT known) AS inserted
FROM (SELECT ingested_at, row_number() OVER (PARTITION BY vehicle_id, vehicle_timestamp ORDER BY ingested_at) AS place,
             EXISTS (SELECT 1 FROM {sql.READINGS} s WHERE s.vehicle_id IS NOT DISTINCT FROM r.vehicle_id
                     AND s.vehicle_timestamp IS NOT DISTINCT FROM r.vehicle_timestamp) AS known
      FROM {sql.parse_envelopes(sql.RAW_VEHICLES)} r)
GROUP BY 1"""


def speed_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare derived speed with vehicle-reported speed, where available, for each route."""
    return quality.compare_speed_sources(
        read_positions(spark, data_dir, through="pattern_dist_ft")
    )


SPEED_SOURCE_COMPARISON_SQL = f"""
SELECT route, count(*) AS readings, count(derived_speed_mph) AS with_derived, count(reported) AS with_reported,
       count(difference) AS with_both, avg(difference) AS bias_mph, avg(abs(difference)) AS mean_abs_diff_mph
FROM (SELECT *, CASE WHEN isfinite(speed_mph) THEN speed_mph END AS reported,
             derived_speed_mph - reported AS difference FROM {sql.SPEEDS})
GROUP BY route"""


def gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect position changes implying a speed above 80 mph, which suggest faulty GPS equipment."""
    return quality.detect_gps_jumps(
        read_positions(spark, data_dir, through="longitude")
    )


_MILES = """2 * 3958.8 * asin(sqrt(least(1, sin(radians(latitude - lat) / 2) ^ 2
    + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ^ 2)))"""
GPS_JUMPS_SQL = f"""
SELECT vehicle_id, vehicle_timestamp, previous_timestamp, {_MILES} AS distance_miles,
       distance_miles / epoch(vehicle_timestamp - previous_timestamp) * 3600 AS implied_mph
FROM (SELECT *, lag(vehicle_timestamp) OVER bus AS previous_timestamp, lag(latitude) OVER bus AS lat,
             lag(longitude) OVER bus AS lon
      FROM {sql.IDENTIFIED_POSITIONS} WHERE {sql.HAS_FIX} WINDOW bus AS {sql.BY_VEHICLE})
WHERE implied_mph > 80"""


def vehicle_equipment_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report suspected GPS receiver, odometer, delay flag and clock faults per bus for fleet maintenance."""
    return quality.equipment_health(
        read_positions(spark, data_dir, through="is_delayed")
    )


_FAULTS = ", ".join(
    f"CASE WHEN readings >= 20 AND 4 * {name} >= readings THEN '{name}' END"
    for name in ("no_fix", "frozen_odometer", "no_delay_flag", "fast_clock")
)
EQUIPMENT_HEALTH_SQL = f"""
SELECT vehicle_id, count(*) AS readings, count(*) FILTER ({sql.HAS_FIX} IS NOT TRUE) AS no_fix,
       count(*) FILTER (CASE WHEN unchanged AND had_fix AND {sql.HAS_FIX} THEN {_MILES} > 0.1 END) AS frozen_odometer,
       count(*) FILTER (is_delayed IS NULL) AS no_delay_flag,
       count(*) FILTER ({sql.CENTRAL_INSTANT} > ingested_at) AS fast_clock, concat_ws(',', {_FAULTS}) AS faults
FROM (SELECT *, lag(latitude) OVER bus AS lat, lag(longitude) OVER bus AS lon, lag({sql.HAS_FIX}) OVER bus AS had_fix,
             pattern_dist_ft = lag(pattern_dist_ft) OVER bus
             AND vehicle_timestamp <= lag(vehicle_timestamp) OVER bus + INTERVAL 900 SECOND AS unchanged
      FROM {sql.IDENTIFIED_POSITIONS} WINDOW bus AS {sql.BY_VEHICLE})
GROUP BY vehicle_id"""


def late_data_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly route metrics restated by late-arriving data, to gauge the reliability of recent hours."""
    return quality.find_restatements(
        read_positions(spark, data_dir, through="is_delayed")
    )


RESTATEMENTS_SQL = f"""
WITH in_time AS (
    SELECT * FROM {sql.IDENTIFIED_POSITIONS} WHERE ingested_at <= date_trunc('hour', {sql.CENTRAL_INSTANT}) + INTERVAL 70 MINUTE)
SELECT b.hour, b.route,
       coalesce(a.observation_count, 0) AS first_observation_count, b.observation_count AS final_observation_count,
       a.avg_speed_mph AS first_avg_speed_mph, b.avg_speed_mph AS final_avg_speed_mph,
       a.delay_rate_pct AS first_delay_rate_pct, b.delay_rate_pct AS final_delay_rate_pct
FROM {sql.hourly_metrics(sql.IDENTIFIED_POSITIONS)} b
LEFT JOIN {sql.hourly_metrics("in_time")} a ON a.hour = b.hour AND a.route IS NOT DISTINCT FROM b.route
WHERE first_observation_count <> final_observation_count OR first_avg_speed_mph IS DISTINCT FROM final_avg_speed_mph"""
