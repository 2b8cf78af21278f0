"""Service operations queries: travel speeds, trips, delays, headways and fleet utilization."""

from pyspark.sql import DataFrame, SparkSession

from routepulse.analytics import crowding, moves, service, trips
from routepulse.plans.dashboard import publish_scorecard
from routepulse.plans.stage import stage_positions, stage_routes
from routepulse.queries import shared_sql as sql
from routepulse.queries.inputs import read_positions, create_scratch_warehouse
from routepulse.sources.feed import read_feed


def travel_speed_with_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly route speed as distance over time, including stops and excluding gaps, resets and spikes."""
    return moves.travel_speeds(
        read_positions(spark, data_dir, through="pattern_dist_ft")
    )


TRAVEL_SPEEDS_SQL = f"""
SELECT route, date_trunc('hour', vehicle_timestamp) AS "hour", count(*) AS moves, sum(gain) AS distance_ft,
       sum(seconds)::BIGINT AS elapsed_sec, sum(if(gain = 0, seconds, 0))::BIGINT AS standing_sec,
       (distance_ft / 5280) / (elapsed_sec / 3600) AS travel_speed_mph
FROM {sql.MOVES} GROUP BY 1, 2"""


def segment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel speed per half-mile segment of each route and direction to locate bottlenecks."""
    return moves.segment_speeds(read_positions(spark, data_dir, through="is_delayed"))


SEGMENT_SPEEDS_SQL = f"""
SELECT route, destination, floor((from_ft + pattern_dist_ft) / 5280)::INTEGER AS segment, count(*) AS moves,
       count(*) FILTER (is_delayed) AS delayed_moves, (sum(gain) / 5280) / (sum(seconds) / 3600) AS travel_speed_mph
FROM {sql.MOVES} GROUP BY ALL"""


def vehicle_daily_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time in service, mileage and distinct route count per vehicle and day."""
    return moves.vehicle_daily_use(
        read_positions(spark, data_dir, through="pattern_dist_ft")
    )


VEHICLE_DAILY_USE_SQL = f"""
SELECT vehicle_id, vehicle_timestamp::DATE AS "day", min(vehicle_timestamp) AS first_seen,
       max(vehicle_timestamp) AS last_seen, count(DISTINCT route) AS routes,
       sum(if(is_move, seconds, 0))::BIGINT AS service_sec, sum(if(is_move, gain, 0)) / 5280 AS miles
FROM {sql.WITH_MOVES} GROUP BY ALL"""


def trip_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trip with its start and end times, distance and delays."""
    return trips.trip_summaries(read_positions(spark, data_dir, through="trip_id"))


TRIP_SUMMARIES_SQL = f"""
WITH on_trips AS (SELECT * FROM {sql.IDENTIFIED_POSITIONS} WHERE trip_id <> 'N/A'),
trips AS (
    SELECT vehicle_id, min(vehicle_timestamp) AS trip_start, max(vehicle_timestamp) AS trip_end, trip_id,
           first(route ORDER BY vehicle_timestamp) AS route,
           first(destination ORDER BY vehicle_timestamp) AS destination,
           count(*) AS readings, count(*) FILTER (is_delayed) AS delayed_readings,
           arg_max(pattern_dist_ft, vehicle_timestamp) - arg_min(pattern_dist_ft, vehicle_timestamp) AS distance_ft
    FROM {sql.with_run_number("on_trips", "trip_id", 1800)} GROUP BY vehicle_id, run, trip_id)
SELECT *, (lead(trip_start) OVER (PARTITION BY vehicle_id ORDER BY trip_start)
           <= trip_end + INTERVAL 30 MINUTE) IS TRUE AS finished
FROM trips"""


def trip_runtime_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and p90 runtime of finished trips by route, direction and hour of day."""
    return trips.runtime_distribution(trip_summaries(spark, data_dir))


RUNTIME_SPREAD_SQL = f"""
SELECT route, destination, hour(trip_start)::INTEGER AS hour_of_day, count(*) AS trips,
       {sql.discrete_quantile("runtime", 1, 2)} AS median_runtime_sec, {sql.discrete_quantile("runtime", 9, 10)} AS p90_runtime_sec
FROM (SELECT *, date_diff('second', trip_start, trip_end) AS runtime FROM ({TRIP_SUMMARIES_SQL}))
WHERE finished AND readings >= 2 GROUP BY ALL"""


def delay_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vehicle's delay episodes with their start, end and recovery times."""
    return trips.find_delay_episodes(
        read_positions(spark, data_dir, through="is_delayed")
    )


DELAY_EPISODES_SQL = f"""
WITH flagged AS (
    SELECT *, CASE WHEN NOT lead(is_delayed) OVER bus
                    AND lead(vehicle_timestamp) OVER bus <= vehicle_timestamp + INTERVAL 900 SECOND
                   THEN lead(vehicle_timestamp) OVER bus END AS recovery
    FROM {sql.IDENTIFIED_POSITIONS} WINDOW bus AS {sql.BY_VEHICLE})
SELECT vehicle_id, min(vehicle_timestamp) AS episode_start, max(vehicle_timestamp) AS episode_end,
       first(route ORDER BY vehicle_timestamp) AS route, count(*) AS readings, max(recovery) AS recovered_at
FROM {sql.with_run_number("flagged", "is_delayed", 900)} WHERE is_delayed GROUP BY vehicle_id, run"""


def standstills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least ten minutes in which a vehicle was stationary."""
    return trips.find_standstills(
        read_positions(spark, data_dir, through="pattern_dist_ft")
    )


STANDSTILLS_SQL = f"""
SELECT vehicle_id, min(vehicle_timestamp) AS stand_start, max(vehicle_timestamp) AS stand_end,
       date_diff('second', stand_start, stand_end) AS duration_sec, first(route ORDER BY vehicle_timestamp) AS route,
       pattern_dist_ft, first(latitude ORDER BY vehicle_timestamp) AS latitude,
       first(longitude ORDER BY vehicle_timestamp) AS longitude
FROM {sql.with_run_number(sql.IDENTIFIED_POSITIONS, "pattern_dist_ft", 900)} WHERE isfinite(pattern_dist_ft)
GROUP BY vehicle_id, run, pattern_dist_ft HAVING duration_sec >= 600"""


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways and expected rider wait time at each mile marker of a route."""
    return service.headways(read_positions(spark, data_dir, through="pattern_dist_ft"))


HEADWAYS_SQL = f"""
WITH passes AS (
    SELECT route, destination, mile::INTEGER AS mile,
           started + to_seconds(floor((5280 * mile - from_ft) * seconds / gain)) AS passed, passed::DATE AS "day"
    FROM (SELECT *, unnest(range(floor(from_ft / 5280)::BIGINT, floor(pattern_dist_ft / 5280)::BIGINT + 2)) AS mile
          FROM {sql.MOVES})
    WHERE from_ft < 5280 * mile AND 5280 * mile <= pattern_dist_ft)
SELECT route, destination, mile, "day", count(*) AS passes, avg(headway) AS mean_headway_sec,
       max(headway) AS max_headway_sec, sum(headway * headway) / nullif(2 * sum(headway), 0) AS expected_wait_sec
FROM (SELECT *, date_diff('second', lag(passed) OVER (PARTITION BY route, destination, mile, "day" ORDER BY passed),
                          passed) AS headway FROM passes)
GROUP BY ALL HAVING count(*) >= 2"""


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often a bus is within a quarter mile of the bus ahead, per route and hour."""
    return service.bunching(read_positions(spark, data_dir, through="pattern_dist_ft"))


BUNCHING_SQL = f"""
WITH buses AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, vehicle_timestamp) AS slot FROM {sql.IDENTIFIED_POSITIONS}
    WHERE route IS NOT NULL AND destination IS NOT NULL AND pattern_dist_ft > 0 AND isfinite(pattern_dist_ft)
    QUALIFY vehicle_timestamp = max(vehicle_timestamp) OVER (PARTITION BY vehicle_id, slot))
SELECT route, date_trunc('hour', slot) AS "hour", count(*) AS pairs, count(*) FILTER (gap <= 1320) AS bunched_pairs,
       min(gap) AS min_gap_ft
FROM (SELECT *, pattern_dist_ft - lag(pattern_dist_ft)
                OVER (PARTITION BY slot, route, destination ORDER BY pattern_dist_ft) AS gap FROM buses)
WHERE gap IS NOT NULL GROUP BY ALL"""


def peak_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of vehicles concurrently in service per route and day."""
    return service.peak_fleet(read_positions(spark, data_dir, through="route"))


PEAK_FLEET_SQL = f"""
WITH stays AS (
    SELECT route, vehicle_timestamp::DATE AS "day", vehicle_timestamp AS since,
           least(lead(vehicle_timestamp) OVER {sql.BY_VEHICLE}, vehicle_timestamp + INTERVAL 10 MINUTE) AS until
    FROM {sql.IDENTIFIED_POSITIONS})
SELECT route, "day", count(*) AS peak_buses, peak_at
FROM (SELECT DISTINCT route, "day", since AS peak_at FROM stays) JOIN stays USING (route, "day")
WHERE since <= peak_at AND peak_at < until GROUP BY route, "day", peak_at
QUALIFY row_number() OVER (PARTITION BY route, "day" ORDER BY count(*) DESC, peak_at) = 1"""


def route_service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 30 minutes in which no vehicle reported on a route."""
    return service.find_service_gaps(read_positions(spark, data_dir, through="route"))


SERVICE_GAPS_SQL = f"""
SELECT route, lag(vehicle_timestamp) OVER along AS gap_start, vehicle_timestamp AS gap_end,
       date_diff('second', lag(instant) OVER along, instant) AS gap_sec
FROM (SELECT *, {sql.CENTRAL_INSTANT} AS instant FROM {sql.IDENTIFIED_POSITIONS} WHERE route IS NOT NULL)
WINDOW along AS (PARTITION BY route ORDER BY instant, vehicle_timestamp) QUALIFY gap_sec > 1800"""


def delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a vehicle that ends a trip delayed also starts its next trip delayed, per route pair."""
    return trips.delay_carryover(read_positions(spark, data_dir, through="trip_id"))


DELAY_CARRYOVER_SQL = f"""
SELECT from_route, route AS to_route, count(*) AS turnarounds, count(*) FILTER (was_delayed) AS arrived_delayed,
       count(*) FILTER (is_delayed) AS left_delayed, count(*) FILTER (was_delayed AND is_delayed) AS carried_over,
       100 * carried_over / nullif(arrived_delayed, 0) AS carryover_pct
FROM (SELECT *, lag(route) OVER bus AS from_route, lag(is_delayed) OVER bus AS was_delayed
      FROM {sql.IDENTIFIED_POSITIONS} WHERE trip_id <> 'N/A' WINDOW bus AS {sql.BY_VEHICLE}
      QUALIFY trip_id <> lag(trip_id) OVER bus
              AND vehicle_timestamp <= lag(vehicle_timestamp) OVER bus + INTERVAL 30 MINUTE)
GROUP BY 1, 2"""


def route_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate passenger load per route and hour from the raw response bodies."""
    return crowding.hourly_crowding(read_feed(spark, data_dir, "raw_vehicles"))


CROWDING_SQL = f"""
WITH reports AS (
    SELECT ingested_at, entry->>'vid' AS bus, {sql.TYPED_FIELDS["tmstmp"]} AS seen, entry->>'rt' AS route,
           entry->>'load' AS fill
    FROM {sql.entries(sql.RAW_VEHICLES, "vehicle")})
SELECT route, date_trunc('hour', seen) AS "hour", count(*) FILTER (fill = 'LOW') AS low_readings,
       count(*) FILTER (fill = 'HALF') AS half_readings, count(*) FILTER (fill = 'FULL') AS full_readings,
       count(*) FILTER (fill NOT IN ('LOW', 'HALF', 'FULL')) AS other_readings,
       100 * full_readings / count(*) AS full_pct
FROM (SELECT * FROM reports WHERE fill IS NOT NULL AND bus IS NOT NULL AND seen IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY bus, seen ORDER BY ingested_at, route NULLS FIRST, fill) = 1)
GROUP BY 1, 2"""


def daily_route_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw tables, then publish the daily route scorecard from the staged data."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "vehicle_readings", "stored_routes"
    )
    stage_positions(warehouse, read_feed(spark, data_dir, "raw_vehicles"))
    stage_routes(warehouse, read_feed(spark, data_dir, "raw_routes"))
    return publish_scorecard(warehouse)


def _to_staged_subquery(statement: str) -> str:
    return f"({statement.replace(sql.POSITIONS, 'staged')})"


SCORECARD_SQL = f"""
WITH staged AS {sql.merged(sql.RAW_VEHICLES)}
SELECT route, "day", route_name, peak_buses, coalesce(trips, 0) AS trips, coalesce(finished, 0) AS finished_trips,
       coalesce(episodes, 0) AS episodes, coalesce(seconds, 0)::BIGINT AS service_sec,
       coalesce(feet, 0) / 5280 AS miles, bunched_pct
FROM {_to_staged_subquery(PEAK_FLEET_SQL)}
LEFT JOIN (SELECT route_id AS route, min(route_name) AS route_name
           FROM {sql.route_rows(sql.newest(sql.RAW_ROUTES))} GROUP BY ALL) USING (route)
LEFT JOIN (SELECT route, trip_start::DATE AS "day", count(*) AS trips, count(*) FILTER (finished) AS finished
           FROM {_to_staged_subquery(TRIP_SUMMARIES_SQL)} GROUP BY ALL) USING (route, "day")
LEFT JOIN (SELECT route, episode_start::DATE AS "day", count(*) AS episodes
           FROM {_to_staged_subquery(DELAY_EPISODES_SQL)} GROUP BY ALL) USING (route, "day")
LEFT JOIN (SELECT route, "hour"::DATE AS "day", sum(elapsed_sec) AS seconds, sum(distance_ft) AS feet
           FROM {_to_staged_subquery(TRAVEL_SPEEDS_SQL)} GROUP BY ALL) USING (route, "day")
LEFT JOIN (SELECT route, "hour"::DATE AS "day", 100 * sum(bunched_pairs) / sum(pairs) AS bunched_pct
           FROM {_to_staged_subquery(BUNCHING_SQL)} GROUP BY ALL) USING (route, "day")"""
