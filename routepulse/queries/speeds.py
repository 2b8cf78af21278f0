"""Long-term speed and delay metrics, computed exactly or estimated from stored sketches."""

from pyspark.sql import DataFrame, SparkSession

from routepulse.analytics import sketches, speed_patterns
from routepulse.queries import shared_sql as sql
from routepulse.queries.inputs import read_positions, create_scratch_warehouse
from routepulse.sources.feed import read_feed
from routepulse.transforms.performance import compute_hourly_metrics
from routepulse.transforms.speed import with_speed

_HOURLY_MEDIANS = f"""(
    SELECT route, date_trunc('hour', vehicle_timestamp) AS "hour", count(*) AS speed_count,
           {sql.MEDIAN_SPEED} AS median_speed_mph
    FROM {sql.SPEEDS} WHERE route IS NOT NULL AND derived_speed_mph IS NOT NULL GROUP BY ALL)"""


def performance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up route and network metrics by hour, by day and overall.

    Averages are weighted by reading count, and vehicle counts are distinct within each group.
    """
    return speed_patterns.performance_rollup(
        read_positions(spark, data_dir, through="is_delayed")
    )


PERFORMANCE_ROLLUP_SQL = f"""
SELECT CASE grouping(route, "day", "hour") WHEN 1 THEN 'route_day' WHEN 3 THEN 'route' WHEN 6 THEN 'network_hour'
            WHEN 5 THEN 'network_day' ELSE 'network' END AS "level",
       coalesce("hour", "day") AS period, route, count(*) AS observation_count,
       count(DISTINCT vehicle_id) AS unique_vehicles, avg(derived_speed_mph) AS avg_speed_mph,
       100 * count(*) FILTER (is_delayed) / count(*) AS delay_rate_pct
FROM (SELECT *, vehicle_timestamp::DATE::TIMESTAMP AS "day", date_trunc('hour', vehicle_timestamp) AS "hour"
      FROM {sql.SPEEDS})
GROUP BY GROUPING SETS ((route, "day"), (route), ("hour"), ("day"), ()) HAVING count(*) > 0"""


def weekly_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's median speed and delay rate by weekday and hour of day."""
    return speed_patterns.weekly_profile(
        read_positions(spark, data_dir, through="is_delayed")
    )


WEEKLY_PROFILE_SQL = f"""
SELECT route, isodow(vehicle_timestamp)::INTEGER AS weekday, hour(vehicle_timestamp)::INTEGER AS hour_of_day,
       count(DISTINCT vehicle_timestamp::DATE) AS "days", count(*) AS observation_count,
       {sql.MEDIAN_SPEED} AS median_speed_mph, 100 * count(*) FILTER (is_delayed) / count(*) AS delay_rate_pct
FROM {sql.SPEEDS} WHERE route IS NOT NULL GROUP BY ALL"""


def route_speed_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's hourly median speed with its value one hour, one day and one week earlier."""
    return speed_patterns.speed_changes(
        read_positions(spark, data_dir, through="pattern_dist_ft")
    )


SPEED_CHANGES_SQL = f"""
WITH medians AS {_HOURLY_MEDIANS}
SELECT m.route, m.hour, m.median_speed_mph, round(m.median_speed_mph - h.median_speed_mph, 1) AS change_1h_mph,
       round(m.median_speed_mph - d.median_speed_mph, 1) AS change_24h_mph,
       round(m.median_speed_mph - w.median_speed_mph, 1) AS change_168h_mph
FROM medians m
LEFT JOIN medians h ON h.route = m.route AND h.hour = m.hour - INTERVAL 1 HOUR
LEFT JOIN medians d ON d.route = m.route AND d.hour = m.hour - INTERVAL 24 HOUR
LEFT JOIN medians w ON w.route = m.route AND w.hour = m.hour - INTERVAL 168 HOUR"""


def chronic_slow_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours each route ranked among the ten slowest, and find its longest consecutive streak."""
    positions = read_positions(spark, data_dir, through="is_delayed")
    return speed_patterns.find_chronic_slow_routes(
        compute_hourly_metrics(with_speed(positions))
    )


CHRONIC_SLOW_ROUTES_SQL = f"""
WITH ranked AS (
    SELECT route, "hour", row_number() OVER (PARTITION BY "hour" ORDER BY avg_speed_mph, route) <= 10 AS slow
    FROM {sql.hourly_metrics(sql.POSITIONS)}
    WHERE "hour" IS NOT NULL AND route IS NOT NULL AND avg_speed_mph IS NOT NULL AND observation_count >= 5),
streaks AS (
    SELECT route, count(*) AS length
    FROM (SELECT route, "hour" - to_hours(row_number() OVER (PARTITION BY route ORDER BY "hour")) AS streak
          FROM ranked WHERE slow)
    GROUP BY route, streak)
SELECT route, count(*) AS ranked_hours, count(*) FILTER (slow) AS slow_hours,
       (SELECT coalesce(max(length), 0) FROM streaks s WHERE s.route = r.route) AS longest_streak
FROM ranked r GROUP BY route"""


def route_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a route's median speed was at most half its overall median."""
    return speed_patterns.detect_slowdowns(
        read_positions(spark, data_dir, through="pattern_dist_ft")
    )


SLOWDOWNS_SQL = f"""
SELECT * FROM {_HOURLY_MEDIANS}
JOIN (SELECT route, {sql.MEDIAN_SPEED} AS usual_speed_mph FROM {sql.SPEEDS} GROUP BY route) USING (route)
WHERE speed_count >= 5 AND 2 * median_speed_mph <= usual_speed_mph"""


def approx_median_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly median speed per route using a bounded-size sketch."""
    return sketches.approximate_medians(
        read_positions(spark, data_dir, through="pattern_dist_ft")
    )


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a speed sketch per route and day, then estimate each route's percentiles from the stored sketches."""
    sketch_table = create_scratch_warehouse(spark, data_dir).speed_sketches
    sketch_table.replace(
        sketches.daily_speed_sketches(
            read_positions(spark, data_dir, through="pattern_dist_ft")
        )
    )
    return sketches.speed_percentiles(sketch_table.read())


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store vehicle sketches per route and hour, then estimate daily and weekly distinct vehicle counts from them."""
    sketch_table = create_scratch_warehouse(spark, data_dir).vehicle_sketches
    sketch_table.replace(
        sketches.hourly_vehicle_sketches(read_feed(spark, data_dir, "vehicle_readings"))
    )
    return sketches.active_vehicles(sketch_table.read())
