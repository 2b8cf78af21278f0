"""Geospatial queries for congestion zones and travel times."""

from pyspark.sql import DataFrame, SparkSession

from routepulse.analytics import city_map
from routepulse.queries import shared_sql as sql
from routepulse.queries.inputs import read_positions


def congestion_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent grid cells with low bus speeds into daily congestion zones."""
    return city_map.find_congestion_zones(
        read_positions(spark, data_dir, through="pattern_dist_ft")
    )


CONGESTION_ZONES_SQL = f"""
WITH RECURSIVE slow AS (
    SELECT vehicle_timestamp::DATE AS "day", floor(latitude * 200)::INTEGER AS cell_y,
           floor(longitude * 200)::INTEGER AS cell_x, count(*) AS speed_count
    FROM {sql.SPEEDS} WHERE derived_speed_mph IS NOT NULL AND {sql.HAS_FIX}
    GROUP BY ALL HAVING count(*) >= 3 AND {sql.MEDIAN_SPEED} < 6),
reach AS (
    SELECT *, cell_y AS y, cell_x AS x FROM slow
    UNION
    SELECT r.* EXCLUDE (y, x), s.cell_y, s.cell_x
    FROM reach r JOIN slow s ON s.day = r.day AND abs(s.cell_y - y) <= 1 AND abs(s.cell_x - x) <= 1)
SELECT "day", cell_y, cell_x, speed_count, min(y) AS zone_y, first(x ORDER BY y, x) AS zone_x, count(*) AS zone_cells
FROM reach GROUP BY ALL"""


def hub_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest bus travel time from the busiest grid cell to each reachable cell."""
    return city_map.hub_travel_times(
        read_positions(spark, data_dir, through="longitude")
    )


HUB_TRAVEL_TIMES_SQL = f"""
WITH RECURSIVE fixes AS (
    SELECT *, floor(latitude * 100)::INTEGER AS y, floor(longitude * 100)::INTEGER AS x
    FROM {sql.IDENTIFIED_POSITIONS} WHERE {sql.HAS_FIX}),
links AS (
    SELECT y, x, to_y, to_x, {sql.discrete_quantile("seconds", 1, 2)} AS price
    FROM (SELECT y, x, lead(y) OVER bus AS to_y, lead(x) OVER bus AS to_x,
                 date_diff('second', vehicle_timestamp, lead(vehicle_timestamp) OVER bus) AS seconds
          FROM fixes WINDOW bus AS {sql.BY_VEHICLE})
    WHERE seconds <= 900 AND greatest(abs(to_y - y), abs(to_x - x)) BETWEEN 1 AND 4
    GROUP BY ALL HAVING count(*) >= 3),
best(cell_y, cell_x, travel_sec) USING KEY (cell_y, cell_x) AS (
    (SELECT y, x, 0::BIGINT FROM fixes GROUP BY y, x ORDER BY count(*) DESC, y, x LIMIT 1)
    UNION ALL
    (SELECT to_y, to_x, min(b.travel_sec + price)
     FROM best b JOIN links ON y = b.cell_y AND x = b.cell_x
     LEFT JOIN recurring.best known ON known.cell_y = to_y AND known.cell_x = to_x
     WHERE known.travel_sec IS NULL OR b.travel_sec + price < known.travel_sec GROUP BY to_y, to_x))
SELECT * FROM best"""
