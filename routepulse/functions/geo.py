"""Geospatial column expressions for distances, speeds and grid cells."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from routepulse.functions.numbers import round_half_up, is_finite
from routepulse.functions.times import HOUR_SEC

FEET_PER_MILE = 5280
EARTH_RADIUS_MILES = 3958.8
# GPS error tolerance: the maximum distance between two fixes of the same location.
FIX_ERROR_FT = 150
FEET_PER_DEGREE = math.radians(EARTH_RADIUS_MILES * FEET_PER_MILE)


def mph(feet: Column, seconds: Column) -> Column:
    """Return the unrounded speed in miles per hour."""
    return F.try_divide(feet / FEET_PER_MILE, seconds / HOUR_SEC)


def rounded_mph(feet: Column, seconds: Column) -> Column:
    """Return the speed in mph rounded half up to one decimal, or null if ``seconds`` is not positive.

    One foot per second is 75/11 tenths of a mph. Using a single division keeps rounding ties exact.
    """
    return F.when(seconds > 0, round_half_up(feet * 75 / (seconds * 11)) / 10)


def forward_distance(start_ft: Column, end_ft: Column) -> Column:
    """Return the change in distance if it is positive and finite, otherwise null."""
    delta_ft = end_ft - start_ft
    return F.when((delta_ft > 0) & is_finite(delta_ft), delta_ft)


def has_fix() -> Column:
    """Return whether the coordinates are in range and not (0, 0), which indicates a lost GPS signal."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    is_in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return F.coalesce(is_in_range & ((latitude != 0) | (longitude != 0)), F.lit(False))


def great_circle_miles(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in miles between two points given in degrees."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_MILES
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def feet_between(a: Column, b: Column) -> Column:
    """Return the distance between two ``latitude``/``longitude`` structs, using a local planar approximation."""
    return _vector_length(*_feet_east_and_north(a, b))


def feet_from_segment(point: Column, start: Column, end: Column) -> Column:
    """Return the distance from ``point`` to a line segment, with the same conventions as ``feet_between``."""
    x, y = _feet_east_and_north(start, point)
    dx, dy = _feet_east_and_north(start, end)
    segment_fraction = F.greatest(
        F.least(F.try_divide(x * dx + y * dy, dx * dx + dy * dy), F.lit(1.0)),
        F.lit(0.0),
    )
    return _vector_length(x - segment_fraction * dx, y - segment_fraction * dy)


def grid_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return the ``cell_y`` and ``cell_x`` grid indices for a reading with a valid GPS fix."""
    return {
        "cell_y": F.floor(F.col("latitude") * cells_per_degree).try_cast("int"),
        "cell_x": F.floor(F.col("longitude") * cells_per_degree).try_cast("int"),
    }


def _vector_length(x: Column, y: Column) -> Column:
    return F.sqrt(x**2 + y**2)


def _feet_east_and_north(origin: Column, point: Column) -> tuple[Column, Column]:
    east_degrees = (point["longitude"] - origin["longitude"]) * F.cos(
        F.radians(origin["latitude"])
    )
    return (
        east_degrees * FEET_PER_DEGREE,
        (point["latitude"] - origin["latitude"]) * FEET_PER_DEGREE,
    )
