"""Infer route paths from GPS fixes and detect off-route buses."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routepulse.analytics.moves import MAX_DISTANCE_FT
from routepulse.functions.geo import (
    FEET_PER_DEGREE,
    FEET_PER_MILE,
    FIX_ERROR_FT,
    feet_between,
    feet_from_segment,
    has_fix,
)
from routepulse.functions.times import POLL_INTERVAL_SEC
from routepulse.operators.runs import Measure, find_runs
from routepulse.operators.skew import lookup_join
from routepulse.sources.scratch import checkpoint_with_metrics
from routepulse.transforms.positions import filter_identified

# Approximate spacing between path points.
SEGMENT_FT = 440
MAX_PIECE_FT = 2 * FEET_PER_MILE
# Minimum number of fixes needed to infer a path without odometer data.
MIN_TRACED_FIXES = 30

_CELLS_PER_DEGREE = 200
_PATH_KEYS = ["route", "direction"]
_AXES = ["latitude", "longitude"]
_POINT_COLUMNS = ["distance_ft", *_AXES]
_CELL_KEYS = ["route", "cell_y", "cell_x"]


def select_route_fixes(positions: DataFrame) -> DataFrame:
    """Select readings with a GPS fix and a route, adding ``direction`` and ``stretch`` (null without a valid distance)."""
    distance = F.col("pattern_dist_ft")
    return (
        filter_identified(positions)
        .where(has_fix() & F.col("route").isNotNull())
        .select(
            "vehicle_id",
            "vehicle_timestamp",
            "route",
            F.upper(F.trim("destination")).alias("direction"),
            F.when(
                distance.between(0, MAX_DISTANCE_FT), F.floor(distance / SEGMENT_FT)
            ).alias("stretch"),
            distance.alias("distance_ft"),
            *_AXES,
            "heading_degrees",
        )
    )


def learn_paths(fixes: DataFrame) -> DataFrame:
    """Infer the path points for each route and direction; ``distance_ft`` gives their order along the path.

    The output of ``select_route_fixes`` is ordered by odometer distance. If the resulting paths cover less than
    half of a route's fixes, because odometer values are stuck, missing or erratic, fall back to grid-based inference.
    """
    fixes = fixes.where(F.col("direction").isNotNull())
    odometer_paths, _ = checkpoint_with_metrics(_infer_paths_from_odometer(fixes))
    coverage = odometer_paths.groupBy("route").agg(F.sum("readings").alias("explained"))
    covered_routes = coverage.join(fixes.groupBy("route").count(), "route").where(
        2 * F.col("explained") >= F.col("count")
    )
    covered_routes, _ = checkpoint_with_metrics(covered_routes.select("route"))
    fallback_fixes = lookup_join(
        fixes, covered_routes, ["route"], "left_anti", "vehicle_timestamp"
    )
    return odometer_paths.join(covered_routes, "route").unionByName(
        _infer_paths_from_grid(fallback_fixes)
    )


def _infer_paths_from_odometer(fixes: DataFrame) -> DataFrame:
    """Compute the median position per distance bucket, which is robust to a minority of outliers or detours.

    The median of a sparse bucket may itself be an outlier, so a point is kept only if it forms a plausible
    segment with at least two of its four neighbours along the path.
    """
    # Round coordinates to about a yard so the median's histogram stays small regardless of the number of fixes.
    medians = (
        F.median(F.rint("distance_ft")).alias("distance_ft"),
        *((F.median(F.rint(F.col(axis) * 1e5)) / 1e5).alias(axis) for axis in _AXES),
    )
    path_window = Window.partitionBy(*_PATH_KEYS).orderBy("stretch")
    return (
        fixes.where(F.col("stretch").isNotNull())
        .groupBy(*_PATH_KEYS, "stretch")
        .agg(*medians, F.count("*").alias("readings"))
        .withColumn("point", F.struct(*_POINT_COLUMNS))
        .withColumn(
            "nearby",
            F.array(
                *(F.lag("point", offset).over(path_window) for offset in (2, 1, -1, -2))
            ),
        )
        .where(
            F.array_size(
                F.filter(
                    "nearby",
                    lambda neighbour: _is_plausible_segment(F.col("point"), neighbour),
                )
            )
            >= 2
        )
        .select(*_PATH_KEYS, *_POINT_COLUMNS, "readings")
    )


def _infer_paths_from_grid(fixes: DataFrame) -> DataFrame:
    """Aggregate fixes into grid cells and take the longest path through their minimum spanning tree.

    Outliers end up on side branches or disconnected. Vehicle headings determine the path's direction.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def trace_path(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(
            ["readings", "latitude", "longitude"], ascending=False
        )
        longitude_scale = math.cos(math.radians(cells["latitude"].iloc[0]))
        coords = (
            cells["longitude"] * longitude_scale + 1j * cells["latitude"]
        ).to_numpy() * FEET_PER_DEGREE

        def find_longest_path(root: int) -> list[int]:
            """Build a minimum spanning tree (Prim's algorithm); return the path from its deepest node to ``root``."""
            cost = np.abs(coords - coords[root])
            parent = np.full(len(coords), root)
            depth = np.full(len(coords), -1)
            while cost[node := cost.argmin()] <= MAX_PIECE_FT:
                depth[node], cost[node] = depth[parent[node]] + 1, np.inf
                distances = np.abs(coords - coords[node])
                is_closer = (distances < cost) & (depth < 0)
                cost[is_closer], parent[is_closer] = distances[is_closer], node
            nodes = [depth.argmax()]
            while depth[nodes[-1]]:
                nodes.append(parent[nodes[-1]])
            return nodes

        nodes = find_longest_path(find_longest_path(0)[0])
        headings = (cells["east"] + 1j * cells["north"]).fillna(0).to_numpy()
        if np.vdot(headings[nodes[1:]], np.diff(coords[nodes])).real < 0:
            nodes.reverse()
        path = cells.iloc[nodes].assign(
            distance_ft=np.abs(np.diff(coords[nodes], prepend=coords[nodes[0]]))
            .cumsum()
            .round()
        )
        return path.drop(columns=["east", "north"]).head(
            len(nodes) if len(nodes) > 2 else 0
        )

    cell_keys = (F.floor(F.col(axis) * FEET_PER_DEGREE / SEGMENT_FT) for axis in _AXES)
    heading = F.radians("heading_degrees")
    readings = F.col("readings")
    path_window = Window.partitionBy(*_PATH_KEYS)
    total_readings = F.sum(readings).over(path_window)
    # With enough readings, outliers appear in every grid cell, but at far lower counts than in on-road cells.
    typical_readings = F.exp(
        F.sum(F.sqrt(readings) * F.log(readings)).over(path_window)
        / F.sum(F.sqrt(readings)).over(path_window)
    )
    return (
        fixes.groupBy(*_PATH_KEYS, *cell_keys)
        .agg(
            *(F.avg(axis).alias(axis) for axis in _AXES),
            F.count("*").alias("readings"),
            F.avg(F.sin(heading)).alias("east"),
            F.avg(F.cos(heading)).alias("north"),
        )
        .withColumn(
            "on_road",
            (total_readings >= MIN_TRACED_FIXES) & (20 * readings >= typical_readings),
        )
        .where("on_road")
        .select(*_PATH_KEYS, *_AXES, "readings", "east", "north")
        .groupBy(*_PATH_KEYS)
        .applyInPandas(
            trace_path,
            fixes.select(*_PATH_KEYS, *_POINT_COLUMNS).schema.add("readings", "long"),
        )
    )


def find_routes_without_path(fixes: DataFrame, paths: DataFrame) -> DataFrame:
    """Return routes with no inferred path to check their fixes against, along with their ``readings`` count."""
    return (
        fixes.groupBy("route")
        .agg(F.count("*").alias("readings"))
        .join(paths, "route", "left_anti")
    )


def find_off_route_fixes(
    fixes: DataFrame, paths: DataFrame, tolerance_ft: float = 500
) -> DataFrame:
    """Return ``select_route_fixes`` rows beyond ``tolerance_ft`` from every path of their route, with ``offset_ft``.

    Every fix on a route with a path is checked by position alone, and only against segments near its grid cell.
    For a fix far from all segments, the offset is estimated from a downsampled outline of the route.
    """
    segments = _build_path_segments(paths)
    start = F.col("piece.start")
    end = F.col("piece.end")
    buffer_ft = F.col("piece.slack_ft") + tolerance_ft

    def explode_nearby_cells(axis: str, buffer_deg: Column) -> Column:
        low = F.least(start[axis], end[axis]) - buffer_deg
        high = F.greatest(start[axis], end[axis]) + buffer_deg
        return F.explode(
            F.sequence(
                F.floor(low * _CELLS_PER_DEGREE), F.floor(high * _CELLS_PER_DEGREE)
            )
        )

    longitude_scale = F.greatest(F.cos(F.radians(start["latitude"])), F.lit(0.01))
    segments_by_cell, _ = checkpoint_with_metrics(
        segments.withColumn(
            "cell_y", explode_nearby_cells("latitude", buffer_ft / FEET_PER_DEGREE)
        )
        .withColumn(
            "cell_x",
            explode_nearby_cells(
                "longitude", buffer_ft / FEET_PER_DEGREE / longitude_scale
            ),
        )
        .groupBy(*_CELL_KEYS)
        .agg(F.collect_list("piece").alias("nearby"))
    )
    by_coarse_cell = segments.groupBy(
        "route", *(F.floor(start[axis] * _CELLS_PER_DEGREE / 2) for axis in _AXES)
    )
    outlines, _ = checkpoint_with_metrics(
        by_coarse_cell.agg(F.min("piece").alias("piece"))
        .groupBy("route")
        .agg(F.collect_list("piece").alias("outline"))
    )

    def compute_offset(segment: Column) -> Column:
        return (
            feet_from_segment(F.struct(*_AXES), segment["start"], segment["end"])
            - segment["slack_ft"]
        )

    gridded_fixes = fixes.withColumns(
        {
            name: F.floor(F.col(axis) * _CELLS_PER_DEGREE)
            for name, axis in zip(_CELL_KEYS[1:], _AXES)
        }
    )
    is_on_path = F.exists(
        "nearby", lambda segment: compute_offset(segment) <= tolerance_ft
    ).eqNullSafe(True)
    off_route_fixes = lookup_join(
        gridded_fixes, segments_by_cell, _CELL_KEYS, "left", "vehicle_timestamp"
    ).where(~is_on_path)
    offset = F.least(
        *(
            F.array_min(F.transform(name, compute_offset))
            for name in ("nearby", "outline")
        )
    )
    fixes_with_outlines = lookup_join(
        off_route_fixes, outlines, ["route"], "inner", "vehicle_timestamp"
    )
    return fixes_with_outlines.select(*fixes.columns, F.rint(offset).alias("offset_ft"))


def _build_path_segments(paths: DataFrame) -> DataFrame:
    """Build a segment (``piece``) from each point to the next if plausible, or a zero-length segment otherwise.

    ``slack_ft`` is the road's maximum possible deviation from the straight segment, given its length along the route.
    """
    start, end = F.col("start"), F.col("end")
    length_ft = end["distance_ft"] - start["distance_ft"]
    max_deviation = (
        F.sqrt(F.greatest(length_ft**2 - feet_between(start, end) ** 2, F.lit(0.0))) / 2
    )
    return (
        paths.select(*_PATH_KEYS, F.struct(*_POINT_COLUMNS).alias("start"))
        .withColumn(
            "end",
            F.lead("start").over(Window.partitionBy(*_PATH_KEYS).orderBy("start")),
        )
        .withColumn(
            "end", F.when(_is_plausible_segment(start, end), end).otherwise(start)
        )
        .select(
            "route",
            F.struct(start, end, max_deviation.alias("slack_ft")).alias("piece"),
        )
    )


def find_off_route_episodes(off_route_fixes: DataFrame) -> DataFrame:
    """Group ``find_off_route_fixes`` rows from consecutive polls into episodes, each located at its farthest fix.

    ``kind`` is ``detour``, or ``stray_fix`` for a single fix, which is more likely a GPS error.
    """
    measures = {
        "readings": Measure(F.sum, F.lit(1)),
        "farthest": Measure(
            F.max,
            F.struct("offset_ft", "vehicle_timestamp", "direction", *_POINT_COLUMNS),
        ),
    }
    episodes = find_runs(
        off_route_fixes,
        ["vehicle_id"],
        "vehicle_timestamp",
        "route",
        POLL_INTERVAL_SEC * 3 // 2,
        measures,
    )
    return episodes.select(
        F.when(F.col("readings") > 1, "detour").otherwise("stray_fix").alias("kind"),
        "route",
        *(f"farthest.{name}" for name in ("direction", *_POINT_COLUMNS)),
        "readings",
        "vehicle_id",
        F.col("run_start").alias("off_from"),
        F.col("run_end").alias("off_until"),
        "farthest.offset_ft",
    )


def _is_plausible_segment(a: Column, b: Column) -> Column:
    """Check that route distance is at most two miles and straight-line distance is 50-100% of it, within GPS error."""
    length_ft = F.abs(b["distance_ft"] - a["distance_ft"])
    return (length_ft <= MAX_PIECE_FT) & feet_between(a, b).between(
        length_ft / 2 - FIX_ERROR_FT, length_ft + FIX_ERROR_FT
    )
