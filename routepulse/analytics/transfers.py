"""Transfer connections between routes and their wait times."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routepulse.functions.geo import EARTH_RADIUS_MILES, has_fix
from routepulse.functions.times import MINUTE_SEC
from routepulse.transforms.positions import filter_identified

# Pickle the per-tile search by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MICROS_PER_SEC = 1_000_000
_AXES = ("x", "y", "z")
_ROUTE_PAIR_COLUMNS = ("from_route", "to_route")
# Tile size in multiples of the search radius and maximum wait: four miles and one day by default.
_TILE_WIDTH, _TILE_LENGTH = 16, 48
# Tolerance added to the search radius on the unit sphere so rounding cannot drop boundary matches.
_EPSILON = 1e-12
_RIDERS_AT_ONCE = 1 << 15
_PAIRS_AT_ONCE = 1 << 16
_WAITS_AT_ONCE = 1 << 22


def transfer_waits(
    positions: DataFrame,
    radius_miles: float = 0.25,
    max_wait_sec: int = 30 * MINUTE_SEC,
) -> DataFrame:
    """Compute the connection count and the median and p90 wait for each ordered route pair.

    A connection is a reading on the first route that is followed nearby by another bus on the second.

    Readings are partitioned into spatiotemporal tiles, and those near a boundary are replicated to
    adjacent tiles as halo rows. Tiling uses 3D coordinates to avoid discontinuities at the poles and
    the date line. Each tile computes waits for its non-halo readings and emits only a histogram per
    route pair, so reading pairs and individual connections are never materialized as rows.
    """
    max_chord = 2 * math.sin(radius_miles / EARTH_RADIUS_MILES / 2)
    max_wait_micros = max_wait_sec * _MICROS_PER_SEC
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    search_radius = max_chord + _EPSILON
    readings = filter_identified(positions).filter(
        has_fix() & F.col("route").isNotNull()
    )
    readings = readings.withColumn(
        "micros", F.unix_micros("vehicle_timestamp")
    ).withColumns(
        {
            "x": F.cos(latitude) * F.cos(longitude),
            "y": F.cos(latitude) * F.sin(longitude),
            "z": F.sin(latitude),
        }
    )

    def get_tile_indices(
        spatial_offset: float, lookback_micros: int
    ) -> dict[str, Column]:
        spatial_indices = {
            f"tile_{axis}": F.floor(
                (F.col(axis) + spatial_offset) / (_TILE_WIDTH * search_radius)
            )
            for axis in _AXES
        }
        return spatial_indices | {
            "tile_time": F.floor(
                (F.col("micros") - lookback_micros) / (_TILE_LENGTH * max_wait_micros)
            )
        }

    home_tile = get_tile_indices(0, 0)
    min_tile = get_tile_indices(-search_radius, max_wait_micros)
    max_tile = get_tile_indices(search_radius, 0)
    tile_cols = list(home_tile)
    is_home_tile = F.lit(True)
    for tile_col in tile_cols:
        readings = readings.withColumn(
            tile_col, F.explode(F.sequence(min_tile[tile_col], max_tile[tile_col]))
        )
        is_home_tile &= F.col(tile_col) == home_tile[tile_col]

    def count_waits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _count_waits(
            pa.Table.from_batches(batch.drop_columns(tile_cols) for batch in batches),
            max_chord,
            max_wait_micros,
        )

    wait_histogram = (
        readings.select(
            *tile_cols,
            is_home_tile.alias("at_home"),
            "micros",
            "vehicle_id",
            "route",
            *_AXES,
        )
        .groupBy(*tile_cols)
        .applyInArrow(
            count_waits,
            "from_route string, to_route string, wait array<int>, riders array<int>",
        )
        .repartition(*_ROUTE_PAIR_COLUMNS)
        .select(*_ROUTE_PAIR_COLUMNS, F.inline(F.arrays_zip("wait", "riders")))
        .groupBy(*_ROUTE_PAIR_COLUMNS, "wait")
        .agg(F.sum("riders").alias("riders"))
    )

    def get_wait_decile(decile: int) -> Column:
        return F.min(
            F.when(10 * F.col("place") >= decile * F.col("total"), F.col("wait"))
        ).cast("long")

    pair_window = Window.partitionBy(*_ROUTE_PAIR_COLUMNS)
    connection_count = F.sum("riders")
    return (
        wait_histogram.withColumns(
            {
                "place": connection_count.over(pair_window.orderBy("wait")),
                "total": connection_count.over(pair_window),
            }
        )
        .groupBy(*_ROUTE_PAIR_COLUMNS)
        .agg(
            connection_count.alias("connections"),
            get_wait_decile(5).alias("median_wait_sec"),
            get_wait_decile(9).alias("p90_wait_sec"),
        )
    )


def _count_waits(
    tile: pa.Table, max_chord: float, max_wait_micros: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``wait`` histograms per route pair for the tile's non-halo readings, with counts in ``riders``."""
    encoded_routes, encoded_vehicles = (
        tile[name].combine_chunks().dictionary_encode()
        for name in ("route", "vehicle_id")
    )
    route_names = encoded_routes.dictionary
    num_wait_bins = max_wait_micros // _MICROS_PER_SEC + 1
    if len(route_names) < 2:
        return
    points = np.stack([tile[axis].to_numpy() for axis in _AXES])
    micros = tile["micros"].to_numpy()
    route_codes = encoded_routes.indices.to_numpy().astype(np.int64)
    vehicle_codes = encoded_vehicles.indices.to_numpy()

    def build_histogram_batch(key_chunks: list[np.ndarray]) -> pa.RecordBatch:
        unique_keys, counts = np.unique(np.concatenate(key_chunks), return_counts=True)
        route_pairs, waits = np.divmod(unique_keys, num_wait_bins)
        pair_starts = _run_starts(route_pairs)
        offsets = pa.array(np.append(pair_starts, len(unique_keys)), pa.int32())
        route_arrays = [
            route_names.take(codes)
            for codes in np.divmod(route_pairs[pair_starts], len(route_names))
        ]
        histogram_arrays = [
            pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32()))
            for values in (waits, counts)
        ]
        return pa.record_batch(
            [*route_arrays, *histogram_arrays], [*_ROUTE_PAIR_COLUMNS, "wait", "riders"]
        )

    key_buffer, buffered_count = [], 0
    for from_idx, to_idx in _iter_nearby_pairs(
        points, micros, tile["at_home"].to_numpy(), max_chord, max_wait_micros
    ):
        packed_keys = (
            from_idx * len(route_names) + route_codes[to_idx]
        ) * num_wait_bins + (micros[to_idx] - micros[from_idx]) // _MICROS_PER_SEC
        packed_keys = np.sort(
            packed_keys[
                (route_codes[to_idx] != route_codes[from_idx])
                & (vehicle_codes[to_idx] != vehicle_codes[from_idx])
            ]
        )
        from_idx, route_and_wait = np.divmod(
            packed_keys[_run_starts(packed_keys // num_wait_bins)],
            len(route_names) * num_wait_bins,
        )
        key_buffer.append(
            route_codes[from_idx] * len(route_names) * num_wait_bins + route_and_wait
        )
        buffered_count += len(from_idx)
        if buffered_count >= _WAITS_AT_ONCE:
            yield build_histogram_batch(key_buffer)
            key_buffer, buffered_count = [], 0
    if buffered_count:
        yield build_histogram_batch(key_buffer)


def _iter_nearby_pairs(
    points: np.ndarray,
    micros: np.ndarray,
    is_query: np.ndarray,
    max_chord: float,
    max_wait_micros: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query, match) row indices for readings within the search radius and maximum wait.

    Pairs are yielded in small chunks, and one query row's matches are never split across chunks.
    """
    # Projecting onto a plane never increases distances, so all matches lie in the surrounding 3x3 cells.
    tangent_basis = np.linalg.svd(points[:, :1].T)[2][1:]
    cells = np.floor(
        np.einsum("ij,jk->ik", tangent_basis, points) / (max_chord + _EPSILON)
    ).astype(np.int64)
    grid_row, grid_col = cells - cells.min(axis=1, keepdims=True)
    grid_width = grid_col.max() + 3
    cell_ids = grid_row * grid_width + grid_col
    cell_offsets = np.add.outer([-grid_width, 0, grid_width], [-1, 0, 1]).reshape(-1, 1)
    unique_times, time_start_idx = np.unique(micros, return_inverse=True)
    time_end_idx = np.searchsorted(
        unique_times, unique_times + max_wait_micros, "right"
    )[time_start_idx]

    sort_keys = cell_ids * len(unique_times) + time_start_idx
    order = np.argsort(sort_keys)
    sort_keys, sorted_axes, queries = (
        sort_keys[order],
        [axis[order] for axis in points],
        np.flatnonzero(is_query[order]),
    )
    for batch_start in range(0, len(queries), _RIDERS_AT_ONCE):
        query_batch = queries[batch_start : batch_start + _RIDERS_AT_ONCE]
        nearby_cell_keys = (cell_ids[order[query_batch]] + cell_offsets) * len(
            unique_times
        )
        range_starts, range_ends = (
            np.searchsorted(sort_keys, nearby_cell_keys + bound[order[query_batch]]).T
            for bound in (time_start_idx, time_end_idx)
        )
        range_lengths = range_ends - range_starts
        candidate_counts = range_lengths.sum(axis=1)
        chunk_bounds = [
            *_run_starts(np.cumsum(candidate_counts) // _PAIRS_AT_ONCE),
            len(query_batch),
        ]
        for chunk in map(slice, chunk_bounds, chunk_bounds[1:]):
            lengths, query_idx = range_lengths[chunk].ravel(), np.repeat(
                query_batch[chunk], candidate_counts[chunk]
            )
            candidate_idx = np.repeat(
                range_ends[chunk].ravel() - np.cumsum(lengths), lengths
            ) + np.arange(len(query_idx))
            matches = np.flatnonzero(
                sum(
                    (axis[candidate_idx] - axis[query_idx]) ** 2 for axis in sorted_axes
                )
                <= max_chord**2
            )
            yield order[query_idx[matches]], order[candidate_idx[matches]]


def _run_starts(ascending: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(ascending, prepend=-1))
