"""Staging jobs that build typed positions and the route dimension from the raw tables."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from routepulse import schemas
from routepulse.operators.parallelism import repartition_small_scan
from routepulse.sources.scratch import stored_meanwhile
from routepulse.sources.warehouse import Warehouse
from routepulse.transforms.positions import (
    first_readings,
    parse_readings,
    find_untypable_values,
)
from routepulse.transforms.routes import get_current_routes, build_route_versions


class UntypableValuesError(ValueError):
    """Raised when strict staging finds values that cannot be cast to their declared types. Nothing is staged."""


class StagingRules(NamedTuple):
    """Options for ``stage_positions`` and ``stage_routes``, used by jobs that run both."""

    strict: bool = False
    source_zone: str | None = None
    skip_failed_snapshots: bool = False


def stage_positions(
    warehouse: Warehouse,
    envelopes: DataFrame | None = None,
    strict: bool = False,
    source_zone: str | None = None,
) -> int:
    """Parse ``envelopes`` (default: all raw envelopes) and insert readings with a new bus and timestamp key.

    Returns the number of rows inserted. The table is created on first use. Existing positions are never
    updated, and late-arriving readings are always accepted. With ``strict``, values that cannot be cast are
    written to the quarantine table and, if there are any, nothing is staged.
    """
    envelopes = repartition_small_scan(
        warehouse.raw_vehicles.read() if envelopes is None else envelopes
    )
    if strict and (
        rejected_count := warehouse.quarantine.replace(find_untypable_values(envelopes))
    ):
        raise UntypableValuesError(
            f"{rejected_count} values cannot be typed; see {warehouse.quarantine.name}"
        )
    with stored_meanwhile(parse_readings(envelopes, source_zone)) as readings:
        return warehouse.positions.insert_new(
            readings, schemas.POSITION_KEY, first_readings
        )


def stage_new_envelopes(
    warehouse: Warehouse, strict: bool = False, source_zone: str | None = None
) -> int:
    """Run ``stage_positions`` on the raw envelopes ingested since the last successful run."""
    warehouse.positions.create()
    warehouse.raw_vehicles.create()
    increment = warehouse.raw_vehicles.added_since(
        warehouse.positions.note("envelopes")
    )
    inserted_count = (
        stage_positions(warehouse, increment.rows, strict, source_zone)
        if increment.days
        else 0
    )
    warehouse.positions.set_note("envelopes", increment.mark)
    return inserted_count


def stage_routes(
    warehouse: Warehouse,
    snapshots: DataFrame | None = None,
    skip_failed: bool = False,
    as_of: datetime | None = None,
) -> int:
    """Overwrite the route dimension from the latest of ``snapshots`` (default: all raw snapshots).

    Returns the number of routes. See ``get_current_routes`` for the options.
    """
    if snapshots is None:
        snapshots = (
            warehouse.raw_routes.read()
            if as_of
            else _read_recent_snapshots(warehouse, skip_failed)
        )
    return warehouse.routes.replace(get_current_routes(snapshots, skip_failed, as_of))


def stage_route_history(
    warehouse: Warehouse, snapshots: DataFrame | None = None
) -> int:
    """Overwrite the route history table and return the number of versions."""
    if snapshots is None:
        snapshots = warehouse.raw_routes.read()
    return warehouse.route_history.replace(build_route_versions(snapshots))


def _read_recent_snapshots(warehouse: Warehouse, skip_failed: bool) -> DataFrame:
    """Read the latest day of raw snapshots. With ``skip_failed``, extend the lookback until routes are found."""
    days = sorted(warehouse.raw_routes.days())
    lookback_days = 1
    while True:
        snapshots = warehouse.raw_routes.read_days(days[-lookback_days:])
        if (
            not skip_failed
            or lookback_days >= len(days)
            or not get_current_routes(snapshots, skip_failed).isEmpty()
        ):
            return snapshots
        lookback_days *= 2
