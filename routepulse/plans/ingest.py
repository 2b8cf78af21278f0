"""Ingest captured responses into the append-only raw tables.

Every job takes a ``load_id`` that identifies the batch, such as the scheduler's run id, and returns
the number of envelopes appended. Jobs are idempotent: rerunning with the same id and input appends
nothing. Different input under an existing id is either appended in full or rejected.
"""

from pyspark.sql import DataFrame

from routepulse.sources.response_files import read_response_files
from routepulse.sources.warehouse import Warehouse
from routepulse.transforms.envelopes import (
    build_route_envelopes,
    build_vehicle_envelopes,
)


def land_vehicles(
    warehouse: Warehouse, responses: DataFrame, runs: DataFrame, load_id: str
) -> int:
    """Append an envelope for each vehicle API call in ``responses``."""
    return warehouse.raw_vehicles.append_once(
        build_vehicle_envelopes(responses, runs), load_id
    )


def land_routes(warehouse: Warehouse, responses: DataFrame, load_id: str) -> int:
    """Append a snapshot for each route list API call in ``responses``."""
    return warehouse.raw_routes.append_once(build_route_envelopes(responses), load_id)


def land_response_files(warehouse: Warehouse, input_dir: str, load_id: str) -> int:
    """Append an envelope for each vehicle response file under ``input_dir``, rebalancing to avoid small files."""
    envelopes = read_response_files(warehouse.spark, input_dir).hint("rebalance")
    return warehouse.raw_vehicles.append_once(envelopes, load_id)
