"""The scheduled pipeline that loads captured responses through the raw, staged and gold layers."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from routepulse.plans.gold import rebuild_gold, refresh_changed_hours
from routepulse.plans.ingest import land_routes, land_vehicles
from routepulse.plans.stage import StagingRules, stage_new_envelopes, stage_routes
from routepulse.sources.warehouse import Warehouse

TASKS = ("land_vehicles", "land_routes", "stage_positions", "stage_routes", "aggregate")


def refresh(
    warehouse: Warehouse,
    responses: DataFrame,
    runs: DataFrame,
    load_id: str,
    rebuild: bool = False,
    rules: StagingRules = StagingRules(),
    stop_after: str | None = None,
) -> dict[str, int]:
    """Ingest ``responses``, then update the downstream tables as ``catch_up`` does. Returns the rows written per task.

    The ``TASKS`` run in order and exchange data only through the stored tables; a failure skips the
    remaining tasks. To resume after a failure or ``stop_after``, call it again with the same ``load_id``.
    The result is the same as for an uninterrupted run.
    """
    if stop_after not in (None, *TASKS):
        raise ValueError(f"stop_after must be one of {', '.join(TASKS)}")

    def run_tasks() -> Iterator[tuple[str, int]]:
        yield "land_vehicles", land_vehicles(warehouse, responses, runs, load_id)
        yield "land_routes", land_routes(warehouse, responses, load_id)
        yield from _stage_and_aggregate(warehouse, rebuild, rules)

    rows_written = {}
    for task, row_count in run_tasks():
        rows_written[task] = row_count
        if task == stop_after:
            break
    return rows_written


def catch_up(
    warehouse: Warehouse, rebuild: bool = False, rules: StagingRules = StagingRules()
) -> dict[str, int]:
    """Incrementally update the staged and gold tables from the raw tables. Returns the rows written per task.

    Only unstaged envelopes are parsed and only the hours affected by new positions are recomputed, so the
    cost scales with the new data rather than the history. With ``rebuild``, the gold table is fully rebuilt
    instead. Each task commits its progress last, so an interrupted call is safe to retry.
    """
    return dict(_stage_and_aggregate(warehouse, rebuild, rules))


def _stage_and_aggregate(
    warehouse: Warehouse, rebuild: bool, rules: StagingRules
) -> Iterator[tuple[str, int]]:
    """Lazily run the staging and aggregation tasks, yielding each task's name and number of rows written."""
    yield "stage_positions", stage_new_envelopes(
        warehouse, rules.strict, rules.source_zone
    )
    yield "stage_routes", stage_routes(
        warehouse, skip_failed=rules.skip_failed_snapshots
    )
    yield "aggregate", (
        rebuild_gold(warehouse) if rebuild else refresh_changed_hours(warehouse).rows
    )
