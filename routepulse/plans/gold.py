"""Full rebuild and incremental refresh of the gold table of hourly route performance.

The table's metadata records the positions watermark and route fingerprint it was built from. This state
is cleared while the table is being written, so a failed write makes the next refresh do a full rebuild.
"""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse import schemas
from routepulse.functions.times import days_of_hours, in_hours
from routepulse.operators.joins import join_null_safe
from routepulse.operators.parallelism import Result, run_concurrently
from routepulse.sources.logs import Increment
from routepulse.sources.scratch import checkpoint_with_metrics
from routepulse.sources.warehouse import Warehouse
from routepulse.transforms import performance

log = logging.getLogger(__name__)


class RefreshResult(NamedTuple):
    """The number of gold ``rows`` written and the recomputed ``hours`` since the epoch (None for a full rebuild)."""

    rows: int
    hours: set[int | None] | None


def rebuild_gold(warehouse: Warehouse) -> int:
    """Rebuild the gold table from all staged positions and return its row count."""
    positions, _, watermark = warehouse.positions.added_since(None)
    routes = warehouse.routes.read()
    state = {"positions": watermark, "routes": _fingerprint_routes(routes)}
    rows_written = _write_gold_and_handovers(
        warehouse,
        lambda: warehouse.performance.replace(
            performance.compute_route_performance(positions, routes)
        ),
        lambda: warehouse.handovers.replace(
            performance.handovers(positions).select(*schemas.HANDOVER.fieldNames())
        ),
    )
    warehouse.performance.set_note(
        "reflects", state | {"rows": rows_written, "changed": rows_written}
    )
    return rows_written


def refresh_changed_hours(warehouse: Warehouse) -> RefreshResult:
    """Incrementally refresh the gold table from newly inserted positions. The result matches a full rebuild.

    A new reading affects its own hour and the speed of that bus's next reading, regardless of the gap.
    Only those hours are read and recomputed, and only their daily partitions are rewritten; the ``handovers``
    table avoids rescanning earlier readings. All partitions are rewritten only if the route list has changed.
    """
    gold = warehouse.performance
    previous_state = gold.note("reflects")
    if previous_state is None or not warehouse.handovers.exists():
        return RefreshResult(rebuild_gold(warehouse), None)

    increment = warehouse.positions.added_since(previous_state["positions"])
    routes = warehouse.routes.read()
    state = {"positions": increment.mark, "routes": _fingerprint_routes(routes)}
    handovers, hours = _merge_handovers(warehouse, increment)
    routes_changed = state["routes"] != previous_state["routes"]
    log.info(
        "%d hours are affected; the route list has %s",
        len(hours),
        "changed" if routes_changed else "not changed",
    )
    if not hours and not routes_changed:
        gold.set_note("reflects", previous_state | state | {"changed": 0})
        return RefreshResult(0, hours)

    predecessors = handovers.filter(
        in_hours("next_hour", hours) & ~in_hours("vehicle_timestamp", hours)
    )
    readings = warehouse.positions.read_hours(hours).unionByName(
        predecessors, allowMissingColumns=True
    )
    gold_days = days_of_hours(hours) | (gold.days() if routes_changed else set())
    existing = gold.read_days(gold_days)
    unaffected = performance.detach_route_names(
        existing.filter(~in_hours("hour", hours))
    )
    updated = performance.attach_route_names(
        unaffected.unionByName(performance.compute_metrics_for_hours(readings, hours)),
        routes,
    )
    compared = join_null_safe(
        updated,
        existing.distinct().withColumn("known", F.lit(True)),
        updated.columns,
        "left",
    )
    retained_count = previous_state["rows"] - existing.count()

    # Rewrite whole daily partitions, plus the null hour, which holds each bus's latest reading.
    handover_hours = {None} | {
        hour // 24 * 24 + n for hour in hours - {None} for n in range(24)
    }
    changed_handovers = handovers.filter(in_hours("next_hour", handover_hours))
    counts = _write_gold_and_handovers(
        warehouse,
        lambda: gold.replace_days_and_tally(
            compared, gold_days, changed=F.count_if(F.col("known").isNull())
        ),
        lambda: warehouse.handovers.replace_days(
            changed_handovers, days_of_hours(handover_hours)
        ),
    )
    gold.set_note(
        "reflects",
        state
        | {"rows": retained_count + counts["rows"], "changed": counts["changed"] or 0},
    )
    return RefreshResult(counts["rows"], hours)


def get_gold_counts(warehouse: Warehouse) -> tuple[int, int]:
    """Return the gold row count and how many rows the last refresh inserted or updated (all, after a rebuild)."""
    state = warehouse.performance.note("reflects")
    return state["rows"], state["changed"]


def _merge_handovers(
    warehouse: Warehouse, increment: Increment
) -> tuple[DataFrame, set[int | None]]:
    """Merge new positions into the handovers from their earliest day onward. Returns the result and affected hours."""
    if not increment.days:
        return warehouse.handovers.read_days([]), set()
    first_day = min(increment.days - {None}, default=None)
    days_to_read = {
        day
        for day in warehouse.handovers.days()
        if day is None or (first_day and day >= first_day)
    }
    readings = increment.rows.withColumn("is_new", F.lit(True))
    readings = readings.unionByName(
        warehouse.handovers.read_days(days_to_read), allowMissingColumns=True
    )
    # Safe to collect: the number of distinct hours is bounded by the date range.
    handovers, metrics = checkpoint_with_metrics(
        performance.handovers(readings, F.col("is_new")),
        own=F.collect_set("affects_own"),
        next=F.collect_set("affects_next"),
    )
    hours = {hour for hour_rows in metrics.values() for (hour,) in hour_rows or ()}
    return handovers.select(*schemas.HANDOVER.fieldNames()), hours


def _write_gold_and_handovers(
    warehouse: Warehouse,
    write_gold: Callable[[], Result],
    write_handovers: Callable[[], int],
) -> Result:
    warehouse.performance.create()
    warehouse.performance.set_note("reflects", None)
    return run_concurrently(
        warehouse.spark, lambda write: write(), [write_gold, write_handovers]
    )[0]


def _fingerprint_routes(routes: DataFrame) -> str:
    """Return a fingerprint of the route ids, names and colours that is independent of row order."""
    row_hash = F.xxhash64(F.to_json(F.struct("route_id", "route_name", "route_color")))
    count, hash_sum = routes.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(28,0)"))
    ).first()
    return f"{count}:{hash_sum}"
