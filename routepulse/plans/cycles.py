"""One cycle of the five-minute schedule: refresh the tables, compute dashboard metrics and log the cycle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse import schemas
from routepulse.plans.gold import get_gold_counts
from routepulse.plans.refresh import refresh
from routepulse.plans.stage import StagingRules
from routepulse.plans.status import read_latest_gold_hour
from routepulse.sources.scratch import checkpoint_with_metrics
from routepulse.sources.warehouse import Warehouse
from routepulse.transforms.reports import network_overview


def run_cycle(
    warehouse: Warehouse,
    responses: DataFrame,
    runs: DataFrame,
    load_id: str,
    rules: StagingRules = StagingRules(),
) -> DataFrame:
    """Refresh all layers from one poll's ``responses`` and return a summary row of load counts and network metrics.

    The row is appended to the cycle log unless the cycle was a no-op. No step reads earlier days
    that the poll does not affect, so the runtime does not grow with the table history.
    """
    rows_written = refresh(warehouse, responses, runs, load_id, rules=rules)
    gold_row_count, changed_count = get_gold_counts(warehouse)
    counts = {
        "envelopes_landed": rows_written["land_vehicles"] + rows_written["land_routes"],
        "positions_inserted": rows_written["stage_positions"],
        "gold_rows": gold_row_count,
        "gold_rows_changed": changed_count,
    }
    summary, _ = checkpoint_with_metrics(
        network_overview(read_latest_gold_hour(warehouse))
        .withColumns(
            {name: F.lit(count).cast("long") for name, count in counts.items()}
        )
        .withColumns({"load_id": F.lit(load_id), "finished_at": F.current_timestamp()})
        .select(*schemas.CYCLE.fieldNames())
    )
    if counts["envelopes_landed"] or counts["positions_inserted"] or changed_count:
        warehouse.cycle_log.append(summary)
    return summary
