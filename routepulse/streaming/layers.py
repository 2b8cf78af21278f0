"""Streaming alternatives to the scheduled refreshes of the raw, stage and gold layers.

None of these streams uses a watermark. Readings can arrive days late and duplicates must be detected
after any delay, so deduplication runs against the stored table, which is partitioned by day.
See ``start_foreach_batch`` for the ``checkpoint`` and ``every`` arguments.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routepulse.plans.gold import refresh_changed_hours
from routepulse.plans.ingest import land_routes, land_vehicles
from routepulse.plans.stage import stage_positions, stage_routes
from routepulse.sources.scratch import checkpoint_with_metrics
from routepulse.sources.warehouse import Warehouse
from routepulse.streaming.runner import start_foreach_batch


def stream_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    checkpoint: str,
    every: str | None = None,
    *,
    read_runs: Callable[[], DataFrame],
) -> StreamingQuery:
    """Ingest a stream of captured responses into the two raw tables with exactly-once semantics.

    ``read_runs`` is called for every micro-batch to pick up poller runs that started after the stream.
    """
    warehouse.raw_vehicles.create()
    warehouse.raw_routes.create()

    def ingest_batch(batch_df: DataFrame, load_id: str) -> None:
        land_vehicles(warehouse, batch_df, read_runs(), load_id)
        land_routes(warehouse, batch_df, load_id)

    return start_foreach_batch(responses, ingest_batch, checkpoint, every)


def stream_positions(
    warehouse: Warehouse,
    envelopes: DataFrame,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Insert new positions from a stream of vehicle envelopes, skipping duplicates."""
    return start_foreach_batch(
        envelopes,
        lambda batch_df, _: stage_positions(warehouse, batch_df),
        checkpoint,
        every,
    )


def stream_performance(
    warehouse: Warehouse,
    envelopes: DataFrame,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Stage a stream of vehicle envelopes and refresh the hourly gold aggregates affected by each micro-batch."""

    def process_batch(batch_df: DataFrame, _: str) -> None:
        stage_positions(warehouse, batch_df)
        refresh_changed_hours(warehouse)

    return start_foreach_batch(envelopes, process_batch, checkpoint, every)


def stream_routes(
    warehouse: Warehouse,
    snapshots: DataFrame,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Keep the route dimension in sync with the latest snapshot, even if snapshots arrive out of order.

    The latest envelope is tracked in streaming state. The route table cannot be used for this:
    a failed snapshot leaves it empty, with no record of that snapshot's timestamp.
    """
    sort_key = F.struct(
        (-F.unix_micros("ingested_at")).alias("age"), "raw_json", "ingested_at"
    )
    latest_df = snapshots.agg(F.min(sort_key).alias("newest")).select(
        "newest.ingested_at", "newest.raw_json"
    )
    published_fingerprint = None

    def publish_snapshot(batch_df: DataFrame, _: str) -> None:
        nonlocal published_fingerprint
        fingerprint = F.concat(
            F.unix_micros("ingested_at").cast("string"), F.sha2("raw_json", 256)
        )
        snapshot_df, metrics = checkpoint_with_metrics(
            batch_df, identity=F.max(fingerprint)
        )
        if metrics["identity"] not in (None, published_fingerprint):
            stage_routes(warehouse, snapshot_df)
            published_fingerprint = metrics["identity"]

    warehouse.routes.create()
    return start_foreach_batch(
        latest_df, publish_snapshot, checkpoint, every, output_mode="complete"
    )
