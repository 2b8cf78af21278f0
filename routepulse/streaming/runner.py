"""Helpers for reading file streams and applying micro-batches to tables with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# The feed's polling interval, usable as the trigger interval (``every``) of any stream.
POLL_INTERVAL = "5 minutes"


def read_folder_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``path`` using an explicit schema.

    If ``batch_bytes`` is set, a backlog is processed in micro-batches of about that size, oldest files first.
    """
    options = {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(path, recursiveFileLookup=True)
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch(batch_df, load_id)`` for each micro-batch, checkpointing to ``checkpoint``.

    ``every`` is the trigger interval. If omitted, the query processes all available data and stops.
    After a failure, Spark retries the unfinished batch with the same rows and ``load_id``, so
    ``process_batch`` must be idempotent. ``load_id`` is unique across batches and streams.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(on_batch)
    )
    return writer.start(checkpointLocation=checkpoint)
