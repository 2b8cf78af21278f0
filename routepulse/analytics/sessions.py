"""Incremental sessionization of readings into periods in which a bus reported continuously."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routepulse import schemas
from routepulse.functions.times import MINUTE_SEC, add_seconds, time_bucket_index

SESSION_GAP_SEC = 30 * MINUTE_SEC


def compute_session_changes(
    sessions: DataFrame, new_readings: DataFrame, load_id: str
) -> DataFrame:
    """Merge ``new_readings`` into ``sessions`` and return the newly created and ``superseded`` sessions.

    ``new_readings`` must be distinct and not counted by an earlier load. Each session records the load
    that last changed it, so retrying an interrupted load does not double-count readings.
    """
    event_time = F.col("vehicle_timestamp")
    # A session gap cannot fit inside one bucket, so each bus reduces to at most 48 intervals a day at any report rate.
    new_intervals = (
        new_readings.groupBy(
            "vehicle_id", time_bucket_index(event_time, SESSION_GAP_SEC).alias("slot")
        )
        .agg(
            F.min(event_time).alias("session_start"),
            F.max(event_time).alias("session_end"),
            F.count("*").alias("readings"),
        )
        .drop("slot")
    )
    intervals = sessions.unionByName(new_intervals, allowMissingColumns=True)
    is_stored = F.col("load_id").isNotNull()

    vehicle_window = Window.partitionBy("vehicle_id").orderBy(
        "session_start", "session_end", "load_id"
    )
    max_previous_end = F.max("session_end").over(
        vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(
        F.col("session_start") > add_seconds(max_previous_end, SESSION_GAP_SEC),
        F.lit(True),
    )
    session_number = F.count_if("opens").over(
        vehicle_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    session_window = Window.partitionBy("vehicle_id", "number")
    already_counted = F.max(
        F.when(F.col("load_id") == load_id, F.col("readings"))
    ).over(session_window)
    merged_session = F.struct(
        "vehicle_id",
        "session_start",
        F.max("session_end").over(session_window).alias("session_end"),
        F.coalesce(already_counted, F.sum("readings").over(session_window)).alias(
            "readings"
        ),
        F.lit(load_id).alias("load_id"),
        F.lit(False).alias("superseded"),
    )
    superseded_session = F.struct(
        *schemas.SERVICE_SESSION.fieldNames(), F.lit(True).alias("superseded")
    )
    changes = F.array(
        F.when(F.col("opens"), F.col("merged")), F.when(is_stored, superseded_session)
    )
    return (
        intervals.withColumn("opens", is_session_start)
        .withColumn("number", session_number)
        .withColumns(
            {
                "merged": merged_session,
                "touched": F.bool_or(~is_stored).over(session_window),
            }
        )
        .filter("touched")
        .select(F.inline(F.array_compact(changes)))
    )
