"""Streaming jobs that maintain the live operations tables from typed readings.

Late readings are never dropped, and each micro-batch processes only the routes, vehicles and times it affects.
See ``start_foreach_batch`` for the ``checkpoint`` and ``every`` arguments.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routepulse import schemas
from routepulse.analytics.alerts import WINDOW_SEC, delay_alerts, explode_window_starts
from routepulse.analytics.sessions import SESSION_GAP_SEC, compute_session_changes
from routepulse.functions.times import (
    HOUR_SEC,
    day_of,
    add_seconds,
    shift_days,
    time_bucket_index,
)
from routepulse.operators.skew import lookup_join
from routepulse.sources.daily import DailyTable
from routepulse.sources.logs import Increment, LogTable
from routepulse.sources.scratch import checkpoint_with_metrics
from routepulse.sources.warehouse import Warehouse
from routepulse.streaming.runner import start_foreach_batch
from routepulse.transforms.positions import (
    first_readings,
    filter_identified,
    get_latest_readings,
)


def stream_last_positions(
    warehouse: Warehouse, readings: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each vehicle's latest reading in ``warehouse.last_positions``, regardless of arrival order."""
    warehouse.last_positions.create()
    return start_foreach_batch(
        readings,
        lambda batch_df, _: update_last_positions(warehouse, batch_df),
        checkpoint,
        every,
    )


def stream_delay_alerts(
    warehouse: Warehouse, readings: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Keep ``warehouse.delay_alerts`` up to date. A late reading may raise or retract an alert."""
    warehouse.delay_alerts.create()
    return start_foreach_batch(
        readings,
        lambda batch_df, _: update_delay_alerts(warehouse, batch_df),
        checkpoint,
        every,
    )


def stream_service_sessions(
    warehouse: Warehouse, readings: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Keep ``warehouse.service_sessions`` up to date. A late reading may extend a session or merge two."""
    warehouse.service_sessions.create()
    return start_foreach_batch(
        readings, partial(update_service_sessions, warehouse), checkpoint, every
    )


def update_last_positions(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Upsert the latest position per vehicle. Inactive vehicles stay in old partitions and are not rewritten."""
    target = warehouse.last_positions
    candidates = (
        get_latest_readings(batch_df)
        .withColumn("stored", F.lit(False))
        .unionByName(target.read().withColumn("stored", F.lit(True)))
    )
    recency_window = Window.partitionBy("vehicle_id").orderBy(
        F.desc("vehicle_timestamp"), *schemas.POSITION.fieldNames(), F.desc("stored")
    )
    ranked = candidates.withColumn("wins", F.row_number().over(recency_window) == 1)
    target.upsert(
        ranked.filter(F.col("wins") != F.col("stored")),
        schemas.POSITION_KEY,
        retired=F.col("stored"),
    )


def update_delay_alerts(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Insert the first delay flag seen for each reading, then recompute the windows that have new flags."""
    flags = warehouse.delay_flags
    alerts = warehouse.delay_alerts
    batch_flags = filter_identified(
        first_readings(batch_df, through="is_delayed")
    ).select(*flags.schema.fieldNames())
    flags.insert_new(batch_flags, schemas.POSITION_KEY)
    increment = flags.added_since(alerts.note("flags"))
    if increment.days:
        alerts.upsert(
            recompute_alert_windows(flags, increment),
            ["route", "window_start"],
            retired=F.col("window_end").isNull(),
        )
        alerts.set_note("flags", increment.mark)


def recompute_alert_windows(flags: LogTable, increment: Increment) -> DataFrame:
    """Recompute the route windows affected by ``increment``. Alert columns are null for windows with no alert."""
    event_time = F.col("vehicle_timestamp")
    windows = (
        increment.rows.select("route", explode_window_starts(event_time))
        .dropna()
        .distinct()
    )
    hour_bounds = (
        time_bucket_index(add_seconds("window_start", seconds), HOUR_SEC)
        for seconds in (0, WINDOW_SEC - 1)
    )
    windows, metrics = checkpoint_with_metrics(
        windows, hours=F.collect_set(F.array(*hour_bounds))
    )
    candidate_flags = flags.read_hours(
        {hour for pair in metrics["hours"] or () for hour in pair}
    )
    alerts = delay_alerts(
        lookup_join(
            candidate_flags,
            windows.select("route").distinct(),
            ["route"],
            "left_semi",
            "vehicle_id",
        )
    )
    return windows.join(alerts, ["route", "window_start"], "left")


def update_service_sessions(
    warehouse: Warehouse, batch_df: DataFrame, load_id: str
) -> None:
    """Merge previously unseen vehicle timestamps from ``batch_df`` into the service sessions."""
    sightings = warehouse.sightings
    sessions = warehouse.service_sessions
    sightings.insert_new(
        filter_identified(batch_df).select(*schemas.POSITION_KEY).distinct(),
        schemas.POSITION_KEY,
    )
    sessions.create()
    progress = sessions.note("progress")
    increment = sightings.added_since(progress and progress["sightings"])
    if not increment.days:
        return
    if progress is None:
        # All sightings are about to be processed, so clear existing sessions to avoid double counting.
        sessions.replace_days(sessions.read().limit(0), sessions.days())
    max_session_days = progress["longest_days"] if progress else 0
    metrics = sessions.upsert(
        compute_session_changes(
            find_candidate_sessions(sessions, increment, max_session_days),
            increment.rows,
            load_id,
        ),
        ["vehicle_id", "session_end"],
        retired=F.col("superseded"),
        longest_days=F.max(F.datediff(day_of("session_end"), day_of("session_start"))),
    )
    max_session_days = max(max_session_days, metrics["longest_days"] or 0)
    sessions.set_note(
        "progress", {"sightings": increment.mark, "longest_days": max_session_days}
    )


def find_candidate_sessions(
    sessions: DailyTable, increment: Increment, max_session_days: int
) -> DataFrame:
    """Return the sessions that ``increment`` may affect, assuming none spans more than ``max_session_days``."""
    end_days = set().union(
        *(
            shift_days(increment.days, offset)
            for offset in range(-1, max_session_days + 2)
        )
    )
    time_bounds = increment.rows.groupBy("vehicle_id").agg(
        add_seconds(F.min("vehicle_timestamp"), -SESSION_GAP_SEC).alias("earliest"),
        add_seconds(F.max("vehicle_timestamp"), SESSION_GAP_SEC).alias("latest"),
    )
    return (
        lookup_join(
            sessions.read_days(end_days),
            checkpoint_with_metrics(time_bounds)[0],
            ["vehicle_id"],
            "inner",
            "session_end",
        )
        .filter(
            (F.col("session_end") >= F.col("earliest"))
            & (F.col("session_start") <= F.col("latest"))
        )
        .drop("earliest", "latest")
    )
