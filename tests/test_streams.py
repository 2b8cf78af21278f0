"""Streaming tests for late data, out-of-order data and crash recovery. Each ``deliver`` call restarts the query."""

from datetime import datetime, timezone
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from routepulse import schemas
from routepulse.streaming import layers, live
from routepulse.streaming.replay import replay
from routepulse.streaming.runner import read_folder_stream, start_foreach_batch
from tests.builders import (
    at,
    body,
    entry,
    make_envelope,
    make_df,
    make_reading,
    route,
    make_snapshot,
    values,
)
from tests.faults import crash_after_write


class StreamSourceDirectory:
    """File source directory for a single streaming job."""

    def __init__(self, warehouse, base_dir, job, schema):
        self.warehouse = warehouse
        self.job = job
        self.schema = schema
        self.files = str(base_dir / "inbox")
        self.checkpoint = str(base_dir / "progress")

    def put(self, *rows):
        make_df(self.warehouse.spark, list(rows), self.schema).coalesce(
            1
        ).write.parquet(self.files, mode="append")

    def start(self, every=None):
        stream_df = read_folder_stream(self.warehouse.spark, self.files, self.schema)
        return self.job(self.warehouse, stream_df, self.checkpoint, every)

    def deliver(self, *rows, crashing_after=()):
        self.put(*rows)
        for table in crashing_after:
            with crash_after_write(table), pytest.raises(
                StreamingQueryException, match="crashed after writing"
            ):
                self.start().awaitTermination()
        self.start().awaitTermination()


@pytest.fixture
def inbox_for(warehouse, tmp_path):
    return partial(StreamSourceDirectory, warehouse, tmp_path)


def poll(time, *entries):
    return make_envelope(time, body(vehicle=list(entries)))


def test_responses_are_ingested_exactly_once_despite_crash_between_table_writes(
    spark, warehouse, inbox_for
):
    runs_df = make_df(
        spark, [{"run_id": 1, "started_at": at("08:00")}], schemas.POLL_RUN
    )
    source = inbox_for(
        partial(layers.stream_responses, read_runs=lambda: runs_df), schemas.RESPONSE
    )
    vehicles_response, routes_response, time_response = (
        {"run_id": 1, "requested_at": at("08:01"), "endpoint": endpoint, "body": "{}"}
        for endpoint in ("getvehicles", "getroutes", "gettime")
    )
    source.deliver(
        vehicles_response,
        vehicles_response,
        routes_response,
        time_response,
        crashing_after=[warehouse.raw_vehicles],
    )
    source.deliver(vehicles_response)
    assert values(warehouse.raw_vehicles.read(), "ingested_at") == [at("08:00")] * 3
    assert values(warehouse.raw_routes.read(), "ingested_at") == [at("08:01")]


def test_processing_time_stream_drops_duplicate_arriving_a_month_later(
    warehouse, inbox_for
):
    source = inbox_for(layers.stream_positions, schemas.ENVELOPE)
    source.put(poll("08:05", entry("A", "08:00", 1)))
    query = source.start(every="200 milliseconds")
    try:
        query.processAllAvailable()
        source.put(poll("02-01 08:05", entry("A", "08:00", 2), entry("A", "07:00", 3)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(values(warehouse.positions.read(), "pattern_dist_ft")) == [1, 3]


def test_older_snapshot_does_not_overwrite_newer_even_if_newer_failed(
    warehouse, inbox_for
):
    source = inbox_for(layers.stream_routes, schemas.ENVELOPE)
    source.deliver(make_envelope("09:00", '{"error": "down"}'))
    source.deliver(make_snapshot("08:00", r9="Old"))
    assert warehouse.routes.read().isEmpty()
    source.deliver(
        make_snapshot("10:00", r9="Lake"),
        make_snapshot("10:00", r9="Tie"),
        crashing_after=[warehouse.routes],
    )
    assert values(warehouse.routes.read(), "route_name") == ["Lake"]


def test_late_reading_updates_two_hours_despite_crash_after_staging(
    spark, warehouse, inbox_for
):
    warehouse.routes.replace(make_df(spark, [route("22", "Main")], schemas.ROUTE))
    source = inbox_for(layers.stream_performance, schemas.ENVELOPE)

    def get_hourly_metrics():
        return values(
            warehouse.performance.read().orderBy("hour"),
            "observation_count",
            "avg_speed_mph",
        )

    source.deliver(poll("09:05", entry("A", "08:53", 0), entry("A", "09:03", 8800)))
    assert get_hourly_metrics() == [(1, None), (1, 10.0)]
    source.deliver(
        poll("11:00", entry("A", "08:58", 2200)), crashing_after=[warehouse.positions]
    )
    assert get_hourly_metrics() == [(2, 5.0), (1, 15.0)]


def test_last_positions_ignore_older_readings_and_break_ties_by_earliest_poll(
    warehouse, inbox_for
):
    source = inbox_for(live.stream_last_positions, schemas.POSITION)
    source.deliver(
        make_reading("A", "08:00", 1),
        *(make_reading(bus, "01-02 08:00", 1, ingested="09:00") for bus in "BC"),
    )
    source.deliver(
        make_reading("A", "01-03 08:00", 2),
        make_reading("B", "01-02 08:00", 2, ingested="08:00"),
        make_reading("C", "07:00", 2),
        make_reading(None, "01-09 08:00", 2),
        crashing_after=[warehouse.last_positions],
    )
    last_positions = values(
        warehouse.last_positions.read(), "vehicle_id", "pattern_dist_ft"
    )
    assert sorted(last_positions) == [("A", 2), ("B", 2), ("C", 1)]


def test_late_readings_retract_alerts_across_midnight(warehouse, inbox_for):
    source = inbox_for(live.stream_delay_alerts, schemas.POSITION)
    source.deliver(
        *(make_reading(bus, "01-02 00:01", delayed=bus < "D") for bus in "ABCDE")
    )
    window_starts = [at("01-01 23:50"), at("01-01 23:55"), at("01-02 00:00")]
    assert (
        sorted(values(warehouse.delay_alerts.read(), "window_start")) == window_starts
    )

    correction = make_reading("D", "01-02 00:01", delayed=True, ingested="05:00")
    source.deliver(
        correction,
        *(make_reading(bus, "01-02 00:02") for bus in "FG"),
        crashing_after=[warehouse.delay_flags],
    )
    assert warehouse.delay_alerts.read().isEmpty()


def test_late_reading_merges_two_sessions_and_is_counted_once_despite_crashes(
    warehouse, inbox_for
):
    source = inbox_for(live.stream_service_sessions, schemas.POSITION)
    source.deliver(
        *(
            make_reading("A", time)
            for time in ("23:30", "23:40", "01-02 00:40", "01-02 01:11")
        )
    )
    assert warehouse.service_sessions.read().count() == 3

    late_readings = (
        make_reading("A", time)
        for time in ("01-02 00:10", "01-02 00:10", "23:35", "23:30")
    )
    source.deliver(
        *late_readings, crashing_after=[warehouse.sightings, warehouse.service_sessions]
    )
    assert sorted(
        values(
            warehouse.service_sessions.read(),
            "session_start",
            "session_end",
            "readings",
        )
    ) == [
        (at("23:30"), at("01-02 00:40"), 5),
        (at("01-02 01:11"), at("01-02 01:11"), 1),
    ]


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [
        (live.stream_delay_alerts, "delay_alerts", 6),
        (live.stream_service_sessions, "service_sessions", 10),
    ],
)
def test_stream_handles_extreme_timestamps(warehouse, inbox_for, job, table, rows):
    times = [
        datetime(1, 1, 1, 12, tzinfo=timezone.utc),
        datetime(9999, 12, 31, 12, tzinfo=timezone.utc),
    ]
    inbox_for(job, schemas.POSITION).deliver(
        *(make_reading(bus, time, delayed=True) for bus in "ABCDE" for time in times)
    )
    assert getattr(warehouse, table).read().count() == rows


def test_replay_emits_each_row_once_and_batches_equal_timestamps_together(spark):
    times = ["08:00"] * 5 + [f"09:{minute:02}" for minute in range(10)] * 2
    batches = []

    def start_query(stream_df, checkpoint):
        return start_foreach_batch(
            stream_df,
            lambda batch_df, _: batches.append(values(batch_df, "ingested_at")),
            checkpoint,
        )

    replay(
        make_df(spark, [make_reading("A", None, ingested=time) for time in times]),
        "ingested_at",
        start_query,
        batches=3,
    )
    assert len(batches) == 3 and sorted(sum(batches, [])) == sorted(map(at, times))
    assert all(
        max(batch) < min(next_batch) for batch, next_batch in zip(batches, batches[1:])
    )


def test_backlog_is_processed_in_size_limited_micro_batches(spark, inbox_for):
    source = inbox_for(None, schemas.POSITION)
    batch_sizes = []
    for bus in "ABC":
        source.put(make_reading(bus, "08:00"))
    stream_df = read_folder_stream(spark, source.files, source.schema, batch_bytes=1)
    start_foreach_batch(
        stream_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        source.checkpoint,
    ).awaitTermination()
    assert batch_sizes == [1, 1, 1]
