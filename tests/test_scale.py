"""Tests of the executed plan properties that let jobs scale to large or skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse import schemas
from routepulse.analytics.sessions import compute_session_changes
from routepulse.plans.status import read_latest_gold_hour
from routepulse.queries import dashboard, gold, ingest, operations, speeds
from routepulse.sources.feed import read_feed
from routepulse.streaming import live
from routepulse.transforms.positions import first_readings
from routepulse.transforms.speed import with_speed
from tests.builders import at, make_df, make_reading


def execute_and_get_plan_nodes(df: DataFrame) -> list:
    """Execute ``df`` and return the nodes of its final physical plan. A reused exchange is listed once."""
    df.collect()
    nodes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        nodes.append(node)
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return nodes


def get_shuffle_row_counts(steps: list) -> list[int]:
    return [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in steps
        if node.nodeName() == "Exchange"
    ]


@pytest.mark.parametrize(
    "job",
    [
        gold.derive_speed,
        dashboard.network_trend,
        speeds.route_slowdowns,
        operations.trip_summaries,
        operations.standstills,
    ],
    ids=lambda job: job.__name__,
)
def test_readings_are_scanned_once_without_python_udfs(job, spark, small_exports):
    nodes = execute_and_get_plan_nodes(job(spark, small_exports))
    scan_schemas = [
        node.schema().simpleString()
        for node in nodes
        if node.nodeName().startswith("Scan")
    ]
    (readings_schema,) = [schema for schema in scan_schemas if "vehicle_id" in schema]
    assert "block_id" not in readings_schema and "zone" not in readings_schema
    assert not any(
        re.search("Python|Pandas|Cartesian|NestedLoop", node.nodeName())
        for node in nodes
    )


def test_latest_hour_query_does_not_shuffle_full_history(spark, exports):
    total_readings = read_feed(spark, exports, "vehicle_readings").count()
    assert (
        max(
            get_shuffle_row_counts(
                execute_and_get_plan_nodes(dashboard.slowest_routes(spark, exports))
            )
        )
        < total_readings / 25
    )


def test_request_batching_does_not_shuffle(spark, small_exports):
    assert (
        get_shuffle_row_counts(
            execute_and_get_plan_nodes(
                ingest.route_request_batches(spark, small_exports)
            )
        )
        == []
    )


def test_readings_are_deduplicated_map_side_before_shuffle(spark):
    template_df = make_df(spark, [make_reading("hot", "08:00")])
    literal_columns = {
        name: F.lit(value).cast(dtype)
        for (name, dtype), value in zip(template_df.dtypes, template_df.first())
    }
    duplicates_df = spark.range(50_000, numPartitions=4).withColumns(
        {**literal_columns, "pattern_dist_ft": F.col("id") * 1.0}
    )
    assert get_shuffle_row_counts(
        execute_and_get_plan_nodes(first_readings(duplicates_df))
    ) == [4]


def test_skewed_vehicle_key_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    readings_df = session.range(100_000).select(
        F.when(F.col("id") < 10, "quiet").alias("vehicle_id"),
        F.timestamp_seconds(F.col("id") * 60).alias("vehicle_timestamp"),
        (F.col("id") * 88.0).alias("pattern_dist_ft"),
    )
    by_partition = with_speed(readings_df).groupBy(F.spark_partition_id())
    partition_totals = by_partition.agg(
        F.sum("derived_speed_mph").alias("speeds")
    ).collect()
    assert sum(row.speeds for row in partition_totals) == 100_000 - 2
    assert max(row.speeds for row in partition_totals) < 25_000


def test_read_days_prunes_other_partitions(spark, warehouse):
    warehouse.positions.append(
        make_df(spark, [make_reading("A", f"01-0{day} 08:00") for day in range(1, 6)])
    )
    nodes = execute_and_get_plan_nodes(
        warehouse.positions.read_days({at("08:00").date()})
    )
    (scan,) = [node for node in nodes if "Scan" in node.nodeName()]
    assert scan.metrics().apply("numFiles").value() == 1


def get_scanned_file_counts(steps: list) -> list[int]:
    return [
        node.metrics().apply("numFiles").value()
        for node in steps
        if node.nodeName().startswith("Scan parquet")
    ]


def test_read_latest_gold_hour_scans_one_partition(spark, warehouse):
    hourly_rows = [{"hour": at(f"01-0{day} 08:00")} for day in range(1, 6)]
    warehouse.performance.append(
        make_df(spark, [*hourly_rows, {"hour": None}], schemas.ROUTE_PERFORMANCE)
    )
    assert get_scanned_file_counts(
        execute_and_get_plan_nodes(read_latest_gold_hour(warehouse))
    ) == [1]


@pytest.fixture
def fleet(spark):
    """Build five days of hourly readings for 40 delayed buses on 10 routes."""
    times = [f"01-0{day} {hour:02}:30" for day in range(1, 6) for hour in range(24)]
    return make_df(
        spark,
        [
            make_reading(str(bus), time, route=str(bus % 10), delayed=True)
            for bus in range(40)
            for time in times
        ],
    )


def test_late_delay_flag_shuffles_only_affected_route_and_hour(spark, warehouse, fleet):
    flags_table = warehouse.delay_flags
    flags_table.append(fleet.select(*flags_table.schema.fieldNames()))
    checkpoint = flags_table.added_since(None).mark
    flags_table.append(
        make_df(spark, [make_reading("7", "01-03 08:25", route="7")]).select(
            *flags_table.schema.fieldNames()
        )
    )
    nodes = execute_and_get_plan_nodes(
        live.recompute_alert_windows(flags_table, flags_table.added_since(checkpoint))
    )
    # Only five of the route's 480 flags are aggregated. They fall in two slide intervals, covered by four windows.
    assert max(get_shuffle_row_counts(nodes)) == 4


def test_late_reading_shuffles_only_adjacent_sessions(spark, warehouse, fleet):
    live.update_service_sessions(warehouse, fleet, "history")
    sightings_table = warehouse.sightings
    checkpoint = warehouse.sightings.added_since(None).mark
    sightings_table.append(
        make_df(spark, [make_reading("7", "09:00")]).select(*schemas.POSITION_KEY)
    )
    increment = sightings_table.added_since(checkpoint)
    nodes = execute_and_get_plan_nodes(
        compute_session_changes(
            live.find_candidate_sessions(warehouse.service_sessions, increment, 0),
            increment.rows,
            "late",
        )
    )
    assert (
        max(get_shuffle_row_counts(nodes)) == 3
        and max(get_scanned_file_counts(nodes)) == 2
    )
