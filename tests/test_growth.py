"""Tests for shuffle and sort volume, and for result parity of the code paths used on large inputs."""

import random
from datetime import timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from routepulse import schemas
from routepulse.analytics import service, transfers
from routepulse.operators import dedupe, parallelism
from routepulse.plans import maintenance
from routepulse.plans.stage import stage_positions
from routepulse.queries import gold, operations, routes, stage
from routepulse.queries.inputs import create_scratch_warehouse
from routepulse.sources import logs
from routepulse.sources.folders import list_folder
from routepulse.sources.scratch import get_checkpoint_dir
from routepulse.sources.tables import Table
from tests.builders import (
    at,
    body,
    entry,
    make_envelope,
    make_df,
    make_reading,
    values,
    write_exports,
)
from tests.compare import assert_same_rows, run_duckdb
from tests.test_scale import execute_and_get_plan_nodes, get_shuffle_row_counts
from tests.test_tables import envelopes


def max_rows_per_range_task(steps: list) -> float:
    """Return the highest average row count per task among the range-partitioned shuffles."""
    return max(
        get_shuffle_row_counts([node])[0] / node.numPartitions()
        for node in steps
        if node.nodeName() == "Exchange"
        and "rangepartitioning" in node.outputPartitioning().toString()
    )


def rows_per_block_task(steps: list) -> float:
    """Return the average row count per task for the time-block window, after Spark coalesces partitions."""
    (node,) = [
        node
        for node in steps
        if node.nodeName() == "Window" and "_block" in node.partitionSpec().toString()
    ]
    num_tasks = node.execute().getNumPartitions()
    while node.nodeName() != "ShuffleQueryStage":
        node = node.children().head()
    return get_shuffle_row_counts([node.plan()])[0] / num_tasks


@pytest.fixture
def inserts(monkeypatch):
    """Capture the executed plan nodes for each table insert."""
    plans, original_insert = [], Table._insert

    def insert_spy(table, df, *args, **kwargs):
        plans.append(execute_and_get_plan_nodes(df))
        return original_insert(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "_insert", insert_spy)
    return plans


@pytest.fixture
def many_readings(tmp_path, monkeypatch):
    """Write a single-split export sized for eight tasks: 4,000 positions and 4,000 readings with null keys."""
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 1_000)
    times = [at("00:00") + timedelta(minutes=10 * step) for step in range(400)]
    rows = [
        make_reading(
            str(bus),
            time,
            900 * step,
            str(step // 7 % 3),
            step % 3 == bus % 3,
            trip_id=str(step // 7),
        )
        for step, time in enumerate(times)
        for bus in range(10)
    ]
    return write_exports(
        tmp_path,
        vehicle_readings=rows
        + [make_reading(None, None, -feet) for feet in range(4_000)],
    )


def test_busy_hub_connections_are_aggregated_before_shuffle(spark):
    hub_df = spark.range(6_000).select(
        (F.col("id") % 30).cast("string").alias("vehicle_id"),
        (F.col("id") % 30).cast("string").alias("route"),
        F.timestamp_seconds(F.floor(F.col("id") / 30) * 300).alias("vehicle_timestamp"),
        F.lit(41.9).alias("latitude"),
        F.lit(-87.6).alias("longitude"),
    )
    waits_df = transfers.transfer_waits(hub_df)
    num_connections = 6_000 * 29
    assert (
        sum(get_shuffle_row_counts(execute_and_get_plan_nodes(waits_df)))
        < num_connections / 5
    )
    assert [row[2:] for row in waits_df.collect()] == [(200, 0, 0)] * (30 * 29)


def test_transfers_are_found_across_tiles_and_batches(spark, tmp_path, monkeypatch):
    sizes = {
        "_TILE_WIDTH": 3,
        "_TILE_LENGTH": 2,
        "_RIDERS_AT_ONCE": 50,
        "_PAIRS_AT_ONCE": 64,
        "_WAITS_AT_ONCE": 40,
    }
    for name, size in sizes.items():
        monkeypatch.setattr(transfers, name, size)
    rng = random.Random(1)
    rows = [
        make_reading(
            str(rng.randrange(12)),
            at("22:00") + timedelta(hours=rng.uniform(0, 4)),
            route=str(rng.randrange(9)),
            latitude=rng.uniform(41.9, 41.92),
            longitude=rng.uniform(-87.62, -87.6),
        )
        for _ in range(1_500)
    ]
    data_dir = write_exports(tmp_path, vehicle_readings=rows)
    assert_same_rows(
        routes.route_transfer_waits(spark, data_dir),
        run_duckdb(routes.TRANSFER_WAITS_SQL, data_dir),
    )


def test_replaying_completed_load_does_not_shuffle_payloads(spark, warehouse, inserts):
    raw_table = warehouse.raw_vehicles
    df = envelopes(spark, "a", "a", "b")
    assert [raw_table.append_once(df, "first") for _ in range(2)] == [3, 0]
    assert (
        "Union" not in inserts[-1][0].toString()
        and get_shuffle_row_counts(inserts[-1]) == []
    )
    with pytest.raises(logs.LoadIdConflictError):
        raw_table.append_once(
            envelopes(spark, "a", "a", "b", time="08:00:00.000001"), "first"
        )


def test_deduplication_and_write_layout_share_one_shuffle_without_skew(
    spark, many_readings, inserts
):
    positions = create_scratch_warehouse(
        spark, many_readings, "vehicle_readings"
    ).positions
    assert sorted(get_shuffle_row_counts(inserts[-1])) == [1, 4_001]
    assert values(positions.read_days([None]), "pattern_dist_ft") == [-3_999]


def test_staging_leaves_no_checkpoint_files(spark, warehouse):
    polls = [
        make_envelope(f"08:0{feet}", body(vehicle=[entry("A", "08:00", feet)]))
        for feet in (2, 1)
    ]
    initial_entries = set(list_folder(spark, get_checkpoint_dir(spark)))
    assert stage_positions(warehouse, make_df(spark, polls, schemas.ENVELOPE)) == 1
    assert values(warehouse.positions.read(), "pattern_dist_ft") == [1]
    assert set(list_folder(spark, get_checkpoint_dir(spark))) - initial_entries <= {
        warehouse.root.rpartition("/")[2]
    }


def test_backfill_scans_positions_once_and_overwrites_only_changed_partitions(
    spark, warehouse
):
    positions = warehouse.positions

    def ingest_and_backfill(day):
        entries = [
            entry("A", f"01-0{day} 08:00", lat="-0.0", load=load)
            for load in ("LOW", "HALF")
        ]
        warehouse.raw_vehicles.append_once(
            envelopes(spark, body(vehicle=entries)), f"day-{day}"
        )
        stage_positions(warehouse)
        with patch.object(
            positions, "_scan_days", wraps=positions._scan_days
        ) as scan_spy:
            assert maintenance.backfill_field(warehouse, "load", "value") == 1
        assert scan_spy.call_count == 1
        return set(positions.read().inputFiles())

    assert ingest_and_backfill(1) < ingest_and_backfill(2)
    assert repr(values(positions.read(), "latitude", "value")) == repr(
        [(-0.0, "HALF")] * 2
    )


def test_bunching_uses_one_shuffle(spark):
    buses_df = make_df(
        spark,
        [
            make_reading(str(bus), "08:00", 500 * bus**2, destination="North")
            for bus in (1, 2, 3)
        ],
    )
    bunching_df = service.bunching(buses_df, within_ft=2_000)
    assert get_shuffle_row_counts(execute_and_get_plan_nodes(bunching_df)) == [3]
    assert values(bunching_df) == [("22", at("08:00"), 2, 1, 1_500)]


def test_merge_clusters_readings_by_vehicle(spark, warehouse):
    df = make_df(
        spark, [make_reading(bus, time) for time in ("08:00", "08:05") for bus in "AB"]
    )
    warehouse.positions.insert_new(df, schemas.POSITION_KEY)
    assert values(warehouse.positions.read(), "vehicle_id") == [*"AABB"]


@pytest.mark.parametrize(
    ("day", "shuffled"), [("id div 1500", []), ("id % 4", [6_000])]
)
def test_bulk_load_shuffles_only_when_input_partitions_mix_days(
    spark, warehouse, inserts, day, shuffled
):
    df = spark.range(6_000, numPartitions=4).select(
        F.timestamp_seconds(F.expr(day) * 86_400).alias("ingested_at"),
        F.lit(schemas.VEHICLES_ENDPOINT).alias("endpoint"),
        F.col("id").cast("string").alias("raw_json"),
    )
    assert warehouse.raw_vehicles.append_once(df, "bulk") == 6_000
    assert get_shuffle_row_counts(inserts[-1]) == shuffled
    assert len(warehouse.raw_vehicles.read().inputFiles()) == 4


def test_envelopes_and_positions_use_zstd_compression(spark, warehouse):
    warehouse.raw_vehicles.append_once(
        envelopes(spark, body(vehicle=[entry("A", "08:00")])), "first"
    )
    stage_positions(warehouse)
    for table in (warehouse.raw_vehicles, warehouse.positions):
        (file,) = table.read().inputFiles()
        assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_large_input_is_deduplicated_in_bounded_partitions(spark, many_readings):
    positions_df = stage.dedupe_positions(spark, many_readings)
    assert (
        max(values(positions_df.groupBy(F.spark_partition_id()).count(), "count"))
        <= 1_000
    )
    assert_same_rows(positions_df, run_duckdb(stage.POSITIONS_SQL, many_readings))


def test_key_lookup_is_limited_to_readings_in_existing_partitions(spark, warehouse):
    warehouse.positions.append(make_df(spark, [make_reading("A", "08:00")]))
    df = make_df(
        spark,
        [make_reading("A", time) for time in ("08:00", "09:00", "01-02 08:00", None)],
    )
    with patch.object(
        logs, "without_stored_keys", wraps=logs.without_stored_keys
    ) as anti_join_spy:
        assert warehouse.positions.insert_new(df, schemas.POSITION_KEY) == 3
    assert anti_join_spy.call_args.args[0].count() == 2


def test_gold_build_writes_readings_in_bounded_partitions(
    spark, many_readings, inserts
):
    gold_df = gold.gold_route_performance(spark, many_readings)
    assert max_rows_per_range_task(inserts[0]) <= 1_000
    assert_same_rows(gold_df, run_duckdb(gold.ROUTE_PERFORMANCE_SQL, many_readings))


def test_compaction_reads_small_files_once_and_skips_compacted_partitions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(maintenance, "_MANY_FILES", 2)
    table = warehouse.positions
    for bus in "ABC":
        table.append(
            make_df(spark, [make_reading(bus, "08:00"), make_reading(bus, None)])
        )
    original_files = set(table.read().inputFiles())
    with patch.object(maintenance, "ROWS_PER_FILE", 1):
        assert (
            maintenance.compact_partitions(table) == 0
            and set(table.read().inputFiles()) == original_files
        )
    with patch.object(table, "rows_by_day", wraps=table.rows_by_day) as count_spy:
        assert maintenance.compact_partitions(table) == 6
    pre_copy_df, copied_df = (call.args[0] for call in count_spy.call_args_list)
    assert pre_copy_df.isEmpty() and original_files.isdisjoint(copied_df.inputFiles())
    assert set(values(table.files_by_day())) == {(at("08:00").date(), 1), (None, 1)}


def test_delay_carryover_spans_partition_boundaries(spark, many_readings):
    carryover_df = operations.delay_carryover(spark, many_readings)
    assert max_rows_per_range_task(execute_and_get_plan_nodes(carryover_df)) <= 1_000
    assert_same_rows(
        carryover_df, run_duckdb(operations.DELAY_CARRYOVER_SQL, many_readings)
    )


def test_gold_build_derives_speeds_in_bounded_partitions(spark, many_readings, inserts):
    gold.gold_route_performance(spark, many_readings)
    (plan_nodes,) = [
        nodes
        for nodes in inserts
        if "avg_speed_mph" in nodes[0].schema().simpleString()
    ]
    assert rows_per_block_task(plan_nodes) <= 1_000


@pytest.mark.parametrize("folder", ["plain", "día 1+2 100%25", "[a]{b,c}"])
def test_row_count_estimate_does_not_evaluate_parquet_query(spark, tmp_path, folder):
    spark.range(30, numPartitions=3).write.parquet(str(tmp_path / folder))
    failing_df = spark.read.parquet(f"{tmp_path}/*").filter(
        F.assert_true(F.col("id") < 0).isNull()
    )
    assert parallelism.estimate_row_count(failing_df) == 30


def test_row_count_estimate_falls_back_to_count_for_other_sources(spark, tmp_path):
    spark.range(30).write.orc(folder := str(tmp_path / "rows"))
    assert [
        parallelism.estimate_row_count(df)
        for df in (spark.read.orc(folder), spark.range(7))
    ] == [30, 7]


def test_turnarounds_are_detected_in_bounded_partitions(spark, many_readings):
    assert (
        rows_per_block_task(
            execute_and_get_plan_nodes(operations.delay_carryover(spark, many_readings))
        )
        <= 1_000
    )
