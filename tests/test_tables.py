"""Tests for table write semantics."""

import os
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from routepulse import schemas
from routepulse.plans.ingest import land_response_files
from routepulse.plans.maintenance import compact_partitions, scrub_access_keys
from routepulse.sources.logs import LogTable, LoadIdConflictError
from routepulse.sources.scratch import get_checkpoint_dir
from routepulse.sources.tables import Table
from routepulse.sources.warehouse import Warehouse
from tests.builders import at, make_envelope, make_df, make_reading, route, values
from tests.faults import InjectedFailure, crash_while_swapping, failing_in_a_task

KEY = schemas.POSITION_KEY


def envelopes(spark, *bodies, time="08:00"):
    return make_df(
        spark, [make_envelope(time, raw_json) for raw_json in bodies], schemas.ENVELOPE
    )


def test_append_once_is_idempotent_per_load_id(spark, warehouse):
    raw_table = warehouse.raw_vehicles
    df = envelopes(spark, "a", "a", "b")
    assert [raw_table.append_once(df, load_id) for load_id in ("007", "007", "7")] == [
        3,
        0,
        3,
    ]
    assert sorted(values(raw_table.read(), "raw_json")) == [*"aaaabb"]


def test_reused_load_id_with_different_rows_conflicts_only_in_same_partition(
    spark, warehouse
):
    raw_table = warehouse.raw_vehicles
    raw_table.append_once(envelopes(spark, "a", "b"), "export")
    for bodies in ("cd", "efg", "a"):
        with pytest.raises(LoadIdConflictError):
            raw_table.append_once(envelopes(spark, *bodies), "export")
    assert (
        raw_table.append_once(envelopes(spark, "c", "d", time="01-02 08:00"), "export")
        == 2
    )
    assert sorted(values(raw_table.read(), "raw_json")) == [*"abcd"]


def test_append_once_completes_partially_committed_load(spark, warehouse):
    raw_table = warehouse.raw_vehicles
    raw_table.create()
    envelopes(spark, "a").withColumn("load_id", F.lit("first")).write.parquet(
        f"{raw_table.folder}/service_day=2024-01-01"
    )
    assert raw_table.append_once(envelopes(spark, "a", "a", "b"), "first") == 2
    assert sorted(values(raw_table.read(), "raw_json")) == ["a", "a", "b"]


def test_incremental_read_returns_each_row_once_despite_truncated_metadata(
    spark, warehouse
):
    raw_table = warehouse.raw_vehicles
    raw_table.append_once(envelopes(spark, "a"), "first")
    initial_read = raw_table.added_since(None)
    raw_table.append_once(envelopes(spark, "b", time="01-02 08:00"), "second")
    assert raw_table.added_since(initial_read.mark).days == {date(2024, 1, 2)}

    # The batch metadata file is intentionally truncated.
    Path(raw_table.folder.removeprefix("file:"), "_notes", "batches.json").write_text(
        '[{"comp'
    )
    assert raw_table.added_since(initial_read.mark).mark == initial_read.mark
    raw_table.append_once(envelopes(spark, "c"), "third")
    incremental_read = raw_table.added_since(initial_read.mark)
    assert sorted(values(incremental_read.rows, "raw_json")) == ["b", "c"]
    assert raw_table.added_since(incremental_read.mark).days == set()


def test_schema_evolution_appends_column_without_rewriting_files(spark, warehouse):
    raw_table = warehouse.raw_vehicles
    raw_table.append_once(envelopes(spark, "old"), "first")
    original_files = set(raw_table.read().inputFiles())
    raw_table.append_once(
        envelopes(spark, "new").select(F.lit("9").alias("asked"), "*"), "second"
    )
    raw_table.append_once(envelopes(spark, "plain"), "third")
    assert raw_table.read().columns == [*schemas.ENVELOPE.fieldNames(), "asked"]
    assert set(values(raw_table.read(), "raw_json", "asked")) == {
        ("old", None),
        ("new", "9"),
        ("plain", None),
    }
    assert original_files < set(raw_table.read().inputFiles())


def test_append_once_rejects_null_raw_json(spark, warehouse):
    with pytest.raises(Exception, match="raw_json must not be null"):
        warehouse.raw_vehicles.append_once(envelopes(spark, "fine", None), "first")
    assert warehouse.raw_vehicles.read().isEmpty()


def test_replace_can_change_schema_and_read_from_target_table(spark, warehouse):
    routes = warehouse.routes
    assert (
        routes.replace(
            make_df(spark, [route("9", "Lake"), route("22", "Main")], schemas.ROUTE)
        )
        == 2
    )
    assert (
        routes.replace(
            routes.read()
            .filter("route_id = '9'")
            .select(F.length("route_name").alias("letters"))
        )
        == 1
    )
    assert routes.read().columns == ["letters"] and values(routes.read()) == [4]


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    warehouse.routes.replace(make_df(spark, [route("9", "Lake")], schemas.ROUTE))
    with pytest.raises(Exception, match="on purpose"):
        warehouse.routes.replace(
            spark.range(1).select(F.raise_error("on purpose").cast("string"))
        )
    assert values(warehouse.routes.read(), "route_name") == ["Lake"]
    with failing_in_a_task(warehouse.routes), pytest.raises(
        Exception, match="on purpose"
    ):
        warehouse.routes.replace(make_df(spark, [route("9", "New")], schemas.ROUTE))
    assert values(warehouse.routes.read(), "route_name") == ["Lake"]


def test_insert_new_preserves_existing_rows_and_matches_null_keys(spark, warehouse):
    first_batch = [
        make_reading("A", "08:00", 1),
        make_reading(None, "08:00", 1),
        make_reading("A", None, 1),
    ]
    second_batch = [{**row, "pattern_dist_ft": 2} for row in first_batch] + [
        make_reading("A", "01-05 08:00", 2)
    ]
    assert [
        warehouse.positions.insert_new(make_df(spark, rows), KEY)
        for rows in (first_batch, second_batch, second_batch)
    ] == [3, 1, 0]
    assert warehouse.positions.days() == {None, date(2024, 1, 1), date(2024, 1, 5)}
    assert sorted(values(warehouse.positions.read(), "pattern_dist_ft")) == [1, 1, 1, 2]


def test_insert_new_deduplicates_against_unregistered_partitions(spark, warehouse):
    table = warehouse.positions
    table.create()
    for day, time in [
        ("2024-01-01", "08:00"),
        ("2024-01-02", "01-02 08:00"),
        ("__HIVE_DEFAULT_PARTITION__", None),
    ]:
        rows = [make_reading("A", time), make_reading("B", time)]
        make_df(spark, rows[:1]).write.parquet(f"{table.folder}/service_day={day}")
        assert table.insert_new(make_df(spark, rows), KEY) == 1
    assert table.read().count() == 6


@pytest.mark.parametrize("session_default", ["static", "dynamic"])
def test_replace_days_overwrites_only_specified_partitions(spark, session_default):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", session_default)
    table = Warehouse.scratch(session).positions
    table.append(
        make_df(
            session,
            [
                make_reading("old", time)
                for time in ("01-01 08:00", "01-02 08:00", "01-03 08:00", None)
            ],
        )
    )

    table.replace_days(
        make_df(session, [make_reading("new", "01-01 09:00")]),
        {date(2024, 1, 1), date(2024, 1, 2), None},
    )
    assert sorted(values(table.read(), *KEY)) == [
        ("new", at("01-01 09:00")),
        ("old", at("01-03 08:00")),
    ]
    table.replace(make_df(session, [make_reading("only", "01-09 09:00")]))
    assert values(table.read(), "vehicle_id") == ["only"]
    table.replace(
        make_df(session, [make_reading("narrow", "01-10 09:00")]).select(*KEY)
    )
    assert values(table.read()) == [("narrow", at("01-10 09:00"))]


def test_compaction_preserves_rows_and_reduces_file_count(spark, warehouse):
    table = warehouse.positions
    for vehicle_id in "ABC":
        table.append(make_df(spark, [make_reading(vehicle_id, "08:00")]))
    assert compact_partitions(table, table.days()) == 3
    (compacted_file,) = table.read().inputFiles()
    assert sorted(values(table.read(), "vehicle_id")) == ["A", "B", "C"]
    assert compact_partitions(table) == 0 and table.read().inputFiles() == [
        compacted_file
    ]


@pytest.mark.parametrize("merge_first", [False, True])
def test_compaction_recovers_from_partition_swap_crash_without_loss_or_duplicates(
    spark, warehouse, merge_first
):
    table = warehouse.positions
    table.append(make_df(spark, [make_reading("A", "08:00"), make_reading("A", None)]))
    watermark = table.added_since(None).mark
    table.append(make_df(spark, [make_reading("B", "08:00"), make_reading("B", None)]))
    with crash_while_swapping(table, "2024-01-01"), pytest.raises(InjectedFailure):
        compact_partitions(table)
    if merge_first:
        assert table.insert_new(make_df(spark, [make_reading("A", "08:00")]), KEY) == 0
    compact_partitions(table)
    assert (
        sorted(values(table.read(), "vehicle_id")) == [*"AABB"]
        and len(table.read().inputFiles()) == 2
    )
    assert values(table.added_since(watermark).rows, "vehicle_id") == ["B", "B"]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_tables_dropped_from_catalog_are_reregistered(spark, tmp_path, file_format):
    schema_names = [f"{layer}_{file_format}" for layer in ("raw", "stage", "gold")]
    warehouse = Warehouse(
        spark, str(tmp_path / "it's here"), "spark_catalog", *schema_names, file_format
    )
    warehouse.raw_vehicles.append_once(
        envelopes(spark, "a").withColumn("asked", F.lit("9")), "007"
    )
    warehouse.positions.append(
        make_df(spark, [make_reading("A", "08:00"), make_reading("B", None)])
    )
    for table in (warehouse.raw_vehicles, warehouse.positions):
        spark.sql(f"DROP TABLE {table.name}")

    assert values(warehouse.raw_vehicles.read(), "raw_json", "asked") == [("a", "9")]
    assert (
        warehouse.positions.insert_new(
            make_df(spark, [make_reading("A", "08:00"), make_reading("B", None)]), KEY
        )
        == 0
    )


def test_data_and_schema_changes_are_visible_across_applications(spark, warehouse):
    # A second schema at the same location simulates the other application's private catalog.
    other_stage = replace(warehouse.stage, schema=f"other_{warehouse.stage.schema}")
    routes = Table(other_stage, "bus_routes", schemas.ROUTE)
    positions = LogTable(
        other_stage, "bus_vehicle_positions", schemas.POSITION, "vehicle_timestamp"
    )
    for name in ("First", "Second", "Third"):
        warehouse.routes.replace(make_df(spark, [route("9", name)], schemas.ROUTE))
        warehouse.positions.append(
            make_df(spark, [make_reading("A", "08:00")]).withColumn(name, F.lit(1))
        )
        assert (
            values(routes.read(), "route_name") == [name]
            and positions.read().columns[-1] == name
        )


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(AnalysisException):
        warehouse.positions.read()


@pytest.mark.parametrize("load_id", ["", "..", "a/b", "it's"])
def test_append_once_rejects_invalid_load_ids(spark, warehouse, load_id):
    with pytest.raises(ValueError):
        warehouse.raw_vehicles.append_once(envelopes(spark, "a"), load_id)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_mode_uses_temp_checkpoint_dir_only_when_unconfigured():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    configured_dir = get_checkpoint_dir(
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
        )
    )
    temp_dir = get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        checkpoint_dirs == [configured_dir, temp_dir]
        and configured_dir == "hdfs:///shared"
        and os.path.isdir(temp_dir)
    )


def test_scrub_access_keys_rewrites_only_affected_partitions(spark, warehouse):
    # The access key is a dummy value.
    raw_table = warehouse.raw_vehicles
    raw_table.append_once(envelopes(spark, "/v2?key=made-up&rt=9", "plain"), "leaky")
    raw_table.append_once(envelopes(spark, "monkey=1", time="01-02 08:00"), "clean")
    warehouse.raw_routes.create()
    clean_files = {
        file for file in raw_table.read().inputFiles() if "2024-01-02" in file
    }

    assert values(scrub_access_keys(warehouse), "table_name", "raw_json") == [
        ("raw_vehicles", "/v2?key=REDACTED&rt=9")
    ]
    assert sorted(values(raw_table.read(), "raw_json")) == [
        "/v2?key=REDACTED&rt=9",
        "monkey=1",
        "plain",
    ]
    assert clean_files and clean_files < set(raw_table.read().inputFiles())
    assert scrub_access_keys(warehouse).isEmpty()


def test_response_files_are_ingested_verbatim(warehouse, tmp_path):
    # The second body is intentionally truncated.
    bodies = ['{\r\n\t"des": "Bahnhofstraße \U0001f68c"\n}\n', '﻿{"cut']
    (tmp_path / "march").mkdir()
    for index, body in enumerate(bodies):
        (tmp_path / "march" / f"20240314T211507.000123Z-{index}.json").write_bytes(
            body.encode()
        )
    assert land_response_files(warehouse, str(tmp_path), "files") == 2
    time = at("03-14 21:15:07.000123")
    assert sorted(values(warehouse.raw_vehicles.read())) == [
        (time, "getvehicles", "200", body) for body in bodies
    ]
