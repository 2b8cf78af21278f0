"""Tests that incremental batch refreshes match a full rebuild and that interrupted jobs can be rerun."""

import random
import shutil
import uuid
from urllib.parse import urlparse

import pytest

from routepulse import schemas
from routepulse.plans.cycles import run_cycle
from routepulse.plans.dashboard import get_panel_table, publish_dashboard
from routepulse.plans.gold import rebuild_gold, refresh_changed_hours
from routepulse.plans.maintenance import backfill_field, compact_partitions
from routepulse.plans.refresh import catch_up, refresh
from routepulse.plans.sql import run_sql
from routepulse.plans.stage import (
    StagingRules,
    UntypableValuesError,
    stage_new_envelopes,
)
from routepulse.queries import dashboard, gold
from routepulse.queries.inputs import IMPORTABLE_EXPORTS, create_scratch_warehouse
from routepulse.sources.feed import read_feed
from routepulse.sources.warehouse import Warehouse
from routepulse.transforms.performance import compute_route_performance
from tests import awkward_feed
from tests.builders import (
    at,
    body,
    entry,
    make_envelope,
    make_df,
    make_reading,
    make_snapshot,
    values,
)
from tests.compare import assert_same_rows, run_duckdb
from tests.faults import (
    InjectedFailure,
    crash_after_write,
    crash_while_swapping,
    failing_in_a_task,
)


def deliver(warehouse, time, *entries):
    """Append one poll to the raw vehicles table under a unique load ID."""
    envelope_df = make_df(
        warehouse.spark,
        [make_envelope(time, body(vehicle=list(entries)))],
        schemas.ENVELOPE,
    )
    warehouse.raw_vehicles.append_once(envelope_df, uuid.uuid4().hex)


def append_raw_routes(warehouse, envelope):
    envelope_df = make_df(warehouse.spark, [envelope], schemas.ENVELOPE)
    warehouse.raw_routes.append_once(envelope_df, uuid.uuid4().hex)


def assert_gold_matches_full_rebuild(warehouse):
    expected_df = compute_route_performance(
        warehouse.positions.read(), warehouse.routes.read()
    )
    assert_same_rows(warehouse.performance.read(), expected_df)


def get_gold_files_by_partition(warehouse) -> dict[str, str]:
    return {
        file.split("service_day=")[1].split("/")[0]: file
        for file in warehouse.performance.read().inputFiles()
    }


@pytest.fixture(scope="module")
def history(spark):
    """Build a warehouse with two completed refreshes. Bus A has a week-long gap during which bus B reports."""
    warehouse = Warehouse.scratch(spark)
    append_raw_routes(warehouse, make_snapshot("00:00", r22="Main"))
    deliver(
        warehouse,
        "01-09 10:00",
        entry("A", "08:50", 0),
        entry("A", "01-09 09:03", 900_000),
    )
    catch_up(warehouse)
    deliver(
        warehouse,
        "01-09 10:05",
        entry("B", "01-05 12:00", 0),
        entry("B", "01-09 09:30", 500_000),
    )
    catch_up(warehouse)
    return warehouse


@pytest.fixture
def running(history, spark, tmp_path):
    """Copy the files of ``history`` without its catalog entries to simulate a new Spark application."""
    layer_names = [f"{layer}_{uuid.uuid4().hex}" for layer in ("raw", "stage", "gold")]
    for layer, name in zip((history.raw, history.stage, history.gold), layer_names):
        shutil.copytree(urlparse(layer.folder).path, tmp_path / name)
    return Warehouse(spark, str(tmp_path), None, *layer_names)


def test_late_reading_rewrites_only_its_own_and_next_reading_partitions(running):
    files_before = get_gold_files_by_partition(running)
    deliver(
        running,
        "01-09 10:10",
        entry("A", "08:58", 800_000),
        entry("B", "01-05 12:00", 7),
    )
    assert catch_up(running)["stage_positions"] == 1
    assert_gold_matches_full_rebuild(running)
    assert {
        day
        for day, file in get_gold_files_by_partition(running).items()
        if file != files_before[day]
    } == {"2024-01-01", "2024-01-09"}

    files_before = get_gold_files_by_partition(running)
    assert catch_up(running) == {
        "stage_positions": 0,
        "stage_routes": 1,
        "aggregate": 0,
    }
    assert get_gold_files_by_partition(running) == files_before


def refresh_and_get_hours(warehouse) -> set:
    stage_new_envelopes(warehouse)
    return refresh_changed_hours(warehouse).hours


def hours(*times) -> set:
    return {time and int(at(time).timestamp()) // 3600 for time in times}


def test_refresh_recomputes_only_hours_of_inserted_readings_and_successors(running):
    cases = [
        ([entry("A", "08:50", 0), entry("A", "01-09 09:03", 900_000)], hours()),
        ([entry("A", "08:40", 0)], hours("08:00")),
        ([entry("A", "01-04 17:10", 5)], hours("01-04 17:00", "01-09 09:00")),
        (
            [entry("B", "03-01 00:00", 10**9), entry("new", None, 1)],
            hours("03-01 00:00", None),
        ),
        ([entry("A", "03-01 00:59", 10**9)], hours("03-01 00:00")),
    ]
    for entries, expected_hours in cases:
        deliver(running, "01-09 10:00", *entries)
        assert refresh_and_get_hours(running) == expected_hours
    assert_gold_matches_full_rebuild(running)


def test_directly_inserted_positions_propagate_to_gold(running):
    running.positions.insert_new(
        make_df(running.spark, [make_reading("B", "01-06 12:00", 9)]),
        schemas.POSITION_KEY,
    )
    assert refresh_and_get_hours(running) == hours("01-06 12:00", "01-09 09:00")
    assert_gold_matches_full_rebuild(running)


def test_new_application_skips_historical_partitions_after_rebuild(running, tmp_path):
    rebuild_gold(running)
    for table in (
        running.positions,
        running.routes,
        running.performance,
        running.handovers,
    ):
        running.spark.sql(f"DROP TABLE {table.name}")
    # Corrupt the historical partitions so that any attempt to read them fails.
    for file in tmp_path.glob("*/*/service_day=2024-01-*/*.parquet"):
        file.write_bytes(b"not Parquet")

    append_raw_routes(running, make_snapshot("02-01 00:00", r22="Main"))
    deliver(running, "02-01 09:05", entry("A", "02-01 09:03", 900_000 + 23 * 24 * 5280))
    assert catch_up(running) == {
        "stage_positions": 1,
        "stage_routes": 1,
        "aggregate": 1,
    }
    assert values(
        run_sql(running, "SELECT route_name, avg_speed_mph FROM latest_hour")
    ) == [("Main", 1.0)]


def test_failed_rebuild_write_preserves_gold_and_next_run_recovers(running):
    gold_before = running.performance.read().toArrow()
    deliver(running, "01-09 10:10", entry("A", "01-03 08:00", 200_000))
    with failing_in_a_task(running.performance), pytest.raises(
        Exception, match="failed on purpose"
    ):
        catch_up(running, rebuild=True)
    assert_same_rows(running.performance.read(), gold_before)
    catch_up(running)
    assert_gold_matches_full_rebuild(running)


def test_gold_partition_is_recovered_after_interrupted_swap(running):
    deliver(running, "01-09 11:10", entry("A", "01-09 11:00", 990_000))
    with crash_while_swapping(running.performance, "2024-01-09"), pytest.raises(
        InjectedFailure
    ):
        catch_up(running)
    catch_up(running)
    assert_gold_matches_full_rebuild(running)


def test_rebuild_includes_partition_swapped_out_by_interrupted_compaction(running):
    gold_before = running.performance.read().toArrow()
    with crash_while_swapping(running.positions, "2024-01-09"), pytest.raises(
        InjectedFailure
    ):
        compact_partitions(running.positions)
    rebuild_gold(running)
    assert_same_rows(running.performance.read(), gold_before)


def test_new_route_snapshot_updates_historical_names_with_one_row_per_listing(running):
    duplicate_routes = [{"rt": "22", "rtnm": "High"}, {"rt": "22", "rtnm": "High"}]
    append_raw_routes(running, make_envelope("01:00", body(routes=duplicate_routes)))
    catch_up(running)
    assert values(running.performance.read(), "route_name") == ["High"] * 6
    append_raw_routes(running, make_snapshot("02:00", r22="Low"))
    catch_up(running)
    assert values(running.performance.read(), "route_name") == ["Low"] * 3


def test_late_route_snapshot_does_not_overwrite_newer_snapshot(running):
    for time, name in [("09:00", "Newest"), ("08:00", "Late")]:
        append_raw_routes(running, make_snapshot(time, r22=name))
        catch_up(running)
    assert values(running.routes.read(), "route_name") == ["Newest"]


def test_falls_back_to_last_good_route_snapshot_after_multi_day_outage(running):
    for day in range(2, 5):
        append_raw_routes(
            running, make_envelope(f"01-0{day} 00:00", '{"error": "down"}')
        )
    catch_up(running, rules=StagingRules(skip_failed_snapshots=True))
    assert values(running.routes.read(), "route_name") == ["Main"]


def test_incremental_refresh_is_correct_after_rebuild(running):
    deliver(
        running, "01-09 10:10", entry("B", "01-05 13:00", 400_000), entry(None, None, 5)
    )
    catch_up(running, rebuild=True)
    extreme_timestamp_entries = [
        {"vid": "A", "tmstmp": time, "pdist": 1}
        for time in ("00010101 00:00", "99991231 23:59")
    ]
    deliver(
        running,
        "01-02 00:00",
        entry("C", "01-09 09:59", 1),
        entry("C", None, 1),
        *extreme_timestamp_entries,
    )
    catch_up(running)
    assert_gold_matches_full_rebuild(running)


def test_catch_up_recovers_from_crash_after_any_write(running):
    for minute, table in enumerate(
        [running.positions, running.handovers, running.performance]
    ):
        deliver(
            running,
            "01-09 10:10",
            entry("A", f"01-03 08:0{minute}", 200_000 * (minute + 1)),
        )
        with crash_after_write(table), pytest.raises(InjectedFailure):
            catch_up(running)
        catch_up(running)
        assert_gold_matches_full_rebuild(running)


def test_out_of_order_incremental_loads_match_full_rebuild(spark, warehouse):
    envelopes = awkward_feed.tables(seed=2)["raw_vehicles"]
    random.Random(2).shuffle(envelopes)
    append_raw_routes(warehouse, make_snapshot("00:00", r1="Main"))
    for batch_id, batch in enumerate(
        [envelopes[:-12], envelopes[-12:-3], envelopes[-3:]]
    ):
        warehouse.raw_vehicles.append_once(
            make_df(spark, batch, schemas.ENVELOPE), str(batch_id)
        )
        assert catch_up(warehouse)["stage_positions"]
    assert_gold_matches_full_rebuild(warehouse)
    assert (
        sum(values(warehouse.performance.read(), "observation_count"))
        == warehouse.positions.read().count()
    )


def test_refresh_skips_downstream_tasks_on_crash_and_resumes_on_rerun(
    spark, awkward_exports
):
    warehouse = create_scratch_warehouse(spark, awkward_exports, *IMPORTABLE_EXPORTS)
    feed_dfs = [
        read_feed(spark, awkward_exports, table)
        for table in ("api_responses", "poll_runs")
    ]
    for table in (warehouse.raw_vehicles, warehouse.positions):
        with crash_after_write(table), pytest.raises(InjectedFailure):
            refresh(warehouse, *feed_dfs, "nightly")
        assert not warehouse.performance.exists()

    rows_written = refresh(warehouse, *feed_dfs, "nightly")
    assert (
        rows_written["land_vehicles"]
        == rows_written["land_routes"]
        == rows_written["stage_positions"]
        == 0
    )
    assert_same_rows(
        warehouse.raw_vehicles.read(),
        run_duckdb(gold.ALL_VEHICLE_ENVELOPES_SQL, awkward_exports),
    )
    assert_same_rows(
        warehouse.raw_routes.read(),
        run_duckdb(gold.ALL_ROUTE_ENVELOPES_SQL, awkward_exports),
    )
    assert_same_rows(
        warehouse.performance.read(),
        run_duckdb(gold.REFRESHED_GOLD_SQL, awkward_exports),
    )


def test_cycle_is_logged_once_with_change_metrics(spark, running):
    request_metadata = {
        "run_id": 1,
        "requested_at": at("01-09 10:10"),
        "endpoint": "getvehicles",
    }
    responses_df = make_df(
        spark,
        [
            request_metadata
            | {"body": body(vehicle=[entry("C", "01-09 09:40", route="9")])}
        ],
        schemas.RESPONSE,
    )
    runs_df = make_df(spark, [], schemas.POLL_RUN)
    metric_columns = schemas.CYCLE.fieldNames()[2:9]
    assert values(
        run_cycle(running, responses_df, runs_df, "poll"), *metric_columns
    ) == [(1, 1, 4, 1, at("01-09 09:00"), 2, 3)]
    files_before = get_gold_files_by_partition(running)
    assert values(
        run_cycle(running, responses_df, runs_df, "poll"), *metric_columns
    ) == [(0, 0, 4, 0, at("01-09 09:00"), 2, 3)]
    assert get_gold_files_by_partition(running) == files_before and values(
        running.cycle_log.read(), "load_id"
    ) == ["poll"]


def test_backfill_uses_min_string_value_from_original_reading(running):
    entries = [entry("C", "01-09 10:00", load=load) for load in ("LOW", "FULL", 1)] + [
        entry("D", "01-09 10:00", load=2)
    ]
    deliver(running, "01-09 10:10", *entries, entry(None, None, load=""))
    deliver(running, "01-09 10:15", entry("D", "01-09 10:00", load="HALF"))
    catch_up(running)
    assert backfill_field(running, "load", "passenger_load") == 5
    assert backfill_field(running, "load", "passenger_load") == 0

    deliver(running, "01-09 10:20", entry("E", "01-09 10:00"))
    assert catch_up(running)["stage_positions"] == 1
    positions_df = running.positions.read()
    assert (
        positions_df.columns == [*schemas.POSITION.fieldNames(), "passenger_load"]
        and positions_df.count() == 8
    )
    assert set(
        values(
            positions_df.dropna(subset="passenger_load"), "vehicle_id", "passenger_load"
        )
    ) == {("C", "FULL"), (None, "")}


def test_strict_staging_quarantines_invalid_values_and_rejects_batch(warehouse):
    append_raw_routes(warehouse, make_snapshot("00:00", r22="Main"))
    deliver(warehouse, "08:05", entry("A", "08:00"))
    assert catch_up(warehouse, rules=StagingRules(strict=True))["stage_positions"] == 1

    deliver(warehouse, "08:10", entry("A", "08:05"), entry("B", "08:05", lat="n/a"))
    with pytest.raises(UntypableValuesError):
        catch_up(warehouse, rules=StagingRules(strict=True))
    assert values(warehouse.quarantine.read()) == [(at("08:10"), 1, "B", "lat", "n/a")]
    assert warehouse.positions.read().count() == 1


def test_published_panels_match_reference_sql_and_layers_are_queryable(
    spark, awkward_exports
):
    warehouse = create_scratch_warehouse(
        spark, awkward_exports, "vehicle_readings", "stored_routes"
    )
    gold_row_count = rebuild_gold(warehouse)
    assert_same_rows(publish_dashboard(warehouse), publish_dashboard(warehouse))
    sql_by_panel = {
        "network_overview": dashboard.NETWORK_OVERVIEW_SQL,
        "speed_ranking": dashboard.SPEED_RANKING_SQL,
        "most_delayed_routes": dashboard.MOST_DELAYED_ROUTES_SQL,
        "network_trend": dashboard.NETWORK_TREND_SQL,
        "busiest_routes": dashboard.BUSIEST_ROUTES_SQL,
        "speed_heatmap": dashboard.SPEED_HEATMAP_SQL,
    }
    for panel, reference_sql in sql_by_panel.items():
        assert_same_rows(
            get_panel_table(warehouse, panel).read(),
            run_duckdb(reference_sql, awkward_exports),
        )

    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {view}) AS {view}"
        for view in ("positions", "routes", "gold")
    )
    expected = (
        warehouse.positions.read().count(),
        warehouse.routes.read().count(),
        gold_row_count,
    )
    assert values(run_sql(warehouse, f"SELECT {count_subqueries}")) == [expected]
