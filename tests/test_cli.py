"""End-to-end CLI tests, from loading exports to publishing tables."""

import json

import pytest

from routepulse import cli
from routepulse.queries import gold, operations, stage
from routepulse.sources.logs import LoadIdConflictError
from tests.builders import make_envelope, values, write_exports
from tests.compare import assert_same_rows, run_duckdb


@pytest.fixture
def run(spark, warehouse, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    schema_args = [
        f"--{layer}-schema={getattr(warehouse, layer).schema}"
        for layer in ("raw", "stage", "gold")
    ]

    def run_command(*args: str) -> str:
        cli.main(
            [*args, f"--root={warehouse.root}", "--catalog=spark_catalog", *schema_args]
        )
        return capsys.readouterr().out

    return run_command


def test_import_refresh_and_report(run, warehouse, small_exports):
    run("import", small_exports)
    rows_written = json.loads(run("refresh", small_exports, "first"))
    expected = run_duckdb(gold.REFRESHED_GOLD_SQL, small_exports)
    assert_same_rows(warehouse.performance.read(), expected)
    assert rows_written["aggregate"] == expected.num_rows
    assert f"{expected.num_rows}|" in run("sql", "SELECT count(*) FROM gold")
    assert "speed_heatmap" in run("dashboard")
    assert "most_delayed_routes" in run("status")
    assert "bunched_pct" in run("scorecard")


def test_report_on_warehouse_tables_includes_refreshed_data(
    run, spark, small_exports, tmp_path
):
    run("import", small_exports)
    run("run", "trip_summaries", f"--output={tmp_path}/before")
    assert "gold_rows_changed" in run("cycle", small_exports, "first")
    run("run", "trip_summaries", f"--output={tmp_path}/after")
    before_df, after_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("before", "after")
    )
    assert_same_rows(
        before_df, run_duckdb(operations.TRIP_SUMMARIES_SQL, small_exports)
    )
    assert max(values(after_df, "trip_end")) > max(values(before_df, "trip_end"))
    with pytest.raises(ValueError, match="does not keep poll_runs"):
        run("run", "resolve_route_ids")


def test_second_export_of_equal_size_requires_distinct_load_id(
    run, warehouse, tmp_path_factory
):
    first_export, second_export = (
        write_exports(
            tmp_path_factory.mktemp(payload),
            raw_vehicles=[make_envelope("08:00", payload)],
        )
        for payload in "ab"
    )
    run("import", first_export)
    with pytest.raises(LoadIdConflictError):
        run("import", second_export)
    run("import", second_export, "--load-id=second")
    assert sorted(values(warehouse.raw_vehicles.read(), "raw_json")) == ["a", "b"]


def test_stream_reads_from_raw_table(run, warehouse, small_exports, tmp_path):
    run("import", small_exports, "--tables", "raw_vehicles")
    run("stream", "positions", f"{warehouse.raw.folder}/bus_vehicles", str(tmp_path))
    run("compact", "2024-03-11")
    assert_same_rows(
        warehouse.positions.read(),
        run_duckdb(stage.STAGED_POSITIONS_SQL, small_exports),
    )


def test_builtin_report_writes_output_and_rejects_existing_path(
    run, spark, small_exports, tmp_path
):
    args = ("run", "route_listing", small_exports, f"--output={tmp_path}/listing")
    run(*args)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/listing"),
        run_duckdb(stage.ROUTE_LISTING_SQL, small_exports),
    )
    with pytest.raises(Exception, match="already exists"):
        run(*args)
