"""Command-line interface with one subcommand per job."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routepulse import queries, schemas
from routepulse.plans import maintenance
from routepulse.plans.cycles import run_cycle
from routepulse.plans.dashboard import publish_dashboard, publish_scorecard
from routepulse.plans.ingest import land_response_files
from routepulse.plans.refresh import catch_up, refresh
from routepulse.plans.sql import run_sql
from routepulse.plans.stage import StagingRules
from routepulse.plans.status import build_layer_reports
from routepulse.queries.inputs import EXPORT_LOAD_ID, IMPORTABLE_EXPORTS, import_exports
from routepulse.session import build_session
from routepulse.sources.feed import read_feed
from routepulse.sources.warehouse import Warehouse
from routepulse.streaming import layers, live
from routepulse.streaming.runner import POLL_INTERVAL, read_folder_stream

# Maps each stream name to its start function and input schema.
STREAMS = {
    "responses": (layers.stream_responses, schemas.RESPONSE),
    "positions": (layers.stream_positions, schemas.ENVELOPE),
    "routes": (layers.stream_routes, schemas.ENVELOPE),
    "performance": (layers.stream_performance, schemas.ENVELOPE),
    "last-positions": (live.stream_last_positions, schemas.POSITION),
    "delay-alerts": (live.stream_delay_alerts, schemas.POSITION),
    "service-sessions": (live.stream_service_sessions, schemas.POSITION),
}

# Tables that accumulate small files, one per poll.
COMPACTABLE_TABLES = (
    "positions",
    "raw_vehicles",
    "raw_routes",
    "delay_flags",
    "sightings",
    "cycle_log",
)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public jobs and reports in the ``queries`` package, keyed by name."""
    queries_by_name = {}
    for _, module_name, _ in pkgutil.iter_modules(queries.__path__):
        if module_name not in ("inputs", "shared_sql"):
            module = importlib.import_module(f"{queries.__name__}.{module_name}")
            for function_name, function in inspect.getmembers(
                module, inspect.isfunction
            ):
                if (
                    function.__module__ == module.__name__
                    and not function_name.startswith("_")
                ):
                    queries_by_name[function_name] = function
    return queries_by_name


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print or write its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("routepulse").setLevel(logging.INFO)
    warehouse = Warehouse(
        build_session(),
        args.root,
        args.catalog,
        args.raw_schema,
        args.stage_schema,
        args.gold_schema,
        args.format,
    )
    result = args.job(warehouse, args)
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.rows, truncate=60)
    elif result is not None:
        print(json.dumps(result))


def _import(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Bootstrap the warehouse from exported tables."""
    import_exports(warehouse, args.exports, *args.tables, load_id=args.load_id)


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> dict[str, int]:
    """Ingest captured responses and process them through to the gold layer."""
    return refresh(
        warehouse,
        *_read_captured_feeds(warehouse, args),
        args.load_id,
        args.rebuild,
        _build_staging_rules(args),
    )


def _cycle(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Refresh from a single poll and log the changes and network counters."""
    return run_cycle(
        warehouse,
        *_read_captured_feeds(warehouse, args),
        args.load_id,
        _build_staging_rules(args),
    )


def _land_files(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Ingest a directory containing one vehicle response per file."""
    return land_response_files(warehouse, args.folder, args.load_id)


def _catch_up(warehouse: Warehouse, args: argparse.Namespace) -> dict[str, int]:
    """Process previously ingested data through to the gold layer."""
    return catch_up(warehouse, args.rebuild, _build_staging_rules(args))


def _dashboard(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Publish the six dashboard datasets."""
    return publish_dashboard(warehouse)


def _scorecard(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Publish each route's daily service report."""
    return publish_scorecard(warehouse)


def _status(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show a status summary for each layer."""
    for name, report in build_layer_reports(warehouse).items():
        print(name)
        report.show(args.rows, truncate=60)


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement against the positions, routes, gold and latest_hour views."""
    return run_sql(warehouse, args.statement)


def _scrub_keys(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Remove leaked access keys from the raw tables."""
    return maintenance.scrub_access_keys(warehouse)


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Compact small files in the given date partitions, or in all partitions by default."""
    return maintenance.compact_partitions(
        getattr(warehouse, args.table), args.days or None
    )


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Add a feed field to the positions table as a string column, backfilled from raw responses."""
    return maintenance.backfill_field(
        warehouse, args.field, args.column, args.source_zone
    )


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Update tables incrementally as Parquet files arrive in a directory."""
    start_stream, schema = STREAMS[args.name]
    if args.name == "responses":
        if not args.exports:
            raise SystemExit(
                "The responses stream needs --exports, the folder that holds poll_runs.parquet"
            )
        start_stream = partial(
            start_stream,
            read_runs=lambda: read_feed(warehouse.spark, args.exports, "poll_runs"),
        )
    input_stream = read_folder_stream(
        warehouse.spark, args.inbox, schema, args.batch_bytes
    )
    start_stream(
        warehouse, input_stream, args.checkpoint, args.every
    ).awaitTermination()


def _run(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Run a built-in job or report against the warehouse tables or a directory of exports."""
    return get_builtin_queries()[args.name](warehouse.spark, args.exports or warehouse)


def _read_captured_feeds(
    warehouse: Warehouse, args: argparse.Namespace
) -> list[DataFrame]:
    return [
        read_feed(warehouse.spark, args.exports, table)
        for table in ("api_responses", "poll_runs")
    ]


def _build_staging_rules(args: argparse.Namespace) -> StagingRules:
    return StagingRules(args.strict, args.source_zone, args.skip_failed_snapshots)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--root", help="folder for new tables (default: Spark's warehouse folder)"
    )
    common_parser.add_argument(
        "--catalog", help="default: the session's current catalog"
    )
    for layer in ("raw", "stage", "gold"):
        common_parser.add_argument(f"--{layer}-schema", default=layer)
    common_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc"], help="of new tables"
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to print"
    )
    common_parser.add_argument(
        "--output",
        help="a new folder for the whole result, as Parquet, instead of printing it",
    )

    parser = argparse.ArgumentParser(prog="routepulse")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    import_parser = add_command("import", _import, "exports")
    import_parser.add_argument(
        "--tables", nargs="+", choices=IMPORTABLE_EXPORTS, default=IMPORTABLE_EXPORTS
    )
    import_parser.add_argument(
        "--load-id",
        default=EXPORT_LOAD_ID,
        help="a new name for each further set of exports",
    )
    refresh_parsers = [
        add_command("refresh", _refresh, "exports", "load_id"),
        add_command("catch-up", _catch_up),
    ]
    for job_parser in refresh_parsers:
        job_parser.add_argument(
            "--rebuild", action="store_true", help="replace the whole gold table"
        )
    for job_parser in (
        *refresh_parsers,
        add_command("cycle", _cycle, "exports", "load_id"),
    ):
        job_parser.add_argument(
            "--strict",
            action="store_true",
            help="refuse to stage if any value cannot be typed",
        )
        job_parser.add_argument(
            "--source-zone",
            help="store reading times as instants, read in this time zone",
        )
        job_parser.add_argument(
            "--skip-failed-snapshots",
            action="store_true",
            help="keep routes through a feed outage",
        )
    add_command("land-files", _land_files, "folder", "load_id")
    add_command("dashboard", _dashboard)
    add_command("scorecard", _scorecard)
    add_command("status", _status)
    add_command("sql", _sql, "statement")
    add_command("scrub-keys", _scrub_keys)
    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("days", nargs="*", type=date.fromisoformat)
    compact_parser.add_argument(
        "--table", default="positions", choices=COMPACTABLE_TABLES
    )
    add_command("backfill", _backfill, "field", "column").add_argument(
        "--source-zone", help="as given when staging"
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("inbox")
    stream_parser.add_argument("checkpoint")
    stream_parser.add_argument(
        "--every",
        nargs="?",
        const=POLL_INTERVAL,
        help="keep running at this interval, not until drained",
    )
    stream_parser.add_argument(
        "--batch-bytes",
        type=int,
        help="work off a backlog in batches of about this size",
    )
    stream_parser.add_argument(
        "--exports", help="for responses: the folder that holds poll_runs.parquet"
    )

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "name",
        choices=sorted(get_builtin_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    run_parser.add_argument("exports", nargs="?")
    return parser
