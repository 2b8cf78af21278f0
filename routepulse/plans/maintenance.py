"""Table maintenance jobs. Each is idempotent and rewrites only the daily partitions that need it."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routepulse import schemas
from routepulse.functions.payloads import redact_keys
from routepulse.operators.parallelism import run_concurrently, repartition_small_scan
from routepulse.sources.daily import Days, to_day_set, collect_distinct_days
from routepulse.sources.logs import ROWS_PER_FILE, LogTable
from routepulse.sources.scratch import checkpoint_with_metrics, stored_meanwhile
from routepulse.sources.warehouse import Warehouse
from routepulse.transforms.positions import extract_undeclared_field, with_field_value

# A daily partition with more files than this almost always needs compaction.
_MANY_FILES = 64


def scrub_access_keys(warehouse: Warehouse) -> DataFrame:
    """Redact access keys in both raw tables and return the changed envelopes in their redacted form.

    The keys are never written to intermediate storage.
    """
    tables = {
        "raw_vehicles": warehouse.raw_vehicles,
        "raw_routes": warehouse.raw_routes,
    }
    vehicles, routes = run_concurrently(
        warehouse.spark,
        lambda name: _scrub_table(tables[name]).select(
            F.lit(name).alias("table_name"), "*"
        ),
        tables,
    )
    return vehicles.unionByName(routes, allowMissingColumns=True)


def compact_partitions(table: LogTable, days: Days | None = None) -> int:
    """Compact the partitions in ``days`` (default: all) that have more files than their row count requires.

    Returns the number of rows rewritten. Merging every five minutes leaves hundreds of small files per day.
    Opening them dominates the cost, so rows in such partitions are counted from the copy that compaction makes anyway.
    """
    recovered_count = table.finish_rewrite()
    file_counts = {
        day: count
        for day, count in table.file_counts().items()
        if count > 1 and (days is None or day in days)
    }

    def find_fragmented_days(df: DataFrame) -> Days:
        target_counts = {
            day: math.ceil(row_count / ROWS_PER_FILE)
            for day, row_count in table.rows_by_day(df).items()
        }
        return {
            day
            for day in file_counts.keys() & target_counts
            if file_counts[day] > target_counts[day]
        }

    candidate_days = {day for day, count in file_counts.items() if count > _MANY_FILES}
    fragmented_days = find_fragmented_days(
        table.read_days(file_counts.keys() - candidate_days)
    )
    return recovered_count + table.rewrite_days(
        candidate_days.union(fragmented_days), outdated=find_fragmented_days
    )


def backfill_field(
    warehouse: Warehouse, field: str, column: str, source_zone: str | None = None
) -> int:
    """Backfill ``column`` in the positions table from the feed's undeclared string ``field``.

    Returns the number of rows rewritten. Each position takes the minimum value among the raw readings that
    match it on every declared column. Positions merged later have a null value until the backfill is rerun.
    """
    positions = warehouse.positions
    declared_cols = schemas.POSITION.fieldNames()
    if not column.isidentifier() or column.lower() in (
        *declared_cols,
        *positions.hidden_columns(),
    ):
        raise ValueError(f"{column!r} cannot be the name of a new position column")
    positions.finish_rewrite()
    positions.add_columns(StructType().add(column, "string"))
    raw_values = extract_undeclared_field(
        repartition_small_scan(warehouse.raw_vehicles.read()), field, source_zone
    )
    new_value = F.coalesce("_value", column)
    updates = {column: new_value, "_changed": ~new_value.eqNullSafe(F.col(column))}
    with stored_meanwhile(raw_values) as values:
        return positions.rewrite_days(
            positions.rows_by_day(values),
            lambda df: with_field_value(df, values, "_value")
            .withColumns(updates)
            .drop("_value"),
            outdated=lambda df: positions.rows_by_day(df.filter("_changed")),
        )


def _scrub_table(table: LogTable) -> DataFrame:
    table.finish_rewrite()
    redacted_json = redact_keys(F.col("raw_json"))
    unredacted = table.read().filter(redacted_json != F.col("raw_json"))
    redacted, metrics = checkpoint_with_metrics(
        unredacted.withColumn("raw_json", redacted_json),
        days=collect_distinct_days("ingested_at"),
    )
    table.rewrite_days(
        to_day_set(metrics["days"]), lambda df: df.withColumn("raw_json", redacted_json)
    )
    return redacted
