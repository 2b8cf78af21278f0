"""File-backed catalog tables with write semantics that make every job safe to rerun.

Each table supports one writer at a time. Spark's commit protocol handles executor loss, and
every write here can also be retried after an application failure.
"""

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from routepulse.sources.folders import make_folder, read_json, write_json
from routepulse.sources.scratch import ObservedMetrics

log = logging.getLogger(__name__)

# A row group is the smallest unit a task can read. Small ones suit files that cost far more to process than to scan.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(4 * 2**20)}
# Zstd compresses response bodies to about half their Snappy size. Non-Parquet formats ignore the option.
COMPRESSION_OPTIONS = {"parquet.compression": "zstd"}

_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9_][A-Za-z0-9_.-]*")


def validate_name(name: str) -> str:
    """Validate that ``name`` is safe to use unescaped in SQL and in paths."""
    if not _SAFE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} may hold only letters, digits, '_', '.' and '-'")
    return name


@dataclass(frozen=True)
class Namespace:
    """A catalog schema and the base folder for its new tables."""

    spark: SparkSession
    catalog: str
    schema: str
    folder: str
    file_format: str = "parquet"

    @property
    def name(self) -> str:
        return f"`{validate_name(self.catalog)}`.`{validate_name(self.schema)}`"

    def create(self) -> None:
        """Create the schema if it is missing."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.name} LOCATION {_quote_sql_string(self.folder)}"
        )


class Table:
    """An unpartitioned table. If ``schema`` is omitted, it is taken from the first DataFrame written."""

    # Internal columns that are stored but hidden from readers.
    partitioning: tuple[StructField, ...] = ()
    bookkeeping: tuple[StructField, ...] = ()
    write_options: Mapping[str, str] = COMPRESSION_OPTIONS

    def __init__(
        self, namespace: Namespace, table: str, schema: StructType | None = None
    ):
        self.namespace = namespace
        self.spark = namespace.spark
        self.schema = schema
        self.name = f"{namespace.name}.`{validate_name(table)}`"
        self.folder = f"{namespace.folder}/{table}"
        self._followed_definition: dict | None = None
        self._known_location: str | None = None

    def exists(self) -> bool:
        """Return whether the table exists.

        Spark's default catalog is in-memory and scoped to one application. The saved table definition
        is therefore the source of truth, and the catalog is synced to it without scanning data files.
        """
        definition = self.note("definition")
        is_registered = self.spark.catalog.tableExists(self.name)
        if definition and (
            not is_registered or definition != self._followed_definition
        ):
            schema = StructType.fromJson(definition["schema"])
            subfolder = definition["subfolder"]
            self._known_location = None
            if not is_registered or self.spark.table(self.name).schema != schema:
                self._register(schema, self.folder + subfolder)
            elif not self._location().endswith(subfolder):
                self.spark.sql(
                    f"ALTER TABLE {self.name} SET LOCATION {_quote_sql_string(self.folder + subfolder)}"
                )
                self._known_location = self.folder + subfolder
            self._followed_definition = definition
        return is_registered or definition is not None

    def create(self, schema: StructType | None = None) -> None:
        """Create the table, and its namespace, if missing."""
        if not self.exists():
            self._define(self.schema or schema, "" if self.partitioning else "/a")

    def hidden_columns(self) -> list[str]:
        """Return the names of the internal columns that ``read`` excludes."""
        return [field.name for field in (*self.bookkeeping, *self.partitioning)]

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._visible(self._scan())

    def add_columns(self, schema: StructType) -> None:
        """Create the table if needed and append any missing columns to its schema, without rewriting data."""
        self.create(schema)
        current_schema = self.spark.table(self.name).schema
        new_fields = [
            field
            for field in self._stored_schema(schema)
            if field.name not in current_schema.names
        ]
        if new_fields:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
            self._define(
                StructType([*current_schema, *new_fields]),
                "" if self.partitioning else self._location()[-2:],
            )

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` and return the row count.

        New columns are added to the table schema and read as null for existing rows. A null in a
        non-nullable column fails the write.
        """
        self.add_columns(rows.schema)
        return self._insert(self._arrange(rows))["rows"]

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table's data and schema, and return the row count.

        The table alternates between two folders and switches location only after the write succeeds,
        so ``rows`` may be derived from this table, and a failure leaves the existing data intact.
        """
        self.create(rows.schema)
        inactive_subfolder = "/b" if self._location().endswith("/a") else "/a"
        observed = ObservedMetrics(self._checked(rows), rows=F.count("*"))
        observed.rows.write.save(
            self.folder + inactive_subfolder, self.namespace.file_format, "overwrite"
        )
        self._define(rows.schema, inactive_subfolder)
        return self._written(observed)["rows"]

    def note(self, key: str) -> Any:
        """Read a metadata value, or None if unset. Values live in sidecar files, independent of any catalog."""
        return read_json(self.spark, f"{self.folder}/_notes/{validate_name(key)}.json")

    def set_note(self, key: str, value: Any) -> None:
        """Save a small JSON-serializable metadata value to a sidecar file."""
        write_json(self.spark, f"{self.folder}/_notes/{validate_name(key)}.json", value)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Hook for subclasses to add the partition column and set the file layout before a write."""
        return rows

    def _scan(self) -> DataFrame:
        """Read all stored columns. Refreshes the file listing, since a streaming session may have written new files."""
        if self.exists():
            self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.drop(*self.hidden_columns())

    def _checked(self, rows: DataFrame) -> DataFrame:
        required_columns = [
            field.name for field in self.schema or () if not field.nullable
        ]
        null_checks = {
            name: F.coalesce(name, F.raise_error(f"{name} must not be null"))
            for name in required_columns
        }
        return rows.withColumns(null_checks)

    def _insert(
        self, rows: DataFrame, overwrite: str | None = None, **aggregates: Column
    ) -> dict:
        """Insert write-ready ``rows``, matching columns by name. Returns the ``rows`` count and ``aggregates``."""
        observed = ObservedMetrics(self._checked(rows), rows=F.count("*"), **aggregates)
        provided = set(rows.columns)
        columns = ", ".join(
            f"`{name}`" if name in provided else "NULL"
            for name in self.spark.table(self.name).columns
        )
        rows.sparkSession.sql(
            f"INSERT {self._target(overwrite)} SELECT {columns} FROM {{rows}}",
            rows=observed.rows,
        )
        return self._written(observed)

    def _written(self, observed: ObservedMetrics) -> dict:
        metrics = observed.result()
        metrics["rows"] = metrics["rows"] or 0
        log.info("wrote %d rows to %s", metrics["rows"], self.name)
        return metrics

    def _target(self, overwrite: str | None) -> str:
        """Build the ``INSERT`` target clause for an append, a static overwrite or a dynamic overwrite.

        The partition overwrite mode is set per statement because the session setting is shared across threads.
        """
        options = {
            **self.write_options,
            "partitionOverwriteMode": overwrite or "static",
        }
        pairs = ", ".join(
            f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
            for key, value in options.items()
        )
        return f"{'OVERWRITE' if overwrite else 'INTO'} {self.name} WITH ({pairs})"

    def _stored_schema(self, schema: StructType) -> StructType:
        hidden_columns = self.hidden_columns()
        fields = [
            StructField(field.name, field.dataType)
            for field in schema
            if field.name not in hidden_columns
        ]
        return StructType([*fields, *self.bookkeeping, *self.partitioning]).toNullable()

    def _define(self, schema: StructType, subfolder: str = "") -> None:
        """Save the table's schema and data location, then sync the catalog."""
        self.set_note(
            "definition",
            {"schema": self._stored_schema(schema).jsonValue(), "subfolder": subfolder},
        )
        self.exists()

    def _register(self, schema: StructType, location: str) -> None:
        self.namespace.create()
        make_folder(self.spark, location)
        partition_sql = "".join(
            f" PARTITIONED BY ({field.name})" for field in self.partitioning
        )
        # The table is external, so dropping a stale catalog entry does not delete its files.
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema.toDDL()}) "
            f"USING {validate_name(self.namespace.file_format)}{partition_sql} LOCATION {_quote_sql_string(location)}"
        )
        self._known_location = location

    def _location(self) -> str:
        if self._known_location is None:
            details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
            self._known_location = [
                row.data_type for row in details if row.col_name == "Location"
            ][-1]
        return self._known_location


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
