"""Tables partitioned by day, with partition-level reads, overwrites and upserts."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from routepulse.functions.times import date_literal, day_of, days_of_hours, in_hours
from routepulse.operators.joins import join_null_safe
from routepulse.sources.folders import count_data_files, folder_exists, list_folder
from routepulse.sources.scratch import checkpoint_with_metrics
from routepulse.sources.tables import Namespace, Table

Days = Collection[date | None]

_PARTITION_PREFIX = "service_day="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DailyTable(Table):
    """A table partitioned by the date of ``time_column``, so updates rewrite only the affected partitions."""

    partitioning = (StructField("service_day", DateType()),)

    def __init__(
        self, namespace: Namespace, table: str, schema: StructType, time_column: str
    ):
        super().__init__(namespace, table, schema)
        self.time_column = time_column
        self._catalogued_days: set[date | None] = set()

    def exists(self) -> bool:
        """Return whether the table exists.

        A table folder without a saved definition is registered, with the schema inferred from any data files.
        """
        if super().exists():
            return True
        if not folder_exists(self.spark, self.folder):
            return False
        schema = self.schema
        if self.spark.read.load(self.folder, "binaryFile").inputFiles():
            schema = self.spark.read.load(
                self.folder, self.namespace.file_format, mergeSchema=True
            ).schema
        self._define(schema)
        return True

    def days(self) -> set[date | None]:
        """Return the dates of the existing partitions. None represents rows with a null timestamp.

        Partition folders are the source of truth. Any that a failed write left unregistered are added to the catalog.
        """
        if not self.exists():
            return set()
        names = (
            name
            for name in list_folder(self.spark, self._location())
            if name.startswith(_PARTITION_PREFIX)
        )
        values = (name.removeprefix(_PARTITION_PREFIX) for name in names)
        days = {
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in values
        }
        if unregistered := days - self._catalogued_days:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(map(_partition_spec, unregistered))}"
            )
        self._catalogued_days = set(days)
        return days

    def file_counts(self) -> dict[date | None, int]:
        """Count the data files in each non-empty partition. Lists folders sequentially without opening any file."""
        folders = {
            day: f"{self._location()}/{_PARTITION_PREFIX}{day or _NULL_PARTITION}"
            for day in self.days()
        }
        return {
            day: count
            for day, folder in folders.items()
            if (count := count_data_files(self.spark, folder))
        }

    def read_days(self, days: Days) -> DataFrame:
        """Read the given days, pruning all other partitions."""
        return self._visible(self._scan_days(days))

    def read_hours(self, epoch_hours: Collection[int | None]) -> DataFrame:
        """Read the given hours since the epoch, skipping files by their min/max timestamps."""
        return self.read_days(days_of_hours(epoch_hours)).filter(
            in_hours(self.time_column, epoch_hours)
        )

    def read_newest_day(self) -> DataFrame:
        """Read the latest partition, which contains the rows with the latest timestamp."""
        return self.read_days(sorted(self.days() - {None})[-1:])

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table's data and schema, and return the row count. See ``replace_days``."""
        self.create(rows.schema)
        if rows.dtypes != self.read().dtypes:
            rows, _ = checkpoint_with_metrics(rows)
            self.replace_days(self.read().limit(0), self.days())
            self._define(rows.schema)
        return self.replace_days(rows, self.days())

    def replace_days(self, rows: DataFrame, days: Days) -> int:
        """Overwrite the partitions for ``days`` with ``rows`` and return the row count.

        Spark stages the output and swaps the partitions on commit, so ``rows`` may be derived from
        this table, and a failed write leaves the existing data intact.
        """
        return self.replace_days_and_tally(rows, days)["rows"]

    def replace_days_and_tally(
        self, rows: DataFrame, days: Days, **aggregates: Column
    ) -> dict:
        """Like ``replace_days``, but return the ``rows`` count and ``aggregates``, which may use unstored columns."""
        self.create()
        metrics = self._insert(
            self._arrange(rows),
            "dynamic",
            days=collect_distinct_days(self.time_column),
            **aggregates,
        )
        for day in (self.days() & set(days)) - to_day_set(metrics.pop("days")):
            self._empty_day(day)
        return metrics

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        retired: Column,
        **aggregates: Column,
    ) -> dict:
        """Upsert ``rows`` by key, treating rows that match ``retired`` as deletes.

        ``keys`` must include the time column. Only the affected partitions are rewritten.
        Returns ``aggregates`` computed over ``rows``.
        """
        self.create()
        rows, metrics = checkpoint_with_metrics(
            rows, days=collect_distinct_days(self.time_column), **aggregates
        )
        if days := to_day_set(metrics.pop("days")):
            unchanged_df = join_null_safe(
                self.read_days(days), rows.select(*keys), keys, "left_anti"
            )
            self.replace_days(
                unchanged_df.unionByName(
                    rows.filter(~retired).select(*unchanged_df.columns)
                ),
                days,
            )
        return metrics

    def _scan(self) -> DataFrame:
        self.days()
        return super()._scan()

    def _scan_days(self, days: Days) -> DataFrame:
        return self._scan().filter(day_in(F.col("service_day"), days))

    def _register(self, schema: StructType, location: str) -> None:
        super()._register(schema, location)
        self._catalogued_days = set()

    def _arrange(self, rows: DataFrame) -> DataFrame:
        # Rebalancing coalesces small partitions and splits large ones to produce evenly sized files.
        return self._dated(rows).hint("rebalance", "service_day")

    def _dated(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("service_day", day_of(self.time_column))

    def _empty_day(self, day: date | None) -> None:
        schema = self.spark.table(self.name).drop("service_day").schema
        empty_df = self.spark.range(0).select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        self.spark.sql(
            f"INSERT {self._target('static')} {_partition_spec(day)} SELECT * FROM {{rows}}",
            rows=empty_df,
        )
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {_partition_spec(day)}")
        self._catalogued_days.discard(day)


def day_in(day: Column, days: Days) -> Column:
    """Return a null-safe predicate for ``day`` in ``days``. None matches null, and the result is never null."""
    is_listed = day.isin([date_literal(value) for value in days if value is not None])
    return is_listed | day.isNull() if None in days else is_listed & day.isNotNull()


def collect_distinct_days(time_column: Column | str) -> Column:
    """Aggregate the distinct dates of ``time_column`` for ``to_day_set``. The date range bounds the result size."""
    # Wrapped in a struct because collect_set skips nulls.
    return F.collect_set(F.struct(day_of(time_column)))


def to_day_set(collected_days: list | None) -> set[date | None]:
    """Convert the result of ``collect_distinct_days`` to a set."""
    return {day for (day,) in collected_days or ()}


def _partition_spec(day: date | None) -> str:
    return (
        "PARTITION (service_day = NULL)"
        if day is None
        else f"PARTITION (service_day = '{day}')"
    )
