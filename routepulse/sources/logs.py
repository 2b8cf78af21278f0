"""Append-only daily tables that support incremental reads.

Each append tags its rows with a monotonically increasing batch number. A reader tracks the last batch
it processed as a high-water mark, and the table records the latest batch of each partition. Neither
lists past appends, so the cost of an incremental read does not grow with their number.
"""

import time
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from routepulse.functions.times import day_of
from routepulse.operators.dedupe import (
    Reduction,
    repartition_by_key_range,
    pre_reduce_hot_keys,
)
from routepulse.operators.joins import without_stored_keys
from routepulse.operators.skew import lookup_join
from routepulse.sources.daily import (
    DailyTable,
    Days,
    day_in,
    to_day_set,
    collect_distinct_days,
)
from routepulse.sources.folders import read_json, write_json
from routepulse.sources.scratch import checkpoint_with_metrics, new_scratch_path
from routepulse.sources.tables import (
    COMPRESSION_OPTIONS,
    SMALL_ROW_GROUP_OPTIONS,
    validate_name,
)

ROWS_PER_FILE = 500_000
# At a few kilobytes per response body, this many envelopes fill one row group of a raw table.
BULK_ROWS_PER_FILE = 1_000


class LoadIdConflictError(ValueError):
    """Raised when a load id is reused with rows that conflict with those already stored under it."""


class Increment(NamedTuple):
    """An incremental read: its ``rows``, the ``days`` that may contain them, and the next high-water ``mark``."""

    rows: DataFrame
    days: set[date | None]
    mark: int


class LogTable(DailyTable):
    """An append-only daily table written in numbered batches."""

    bookkeeping = (StructField("batch_number", LongType()),)

    def added_since(self, last_batch: int | None) -> Increment:
        """Read the committed batches after ``last_batch``, or all rows if it is None. Older files are skipped."""
        self.finish_rewrite()
        batches = self.note("batches") or {"complete": last_batch or 0, "days": {}}
        if last_batch is None:
            return Increment(self.read(), self.days(), batches["complete"])
        days = {
            day for day in self.days() if batches["days"].get(str(day), 0) > last_batch
        }
        rows = self._scan_days(days).filter(
            F.col("batch_number").between(last_batch + 1, batches["complete"])
        )
        return Increment(self._visible(rows), days, batches["complete"])

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` as one batch and return the row count. New columns are added to the table schema."""
        self._open(rows)
        return self._append_batch(self._arrange(rows), self._days_of(rows))

    def insert_new(
        self, rows: DataFrame, keys: Sequence[str], deduplicate: Reduction | None = None
    ) -> int:
        """Insert the rows whose key is not in the table yet and return their count. Key matching is null-safe.

        ``keys`` must include the time column, so only the affected partitions are scanned. ``rows`` must be
        unique by key unless ``deduplicate`` is given, which reuses the shuffle that lays out the output
        files. In that case ``rows`` is scanned several times and should be read directly from files.
        """
        self._open(rows)
        if deduplicate is None:
            rows = checkpoint_with_metrics(rows)[0]
            deduplicate = lambda df: df
        day_counts = self.rows_by_day(rows)
        row_count = sum(day_counts.values())
        days = set(day_counts)
        rows = pre_reduce_hot_keys(rows, row_count, keys, deduplicate)
        if overlap := days & self.days():
            # Rows for partitions that do not exist yet must be new, so they bypass the anti join.
            in_overlap = day_in(day_of(self.time_column), overlap)
            count = sum(day_counts[day] for day in overlap)
            unmatched_df = without_stored_keys(
                rows.filter(in_overlap), count, self.read_days(overlap), keys
            )
            rows = rows.filter(~in_overlap).unionByName(unmatched_df)
        series_keys = [key for key in keys if key != self.time_column]
        deduped_df = deduplicate(
            repartition_by_key_range(rows, row_count, [self.time_column, *series_keys])
        )
        # Rows in a time series are similar, so clustering them improves compression in files and later shuffles.
        sorted_df = self._dated(deduped_df).sortWithinPartitions(
            "service_day", *series_keys, self.time_column
        )
        return self._append_batch(sorted_df, days)

    def rows_by_day(self, rows: DataFrame) -> dict[date | None, int]:
        """Count ``rows`` per day. The date range bounds the size of the collected result."""
        return dict(rows.groupBy(day_of(self.time_column)).count().collect())

    def rewrite_days(
        self,
        days: Days,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        outdated: Callable[[DataFrame], Days] | None = None,
    ) -> int:
        """Apply ``transform`` to the partitions for ``days``, compact them, and return the rewritten row count.

        ``transform`` must preserve every row and column. The data cannot be recomputed, so it is first
        staged in the checkpoint directory. If the application fails while partitions are being swapped,
        the next append or incremental read completes the rewrite.

        If given, ``outdated`` selects the partitions to overwrite from the staged data; the others keep
        their files. It may use helper columns added by ``transform``, which are not written to the table.
        """
        self.finish_rewrite()
        if not days:
            return 0
        staging_path = new_scratch_path(self.spark, "rewrite")
        file_format = self.namespace.file_format
        transform(self._scan_days(days)).write.save(
            staging_path, file_format, **COMPRESSION_OPTIONS
        )
        if outdated is not None:
            if not (days := outdated(self.spark.read.load(staging_path, file_format))):
                return 0
            write_json(
                self.spark,
                f"{staging_path}/_days.json",
                [day and day.isoformat() for day in days],
            )
        self.set_note("rewrite", staging_path)
        return self.finish_rewrite()

    def finish_rewrite(self) -> int:
        """Complete any pending or interrupted ``rewrite_days`` and return the rewritten row count."""
        staging_path = self.note("rewrite")
        if staging_path is None:
            return 0
        rows = self.spark.read.load(staging_path, self.namespace.file_format)
        if days := read_json(self.spark, f"{staging_path}/_days.json"):
            rows = rows.filter(
                day_in(
                    F.col("service_day"),
                    [day and date.fromisoformat(day) for day in days],
                )
            )
        file_counts_df = rows.groupBy("service_day").agg(
            F.ceil(F.count("*") / ROWS_PER_FILE).alias("_files")
        )
        row_hash = F.xxhash64(*rows.columns)
        compacted_df = (
            lookup_join(
                rows,
                checkpoint_with_metrics(file_counts_df)[0],
                ["service_day"],
                "inner",
                row_hash,
            )
            .repartition("service_day", F.pmod(row_hash, F.col("_files")))
            .sortWithinPartitions("service_day", self.time_column)
        )
        row_count = self._insert(compacted_df, "dynamic")["rows"]
        self.set_note("rewrite", None)
        return row_count

    def files_by_day(self) -> DataFrame:
        """Return the data file count per partition, as columns ``day`` and ``files``."""
        counts = self.file_counts()
        days = pa.array(counts.keys(), pa.date32())
        file_counts = pa.array(counts.values(), pa.int64())
        return self.spark.createDataFrame(pa.table({"day": days, "files": file_counts}))

    def _open(self, rows: DataFrame) -> None:
        self.add_columns(rows.schema)
        self.finish_rewrite()

    def _days_of(self, rows: DataFrame) -> set[date | None]:
        return to_day_set(rows.agg(collect_distinct_days(self.time_column)).first()[0])

    def _append_batch(self, rows: DataFrame, days: set[date | None]) -> int:
        """Append ``rows`` already laid out for writing. ``days`` must cover every existing partition they affect."""
        batches = self.note("batches") or {"complete": 0, "days": {}}
        # Using the wall clock keeps batch numbers increasing even if the batch metadata is lost.
        batch_number = (
            max(time.time_ns(), batches["complete"], *batches["days"].values()) + 1
        )
        if days:
            batches["days"] |= dict.fromkeys(map(str, days), batch_number)
            self.set_note("batches", batches)
        row_count = self._insert(rows.withColumn("batch_number", F.lit(batch_number)))[
            "rows"
        ]
        day_defaults = dict.fromkeys(map(str, self.days()), batch_number)
        self.set_note(
            "batches",
            {"complete": batch_number, "days": day_defaults | batches["days"]},
        )
        return row_count


class LoadTable(LogTable):
    """A log table with no key that allows duplicates, so retries are detected by a caller-supplied load id."""

    bookkeeping = (*LogTable.bookkeeping, StructField("load_id", StringType()))
    write_options = COMPRESSION_OPTIONS | SMALL_ROW_GROUP_OPTIONS

    def append_once(self, rows: DataFrame, load_id: str) -> int:
        """Idempotently append ``rows`` under ``load_id`` and return the number of rows added.

        A retry appends only the missing rows, preserving duplicate counts. If the affected partitions
        contain rows under this load id that are absent from ``rows``, nothing is appended and
        ``LoadIdConflictError`` is raised. Existing rows are never modified.

        A large load whose tasks each hold many rows per day, such as one sorted by time, is written
        without a shuffle. Any other load is first repartitioned by day.
        """
        self._open(rows)
        (days, rows_per_file), load_id_col = self._layout_of(rows), F.lit(
            validate_name(load_id)
        )
        existing_df = (
            self._scan_days(days)
            .filter(F.col("load_id") == load_id_col)
            .select(*rows.columns)
        )
        if days & self.days() and existing_df.count():
            min_missing, max_missing = _missing_copy_range(rows, existing_df)
            if min_missing < 0:
                raise LoadIdConflictError(
                    f"{self.name} holds other rows under the load id {load_id}; choose a new id"
                )
            rows = rows.exceptAll(existing_df) if max_missing else rows.limit(0)
            rows_per_file = 0
        output_df = (
            self._dated(rows)
            if rows_per_file >= BULK_ROWS_PER_FILE
            else self._arrange(rows)
        )
        return self._append_batch(output_df.withColumn("load_id", load_id_col), days)

    def _layout_of(self, rows: DataFrame) -> tuple[set[date | None], float]:
        """Return the distinct days in ``rows`` and the average rows per file if written without a shuffle."""
        task_days_df = rows.select(
            F.spark_partition_id().alias("task"), day_of(self.time_column).alias("day")
        )
        row_counts_df = task_days_df.groupBy("task", "day").count()
        days, rows_per_file = row_counts_df.agg(
            F.collect_set(F.struct("day")), F.avg("count")
        ).first()
        return to_day_set(days), rows_per_file or 0


def _missing_copy_range(rows: DataFrame, existing_df: DataFrame) -> tuple[int, int]:
    """Return the minimum and maximum number of copies of any row that are missing from ``existing_df``.

    A negative value means ``existing_df`` has extra copies. Only row hashes are shuffled.
    """
    # The JSON hash distinguishes which columns are null; the second hash covers the microseconds that JSON drops.
    hashes = [
        F.sha2(F.to_json(F.struct(*rows.columns)), 256).alias("text"),
        F.xxhash64(*rows.columns).alias("bits"),
    ]
    signed_df = rows.select(*hashes, F.lit(1).alias("copies")).union(
        existing_df.select(*hashes, F.lit(-1))
    )
    count_diffs_df = signed_df.groupBy("text", "bits").agg(
        F.sum("copies").alias("copies")
    )
    return tuple(count_diffs_df.agg(F.min("copies"), F.max("copies")).first())
