"""Materialize intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from routepulse.sources.folders import temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TASK_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="routepulse-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class ObservedMetrics:
    """Aggregate metrics observed while ``rows`` is written, avoiding a second pass over the data."""

    def __init__(self, rows: DataFrame, /, **aggregates: Column):
        self._names = list(aggregates)
        self._observation = Observation()
        self.rows = rows.observe(
            self._observation, *(expr.alias(name) for name, expr in aggregates.items())
        )

    def result(self) -> dict[str, Any]:
        """Return the metrics after an action has run on ``rows``.

        If Spark detects an empty input early, it optimizes away the observation and reports no
        result; every metric is then None.
        """
        try:
            return dict.fromkeys(self._names) | self._observation.get
        except Py4JJavaError as error:
            if error.java_exception.getClass().getName() != "java.lang.AssertionError":
                raise
            return dict.fromkeys(self._names)


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Eagerly checkpoint ``rows``. Returns the checkpointed DataFrame and the observed ``aggregates``."""
    get_checkpoint_dir(rows.sparkSession)
    if not aggregates:
        return rows.checkpoint(), {}
    observed = ObservedMetrics(rows, **aggregates)
    return observed.rows.checkpoint(), observed.result()


def stored(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the checkpoint directory and read the result back.

    Prefer this to a checkpoint for large results: it is compressed and supports column pruning.
    Upstream shuffle files are cleaned up immediately, since nothing will read them again.
    Python stages in the plan use small Arrow batches, because their buffers are allocated off-heap.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, prefix)
    with _override_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"), _override_setting(
        spark, _ARROW_BATCH_SETTING, "4m"
    ):
        rows.write.parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def stored_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as compressed Parquet in the checkpoint directory, deleting the files on exit."""
    spark = rows.sparkSession
    with temporary_folder(spark, get_checkpoint_dir(spark)) as folder:
        rows.write.parquet(folder, "append", compression="zstd")
        yield spark.read.schema(rows.schema).parquet(folder)


def small_shuffle_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily set the AQE advisory partition size to 8 MB, for data that expands greatly when sorted."""
    return _override_setting(spark, _TASK_SIZE_SETTING, "8m")


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. With concurrent threads, only one that changed the value restores it."""
    previous_value = spark.conf.get(name)
    if previous_value == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
