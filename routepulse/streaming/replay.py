"""Replay historical data through a streaming job to backfill its tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routepulse.sources.scratch import new_scratch_path
from routepulse.sources.tables import SMALL_ROW_GROUP_OPTIONS
from routepulse.streaming.runner import read_folder_stream


def replay(
    history: DataFrame,
    arrival_time_col: str,
    start_job: Callable[[DataFrame, str], StreamingQuery],
    batches: int = 3,
) -> None:
    """Replay ``history`` through a job in ``arrival_time_col`` order, keeping equal timestamps in one batch.

    ``start_job(stream, checkpoint)`` must start a query that processes all available data and stops.
    The history is split into about ``batches`` batches of similar size. The job stops after each
    batch and resumes from its checkpoint once the next has been written.
    """
    spark = history.sparkSession
    scratch_dir = new_scratch_path(spark, "replay")
    arrival_time = F.col(arrival_time_col)

    fractions = [i / batches for i in range(1, batches + 1)]
    quantiles = (
        history.agg(
            F.percentile_approx(F.unix_micros(arrival_time), fractions, 100)
        ).first()[0]
        or []
    )
    boundaries = [
        F.timestamp_micros(F.lit(micros)) for micros in sorted(set(quantiles))[:-1]
    ]
    lower_filters = [F.lit(True), *(arrival_time > boundary for boundary in boundaries)]
    upper_filters = [
        *(
            (arrival_time <= boundary) | arrival_time.isNull()
            for boundary in boundaries
        ),
        F.lit(True),
    ]

    for lower_filter, upper_filter in zip(lower_filters, upper_filters):
        history.filter(lower_filter & upper_filter).write.options(
            **SMALL_ROW_GROUP_OPTIONS
        ).parquet(f"{scratch_dir}/inbox", mode="append")
        stream = read_folder_stream(spark, f"{scratch_dir}/inbox", history.schema)
        start_job(stream, f"{scratch_dir}/progress").awaitTermination()
