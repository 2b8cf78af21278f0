"""Making a job die at the worst moments."""

import shutil
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import functions as F

from routepulse.sources.tables import Table


class InjectedFailure(Exception):
    """A failure that a test caused on purpose."""


@contextmanager
def crash_after_write(table: Table):
    """While this is active, any write to ``table`` succeeds and then raises ``Crash``."""

    def crash(*args):
        raise InjectedFailure(f"crashed after writing {table.name}")

    with patch.object(table, "_written", crash):
        yield


@contextmanager
def failing_in_a_task(table: Table):
    """While this is active, the tasks that write rows into ``table`` fail."""

    def doomed(rows):
        name, kind = rows.dtypes[0]
        return rows.withColumn(name, F.raise_error("failed on purpose").cast(kind))

    with patch.object(table, "_checked", doomed):
        yield


@contextmanager
def crash_while_swapping(table: Table, day: str):
    """While this is active, a write to a test's own ``table`` removes a day's old files and then dies."""

    def remove_and_crash(*args, **kwargs):
        shutil.rmtree(f"{table.folder.removeprefix('file:')}/service_day={day}")
        raise InjectedFailure(f"crashed while swapping {day} of {table.name}")

    with patch.object(table, "_insert", remove_and_crash):
        yield
