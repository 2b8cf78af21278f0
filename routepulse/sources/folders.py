"""Folder and small-file helpers built on the Hadoop FileSystem API, which PySpark does not expose."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_PARTIAL_WRITE_EXCEPTIONS = (
    "org.apache.hadoop.fs.ChecksumException",
    "java.io.EOFException",
)


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` exists."""
    file_system, path = _get_fs_and_path(spark, folder)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of ``folder``, so the catalog and the file system resolve it identically."""
    file_system, path = _get_fs_and_path(spark, folder)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if it is missing, and return its full URI."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toUri().toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete only that folder on exit."""
    folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in ``folder`` non-recursively. Returns an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    return (
        [entry.getPath().getName() for entry in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )


def count_data_files(spark: SparkSession, folder: str) -> int:
    """Count the entries in ``folder`` non-recursively, excluding the hidden ones that Spark's readers skip."""
    file_system, path = _get_fs_and_path(spark, folder)
    return len(
        file_system.listStatus(
            path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")("[!_.]*")
        )
    )


def write_json(spark: SparkSession, file_path: str, value: Any) -> None:
    """Write ``value`` to ``file_path`` as JSON, overwriting any existing file."""
    file_system, path = _get_fs_and_path(spark, file_path)
    stream = file_system.create(path, True)
    try:
        stream.write(json.dumps([value]).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, file_path: str) -> Any:
    """Read a value saved by ``write_json``. Returns None if the file is missing or partially written."""
    file_system, path = _get_fs_and_path(spark, file_path)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return json.loads(stream.readAllBytes())[0]
    except ValueError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() not in _PARTIAL_WRITE_EXCEPTIONS:
            raise
        return None
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
