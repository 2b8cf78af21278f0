"""Helpers for comparing Spark results with each other and with DuckDB results."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from routepulse.sources.feed import FEED_TABLES


def run_duckdb(query: str, data_dir: str) -> pa.Table:
    """Run ``query`` in DuckDB against the Parquet exports in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in FEED_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that schemas and rows match, including duplicates. Floats are compared with a small tolerance."""
    actual, expected = _normalize_result(actual), _normalize_result(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    if not ordered:
        fields_floats_last = sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        sort_keys = [(field.name, "ascending") for field in fields_floats_last]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for i, (actual_value, expected_value) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _values_match(actual_value, expected_value), (
                    name,
                    *(table.slice(i, 1).to_pylist() for table in (actual, expected)),
                )


def _normalize_result(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
