"""Helpers for comparing results as multisets of rows, with a floating-point tolerance."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorloom.sources.dataset import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a dataset directory."""
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            # Use tables rather than views: predicate pushdown on Parquet statistics misses NaN.
            connection.sql(f"CREATE TABLE {table} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def _cast_timestamps_to_int(table: pa.Table) -> pa.Table:
    """Cast timestamps to epoch microseconds to avoid time zone handling and year limits."""
    columns = [
        (
            column.cast(pa.timestamp("us", column.type.tz)).cast(pa.int64())
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [
        (1, 0.0) if math.isnan(value) else (0, float(f"{value:.8e}"))
        for value in floats
    ]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    schemas = [
        [(f.name, str(f.type).split("[")[0]) for f in table.schema] for table in tables
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]}, expected {schemas[1]}"
    actual_rows, expected_rows = (
        sorted(
            zip(
                *(
                    column.to_pylist()
                    for column in _cast_timestamps_to_int(table).columns
                )
            ),
            key=_sort_key,
        )
        for table in tables
    )
    count_message = f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"{count_message}; got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows), count_message
