"""Test helpers for order-insensitive result comparison and for running SQL against a data directory."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    db = duckdb.connect()
    db.sql("SET timezone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        source_path = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        db.sql(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{source_path}'")
    return db


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    return connect(data_dir).sql(query).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first. Timestamps are in UTC."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _assert_column_equal(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: the nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name}: the lengths differ"
        _assert_column_equal(name, actual.flatten(), expected.flatten(), tolerance)
    elif pa.types.is_floating(actual.type):
        left, right = (
            array.to_numpy(zero_copy_only=False) for array in (actual, expected)
        )
        np.testing.assert_allclose(
            left, right, rtol=tolerance, atol=tolerance, err_msg=name
        )
    elif not actual.equals(expected):
        index = pc.index(pc.not_equal(actual, expected), True).as_py()
        raise AssertionError(
            f"{name}, row {index}: {actual[index]} instead of {expected[index]}"
        )


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: pa.Table | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, list):
        assert all(set(row) == set(actual.column_names) for row in expected[:1])
        expected = pa.Table.from_pylist(expected, actual.schema)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_cols = [
        field.name for field in actual.schema if not pa.types.is_list(field.type)
    ]
    for name in scalar_cols:
        assert (
            actual[name].type.id == expected[name].type.id
        ), f"{name} is {actual[name].type}"
    sort_keys = [
        (name, "ascending")
        for name in sorted(
            scalar_cols, key=lambda name: pa.types.is_floating(actual[name].type)
        )
    ]
    for name, left, right in zip(
        actual.column_names, actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    ):
        _assert_column_equal(
            name,
            left.combine_chunks(),
            right.combine_chunks().cast(left.type),
            tolerance,
        )
