"""Helpers for comparing Spark, DuckDB and plain Python results, ignoring row order."""

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tapeworks.schemas import INPUT_TABLE_SCHEMAS


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    """Run a DuckDB query over the input tables in ``data_dir``. Missing tables are treated as empty."""
    with duckdb.connect() as connection:
        for table_name, schema in INPUT_TABLE_SCHEMAS.items():
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
                )
            else:
                connection.execute(f"CREATE TABLE {table_name} ({schema})")
        return connection.sql(query).to_arrow_table()


def rows_of(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, with timezone-aware timestamps converted to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted((tuple(map(_normalize_value, row)) for row in result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that the column names, column types and rows match."""
    actual_table = actual.toArrow()
    assert _columns(actual_table) == _columns(expected)
    assert_same_rows(actual_table, expected)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (0, 0) if isinstance(value, float) else (-1, 0) if value is None else (1, value)
        for value in row
    ]
    return non_float_key, [
        (1, 0) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
