"""Helpers for comparing a query's result with the equivalent SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from playfactor.sources.folder import TABLES


def run_sql(statement: str, data_folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()


def _sort_key(value) -> tuple:
    """Return a sort key for any value, rounding floats so that floating-point error does not affect the order."""
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1, float(f"{value:.7g}"))
    if isinstance(value, (list, dict)):
        return (
            1,
            *map(_sort_key, value.values() if isinstance(value, dict) else value),
        )
    return (1, value)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _values_match(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types (except nested and timestamp) and rows in any order, with a float tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_item, expected_item in zip(actual.schema, expected.schema):
        if not (
            pa.types.is_nested(expected_item.type)
            or pa.types.is_timestamp(expected_item.type)
        ):
            assert (
                actual_item.type == expected_item.type
            ), f"{actual_item} should be {expected_item.type}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"
    for actual_item, expected_item in zip(
        *(sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected))
    ):
        assert _values_match(
            actual_item, expected_item
        ), f"{actual_item} should be {expected_item}"
