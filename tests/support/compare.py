"""Helpers for comparing results regardless of row order, using naive UTC timestamps and a float tolerance."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in result
    ]


def get_single_row(result: DataFrame) -> dict:
    (row,) = collect_rows(result)
    return row


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"(got, wanted) {differences} in {actual_row}"
    assert len(actual) == len(expected)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB SQL statement with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(file_glob)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df`. After an action on `df`, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: dict) -> tuple[list[str], list[float]]:
    values = [row[name] for name in sorted(row)]
    floats = [value for value in values if isinstance(value, float)]
    return [repr(value) for value in values if not isinstance(value, float)], floats


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected
