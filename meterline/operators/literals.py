"""Helpers for embedding small lists of Python values in a query plan as literals."""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit
from pyspark.sql.types import StructType

_PLAIN_TEXT_PATTERN = re.compile(r"[\w ./:@-]*", re.ASCII)


def literal_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame of strings and numbers. Unlike `createDataFrame`, this starts no Python workers."""
    field_names = StructType.fromDDL(schema).names
    rows_json = lit(
        json.dumps([dict(zip(field_names, row, strict=True)) for row in rows])
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(rows_json, f"array<struct<{schema}>>"))
    )


def isin_literals(column: str, values: Sequence[str | int]) -> Column:
    """Build an IN predicate from a single SQL expression, avoiding the per-value overhead of `isin`."""
    return (
        expr(f"`{column}` IN ({', '.join(map(_to_sql_literal, values))})")
        if values
        else lit(False)
    )


def _to_sql_literal(value: str | int) -> str:
    """Format `value` as a SQL literal. Strings with special characters are hex-encoded to avoid escaping."""
    if isinstance(value, int):
        return f"{value}L"
    return (
        f"'{value}'"
        if _PLAIN_TEXT_PATTERN.fullmatch(value)
        else f"string(X'{value.encode().hex()}')"
    )
