"""Helpers for writing small input tables."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterline.sources.tables import SCHEMAS


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def load_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def append_rows(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a dotfile, which Spark ignores, then rename it so a running stream never sees a partial file.
    pq.write_table(_as_arrow(table_name, rows), table_dir / ".landing")
    (table_dir / ".landing").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables, leaving unspecified ones empty."""
    for table_name in SCHEMAS:
        append_rows(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def write_requests(data_dir: Path, labelled_requests: list[dict]) -> str:
    """Write labelled requests as spend logs, using the labels as IDs, so the metrics SQL can run on them."""
    entries = [
        {
            **row,
            "log_id": log_id,
            "model_raw": row["model"],
            "user_alias": row["user_label"],
            "session_id": row.get("session_label", row["session_id"]),
            "request_id": row.get("request_label", row["request_id"]),
            "usage_object": {
                "cache_read_input_tokens": row["cache_read"],
                "cache_creation_input_tokens": row["cache_create"],
                "completion_tokens_details": {
                    "reasoning_tokens": row["reasoning_tokens"]
                },
            },
        }
        for log_id, row in enumerate(labelled_requests)
    ]
    return write_tables(data_dir, spend_logs=entries)


def write_files(root: Path, contents_by_path: dict[str, str]) -> str:
    for path, text in contents_by_path.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return str(root)


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_as_arrow(table_name, rows))


def list_files_under(directory: Path) -> set[str]:
    """Return the relative paths of data files under a directory. Rewriting a partition changes its file names."""
    return {str(path.relative_to(directory)) for path in directory.rglob("part-*")}


def _as_arrow(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )
