"""Quarantine tables that accumulate rejected records across runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from meterline.operators.key_set import KeySet
from meterline.sinks.changes import Transaction
from meterline.sinks.parquet import PartitionedTable


def update_quarantine(
    transaction: Transaction, path: str, processed_df: DataFrame, rejected_df: DataFrame
) -> None:
    """Replace the quarantine records for the files or lines in `processed_df` with `rejected_df`, keeping all others.

    `processed_df` contains only the key columns of a file or line, including `blob_path`. A file that was truncated
    when first read is removed from quarantine once it is complete, and unchanged records are not inserted again.
    """
    table = PartitionedTable(
        rejected_df.sparkSession,
        path,
        rejected_df.schema,
        by="reason",
        searched_by=["blob_path"],
    )
    content_hash = xxhash64(*rejected_df.columns).alias("_content")
    join_keys = [*processed_df.columns, "_content"]
    rejected_df = rejected_df.distinct().select("*", content_hash)
    if table.has_files():
        candidates_df = KeySet(processed_df, "blob_path").rows_in(table.located())
        existing_df = candidates_df.join(
            processed_df, processed_df.columns, "semi"
        ).select("*", content_hash)
        transaction.remove(table, existing_df.join(rejected_df, join_keys, "anti"))
        rejected_df = rejected_df.join(existing_df, join_keys, "anti")
    transaction.append(table, rejected_df)
