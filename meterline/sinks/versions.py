"""Index of the latest version of each request, for jobs that can receive duplicates or updates at any time.

The index is stored as a table rather than as streaming state. Each run reads only the row groups that contain its
requests and keeps no in-memory state between runs, so corrections are detected no matter how late they arrive.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lag, lit, struct

from meterline.operators.dedupe import keep_first
from meterline.scratch import materialize
from meterline.sinks.changes import Transaction
from meterline.sinks.parquet import KeyIndex


class VersionIndex:
    """Append-only index of `request_id`, `version` and any other columns in `schema`.

    Higher versions supersede lower ones. A request's current row is the one with the highest `change_number`.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._table = KeyIndex(
            spark, path, f"{schema}, change_number bigint", "request_id"
        )
        self.columns = [
            name
            for name in self._table.schema.names
            if name not in ("change_number", self._table.by)
        ]

    def read(self) -> DataFrame:
        return self._current(self._table.read())

    def succession(self) -> DataFrame:
        """Return the history: each accepted `version`, its `change_number` and the version it `replaced`, if any."""
        previous_version = lag("version").over(
            Window.partitionBy("request_id").orderBy("change_number")
        )
        return self._table.read().select(
            "request_id", "change_number", "version", previous_version.alias("replaced")
        )

    def admit(
        self,
        transaction: Transaction,
        candidates_df: DataFrame,
        allow_same_version: bool = False,
    ) -> DataFrame:
        """Upsert candidates (one per request) and return the accepted rows, each with the row it `replaced`, if any.

        Candidates that match the stored version are dropped as duplicates, so replaying a batch accepts no rows.
        With `allow_same_version`, they are accepted if another index column differs, for example after the source
        was corrected in place. The result is materialized.
        """
        row = struct(*self.columns)
        replaced = col("replaced")
        existing_df = self._current(self._table.rows_for(candidates_df)).select(
            "request_id", row.alias("replaced")
        )
        should_upsert = replaced.isNull() | (col("version") > replaced["version"])
        if allow_same_version:
            should_upsert |= (col("version") == replaced["version"]) & (row != replaced)
        upserts_df = materialize(
            candidates_df.join(existing_df, "request_id", "left").filter(should_upsert)
        )
        transaction.append(
            self._table,
            upserts_df.withColumn(
                "change_number", lit(transaction.number).cast("bigint")
            ),
        )
        return upserts_df

    def _current(self, df: DataFrame) -> DataFrame:
        return keep_first(df, ["request_id"], [desc("change_number")]).select(
            *self.columns
        )
