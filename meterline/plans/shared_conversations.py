"""A copy of the five conversation tables under pseudonyms, for those who may not see raw ids.

    sessions/ messages/ tool_calls/ model_responses/    by date, with labels in the place of ids
    tool_definitions/                                   as it is
    restricted/*_map/                                   the labels, which are the same in all tables and runs

Free text is not scrubbed: messages and tool calls are published as they were written.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from meterline.concurrency import run_concurrently
from meterline.conversations.tool_definitions import CATALOGUE_SCHEMA
from meterline.filesystem import StoragePath
from meterline.functions.arithmetic import totals
from meterline.functions.labels import UNKNOWN
from meterline.operators.skew import salted_lookup_join
from meterline.plans.lake import ANALYTIC_TABLES, SCHEMAS, Lake
from meterline.privacy.pseudonyms import (
    REQUEST,
    SESSION,
    USER,
    Identifier,
    IdMap,
    open_restricted_log,
    open_user_map,
    with_labels,
)
from meterline.scratch import materialize, scratch_scope
from meterline.sinks.parquet import PartitionedTable, Table

# Conversation table columns that contain raw ids.
_IDENTIFIERS = {"user_id": USER, "session_id": SESSION, "request_id": REQUEST}
_PER_REQUEST_TABLES = ("model_responses", "messages", "tool_calls")


class SharedConversations:
    """The pseudonymised conversation tables published to an output directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self.tool_definitions = Table(
            spark, f"{output_dir}/tool_definitions", CATALOGUE_SCHEMA
        )

    def table(self, name: str) -> PartitionedTable:
        """Return the published table for `name`, which must be one of `ANALYTIC_TABLES`."""
        label_columns = {column: kind.label for column, kind in _IDENTIFIERS.items()}
        source_schema = StructType.fromDDL(SCHEMAS[name])
        fields = [
            StructField(label_columns.get(field.name, field.name), field.dataType)
            for field in source_schema
        ]
        return PartitionedTable(
            self.spark, f"{self.output_dir}/{name}", StructType(fields)
        )

    @scratch_scope()
    def publish(
        self,
        lake: Lake,
        known_users: DataFrame | None = None,
        dates: Collection[str] | None = None,
    ) -> None:
        """Publish the lake's partitions for `dates` (all by default), overwriting any previously published copies.

        New sessions and requests are numbered by their earliest response, and new users by their earliest session.
        A session or request id of `unknown` maps to the empty label. The lake is not modified.
        """
        if StoragePath(self.spark, self.output_dir).lies_in(
            StoragePath(self.spark, lake.root)
        ):
            raise ValueError(
                f"Publish to a folder outside {lake.root}, which holds raw ids."
            )
        log = open_restricted_log(self.spark, self.output_dir)
        users = open_user_map(self.spark, self.output_dir, known_users)
        source_dfs = {
            name: _normalise_ids(lake.table(name).read(dates))
            for name in ANALYTIC_TABLES
        }
        responses = source_dfs["model_responses"].withColumnRenamed(
            "timestamp", "start_time"
        )
        with log.change("publish conversations") as txn:
            txn.claim(self.table("sessions"), "published conversations")
            maps = run_concurrently(
                self.spark,
                lambda: users.labels_for(source_dfs["sessions"], txn),
                lambda: IdMap(log, SESSION).labels_for(responses, txn),
                lambda: IdMap(log, REQUEST).labels_for(responses, txn),
            )
            for name, df in source_dfs.items():
                txn.replace(
                    self.table(name),
                    _apply_label_maps(df, dict(zip((USER, SESSION, REQUEST), maps))),
                    dates,
                )
            txn.clear(self.tool_definitions)
            txn.append(self.tool_definitions, lake.tool_definitions.read())

    def request_contents(self) -> DataFrame:
        """Return the user, agent, cost and per-table row counts by date, session and request, joined on labels."""
        join_keys = ["date", SESSION.label]
        dfs = [
            self.table(name).read().withColumn(name, lit(1))
            for name in _PER_REQUEST_TABLES
        ]
        combined = (
            dfs[0]
            .unionByName(dfs[1], allowMissingColumns=True)
            .unionByName(dfs[2], allowMissingColumns=True)
        )
        counts = materialize(
            combined.groupBy(*join_keys, REQUEST.label).agg(
                *totals(*_PER_REQUEST_TABLES, "cost_usd")
            )
        )
        sessions = self.table("sessions").read().select(*join_keys, USER.label, "agent")
        return salted_lookup_join(counts, sessions, join_keys).select(
            *join_keys,
            REQUEST.label,
            USER.label,
            "agent",
            *_PER_REQUEST_TABLES,
            "cost_usd",
        )


def _normalise_ids(df: DataFrame) -> DataFrame:
    """Align id column names and values with the request table, where a missing id is an empty string."""
    id_columns = [kind.raw for kind in (SESSION, REQUEST) if kind.raw in df.columns]
    return df.replace(UNKNOWN, "", id_columns).withColumnRenamed("user_id", USER.raw)


def _apply_label_maps(df: DataFrame, maps: Mapping[Identifier, DataFrame]) -> DataFrame:
    return with_labels(
        df,
        {kind: label_map for kind, label_map in maps.items() if kind.raw in df.columns},
    )
