"""Storage for the pseudonymised request table, shared by loads, backfills and refreshes.

    requests/                      the table, partitioned by date, with no raw user, session or request ids
    restricted/*_map/              user, session and request labels, immutable once assigned
    restricted/quarantine/         rejected log files
    restricted/export_quarantine/  rejected export lines
    restricted/state/              each request's winning version, the transaction log, listings and checkpoints

All of these jobs use `merge`, so they are idempotent and can run in any order. Each merge updates the table, the
label maps and the version index in a single transaction; see `sinks.changes`.
"""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, xxhash64

from meterline.concurrency import run_concurrently
from meterline.functions.pricing import PriceList
from meterline.functions.times import utc_date
from meterline.operators.key_set import KeySet
from meterline.privacy.pseudonyms import (
    REQUEST,
    SESSION,
    USER,
    IdMap,
    open_restricted_log,
    open_user_map,
    with_labels,
)
from meterline.sinks.changes import Transaction
from meterline.sinks.parquet import PartitionedTable
from meterline.sinks.versions import VersionIndex
from meterline.sources.request_table import (
    LABELLED_REQUEST_SCHEMA,
    with_derived_columns,
    drop_derived_columns,
)

# When two versions tie on start time, the one from the logs takes precedence because its source sorts last.
EXPORT, LOGS = "export", "logs"

_VERSION_SCHEMA = """
    request_id string, version struct<start_time: timestamp, source: string, end_time: timestamp, blob_path: string>,
    values_hash bigint"""
_TABLE = "pseudonymised requests"
_PRICES = "prices"


def candidates_from_documents(documents: DataFrame) -> DataFrame:
    """Build merge candidates from the output of `get_latest_documents`."""
    return _build_candidates(documents, LOGS, col("end_time"), col("blob_path"))


def candidates_from_export(requests: DataFrame) -> DataFrame:
    """Build merge candidates from exported requests. Exported versions are distinguished only by start time."""
    return _build_candidates(
        drop_derived_columns(requests), EXPORT, lit(None).cast("timestamp"), lit("")
    )


def _build_candidates(
    requests: DataFrame, source: str, end_time: Column, blob_path: Column
) -> DataFrame:
    tiebreakers = [
        lit(source).alias("source"),
        end_time.alias("end_time"),
        blob_path.alias("blob_path"),
    ]
    version = struct("start_time", *tiebreakers)
    return requests.withColumns(
        {"version": version, "values_hash": xxhash64(*sorted(requests.columns))}
    )


class RequestStore:
    """The request table and its label maps. The user map is seeded from `known_users`.

    New rows are priced with `prices`, which defaults to the stored `price_list`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        known_users: DataFrame | None = None,
        prices: PriceList | None = None,
    ):
        self.spark = spark
        self.prices = prices
        self.restricted_dir = f"{output_dir}/restricted"
        self.log = open_restricted_log(spark, output_dir)
        path = f"{output_dir}/requests"
        self.table = PartitionedTable(
            spark, path, LABELLED_REQUEST_SCHEMA, searched_by=[REQUEST.label]
        )
        self.users = open_user_map(spark, output_dir, known_users)
        self.sessions, self.requests = IdMap(self.log, SESSION), IdMap(
            self.log, REQUEST
        )
        self.versions = VersionIndex(
            spark, f"{self.restricted_dir}/state/versions", _VERSION_SCHEMA
        )

    def exists(self) -> bool:
        """Return whether anything has been merged into this store."""
        return self.log.keeps(_TABLE)

    def price_list(self) -> PriceList:
        """Return the most recently stored prices, falling back to the list prices."""
        return PriceList(**self.log.notes().get(_PRICES, {}))

    def set_prices(self, txn: Transaction, prices: PriceList) -> None:
        """Store `prices` as the `price_list`, effective from this transaction."""
        txn.claim(self.table, _TABLE)
        txn.set(_PRICES, asdict(prices))

    def merge(
        self, txn: Transaction, candidates: DataFrame, rereads: bool = False
    ) -> DataFrame:
        """Upsert candidates that are new or supersede the stored version of their request, replacing the whole row.

        New ids get the next label numbers, ordered by their earliest start time among the upserted rows. Only files
        containing a replaced request are rewritten. Returns `request_label` and `is_new` for each upserted row. For
        `rereads`, see `VersionIndex.admit`.
        """
        txn.claim(self.table, _TABLE)
        labelled = self._append(txn, self.versions.admit(txn, candidates, rereads))
        previous_dates = labelled.select(
            REQUEST.label, utc_date(col("replaced.version.start_time")).alias("date")
        )
        txn.remove(
            self.table, self.table.locate(previous_dates.dropna(), REQUEST.label)
        )
        return previous_dates.select(
            REQUEST.label, col("date").isNull().alias("is_new")
        )

    def restore(self, txn: Transaction, accepted: DataFrame) -> DataFrame:
        """Rewrite previously accepted candidates, replacing all rows with the same labels, and return those labels.

        `accepted` must be materialized.
        """
        labelled = self._append(txn, accepted)
        txn.remove(
            self.table, KeySet(labelled, REQUEST.label).rows_in(self.table.located())
        )
        return labelled.select(REQUEST.label)

    def read_with_origins(self) -> DataFrame:
        """Return the table joined with each row's raw `request_id` and `source`. For administrators only."""
        sources = self.versions.read().select(REQUEST.raw, "version.source")
        return (
            self.table.read()
            .join(self.requests.read(), REQUEST.label, "left")
            .join(sources, REQUEST.raw, "left")
        )

    def _append(self, txn: Transaction, accepted: DataFrame) -> DataFrame:
        """Pseudonymise and append the materialized `accepted` candidates; return them with their `request_label`."""
        users, sessions, labelled = run_concurrently(
            self.spark,
            lambda: self.users.labels_for(accepted, txn),
            lambda: self.sessions.labels_for(accepted, txn),
            lambda: self.requests.label_each(
                accepted.drop("version", "values_hash", "blob_path"), txn
            ),
        )
        output_df = with_labels(labelled, {USER: users, SESSION: sessions})
        txn.append(
            self.table,
            with_derived_columns(output_df, self.prices or self.price_list()),
        )
        return labelled
