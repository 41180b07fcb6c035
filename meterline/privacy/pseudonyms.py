"""Sequential pseudonyms such as `user_007`, assigned in order of first appearance."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    length,
    lit,
    lpad,
    regexp_extract,
    when,
)

from meterline.functions.arithmetic import total
from meterline.functions.labels import is_anonymous
from meterline.operators.numbering import number_rows
from meterline.operators.skew import salted_lookup_join
from meterline.scratch import materialize
from meterline.sinks.changes import Transaction, TransactionLog
from meterline.sinks.parquet import KeyIndex, Table


@dataclass(frozen=True)
class Identifier:
    """An identifier type: its raw and label columns, the label format, and the label used for missing ids."""

    raw: str
    label: str
    prefix: str
    digits: int
    unnamed_label: str | None = None
    # Whether `unknown` (case-insensitive) is treated as missing, like an empty value.
    may_be_unknown: bool = False

    @property
    def name(self) -> str:
        """The type name: `user`, `session` or `request`."""
        return self.label.removesuffix("_label")

    def is_named(self) -> Column:
        return (
            ~is_anonymous(col(self.raw)) if self.may_be_unknown else col(self.raw) != ""
        )

    def label_of(self, number: Column) -> Column:
        digits = number.cast("string")
        return concat(
            lit(self.prefix),
            lpad(digits, greatest(length(digits), lit(self.digits)), "0"),
        )

    def label_number(self) -> Column:
        """Extract the sequence number from the label, or null if the label does not match the format."""
        return regexp_extract(self.label, rf"\A{self.prefix}(\d+)\z", 1).try_cast(
            "bigint"
        )


USER = Identifier(
    "user_alias",
    "user_label",
    "user_",
    3,
    unnamed_label="user_000",
    may_be_unknown=True,
)
SESSION = Identifier("session_id", "session_label", "sess_", 4, unnamed_label="")
REQUEST = Identifier("request_id", "request_label", "req_", 5, unnamed_label="")


def first_seen(df: DataFrame, kind: Identifier) -> DataFrame:
    """Return the earliest `start_time` for each non-missing identifier in `df`."""
    return (
        df.groupBy(kind.raw)
        .agg(F.min("start_time").alias("start_time"))
        .filter(kind.is_named())
    )


def label_in_order(
    df: DataFrame, kind: Identifier, offset: int = 0, is_stored: bool = False
) -> DataFrame:
    """Assign labels from `offset + 1`, ordered by `start_time`, then identifier. Identifiers must be unique."""
    numbered = number_rows(
        df, kind.label, ["start_time", kind.raw], first=offset + 1, is_stored=is_stored
    )
    return numbered.withColumn(kind.label, kind.label_of(col(kind.label)))


def build_label_map(df: DataFrame, kind: Identifier) -> DataFrame:
    """Build a label map for the identifiers in `df`, numbered from 1."""
    return label_in_order(first_seen(df, kind), kind).select(kind.label, kind.raw)


def with_labels(df: DataFrame, maps: Mapping[Identifier, DataFrame]) -> DataFrame:
    """Add a label column per map, using the smallest label if an id has several. Missing ids get `unnamed_label`."""
    labelled = df
    for kind, label_map in maps.items():
        lookup = (
            label_map.filter(kind.is_named())
            .groupBy(kind.raw)
            .agg(F.min(kind.label).alias(kind.label))
        )
        label = coalesce(kind.label, when(~kind.is_named(), kind.unnamed_label))
        labelled = salted_lookup_join(
            labelled, lookup, [kind.raw], keys_from=df
        ).withColumn(kind.label, label)
    return labelled


def open_restricted_log(spark: SparkSession, output_dir: str) -> TransactionLog:
    """Open the transaction log of a pseudonymised output directory. All jobs update its label maps through this log."""
    return TransactionLog(spark, output_dir, "restricted/state")


class UserMap:
    """Append-only map of user labels, stored in `restricted/user_map`."""

    def __init__(self, log: TransactionLog):
        self._log = log
        self._table = Table(
            log.spark,
            f"{log.root}/restricted/user_map",
            f"{USER.label} string, {USER.raw} string",
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def adopt(self, label_map: DataFrame | None) -> None:
        """Import the entries of an external label map, if provided.

        Raises `ValueError` if it assigns an existing label to another user or would change an existing user's label.
        """
        if label_map is None:
            return
        with self._log.change("adopt users") as txn:
            if self._table.has_files():
                label_map = label_map.join(self.read(), [USER.label, USER.raw], "anti")
                if label_map.isEmpty():
                    return
                self._refuse_contradictions(label_map)
            txn.append(self._table, label_map)

    def labels_for(self, df: DataFrame, txn: Transaction) -> DataFrame:
        """Return the full map, assigning labels to new users in `df` and writing them as part of `txn`."""
        return self._extended(df, txn, self._last_number())

    def extend(self, df: DataFrame) -> DataFrame:
        """Assign and store labels for new users in `df`, and return the full map with an `is_new` flag."""
        with self._log.change("label users") as txn:
            self._extended(df, txn, last_number := self._last_number())
        return self.read().withColumn(
            "is_new", coalesce(USER.label_number() > last_number, lit(False))
        )

    def _last_number(self) -> int:
        return self.read().agg(F.max(USER.label_number())).first()[0] or 0

    def _extended(self, df: DataFrame, txn: Transaction, last_number: int) -> DataFrame:
        existing = self.read()
        new_users = materialize(first_seen(df, USER).join(existing, USER.raw, "anti"))
        if new_users.isEmpty():
            return existing
        new_entries = label_in_order(
            new_users, USER, last_number, is_stored=True
        ).select(*existing.columns)
        txn.append(self._table, new_entries)
        return existing.union(new_entries)

    def _refuse_contradictions(self, new_entries: DataFrame) -> None:
        current_labels = (
            self.read().groupBy(USER.raw).agg(F.min(USER.label).alias("in_use"))
        )
        collisions = new_entries.join(self.read(), USER.label, "semi")
        overrides = new_entries.join(current_labels, USER.raw).filter(
            col(USER.label) < col("in_use")
        )
        if (
            conflict := collisions.select(USER.label)
            .union(overrides.select(USER.label))
            .first()
        ):
            raise ValueError(
                f"The given user map contradicts {self._table.path}, for instance in {conflict[0]}."
            )


class IdMap:
    """The labels of a folder's sessions or requests, in `restricted/session_map` or `restricted/request_map`.

    These grow with the logs, so a run reads only the entries of its own ids, and the last number from the notes of
    the previous change. No entry is ever changed or lost, and the numbers have no gaps.
    """

    def __init__(self, log: TransactionLog, kind: Identifier):
        self.kind = kind
        path = f"{log.root}/restricted/{kind.name}_map"
        self._table = KeyIndex(
            log.spark, path, f"{kind.label} string, {kind.raw} string", kind.raw
        )

    def read(self) -> DataFrame:
        return self._table.read().select(self.kind.label, self.kind.raw)

    def given(self, txn: Transaction) -> DataFrame:
        """Return all labels issued so far, derived from the sequence counter."""
        numbers = self._table.spark.range(1, txn.notes.get(self.kind.label, 0) + 1)
        return numbers.select(self.kind.label_of(col("id")).alias(self.kind.label))

    def labels_for(self, df: DataFrame, txn: Transaction) -> DataFrame:
        """Return the map for the ids in `df`, assigning labels to new ids and writing them as part of `txn`."""
        return self.label_each(materialize(first_seen(df, self.kind)), txn).drop(
            "start_time"
        )

    def label_each(self, df: DataFrame, txn: Transaction) -> DataFrame:
        """Add the label column to `df`, which must be materialized and have unique, non-empty ids; see `labels_for`."""
        kind, label = self.kind, col(self.kind.label)
        txn.claim(self._table, f"{kind.name} labels")
        last_number = txn.notes.get(kind.label, 0)
        joined = df.join(
            self._table.rows_for(df).select(label, kind.raw), kind.raw, "left"
        )
        joined = materialize(joined) if last_number else joined
        unmatched = joined.filter(label.isNull()).drop(kind.label)
        if not (new_count := unmatched.count()):
            return joined
        new_entries = materialize(
            label_in_order(unmatched, kind, last_number, is_stored=True)
        )
        txn.append(self._table, new_entries)
        txn.notes[kind.label] = last_number + new_count
        return new_entries.unionByName(joined.filter(label.isNotNull()))


def open_user_map(
    spark: SparkSession, output_dir: str, known_users: DataFrame | None = None
) -> UserMap:
    """Open the user map in `output_dir` and import `known_users`, if provided."""
    user_map = UserMap(open_restricted_log(spark, output_dir))
    user_map.adopt(known_users)
    return user_map


def labels_as_identifiers(labelled: DataFrame) -> DataFrame:
    """Rename the label columns of a pseudonymised request table to the id column names that the metrics expect."""
    return labelled.withColumnsRenamed(
        {kind.label: kind.raw for kind in (USER, SESSION, REQUEST)}
    )


def reveal_user_spend(labelled: DataFrame, user_map: DataFrame) -> DataFrame:
    """Return the real alias and totals for each user label in a pseudonymised table. For administrators only."""
    totals = labelled.groupBy(USER.label).agg(
        count("*").alias("requests"),
        total("spend").alias("spend"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
    named_users = user_map.filter(col(USER.label) != USER.unnamed_label)
    return totals.join(named_users, USER.label, "left").select(
        USER.label, USER.raw, *totals.columns[1:]
    )
