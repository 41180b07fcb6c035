"""Compute incremental changes to a session's stored turns and tool calls when new calls arrive.

Messages are ordered by time, so turns before a new message keep their indexes. Each session's earliest new message
is therefore its cutoff: only the tail after the cutoff is read and reindexed, offset by the number of preceding
turns. The tail is empty when calls arrive in order. This works for sessions of any size, including the fallback
session that groups all of a date's calls without a session id.

Stored tables are passed as `located` rows for the affected dates, and are only queried by key or by time.
"""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    desc,
    lit,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    xxhash64,
    zeroifnull,
)

from meterline.conversations.messages import (
    MESSAGE_ORDER,
    merge_occurrences,
    assign_turn_indexes,
)
from meterline.conversations.tool_calls import (
    extract_invocations,
    is_tool_result,
    build_tool_calls_table,
)
from meterline.operators.dedupe import keep_first
from meterline.operators.key_set import KeySet
from meterline.operators.skew import salted_lookup_join
from meterline.scratch import materialize
from meterline.sources.call_lines import SESSION_KEY

# A long session has rows in nearly every file of its date partition. This many of the longest sessions are scanned
# separately, so that row groups before their cutoff can be skipped.
SEPARATE_SCANS = 8

_SESSION = list(SESSION_KEY)
_TOOL_CALL = [*SESSION_KEY, "tool_call_id"]


class ChangeSet(NamedTuple):
    """The `located` rows to delete from a table, and the rows to insert."""

    outdated: DataFrame
    rows: DataFrame


def with_turn_key(occurrences: DataFrame) -> DataFrame:
    """Add a hashed lookup key for each message in a session. Hash collisions only cause extra rows to be read."""
    return occurrences.withColumn("turn_key", xxhash64("session_id", "message_key"))


def find_new_or_earlier_messages(occurrences: DataFrame, turns: DataFrame) -> DataFrame:
    """Return the `get_first_occurrences` rows, keyed by `with_turn_key`, that are new or precede their stored turn."""
    join_keys = [*SESSION_KEY, "message_key"]
    stored_sort_key = col("stored_place")
    stored_turns = (
        KeySet(occurrences, "turn_key")
        .rows_in(turns)
        .select(*join_keys, _place().alias("stored_place"))
    )
    joined = occurrences.join(stored_turns, join_keys, "left")
    return joined.filter(stored_sort_key.isNull() | (_place() < stored_sort_key)).drop(
        "stored_place"
    )


class SessionTails:
    """The tail of each session, starting at its first row in the materialized `find_new_or_earlier_messages` result.

    `session_stats` provides each stored session's `total_messages` and the `last_start` of its calls.
    """

    def __init__(
        self, new_messages: DataFrame, session_stats: DataFrame, turns: DataFrame
    ):
        self._new = new_messages
        self._turns = turns
        cutoffs = materialize(
            new_messages.groupBy(*SESSION_KEY)
            .agg(F.min(_place()).alias("cut"))
            .join(session_stats, _SESSION, "left")
        )
        self._search = _CutoffSearch(
            cutoffs.filter(col("cut.start_time") <= col("last_start"))
        )
        self.old_turns = materialize(
            self._search.rows_in(turns, "start_time").filter(_place() > col("cut"))
        )
        tail_counts = cutoffs.join(
            self.old_turns.groupBy(*SESSION_KEY).count(), _SESSION, "left"
        )
        offset = zeroifnull("total_messages") - zeroifnull("count")
        self._offsets = materialize(
            tail_counts.select(*SESSION_KEY, offset.alias("offset"))
        )

    def new_turns(self) -> DataFrame:
        """Return the reindexed turns that replace `old_turns`."""
        merged = merge_occurrences(
            self._new.union(self.old_turns.select(*self._new.columns))
        )
        return assign_turn_indexes(self._with_offsets(merged), first=col("offset"))

    def rows_in(self, table: DataFrame) -> DataFrame:
        """Return the stored messages or tool calls derived from `old_turns`."""
        candidates = self._with_offsets(self._search.rows_in(table, "timestamp"))
        return candidates.filter(col("turn_index") >= col("offset")).select(
            *table.columns
        )

    def tool_calls(self, new_turns: DataFrame, stored_calls: DataFrame) -> ChangeSet:
        """Recompute tool calls in the tails, and earlier calls whose result arrived or now belongs to a later call."""
        join_keys = [*_TOOL_CALL, "turn_index"]
        earlier_uses = materialize(self._last_earlier_uses(new_turns, stored_calls))
        earlier_calls = earlier_uses.filter("is_call").select(*join_keys)
        request_ids = KeySet(earlier_uses, "request_id")
        earlier_turns = request_ids.rows_in(self._turns).join(
            earlier_uses, [*SESSION_KEY, "turn_index"], "semi"
        )
        rebuilt_calls = materialize(
            build_tool_calls_table(
                materialize(earlier_turns.select(*new_turns.columns)).union(new_turns)
            )
        )
        tail_calls = (
            self._with_offsets(rebuilt_calls)
            .filter(col("turn_index") >= col("offset"))
            .drop("offset")
        )
        return ChangeSet(
            self.rows_in(stored_calls).unionByName(
                request_ids.rows_in(stored_calls).join(earlier_calls, join_keys, "semi")
            ),
            tail_calls.unionByName(
                rebuilt_calls.join(earlier_calls, join_keys, "semi")
            ),
        )

    def _last_earlier_uses(
        self, new_turns: DataFrame, tool_calls: DataFrame
    ) -> DataFrame:
        """Return the latest invocation turn and result turn before the cutoff for each tool call id in a tail."""
        referenced_ids = (
            extract_invocations(new_turns)
            .select(*_TOOL_CALL)
            .union(new_turns.filter(is_tool_result()).select(*_TOOL_CALL))
        )
        call_ids = materialize(
            self._with_offsets(referenced_ids.distinct()).filter(col("offset") > 0)
        )
        keys = KeySet(call_ids, "tool_call_id")
        columns = [*_TOOL_CALL, "turn_index", "request_id"]
        calls = keys.rows_in(tool_calls).select(*columns, lit(True).alias("is_call"))
        results = (
            keys.rows_in(self._turns)
            .filter(is_tool_result())
            .select(*columns, lit(False))
        )
        before_cutoff = (
            calls.union(results)
            .join(call_ids, _TOOL_CALL)
            .filter(col("turn_index") < col("offset"))
        )
        return keep_first(before_cutoff, [*_TOOL_CALL, "is_call"], [desc("turn_index")])

    def _with_offsets(self, df: DataFrame) -> DataFrame:
        return salted_lookup_join(df, self._offsets, SESSION_KEY, "inner")


class _CutoffSearch:
    """Finds the rows at or after each given session's cutoff time."""

    def __init__(self, cutoffs: DataFrame):
        self._cuts = cutoffs.select(*SESSION_KEY, "cut")
        filter_columns = [
            unix_date("date"),
            "session_id",
            unix_micros("cut.start_time"),
        ]
        longest_sessions = (
            cutoffs.orderBy(desc("total_messages"))
            .select(*filter_columns)
            .take(SEPARATE_SCANS)
        )
        self._separate = [
            (
                (col("date") == date_from_unix_date(lit(day)))
                & (col("session_id") == session_id),
                cutoff_micros,
            )
            for day, session_id, cutoff_micros in longest_sessions
        ]
        self._is_other = ~reduce(
            operator.or_,
            [session_filter for session_filter, _ in self._separate],
            lit(False),
        )
        self._others = KeySet(
            cutoffs.filter(
                self._is_other & lit(len(longest_sessions) == SEPARATE_SCANS)
            ),
            "session_id",
        )

    def rows_in(self, table: DataFrame, time_col: str) -> DataFrame:
        scans = [self._others.rows_in(table).filter(self._is_other)]
        scans += [
            table.filter(
                session_filter & (col(time_col) >= timestamp_micros(lit(cutoff_micros)))
            )
            for session_filter, cutoff_micros in self._separate
        ]
        candidates = salted_lookup_join(
            reduce(DataFrame.union, scans), self._cuts, SESSION_KEY, "inner"
        )
        return candidates.filter(col(time_col) >= col("cut.start_time"))


def _place() -> Column:
    return struct(*MESSAGE_ORDER)
