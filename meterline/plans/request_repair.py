"""Integrity checks and row repair for a stored request table, based on its label maps and version index.

Loads skip requests whose version has already been merged. If table files are deleted, duplicated or restored from
an old backup, no load detects it and all subsequent reports are wrong. These jobs detect and repair such
corruption. Their results contain labels, but no raw ids.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from meterline.operators.dedupe import keep_first
from meterline.operators.key_set import KeySet
from meterline.plans.request_store import (
    EXPORT,
    LOGS,
    RequestStore,
    candidates_from_export,
    candidates_from_documents,
)
from meterline.privacy.pseudonyms import REQUEST, USER, Identifier, IdMap
from meterline.scratch import materialize, materialize_sequentially
from meterline.sinks.changes import Transaction
from meterline.sources.folders import Container
from meterline.sources.request_logs import (
    LOG_FOLDER,
    PARSED_COLUMNS,
    filter_valid_documents,
    parse_documents,
)
from meterline.sources.spend_lines import parse_spend_log_lines
from meterline.sources.spend_logs import convert_entries_to_requests

# Problems that can be repaired from the logs. All others affect the label maps or version index, which have no replica.
ROW_PROBLEMS = ("lost", "doubled", "stale")

Source = DataFrame | Container


class CorruptLabelsError(ValueError):
    """Raised when the restricted directory is inconsistent and must be restored from a backup."""


def find_integrity_issues(store: RequestStore) -> DataFrame:
    """Return one materialized (`kind`, `label`, `problem`) row per issue; empty for a consistent or new store.

        lost, doubled   the request's row is missing or duplicated
        stale           the row's start time differs from that of the winning version
        unversioned     the request has a row or a label, but no version
        unmapped        the label is in use or has been issued, but maps to no id
        unissued        the label is in a map, but would be issued again to a new id
        shared          the label maps to multiple ids
        ambiguous       the session or request with this label has multiple labels

    Any transaction left partially published by an interrupted job is completed first. Otherwise this is read-only.
    """
    with store.log.change("verify") as txn:
        return _run_integrity_checks(store, txn)


def repair_requests(
    store: RequestStore, logs: Source | None = None, export: Source | None = None
) -> DataFrame:
    """Rewrite rows with `ROW_PROBLEMS` and return the `find_integrity_issues` result with a `repaired` flag.

    `logs` holds documents and `export` holds lines, each as a DataFrame or a container. A request is restored only
    from its winning source entry, so it keeps its values and labels; if that entry is missing, it is left unchanged.
    Requests that were never merged are not added. Only files containing an affected row are replaced. If the label
    maps or version index are corrupt, `CorruptLabelsError` is raised and nothing is changed.
    """
    with store.log.change("repair") as txn:
        issues = _run_integrity_checks(store, txn)
        if fatal := issues.filter(~col("problem").isin(*ROW_PROBLEMS)).first():
            raise CorruptLabelsError(
                f"{fatal.label} is {fatal.problem}. Restore {store.restricted_dir} from a backup."
            )
        affected_labels = issues.select(col("label").alias(REQUEST.label))
        affected_ids = store.requests.read().join(
            affected_labels, REQUEST.label, "semi"
        )
        target_versions = materialize(
            store.versions.read().join(affected_ids, REQUEST.raw, "semi")
        )

        recovered_dfs = []
        for name, source, reader in (
            (LOGS, logs, _read_logged_entries),
            (EXPORT, export, _read_exported_entries),
        ):
            versions = target_versions.filter(col("version.source") == name)
            if source is not None and not versions.isEmpty():
                matches = (
                    entries.join(versions, versions.columns, "semi")
                    for entries in reader(source, versions)
                )
                recovered_dfs.append(
                    materialize_sequentially(matches, store.spark).drop("blob_path")
                )
        restored = affected_labels.limit(0)
        if recovered_dfs:
            deduplicated = keep_first(
                reduce(DataFrame.unionByName, recovered_dfs),
                [REQUEST.raw],
                ["start_time"],
            )
            restored = store.restore(txn, materialize(deduplicated))
    repaired = restored.toDF("label").withColumn("repaired", lit(True))
    return (
        issues.join(repaired, "label", "left")
        .select(*issues.columns, "repaired")
        .fillna({"repaired": False})
    )


def _read_logged_entries(logs: Source, versions: DataFrame) -> Iterator[DataFrame]:
    """Yield candidates from the log files referenced by `versions`, skipping all other files and container folders."""
    paths = KeySet(versions.select("version.blob_path"), "blob_path")
    if isinstance(logs, Container):
        batches = (
            logs.documents(materialize(paths.rows_in(files)))
            for files in logs.listings(LOG_FOLDER)
        )
    else:
        batches = [logs]
    for files in batches:
        yield candidates_from_documents(
            filter_valid_documents(parse_documents(paths.rows_in(files))).select(
                *PARSED_COLUMNS
            )
        )


def _read_exported_entries(export: Source, versions: DataFrame) -> Iterator[DataFrame]:
    ids = KeySet(versions, REQUEST.raw)
    for lines in export.line_groups("") if isinstance(export, Container) else [export]:
        yield candidates_from_export(
            convert_entries_to_requests(
                materialize(ids.rows_in(parse_spend_log_lines(lines)))
            ).drop("log_id")
        )


def _run_integrity_checks(store: RequestStore, txn: Transaction) -> DataFrame:
    df = store.table.read()
    issue_dfs = [_check_rows(store, df), _check_labels(USER, store.users.read(), df)]
    for id_map in (store.sessions, store.requests):
        issue_dfs += [
            _check_labels(id_map.kind, id_map.read(), df, id_map.given(txn)),
            _find_ambiguous_labels(id_map),
        ]
    return materialize(reduce(DataFrame.union, issue_dfs))


def _check_rows(store: RequestStore, df: DataFrame) -> DataFrame:
    versions = store.versions.read().select(
        REQUEST.raw, col("version.start_time").alias("winning_start")
    )
    expected = (
        store.requests.read().join(versions, REQUEST.raw, "left").drop(REQUEST.raw)
    )
    row_count = count("start_time")
    winning_start = F.max("winning_start")
    problem = (
        when(winning_start.isNull(), "unversioned")
        .when(row_count == 0, "lost")
        .when(row_count > 1, "doubled")
        .when(F.max("start_time") != winning_start, "stale")
    )
    return _aggregate_problems_by_label(
        REQUEST, [expected, df.select(REQUEST.label, "start_time")], problem
    )


def _check_labels(
    kind: Identifier,
    label_map: DataFrame,
    df: DataFrame,
    issued: DataFrame | None = None,
) -> DataFrame:
    """Validate a label map against the labels used in `df` and, if provided, all `issued` labels."""
    dfs = [
        label_map,
        df.select(kind.label).filter(col(kind.label) != kind.unnamed_label).distinct(),
    ]
    problem = when(count(kind.raw) == 0, "unmapped").when(
        F.min(kind.raw) != F.max(kind.raw), "shared"
    )
    if issued is not None:
        dfs.append(issued.withColumn("was_given", lit(True)))
        problem = problem.when(count("was_given") == 0, "unissued")
    return _aggregate_problems_by_label(kind, dfs, problem)


def _find_ambiguous_labels(id_map: IdMap) -> DataFrame:
    kind = id_map.kind
    by_id = (
        id_map.read()
        .groupBy(kind.raw)
        .agg(F.min(kind.label).alias("first"), F.max(kind.label).alias(kind.label))
    )
    return _aggregate_problems_by_label(
        kind, [by_id.filter(col("first") != col(kind.label))], F.max(lit("ambiguous"))
    )


def _aggregate_problems_by_label(
    kind: Identifier, dfs: list[DataFrame], problem: Column
) -> DataFrame:
    """Union `dfs`, evaluate `problem` per label and return the labels that have one.

    A single aggregation replaces outer joins: partial aggregation before the shuffle avoids skew from hot labels.
    """
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    by_label = combined.groupBy(col(kind.label).alias("label")).agg(
        problem.alias("problem")
    )
    return by_label.dropna(subset="problem").select(
        lit(kind.name).alias("kind"), "label", "problem"
    )
