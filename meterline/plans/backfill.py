"""Backfill of the pseudonymised request table from historical exports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from meterline.concurrency import run_concurrently
from meterline.functions.pricing import PriceList
from meterline.plans.request_store import RequestStore, candidates_from_export
from meterline.privacy.pseudonyms import REQUEST
from meterline.scratch import materialize, materialize_sequentially
from meterline.sinks.quarantine import update_quarantine
from meterline.sources.folders import Container
from meterline.sources.line_sources import ManifestLineSource
from meterline.sources.manifest import Manifest, batch_by_file_count
from meterline.sources.spend_lines import filter_rejected_lines, parse_spend_log_lines
from meterline.sources.spend_logs import requests_from_spend_logs


def backfill_requests(
    lines: DataFrame,
    output_dir: str,
    known_users: DataFrame | None = None,
    prices: PriceList | None = None,
) -> DataFrame:
    """Upsert a JSONL spend-log export into the request table and return the table with a `change` column.

    An exported request is `inserted` if it is new, or `updated` (replacing all values) if it starts later than the
    stored version. All other rows are `kept`. Existing labels are preserved, the merge is idempotent, and later loads
    and refreshes retain the backfilled rows. Invalid lines are written to `restricted/export_quarantine`.
    """
    return _merge_lines(
        RequestStore(lines.sparkSession, output_dir, known_users, prices), [lines]
    )


def backfill_from_container(container: Container, store: RequestStore) -> DataFrame:
    """Like `backfill_requests`, for the export files added or modified since the last backfill from `container`.

    The export is listed folder by folder and read in bounded batches, all of which are merged in one transaction.
    """
    manifest = Manifest(
        store.spark, container.root, "", f"{store.restricted_dir}/state/export_manifest"
    )
    folders = manifest.unsettled(manifest.discover())
    listings = (
        materialize(manifest.new_files(batch))
        for batch in list(batch_by_file_count(folders)) or [[]]
    )
    merged = _merge_lines(
        store,
        (ManifestLineSource(container, files).lines_of(files) for files in listings),
    )
    manifest.settle(folders)
    return merged


def _merge_lines(store: RequestStore, batches: Iterable[DataFrame]) -> DataFrame:
    entries = materialize_sequentially(map(parse_spend_log_lines, batches), store.spark)
    quarantine_path = f"{store.restricted_dir}/export_quarantine"
    with store.log.change("backfill") as txn:
        upserted, _ = run_concurrently(
            store.spark,
            lambda: store.merge(
                txn, candidates_from_export(requests_from_spend_logs(entries))
            ),
            lambda: update_quarantine(
                txn,
                quarantine_path,
                entries.select("log_id.*"),
                filter_rejected_lines(entries),
            ),
        )
    changes = upserted.select(
        REQUEST.label,
        when(col("is_new"), "inserted").otherwise("updated").alias("change"),
    )
    return (
        store.table.read()
        .join(changes, REQUEST.label, "left")
        .fillna({"change": "kept"})
    )
