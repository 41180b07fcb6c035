"""Load per-call JSON documents into the pseudonymised request table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from meterline.concurrency import run_concurrently
from meterline.functions.pricing import PriceList
from meterline.plans.request_store import RequestStore, candidates_from_documents
from meterline.scratch import materialize, materialize_sequentially, scratch_scope
from meterline.sinks.parquet import PartitionedTable
from meterline.sinks.quarantine import update_quarantine
from meterline.sources.folders import Container
from meterline.sources.manifest import Manifest, batch_by_file_count
from meterline.sources.request_logs import (
    LOG_FOLDER,
    filter_valid_documents,
    get_latest_documents,
    parse_documents,
    filter_rejected_documents,
)


def load_requests(
    files: DataFrame,
    output_dir: str,
    known_users: DataFrame | None = None,
    prices: PriceList | None = None,
) -> DataFrame:
    """Merge log files (`blob_path`, `body`) into the dashboard's request table and return the table.

    The table holds no raw user, session or request IDs; see `RequestStore`. Rejected files go to `restricted/quarantine`.
    Requests and labels from earlier loads, backfills or refreshes are preserved. The load is idempotent.
    """
    store = RequestStore(files.sparkSession, output_dir, known_users, prices)
    merge_documents(store, [files], "load")
    return store.table.read()


@scratch_scope()
def merge_documents(store: RequestStore, groups: Iterable[DataFrame], job: str) -> None:
    """Parse one or more groups of log files sequentially and merge them in a single transaction."""
    parsed = materialize_sequentially(map(parse_documents, groups), store.spark)
    quarantine_dir = f"{store.restricted_dir}/quarantine"
    processed_paths = parsed.select("blob_path")
    with store.log.change(job) as txn:
        run_concurrently(
            store.spark,
            lambda: store.merge(
                txn,
                candidates_from_documents(get_latest_documents(parsed)),
                rereads=True,
            ),
            lambda: update_quarantine(
                txn, quarantine_dir, processed_paths, filter_rejected_documents(parsed)
            ),
        )


class ContainerLoader:
    """Incrementally loads new or modified documents from a container into a store."""

    def __init__(self, container: Container, store: RequestStore):
        self._container = container
        self._store = store
        self._manifest = Manifest(
            store.spark,
            container.root,
            LOG_FOLDER,
            f"{store.restricted_dir}/state/manifest",
        )

    @scratch_scope()
    def run(self, job: str = "load") -> None:
        manifest = self._manifest
        if pending_folders := manifest.unsettled(manifest.discover()):
            listings = (
                materialize(manifest.new_files(batch))
                for batch in batch_by_file_count(pending_folders)
            )
            merge_documents(self._store, map(self._container.documents, listings), job)
            manifest.settle(pending_folders)


def quarantine_documents(parsed: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine the rows rejected by `parse_documents`, with body and reason, and return the stored rows."""
    rejected = filter_rejected_documents(parsed)
    table = PartitionedTable(
        parsed.sparkSession,
        f"{output_dir}/restricted/quarantine",
        rejected.schema,
        by="reason",
    )
    table.replace(rejected)
    return table.read()


def find_unparseable_numbers(parsed: DataFrame) -> DataFrame:
    """Return each valid file and column where an unparseable number was loaded as a fallback value or 0."""
    return filter_valid_documents(parsed).select(
        "blob_path", explode("unreadable").alias("column_name")
    )
