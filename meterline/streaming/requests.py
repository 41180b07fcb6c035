"""Incrementally refresh the pseudonymised request table as per-call log files arrive.

Each batch loads the new files into the `RequestStore`. A refresh therefore reuses the data and labels stored by
earlier loads and backfills, accepts arbitrarily late files, and is idempotent when a batch is replayed on restart.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterline.plans.request_load import ContainerLoader, merge_documents
from meterline.plans.request_store import RequestStore
from meterline.sources.folders import Container
from meterline.streaming.runner import for_each_batch, run_periodically

REFRESH_INTERVAL = "5 minutes"


def start_request_refresh(
    files: DataFrame, store: RequestStore, every: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Merge a stream of (`blob_path`, `body`) documents into the request store."""
    checkpoint_dir = f"{store.restricted_dir}/state/checkpoint"
    return for_each_batch(
        files,
        lambda batch: merge_documents(store, [batch], "refresh"),
        checkpoint_dir,
        every,
    )


def start_container_refresh(
    container: Container, store: RequestStore, every: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Poll a container and load its new documents, resuming from its last load."""
    loader = ContainerLoader(container, store)
    return run_periodically(store.spark, lambda: loader.run("refresh"), every)
