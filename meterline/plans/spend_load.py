"""Jobs that process the flat spend-log export."""

from pyspark.sql import DataFrame

from meterline.concurrency import run_concurrently
from meterline.functions.pricing import LIST_PRICES, PriceList
from meterline.metrics.cube import usage_cube
from meterline.plans.request_store import RequestStore, candidates_from_export
from meterline.scratch import materialize, scratch_scope
from meterline.sinks.changes import TableOwnershipError
from meterline.sinks.parquet import PartitionedTable
from meterline.sources.request_table import REQUEST_SCHEMA
from meterline.sources.spend_lines import filter_rejected_lines, parse_spend_log_lines
from meterline.sources.spend_logs import (
    filter_rejected_entries,
    requests_from_spend_logs,
)


def load_spend_logs(
    logs: DataFrame, output_dir: str, prices: PriceList = LIST_PRICES
) -> DataFrame:
    """Write the export's requests to `requests`, partitioned by date, and its invalid entries to `quarantine`.

    Both tables are fully overwritten, so the load is idempotent. Returns the stored requests.
    """
    return _load(logs, filter_rejected_entries(logs), output_dir, prices)


@scratch_scope()
def load_spend_lines(
    lines: DataFrame, output_dir: str, prices: PriceList = LIST_PRICES
) -> DataFrame:
    """Load a JSONL export like `load_spend_logs`. Each invalid line is quarantined without failing the load."""
    entries = materialize(parse_spend_log_lines(lines))
    return _load(entries, filter_rejected_lines(entries), output_dir, prices)


def _load(
    logs: DataFrame, rejected: DataFrame, output_dir: str, prices: PriceList
) -> DataFrame:
    spark = logs.sparkSession
    if RequestStore(spark, output_dir).exists():
        raise TableOwnershipError(
            f"{output_dir} holds a pseudonymised request table, which this job would replace."
        )
    requests = PartitionedTable(spark, f"{output_dir}/requests", REQUEST_SCHEMA)
    quarantine = PartitionedTable(
        spark, f"{output_dir}/quarantine", rejected.schema, by="reason"
    )
    run_concurrently(
        spark,
        lambda: requests.replace(requests_from_spend_logs(logs, prices)),
        lambda: quarantine.replace(rejected),
    )
    return requests.read()


@scratch_scope()
def merge_pseudonymised_requests(
    requests: DataFrame,
    output_dir: str,
    known_users: DataFrame | None = None,
    prices: PriceList | None = None,
) -> DataFrame:
    """Upsert the requests of a full export into the pseudonymised table in `output_dir` and return the table.

    In a new directory, sessions and requests are numbered consecutively from 1. Later runs preserve these labels
    and apply any corrections in the export; see `RequestStore`.
    """
    store = RequestStore(requests.sparkSession, output_dir, known_users, prices)
    with store.log.change("anonymize") as txn:
        store.merge(txn, candidates_from_export(requests), rereads=True)
    return store.table.read()


def publish_usage_cube(
    requests: DataFrame, output_dir: str, name: str = "usage_cube"
) -> DataFrame:
    """Write the additive usage cube for `requests`, partitioned by date, and register it as the temp view `name`."""
    cube = usage_cube(requests)
    table = PartitionedTable(requests.sparkSession, f"{output_dir}/{name}", cube.schema)
    table.replace(cube)
    stored_cube = table.read()
    stored_cube.createOrReplaceTempView(name)
    return stored_cube
