"""Apply new list prices to the full history of a stored request table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if

from meterline.functions.arithmetic import sum_money, totals
from meterline.functions.pricing import PriceList
from meterline.plans.request_store import RequestStore
from meterline.scratch import materialize
from meterline.sinks.parquet import collect_date_partitions
from meterline.sources.request_table import with_derived_columns

PRICED_COLUMNS = ("cache_savings", "spend_haiku")


def reprice_requests(store: RequestStore, prices: PriceList) -> DataFrame:
    """Recompute `PRICED_COLUMNS` from stored token counts and save `prices` for all later merges.

    No raw logs are needed, and billed spend and labels are unchanged. Only date partitions with changed values are
    rewritten, so a rerun writes nothing. Returns the `requests` and `repriced` counts per `date` and `model`, with the
    new and previous (`_before`) totals of both columns.
    """
    with store.log.change("reprice") as txn:
        store.set_prices(txn, prices)
        before_columns = {f"{name}_before": col(name) for name in PRICED_COLUMNS}
        repriced = with_derived_columns(
            store.table.read().withColumns(before_columns), prices
        )
        has_changed = array(*PRICED_COLUMNS) != array(*before_columns)
        report = materialize(
            repriced.groupBy("date", "model").agg(
                count("*").alias("requests"),
                count_if(has_changed).alias("repriced"),
                *[sum_money(col(name)).alias(name) for name in before_columns],
                *totals(*PRICED_COLUMNS),
            )
        )
        if dates := collect_date_partitions(report.filter(col("repriced") > 0)):
            txn.replace(
                store.table,
                with_derived_columns(store.table.read(dates), prices),
                dates,
            )
    return report
