"""Change history of a stored request table across loads, backfills and refreshes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from meterline.functions.times import utc_date
from meterline.plans.request_store import RequestStore

EVENTS = ("inserted", "updated", "moved_in", "moved_out")


def changes_by_date(store: RequestStore, after: int = 0) -> DataFrame:
    """Return the `job`, `EVENTS` counts and running `requests` total per `change_number` and affected `date`.

    A correction that changes the start date counts as `moved_out` of the old date and `moved_in` to the new one;
    otherwise it is `updated`. A consumer that read the table as of change `after` need only reread these dates, unless
    it was repriced or repaired since. Counts come from the version index, so no requests are read or raw IDs exposed.
    """
    date, previous_date = (
        utc_date(col(f"{name}.start_time")) for name in ("version", "replaced")
    )
    event_type = (
        when(previous_date.isNull(), "inserted")
        .when(previous_date == date, "updated")
        .otherwise("moved_in")
    )
    events = array(
        struct(date.alias("date"), event_type.alias("event")),
        struct(
            when(previous_date != date, previous_date).alias("date"),
            lit("moved_out").alias("event"),
        ),
    )
    row_delta = col("inserted") + col("moved_in") - col("moved_out")
    jobs = store.log.history().select(col("number").alias("change_number"), "job")
    return (
        store.versions.succession()
        .select("change_number", inline(events))
        .dropna(subset="date")
        .groupBy("change_number", "date")
        .agg(*[count_if(col("event") == name).alias(name) for name in EVENTS])
        .withColumn(
            "requests",
            F.sum(row_delta).over(Window.partitionBy("date").orderBy("change_number")),
        )
        .filter(col("change_number") > after)
        .join(jobs, "change_number")
        .select("change_number", "job", "date", *EVENTS, "requests")
    )
