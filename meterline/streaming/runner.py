"""Helpers for starting and awaiting streaming queries.

Every job takes `every`: a trigger interval such as `"5 minutes"` to run continuously, or None to process all
available data and stop. In both modes the job resumes where it left off. The queries themselves are stateless:
a batch reads any state it needs from tables written by earlier batches.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterline.scratch import new_scratch_path, scratch_scope


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch. A failed batch is replayed on restart."""

    def run_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .foreachBatch(run_batch)
        .start()
    )


def run_periodically(
    spark: SparkSession, job: Callable[[], None], every: str | None
) -> StreamingQuery:
    """Run `job` on each trigger of a rate stream used only as a timer. The job discovers its own input."""
    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return for_each_batch(
        rate_stream, lambda _batch: job(), new_scratch_path(spark, "clock"), every
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
