"""SparkSession setup with a default configuration tuned for these jobs.

Results do not depend on this configuration: every function also works with an externally created session, in any
time zone.
"""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A single batch generates more classes than the default cache size of 100, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column expression is slow for wide JSON projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with `DEFAULT_SPARK_CONF`, overridden by `extra_conf`; spark-submit may supply the master."""
    builder = SparkSession.builder.appName("meterline").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session whose configuration can be changed without affecting other jobs."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
