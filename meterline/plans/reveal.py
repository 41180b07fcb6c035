"""Re-identification of a stored pseudonymised request table, for administrators.

Raw values come only from the stored label maps, so this works after the logs have been deleted.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from meterline.concurrency import run_concurrently
from meterline.filesystem import StoragePath
from meterline.plans.request_store import RequestStore
from meterline.privacy.pseudonyms import (
    REQUEST,
    SESSION,
    USER,
    Identifier,
    reveal_user_spend,
)
from meterline.scratch import scratch_scope
from meterline.sinks.json_document import write_json_object

USER_MAP_FILE = "user_map.json"


def list_pseudonyms(store: RequestStore) -> DataFrame:
    """Return every `label` ever issued, with its `kind`, `raw_value` and current number of `requests`."""
    requests = store.table.read()

    def count_requests_by_label(kind: Identifier, label_map: DataFrame) -> DataFrame:
        return label_map.join(
            requests.groupBy(kind.label).count(), kind.label, "left"
        ).select(
            lit(kind.name).alias("kind"),
            col(kind.label).alias("label"),
            col(kind.raw).alias("raw_value"),
            zeroifnull("count").alias("requests"),
        )

    maps = {USER: store.users, SESSION: store.sessions, REQUEST: store.requests}
    return reduce(
        DataFrame.union,
        [count_requests_by_label(kind, id_map.read()) for kind, id_map in maps.items()],
    )


@scratch_scope()
def save_pseudonyms(store: RequestStore, save_dir: str) -> DataFrame:
    """Write `pseudonyms`, `user_spend` and `USER_MAP_FILE` to a new directory and return the stored `pseudonyms`.

    All three outputs contain raw ids. The store is not modified.
    """
    spark = store.spark
    pseudonyms = list_pseudonyms(store)
    save_path = StoragePath(spark, save_dir)
    if (
        save_path.lies_in(StoragePath(spark, store.table.path))
        or not save_path.is_empty()
    ):
        raise ValueError(
            f"Save real identities to a new folder apart from the request table, not to {save_dir}."
        )
    run_concurrently(
        spark,
        lambda: pseudonyms.write.parquet(f"{save_dir}/pseudonyms"),
        lambda: reveal_user_spend(store.table.read(), store.users.read()).write.parquet(
            f"{save_dir}/user_spend"
        ),
        lambda: write_json_object(store.users.read(), f"{save_dir}/{USER_MAP_FILE}"),
    )
    return spark.read.schema(pseudonyms.schema).parquet(f"{save_dir}/pseudonyms")
