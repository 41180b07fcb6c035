"""Identity resolution: link API key identifiers to people across key renames and rotations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    instr,
    lit,
    posexplode,
    substr,
    substring_index,
    when,
)

from meterline.functions.arithmetic import total
from meterline.functions.labels import is_anonymous
from meterline.operators.components import connected_components
from meterline.operators.skew import salted_lookup_join
from meterline.scratch import materialize
from meterline.sources.call_lines import IDENTITY_FIELDS


def link_identities(calls: DataFrame) -> DataFrame:
    """Return one row per identifier (`kind`, `value`) in the parsed calls, with the `person` it resolves to.

    Identifiers logged together are linked transitively, and each connected component is one person, identified by
    its smallest `kind:value`. `identifiers` and `records` are per-person totals.
    """
    values = {kind: col("identities")[kind] for kind in IDENTITY_FIELDS}
    nodes = [
        when(~is_anonymous(value), concat(lit(f"{kind}:"), value))
        for kind, value in values.items()
    ]
    links = materialize(
        calls.groupBy(array_compact(array(*nodes)).alias("nodes")).count()
    )
    # Attribute each record to its first identifier only, to avoid double counting in the per-person totals.
    identifiers = materialize(
        links.select(posexplode("nodes").alias("position", "node"), "count")
        .groupBy("node")
        .agg(total(when(col("position") == 0, col("count"))).alias("count"))
        .join(connected_components(links), "node")
    )
    person_totals = identifiers.groupBy("component").agg(
        F.min("node").alias("person"),
        count("*").alias("identifiers"),
        F.sum("count").alias("records"),
    )
    return salted_lookup_join(identifiers, person_totals, ["component"]).select(
        substring_index("node", ":", 1).alias("kind"),
        substr("node", instr("node", ":") + 1).alias("value"),
        "person",
        "identifiers",
        "records",
    )
