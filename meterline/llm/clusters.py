"""Connected components of linked documents, each identified by its smallest document id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from meterline.operators.components import connected_components
from meterline.operators.skew import salted_lookup_join, rows_per_task
from meterline.scratch import materialize


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Return `doc_id` and `component_id` for each document in the materialized `edges` (`doc_id`, `other_id`).

    Uses distributed graph contraction. If the edge count fits in a single task, that task computes the components
    instead, giving the same result in one stage.
    """
    edges = edges.select("doc_id", "other_id")
    if edges.count() <= rows_per_task(edges.sparkSession):
        return materialize(
            edges.coalesce(1).mapInArrow(
                _find_local_components, "doc_id bigint, component_id bigint"
            )
        )
    members = materialize(
        connected_components(edges.select(array("doc_id", "other_id").alias("nodes")))
    )
    min_ids = members.groupBy("component").agg(F.min("node").alias("component_id"))
    return materialize(
        salted_lookup_join(members, min_ids, ["component"]).select(
            col("node").alias("doc_id"), "component_id"
        )
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find: attach each edge's larger root to the smaller and compress paths until convergence."""
    edge_arrays = [
        np.column_stack([batch["doc_id"], batch["other_id"]]) for batch in batches
    ]
    if not edge_arrays:
        return
    ids, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    edges = edges.reshape(-1, 2)
    roots = np.arange(len(ids))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
    yield pa.record_batch({"doc_id": ids, "component_id": ids[roots]})
