"""Lloyd's k-means, initialised from a given cluster assignment and run to convergence.

MLlib's KMeans does not accept initial centres and stops after a fixed number of iterations. Starting from a
known assignment makes the result deterministic and never worse than that assignment.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, lit, struct, transform

Centres = list[tuple[float, ...]]

# Squared distances at or below this threshold are treated as rounding error.
_SAME_POINT_TOLERANCE = 1e-24


def refine_clusters(
    points: DataFrame,
    features: Sequence[str],
    initial_assignment: Column,
    k: int,
    tolerance: float,
) -> Column:
    """Refine `initial_assignment` and return a column with each point's zero-based cluster index.

    On convergence, no point is closer to another cluster's mean than to its own by more than `tolerance`, and
    all `k` clusters are non-empty if there are enough distinct points. Each iteration runs one aggregation over
    `points`, which should be materialized, and collects one row per cluster.
    """
    centres = _compute_centres(points, features, initial_assignment)
    while centres:
        centres = _reseed_empty_clusters(points, features, centres, k)
        assignment = _nearest_centre(features, centres)["cluster"]
        new_centres = _compute_centres(points, features, assignment)
        if (
            len(new_centres) == len(centres)
            and max(map(math.dist, centres, new_centres)) <= tolerance / 2
        ):
            return assignment
        centres = new_centres
    return lit(0)


def _compute_centres(
    points: DataFrame, features: Sequence[str], assignment: Column
) -> Centres:
    rows = points.groupBy(assignment.alias("cluster")).avg(*features).collect()
    return [tuple(row[1:]) for row in sorted(rows)]


def _nearest_centre(features: Sequence[str], centres: Centres) -> Column:
    def score_centre(centre: Column, cluster_index: Column) -> Column:
        squared_distance = sum(
            (col(name) - centre[axis]) ** 2 for axis, name in enumerate(features)
        )
        return struct(
            squared_distance.alias("distance"), cluster_index.alias("cluster")
        )

    return array_min(transform(lit([list(centre) for centre in centres]), score_centre))


def _reseed_empty_clusters(
    points: DataFrame, features: Sequence[str], centres: Centres, k: int
) -> Centres:
    """Reseed each empty cluster with the point farthest from its nearest centre."""
    while len(centres) < k:
        farthest = F.max(
            struct(_nearest_centre(features, centres)["distance"], *features)
        )
        squared_distance, *point = points.agg(farthest).first()[0]
        if squared_distance <= _SAME_POINT_TOLERANCE:
            break
        centres = [*centres, tuple(point)]
    return centres
