"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020), applied to small
hyperedges instead of pairwise edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    size,
    sort_array,
    transform,
    xxhash64,
)

from meterline.operators.skew import salted_lookup_join
from meterline.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node in `edges`. A component's ID is one of its nodes.

    Each row of `edges` connects a small set of nodes, given in the array column `nodes`. Each iteration replaces
    every node with its leader: the node with the smallest hash among itself and its neighbours. The graph shrinks
    geometrically, so even a long chain takes a logarithmic number of iterations. No adjacency lists are built.
    """
    leader_mappings = []
    while True:
        leaders = materialize(_elect_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = materialize(_contract(edges, leaders))
        if edges.isEmpty():
            break

    components = leader_mappings.pop().toDF("node", "component")
    for leaders in reversed(leader_mappings):
        components = salted_lookup_join(
            leaders, components.toDF("leader", "component"), ["leader"]
        ).select("node", coalesce("component", "leader").alias("component"))
    return components


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hashes = transform("nodes", lambda node: xxhash64(lit(seed), node))
    return (
        edges.select(
            explode("nodes").alias("node"),
            array_min(arrays_zip(hashes, "nodes")).alias("draw"),
        )
        .groupBy("node")
        .agg(F.min("draw")["nodes"].alias("leader"))
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    edge_nodes = edges.select(
        col("nodes").alias("link"), explode("nodes").alias("node")
    )
    return (
        salted_lookup_join(edge_nodes, leaders, ["node"])
        .groupBy("link")
        .agg(sort_array(collect_set("leader")).alias("nodes"))
        .filter(size("nodes") > 1)
        .select("nodes")
        .distinct()
    )
