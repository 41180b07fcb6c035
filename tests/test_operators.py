import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count, desc, floor, lit, spark_partition_id, when

from meterline.operators.components import connected_components
from meterline.operators.dedupe import keep_first
from meterline.operators.kmeans import refine_clusters
from meterline.operators.least_squares import fit_least_squares
from meterline.operators.numbering import number_rows, running_total
from meterline.operators.quantiles import exact_quantiles
from meterline.operators.skew import ROWS_PER_TASK, salted_lookup_join
from meterline.operators.spread import repartition_for_parallelism
from tests.support.compare import get_physical_plan


def test_keep_first_drops_duplicates_before_shuffle(spark):
    df = spark.createDataFrame(
        [("hot", n) for n in range(100)] + [(None, 7), (None, 8)], "key string, n int"
    )
    latest_df = keep_first(df, ["key"], [desc("n")])
    assert set(latest_df.collect()) == {("hot", 99), (None, 8)}
    assert "WindowGroupLimit" in get_physical_plan(latest_df).split("Exchange")[-1]


@pytest.mark.parametrize("task_rows", [7, 150, 1_000])
def test_row_numbers_and_running_totals_are_independent_of_partitioning(
    spark, setting, task_rows
):
    setting(ROWS_PER_TASK, task_rows)
    group_sizes = {"hot": 100, None: 40, "small": 3, "": 1}
    rows = [
        (group, position, position % 4)
        for group, size in group_sizes.items()
        for position in range(size)
    ]
    df = spark.createDataFrame(
        random.Random(0).sample(rows, len(rows)), "group string, place int, weight int"
    )

    numbered_rows = number_rows(
        df, "number", [desc("place")], within=["group"], first=0
    ).collect()
    assert Counter(numbered_rows) == Counter(
        (*row, group_sizes[row[0]] - 1 - row[1]) for row in rows
    )

    def sum_weights(row_count: int) -> int:
        return sum(position % 4 for position in range(row_count))

    totals_df = running_total(df, ["place"], within=["group"], weight="weight")
    assert Counter(totals_df.collect()) == Counter(
        (*row, sum_weights(row[1] + 1)) for row in rows
    )


@pytest.mark.parametrize("within", [[], ["group"]])
def test_number_rows_distributes_large_group_across_tasks(spark, setting, within):
    setting(ROWS_PER_TASK, 1_000)
    df = spark.range(24_000).withColumn("group", lit("hot"))
    numbered_df = number_rows(df, "number", ["id"], within, first=0)
    assert numbered_df.filter("number = id").count() == 24_000
    partition_sizes = (
        numbered_df.groupBy(spark_partition_id())
        .agg(count("number").alias("rows"))
        .collect()
    )
    assert (
        max(partition.rows for partition in partition_sizes)
        < 24_000 * 2 / spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_distributes_hot_key_without_broadcast_or_aqe(spark, setting, how):
    setting(ROWS_PER_TASK, 500)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", "false")
    join_key = when(col("id") % 10 < 8, -1).when(col("id") % 10 == 8, col("id"))
    skewed_df = spark.range(24_000, numPartitions=32).select(join_key.alias("key"))
    lookup_df = skewed_df.filter("key < 12000").groupBy("key").count()
    joined_df = salted_lookup_join(skewed_df, lookup_df, ["key"], how)
    assert Counter(joined_df.collect()) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )
    partition_sizes = Counter(
        partition
        for partition, _ in joined_df.select(spark_partition_id(), "count").collect()
    )
    assert max(partition_sizes.values()) < 24_000 / 3


@pytest.mark.parametrize("task_rows", [5, 10_000])
def test_quantiles_are_exact(spark, setting, task_rows):
    setting(ROWS_PER_TASK, task_rows)
    rng = np.random.default_rng(0)
    groups = {
        "wide": [*rng.normal(0, 100, 300), 0.0, -0.0, 5e-324, -1e300],
        "one bucket": 1 + rng.random(200) * 1e-9,
        "ties": [1.0] * 90 + [300.0] * 30,
        "pair": [1.0, 1_000.0],
        "single": [4.0],
    }
    rows = [
        (group, float(value)) for group, values in groups.items() for value in values
    ] + [("pair", None)]
    probabilities = {
        "least": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "q3": 0.75,
        "p99": 0.99,
        "most": 1.0,
    }
    quantiles_df = exact_quantiles(
        spark.createDataFrame(rows, "group string, x double"),
        "x",
        probabilities,
        ["group"],
    )
    assert {group: stats for group, *stats in quantiles_df.collect()} == {
        group: pytest.approx(
            [len(values), *np.quantile(values, list(probabilities.values()))], rel=1e-14
        )
        for group, values in groups.items()
    }


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = [[f"a{n}", f"a{n + 1}"] for n in range(300)]
    star = [["b", f"b{n}", f"b{n}'"] for n in range(200)]
    edges_df = spark.createDataFrame(
        [(nodes,) for nodes in [*chain, *star, ["c"], ["c"], []]], "nodes array<string>"
    )
    components = connected_components(edges_df).collect()
    assert len(components) == 301 + 401 + 1
    assert sorted(
        (node, component[0])
        for node, component in {(row.node[0], row.component) for row in components}
    ) == [
        ("a", "a"),
        ("b", "b"),
        ("c", "c"),
    ]


def test_least_squares_minimizes_error_even_when_rank_deficient(spark):
    rng = np.random.default_rng(0)
    full_rank = rng.random((50, 3)) * [1, 1e4, 1e-3]
    designs = {
        "free": full_rank,
        "copy": full_rank[:, [0, 0, 1]],
        "zero": full_rank * [0, 1, 1],
        "one row": full_rank[:1],
    }
    targets = {
        name: x @ [2, 3e-4, -50] + rng.normal(0, 0.1, len(x))
        for name, x in designs.items()
    }
    rows = [
        (name, *row)
        for name, x in designs.items()
        for row in np.c_[x, targets[name]].tolist()
    ]
    df = spark.createDataFrame(
        rows, "name string, a double, b double, c double, y double"
    )
    fits = fit_least_squares(
        df, ["name"], [col(name) for name in "abc"], col("y")
    ).collect()
    assert {fit.name: fit.observations for fit in fits} == {
        name: len(x) for name, x in designs.items()
    }
    for name, _, coefficients in fits:
        x, y = designs[name], targets[name]
        assert x @ coefficients == pytest.approx(x @ np.linalg.lstsq(x, y)[0])


@pytest.mark.parametrize(
    ("places", "clusters"),
    [
        ([0, 0, 0, 0, 0, 0, 0, 1, 2, 3], 4),
        ([0.1] * 9, 1),
        ([0, 0, 0, 0, 5], 2),
        ([], 0),
    ],
)
def test_kmeans_assigns_one_cluster_per_distinct_point(spark, places, clusters):
    points_df = spark.createDataFrame(
        [(n, float(x)) for n, x in enumerate(places)], "n int, x double"
    )
    assignments = (
        points_df.select(
            "x", refine_clusters(points_df, ["x"], floor(col("n") / 3), 4, 0.01)
        )
        .distinct()
        .collect()
    )
    assert len(assignments) == len({cluster for _, cluster in assignments}) == clusters


def test_repartitions_only_inputs_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(100, numPartitions=parallelism)
    assert repartition_for_parallelism(df, "id") is df
    assert (
        repartition_for_parallelism(df.coalesce(1), "id").rdd.getNumPartitions()
        >= parallelism / 2
    )
