"""A random forest trained with Spark ML and evaluated as a single SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, col, expr, lit

from meterline.scratch import new_scoped_scratch_path


@dataclass(frozen=True)
class RandomForest:
    """A binary classifier whose `trees` are SQL expressions over the feature columns, each returning 0 or 1."""

    trees: tuple[str, ...]

    def votes(self) -> Column:
        """Return the fraction of trees that predict 1."""
        predictions = array(*map(expr, self.trees))
        return aggregate(predictions, lit(0), lambda acc, x: acc + x) / len(self.trees)


def fit_forest(
    train_df: DataFrame,
    features: Sequence[str],
    num_trees: int,
    max_depth: int,
    seed: int = 0,
) -> RandomForest:
    """Train a random forest to predict the boolean `label` column from non-null numeric `features`."""
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        train_df
    )
    estimator = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    model = estimator.fit(vectors.select("features", col("label").cast("double")))
    model.save(model_path := new_scoped_scratch_path(train_df.sparkSession))
    node_rows = (
        train_df.sparkSession.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes = {(node.treeID, node.id): node for node in node_rows}

    def to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return str(int(node.prediction))
        feature, (threshold,) = (
            features[node.split.featureIndex],
            node.split.leftCategoriesOrThreshold,
        )
        return f"IF(`{feature}` <= {threshold!r}D, {to_sql(tree_id, node.leftChild)}, {to_sql(tree_id, node.rightChild)})"

    return RandomForest(tuple(to_sql(tree_id, 0) for tree_id in range(num_trees)))
