"""Utilities that use saved Spark ML model files to extract trees, truncate ensembles and convert them to SQL."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from airloom.functions.sql import double_literal
from airloom.workspace import new_scratch_location, create_small_table

# A leaf value, or a split as (feature index, threshold, left subtree, right subtree). Values <= threshold go left.
Tree = float | Sequence


def read_trees(
    spark: SparkSession, model: GBTClassificationModel | GBTRegressionModel
) -> list[Tree]:
    """Return the model's trees in order, with leaf values multiplied by the tree weight."""
    model_path = new_scratch_location(spark)
    model.save(model_path.uri)
    nodes_df = spark.read.parquet((model_path / "data").uri).select(
        "treeID", "nodeData.*"
    )
    nodes = {
        (row.treeID, row.id): row for row in nodes_df.drop("impurityStats").collect()
    }

    def build_subtree(tree_id: int, node_id: int, weight: float) -> Tree:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return weight * node.prediction
        children = (
            build_subtree(tree_id, child_id, weight)
            for child_id in (node.leftChild, node.rightChild)
        )
        return (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold[0],
            *children,
        )

    return [
        build_subtree(tree_id, 0, weight)
        for tree_id, weight in enumerate(model.treeWeights)
    ]


def truncate_ensemble(
    spark: SparkSession, model: GBTRegressionModel, num_trees: int
) -> GBTRegressionModel:
    """Return a model containing only the first ``num_trees`` trees."""
    if num_trees == model.getNumTrees:
        return model
    source_path = new_scratch_location(spark)
    target_path = new_scratch_location(spark)
    model.save(source_path.uri)
    for table in ("data", "treesMetadata"):
        table_df = spark.read.parquet((source_path / table).uri)
        table_df.filter(table_df[0] < num_trees).write.parquet(
            (target_path / table).uri
        )
    metadata = json.loads(
        spark.read.text((source_path / "metadata").uri).first().value
    ) | {"numTrees": num_trees}
    create_small_table(spark, [(json.dumps(metadata),)], "value string").write.text(
        (target_path / "metadata").uri
    )
    return GBTRegressionModel.load(target_path.uri)


def ensemble_sum_sql(trees: Sequence[Tree], feature_exprs: Sequence[str]) -> str:
    """Build one SQL expression that sums the trees' predictions. Intended for a few small trees."""

    def tree_to_sql(tree: Tree) -> str:
        if isinstance(tree, float):
            return double_literal(tree)
        feature_idx, threshold, left, right = tree
        return f"IF({feature_exprs[feature_idx]} <= {double_literal(threshold)}, {tree_to_sql(left)}, {tree_to_sql(right)})"

    return f"({' + '.join(map(tree_to_sql, [0.0, *trees]))})"
