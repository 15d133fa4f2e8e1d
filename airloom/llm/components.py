"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from airloom.workspace import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    graph_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map edges ``(node, other)`` to rows ``(node, root)``, where ``root`` is the component's minimum node id.

    Roots and isolated nodes are omitted. Each task contracts its partition of the edges to stars. Overlapping stars
    from different tasks are merged alternately on shared leaves and through their centres, which converges in a
    logarithmic number of iterations (based on Kiveris et al. 2014). No task has to collect all edges of one centre.
    """
    edges = materialize(graph_df.select("node", col("other").alias("root")))
    n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    edges = edges.repartition(n_partitions)
    while True:
        stars = materialize(
            edges.mapInArrow(_contract_to_stars, "node long, root long")
        )
        if _stars_are_disjoint(stars):
            return stars
        parents = materialize(stars.groupBy("node").min("root").toDF("root", "above"))
        relabelled = stars.join(parents, "root", "left").select(
            "node", coalesce("above", "root").alias("root")
        )
        edges = relabelled.repartition(n_partitions, "node")


def _stars_are_disjoint(stars: DataFrame) -> bool:
    roles = stars.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, as_leaf, as_centre)"
    )
    star_counts = roles.groupBy("node").agg(
        (F.sum("as_leaf") + F.max("as_centre")).alias("stars")
    )
    return star_counts.filter("stars > 1").count() == 0


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1).ravel(), return_inverse=True
    )
    left, right = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    is_leaf = nodes != nodes[root]
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})
