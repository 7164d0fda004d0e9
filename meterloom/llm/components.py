"""Connected components of an edge table: local union-find within each task, then iterative joins across tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from meterloom.session import materialize

FOREST_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to ``root``, the smallest id in its component.

    In each iteration a node takes its smallest neighbour as its parent. The edge to the parent is redirected to the
    grandparent, and every other edge moves to the parents of its endpoints, until only star graphs remain. The edge
    count never grows. Both sides of each join are materialized, so AQE can split a partition skewed by a hot root.
    """
    node = col("node")
    root = col("root")
    parent = col("parent")
    forest = materialize(edges.mapInArrow(_contract_edges, FOREST_SCHEMA))
    while True:
        parents = materialize(forest.groupBy("node").agg(F.min("root").alias("parent")))
        joined = forest.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        src = when(root == parent, node).otherwise(parent)
        dst = coalesce("above", "root")
        relinked = joined.select(
            greatest(src, dst).alias("node"),
            least(src, dst).alias("root"),
            ((root != parent) | col("above").isNotNull()).alias("moved"),
        )
        updated = materialize(
            relinked.filter(node != root)
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        forest = updated.drop("moved")
        if updated.filter("moved").isEmpty():
            return forest


def union_find(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to one from each non-root ``node`` to ``root``, the smallest id in its component."""
    ids, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    parents = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parents != np.arange(len(ids))
    return pa.record_batch({"node": ids[is_child], "root": ids[parents[is_child]]})


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (union_find(batch[0].to_numpy(), batch[1].to_numpy()) for batch in batches)
