"""Connected components of a graph of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlane.operators.joins import lookup
from stormlane.scratch import materialize
from stormlane.session import register_pickle_by_value

register_pickle_by_value(__name__)

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the integer edge list ``(a, b)`` with the smallest node ID in its ``component``.

    The edges are split into partitions of bounded size, and each task contracts its local components to single
    nodes. Nodes shared between partitions link these into a smaller graph, which is solved recursively. Edges
    are range-partitioned by node ID, so one pass does most of the work when adjacent nodes have similar IDs.
    """
    edge_table = materialize(
        edges.where(F.col("a") != F.col("b")).select("a", "b"), "edges"
    )
    partition_count = math.ceil(edge_table.count / edges_per_task)
    partitioned_df = (
        edge_table.rows.repartitionByRange(partition_count, "a", "b")
        if partition_count > 1
        else edge_table.rows.repartition(1)
    )
    local_labels_df = materialize(
        partitioned_df.mapInPandas(_label_partition, "node long, component long"),
        "components",
    ).rows
    if partition_count <= 1:
        return local_labels_df

    min_labels = materialize(
        local_labels_df.groupBy("node").agg(F.min("component").alias("a")), "lowest"
    )
    contracted_edges_df = (
        lookup(local_labels_df, min_labels, ["node"], "inner")
        .select("a", F.col("component").alias("b"))
        .distinct()
    )
    merged_labels_df = connected_components(
        contracted_edges_df, edges_per_task
    ).withColumnRenamed("node", "a")
    return lookup(min_labels.rows, merged_labels_df, ["a"]).select(
        "node", F.coalesce("component", "a").alias("component")
    )


def _label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    edges = [batch.to_numpy(dtype=np.int64) for batch in batches]
    if edges:
        nodes, endpoint_indices = np.unique(np.concatenate(edges), return_inverse=True)
        src, dst = endpoint_indices.reshape(-1, 2).T
        yield pd.DataFrame(
            {
                "node": nodes,
                "component": nodes[compute_component_labels(len(nodes), src, dst)],
            }
        )


def compute_component_labels(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(node_count)`` with the smallest node in its component, given edges ``(src, dst)``."""
    parent = np.arange(node_count)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parent
