"""Skew-tolerant pairwise comparison within buckets, and clustering of the matching members.

An oversized bucket is hash-partitioned into parts, and each pair of parts forms a tile, so any two members share a
tile of bounded size. Each task compares the members of its tiles and emits only a spanning forest of the matches
rather than every matching pair.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.operators.components import (
    connected_components,
    compute_component_labels,
)
from stormlane.operators.joins import lookup
from stormlane.scratch import materialize
from stormlane.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Takes a batch of complete tiles and each row's tile end index. Yields parallel arrays of matching row indices.
Comparison = Callable[
    [pa.RecordBatch, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]
]


def find_edges_in_buckets(
    members: DataFrame, compare: Comparison, weight: Column, part_weight: int
) -> DataFrame:
    """Return edges ``(a, b)`` that connect the ``node`` values of matching members within each ``bucket``."""
    part_counts = members.groupBy("bucket").agg(
        F.least(F.ceil(F.sum(weight) / part_weight), F.count("*")).alias("parts")
    )
    num_parts = F.col("parts")
    node_part = F.pmod(F.xxhash64("node"), F.col("parts"))
    other_parts = F.array_remove(F.sequence(F.lit(0), num_parts - 1), node_part)
    replicated = lookup(
        members, part_counts.where(num_parts > 2), ["bucket"]
    ).withColumn("other", F.explode_outer(other_parts))
    # A hash collision between two tiles only causes extra comparisons.
    tile_id = F.xxhash64(
        "bucket", F.least(node_part, "other"), F.greatest(node_part, "other")
    )
    tiles = replicated.withColumn("tile", tile_id).drop("bucket", "parts", "other")
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(
        functools.partial(_build_spanning_forests, compare=compare), "a long, b long"
    ).distinct()


def with_connected_components(
    df: DataFrame, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum ``doc_id`` in the connected component of each row's ``node``."""
    components = materialize(connected_components(edges), "components")
    labelled = lookup(df, components, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )
    component_stats = labelled.groupBy("component").agg(
        F.min("doc_id").alias(output_col), F.count("*").alias("members")
    )
    min_doc_ids = component_stats.where(F.col("members") > 1).drop("members")
    return lookup(labelled, min_doc_ids, ["component"]).withColumn(
        output_col, F.coalesce(output_col, "doc_id")
    )


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], compare: Comparison
) -> Iterator[pa.RecordBatch]:
    for members in _iter_complete_tiles(batches):
        tile_ids = members["tile"].to_numpy()
        nodes = members["node"].to_numpy()
        roots = np.arange(len(nodes))
        for a, b in compare(members, np.searchsorted(tile_ids, tile_ids, "right")):
            roots = compute_component_labels(len(nodes), roots[a], roots[b])[roots]
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch({"a": nodes[roots][is_non_root], "b": nodes[is_non_root]})


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if last_tile_start or (buffer and buffer[-1]["tile"][0].as_py() != tile_ids[0]):
            yield pa.concat_batches([*buffer, batch[:last_tile_start]])
            buffer = []
        buffer.append(batch[last_tile_start:])
    if buffer:
        yield pa.concat_batches(buffer)
