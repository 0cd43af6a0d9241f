"""Spatial aggregates over the points near each probe (query row), without enumerating all probe-point pairs.

Doubling both the orders and the flood reports quadruples the number of nearby pairs. To avoid this, Spark counts both
sides by key, salts the skewed keys, and shuffles probes and points once into tasks of bounded size. Each task sorts
its points along a space-filling curve and builds a ball tree with pre-aggregated measures. Probes traverse the tree
level by level: nodes entirely out of range are pruned, nodes entirely in range contribute their aggregates, and only
nodes that can still affect the result are expanded. Probe-node pairs are never shuffled or sorted. The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from stormlane.functions.columns import (
    Aggregate,
    build_agg_columns,
    column,
    alias_columns,
    or_default,
)
from stormlane.operators.joins import lookup
from stormlane.operators.together import TASK_COLUMN, cogroup_by_task
from stormlane.operators.versions import collapse_duplicates, expand_duplicates
from stormlane.scratch import MaterializedTable, materialize
from stormlane.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Target number of probes and points per task. Each tree is limited to roughly twice this many points.
ROWS_PER_TASK_SETTING = "spark.stormlane.searchRowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# Maximum number of children per tree node.
_BRANCHING_FACTOR = 4
_MAX_PAIRS_PER_BATCH = 32_768
# Padding added to each node's radius, in metres. Much larger than any floating-point rounding error.
_DISTANCE_TOLERANCE = 1e-5
_NO_TREE_ID = -1
# Match Spark's ordering, in which NaN is greater than any other number.
_AGGREGATE_UFUNCS = {F.sum: np.add, F.min: np.fmin, F.max: np.maximum}


class RowBatch:
    """An indexed view of probes or tree nodes within a task. ``batch[name]`` returns a column, with nulls as NaN."""

    def __init__(self, columns: Mapping[str, np.ndarray], indices: np.ndarray):
        self.columns, self.places = columns, indices

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name].take(self.places)

    def only(self, selection: np.ndarray | slice) -> RowBatch:
        return RowBatch(self.columns, self.places[selection])


# Computes one value per probe-node pair. Nodes expose their measures and, under the axis names, their centre.
PairwiseFunction = Callable[[RowBatch, RowBatch], np.ndarray]


@dataclass(frozen=True)
class RangeQuery:
    """Matches the points within ``radius`` of a probe that also satisfy the optional predicates.

    The predicates are evaluated on a probe and a node's measures. ``some`` must be true if any point in the node
    could match, and must be exact for a single point. ``every`` may be true only if all points in the node match.
    """

    distance: PairwiseFunction
    radius: float = math.inf
    some: PairwiseFunction | None = None
    every: PairwiseFunction | None = None


def min_distance_from(
    locations: Sequence[Sequence[str]], axes: Sequence[str]
) -> PairwiseFunction:
    """Return a function that computes the Euclidean distance from the nearest of a probe's locations.

    Each location is a sequence of coordinate column names, one per axis. Null locations are ignored.
    """

    def distance(probes: RowBatch, nodes: RowBatch) -> np.ndarray:
        centre = [nodes[axis] for axis in axes]
        squared_distances = [
            sum((probes[name] - coord) ** 2 for name, coord in zip(location, centre))
            for location in locations
        ]
        return np.sqrt(np.fmin.reduce(squared_distances))

    return distance


@dataclass(frozen=True)
class _PartitionLayout:
    """Salting plan that splits each key's points into ``_shards`` buckets and its probes into ``_lanes`` buckets.

    Each (lane, shard) pair gets its own tree. A key's tree IDs are consecutive, starting at ``_first``.
    """

    keys: MaterializedTable
    tasks: int
    is_sharded: bool


@dataclass(frozen=True)
class BallTree:
    """Distributed ball tree. Searches preserve all probes, including duplicates; unmatched probes get null results."""

    points: MaterializedTable
    keys: Sequence[str]
    axes: Sequence[str]
    curve: Sequence[str]
    measures: Mapping[str, Aggregate]

    @classmethod
    def build(
        cls,
        points: DataFrame,
        keys: Sequence[str],
        axes: Sequence[str],
        curve: Sequence[Column],
        measures: Mapping[str, Aggregate],
    ) -> BallTree:
        """Index distinct points by key. ``curve`` is a sort order that preserves spatial locality.

        Each measure must be aggregated with ``F.sum``, ``F.min`` or ``F.max``.
        """
        sort_keys = {f"_curve_{i}": sort_col for i, sort_col in enumerate(curve)}
        points_df = points.select(*keys, *alias_columns(sort_keys), *axes, *measures)
        return cls(
            materialize(points_df, "points"), keys, axes, list(sort_keys), measures
        )

    def summarise(
        self,
        probes: DataFrame,
        query: RangeQuery,
        nearest: bool = False,
        **derived_cols: Column,
    ) -> DataFrame:
        """Add the measures aggregated over each probe's matching points and, optionally, the ``nearest`` distance.

        Both are computed in one traversal: a node is expanded if it partially matches or may contain the nearest point.
        The query can also reference ``derived_cols``, which are computed from the probe's columns after the shuffle.
        """
        aggregates = {**self.measures, **({"nearest": F.min} if nearest else {})}
        return self._ask(
            probes,
            aggregates,
            lambda forest, batch: forest.summarise(batch, query, nearest),
            **derived_cols,
        )

    def least(
        self, probes: DataFrame, query: RangeQuery, *measure_names: str
    ) -> DataFrame:
        """Add the minimum of each named measure over the matching points, pruning nodes that cannot improve it."""
        return self._ask(
            probes,
            dict.fromkeys(measure_names, F.min),
            lambda forest, batch: forest.least(batch, query, measure_names),
        )

    def closest(
        self, probes: DataFrame, distance_fn: PairwiseFunction, tie_tolerance: float
    ) -> DataFrame:
        """Add the measures, of any type, aggregated over each probe's nearest point and ties within ``tie_tolerance``."""
        distinct_probes = collapse_duplicates(probes)
        measure_names = list(self.measures)

        def search_batch(forest: _Forest, batch: pa.RecordBatch) -> pa.RecordBatch:
            return forest.closest(batch, distance_fn, tie_tolerance, measure_names)

        candidates_df = self._search(
            distinct_probes,
            self._layout(probes),
            [*measure_names, "_distance"],
            search_batch,
            {},
            {},
        )
        is_tied = (
            column("_distance")
            <= F.min("_distance").over(Window.partitionBy(*distinct_probes.columns))
            + tie_tolerance
        )
        closest_df = candidates_df.withColumn("_tied", or_default(is_tied, True)).where(
            "_tied"
        )
        return expand_duplicates(
            closest_df.groupBy(*distinct_probes.columns).agg(
                *build_agg_columns(self.measures)
            )
        )

    def _ask(
        self,
        probes: DataFrame,
        aggregates: Mapping[str, Aggregate],
        search_fn: _BatchSearchFunction,
        **derived_cols: Column,
    ) -> DataFrame:
        """Run the search and, if the points are sharded, merge each probe's partial results."""
        layout = self._layout(probes)
        probes_df = collapse_duplicates(probes) if layout.is_sharded else probes
        results_df = self._search(
            probes_df, layout, list(aggregates), search_fn, self.measures, derived_cols
        )
        if not layout.is_sharded:
            return results_df
        return expand_duplicates(
            results_df.groupBy(*probes_df.columns).agg(*build_agg_columns(aggregates))
        )

    def _layout(self, probes: DataFrame) -> _PartitionLayout:
        spark = probes.sparkSession
        rows_per_task = int(
            spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
        )
        min_split_rows = rows_per_task / 10
        point_count, probe_count, shard_count, lane_count = map(
            column, ("_points", "_probes", "_shards", "_lanes")
        )
        point_keys_df = self.points.rows.select(
            *self.keys, F.lit(True).alias("_is_point")
        )
        key_stats_df = (
            point_keys_df.union(probes.select(*self.keys, F.lit(False)))
            .groupBy(*self.keys)
            .agg(
                F.count_if("_is_point").alias("_points"),
                F.count_if(~column("_is_point")).alias("_probes"),
            )
            .where(probe_count > 0)
            .withColumn(
                "_shards",
                F.greatest(F.ceil(point_count / (2 * rows_per_task)), F.lit(1)),
            )
            # Each extra lane replicates the points, so it needs at least as many probes to justify the cost.
            .withColumn(
                "_lanes",
                F.ceil(
                    probe_count
                    / F.greatest(point_count / shard_count, F.lit(min_split_rows))
                ),
            )
            .withColumn(
                "_tree", F.explode(F.sequence(F.lit(1), shard_count * lane_count))
            )
            .withColumn("_first", F.monotonically_increasing_id())
            .where(column("_tree") == 1)
        )
        key_stats = materialize(key_stats_df, "layout")
        total_rows, max_shards = (
            key_stats.rows.agg(
                F.sum(probe_count * shard_count + point_count * lane_count),
                F.max(shard_count),
            )
            .fillna(1)
            .first()
        )
        task_count = math.ceil(
            max(
                total_rows / rows_per_task,
                min(total_rows / min_split_rows, spark.sparkContext.defaultParallelism),
            )
        )
        layout_df = key_stats.rows.select(*self.keys, "_first", shard_count, lane_count)
        return _PartitionLayout(
            key_stats.narrowed(layout_df), task_count, max_shards > 1
        )

    def _search(
        self,
        probes: DataFrame,
        layout: _PartitionLayout,
        result_cols: Sequence[str],
        search_fn: _BatchSearchFunction,
        node_aggregates: Mapping[str, Aggregate],
        derived_cols: Mapping[str, Column],
    ) -> DataFrame:
        """Search every shard of each probe's key and return the probes with per-shard results in ``result_cols``."""
        axes = self.axes
        curve = self.curve
        temp_cols = ["_tree", *derived_cols]
        combiners = {
            name: _AGGREGATE_UFUNCS[aggregate]
            for name, aggregate in node_aggregates.items()
        }

        def assign_to_trees(
            df: DataFrame, how: str, salt_by: str, replicate_by: str
        ) -> DataFrame:
            # Only probes can have duplicates. Hash in the source partition ID to spread them across lanes.
            extra_hash_cols = [F.spark_partition_id()] if df is probes else []
            salted_df = lookup(
                df.withColumn("_draw", F.xxhash64(*df.columns, *extra_hash_cols)),
                layout.keys,
                self.keys,
                how,
            )
            buckets = {salt_by: F.pmod("_draw", salt_by), replicate_by: column("_copy")}
            tree_id = (
                column("_first")
                + buckets["_lanes"] * column("_shards")
                + buckets["_shards"]
            )
            replicated_df = salted_df.withColumn(
                "_copy", F.explode_outer(F.sequence(F.lit(0), column(replicate_by) - 1))
            )
            return replicated_df.withColumns(
                {
                    "_tree": or_default(tree_id, _NO_TREE_ID),
                    TASK_COLUMN: F.coalesce(tree_id, "_draw"),
                }
            )

        def process_batch(
            forest: _Forest, batch: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            yield search_fn(forest, batch).drop_columns(temp_cols)

        column_types = {field.name: field.dataType for field in self.points.rows.schema}
        return cogroup_by_task(
            assign_to_trees(probes, "left", "_lanes", "_shards").select(
                *probes.columns, "_tree", TASK_COLUMN
            ),
            assign_to_trees(self.points.rows, "inner", "_shards", "_lanes").select(
                *curve, *axes, *self.measures, "_tree", TASK_COLUMN
            ),
            layout.tasks,
            ["_tree"],
            lambda points: _Forest(points, axes, curve, combiners),
            process_batch,
            StructType(
                [
                    *probes.schema,
                    *(
                        StructField(name, column_types.get(name, DoubleType()))
                        for name in result_cols
                    ),
                ]
            ),
            derived_cols,
        )


class _Forest:
    """One task's ball trees, stored in shared arrays. ``levels`` starts at the leaves (points of radius 0)."""

    def __init__(
        self,
        points: pa.RecordBatch,
        axes: Sequence[str],
        curve: Sequence[str],
        combiners: Mapping[str, np.ufunc],
    ):
        self.points = points = points.sort_by(
            [(name, "ascending") for name in ("_tree", *curve, *axes)]
        )
        self.measures = list(combiners)
        self.combiners = dict(combiners)
        self._orders = {}
        level = {name: points[name].to_numpy() for name in ("_tree", *axes)}
        level |= {"_radius": np.zeros(len(points)), "_member": np.arange(len(points))}
        for name, combine in combiners.items():
            level[name] = (
                points[name]
                .fill_null(
                    _identity_element(combine, points[name].type.to_pandas_dtype())
                )
                .to_numpy()
            )
            if points[name].null_count:
                level[f"_count_{name}"] = (
                    points[name].is_valid().cast(pa.int64()).to_numpy()
                )
                self.combiners[f"_count_{name}"] = np.add

        self.levels = [level]
        bbox_min = bbox_max = np.array([level[axis] for axis in axes])
        while (np.diff(tree_ids := level["_tree"]) == 0).any():
            first_child = np.flatnonzero(
                (np.arange(len(tree_ids)) - np.searchsorted(tree_ids, tree_ids))
                % _BRANCHING_FACTOR
                == 0
            )
            bbox_min = np.minimum.reduceat(bbox_min, first_child, axis=1)
            bbox_max = np.maximum.reduceat(bbox_max, first_child, axis=1)
            level = {
                **dict(zip(axes, (bbox_min + bbox_max) / 2)),
                **{
                    name: combine.reduceat(level[name], first_child)
                    for name, combine in self.combiners.items()
                },
                "_tree": tree_ids[first_child],
                "_radius": np.linalg.norm(bbox_max - bbox_min, axis=0) / 2
                + _DISTANCE_TOLERANCE,
                "_member": level["_member"][first_child],
                "_first_child": first_child,
                "_children": np.diff(first_child, append=len(tree_ids)),
            }
            self.levels.append(level)

    def summarise(
        self, batch: pa.RecordBatch, query: RangeQuery, nearest: bool
    ) -> pa.RecordBatch:
        dtypes = {name: self.levels[0][name].dtype for name in self.combiners}
        totals = {
            name: np.full(
                len(batch), _identity_element(self.combiners[name], dtype), dtype
            )
            for name, dtype in dtypes.items()
        }
        matched = np.zeros(len(batch), bool)
        min_distance = np.full(len(batch), np.inf)

        def visit(
            probes: RowBatch, nodes: RowBatch, distance: np.ndarray
        ) -> np.ndarray:
            radius = nodes["_radius"]
            should_expand = distance + radius > query.radius
            if query.every:
                should_expand |= ~query.every(probes, nodes)
            if nearest:
                np.minimum.at(
                    min_distance,
                    probes.places,
                    self._to_match(probes, nodes["_member"], query),
                )
                should_expand |= distance - radius < min_distance[probes.places]
            should_expand &= radius > 0
            probe_indices = probes.places[~should_expand]
            contained_nodes = nodes.only(~should_expand)
            matched[probe_indices] = True
            for name, combine in self.combiners.items():
                combine.at(totals[name], probe_indices, contained_nodes[name])
            return should_expand

        self._descend(batch, query, visit)
        for name in self.measures:
            batch = batch.append_column(
                name,
                pa.array(totals[name], mask=totals.get(f"_count_{name}", matched) == 0),
            )
        return (
            batch.append_column("nearest", pa.array(min_distance, mask=~matched))
            if nearest
            else batch
        )

    def least(
        self, batch: pa.RecordBatch, query: RangeQuery, measure_names: Sequence[str]
    ) -> pa.RecordBatch:
        """Append the minimum of each measure over the matching points.

        Each node tracks its minimum point per measure, so it need not be expanded if the probe matches those points.
        """
        sort_orders = {name: self._ranked_by(name) for name in measure_names}
        no_match_rank = len(self.points)
        best_ranks = {
            name: np.full(len(batch), no_match_rank) for name in measure_names
        }

        def visit(
            probes: RowBatch, nodes: RowBatch, distance: np.ndarray
        ) -> np.ndarray:
            should_expand = np.zeros(len(distance), bool)
            for name, order in sort_orders.items():
                rank = nodes[f"_rank_{name}"]
                candidates = np.flatnonzero(rank < best_ranks[name][probes.places])
                matches = candidates[
                    self._to_match(
                        probes.only(candidates), order[rank[candidates]], query
                    )
                    < np.inf
                ]
                np.minimum.at(best_ranks[name], probes.places[matches], rank[matches])
                should_expand |= rank < best_ranks[name][probes.places]
            return should_expand

        self._descend(batch, query, visit)
        for name, order in sort_orders.items():
            point_indices = pa.array(order).take(
                pa.array(best_ranks[name], mask=best_ranks[name] == no_match_rank)
            )
            batch = batch.append_column(name, self.points[name].take(point_indices))
        return batch

    def closest(
        self,
        batch: pa.RecordBatch,
        distance_fn: PairwiseFunction,
        tie_tolerance: float,
        measure_names: Sequence[str],
    ) -> pa.RecordBatch:
        """Return one row per probe and nearest point, with its ``_distance``. Unmatched probes get one null-padded row."""
        query = RangeQuery(distance_fn)
        min_distance = np.full(len(batch), np.inf)
        candidates = []

        def visit(
            probes: RowBatch, nodes: RowBatch, distance: np.ndarray
        ) -> np.ndarray:
            np.minimum.at(
                min_distance,
                probes.places,
                self._to_match(probes, nodes["_member"], query),
            )
            is_candidate = (
                distance - nodes["_radius"]
                <= min_distance[probes.places] + tie_tolerance
            )
            if nodes.columns is self.levels[0]:
                candidates.append(
                    (
                        probes.places[is_candidate],
                        nodes.places[is_candidate],
                        distance[is_candidate],
                    )
                )
            return is_candidate

        self._descend(batch, query, visit)
        unmatched = np.flatnonzero(min_distance == np.inf)
        probe_indices, point_indices, distance = map(
            np.concatenate,
            zip(
                *candidates,
                (unmatched, np.full(len(unmatched), -1), min_distance[unmatched]),
            ),
        )
        result = batch.take(probe_indices)
        for name in measure_names:
            result = result.append_column(
                name,
                self.points[name].take(pa.array(point_indices, mask=point_indices < 0)),
            )
        result = result.append_column(
            "_distance", pa.array(distance, mask=point_indices < 0)
        )
        return result.filter(
            pa.array(distance <= min_distance[probe_indices] + tie_tolerance)
        )

    def _descend(
        self,
        batch: pa.RecordBatch,
        query: RangeQuery,
        visit: Callable[[RowBatch, RowBatch, np.ndarray], np.ndarray],
    ) -> None:
        """Traverse the trees top-down. ``visit`` receives in-range probe-node pairs and returns a mask of those to expand."""
        numeric_columns = {
            name: values.to_numpy(zero_copy_only=False)
            for name, values in zip(batch.schema.names, batch.columns)
            if pa.types.is_integer(values.type) or pa.types.is_floating(values.type)
        }
        stack, remaining_probes = [], RowBatch(numeric_columns, np.arange(len(batch)))
        for height, level in enumerate(self.levels):
            start, end = (
                np.searchsorted(level["_tree"], remaining_probes["_tree"], side)
                for side in ("left", "right")
            )
            stack.append(
                (
                    height,
                    remaining_probes.only(end - start == 1),
                    RowBatch(level, start[end - start == 1]),
                )
            )
            remaining_probes = remaining_probes.only(end - start > 1)

        while stack:
            height, probes, nodes = stack.pop()
            if (pair_count := len(probes.places)) > _MAX_PAIRS_PER_BATCH:
                halves = slice(pair_count // 2, None), slice(pair_count // 2)
                stack += [
                    (height, probes.only(half), nodes.only(half)) for half in halves
                ]
                continue
            if query.some:
                candidates = np.flatnonzero(query.some(probes, nodes))
                probes, nodes = probes.only(candidates), nodes.only(candidates)
            distance = query.distance(probes, nodes)
            in_range = np.flatnonzero(distance - nodes["_radius"] <= query.radius)
            to_expand = in_range[
                visit(probes.only(in_range), nodes.only(in_range), distance[in_range])
            ]
            if height and len(to_expand):
                parents = nodes.only(to_expand)
                child_counts = parents["_children"]
                child_indices = np.arange(child_counts.sum()) + np.repeat(
                    parents["_first_child"] + child_counts - np.cumsum(child_counts),
                    child_counts,
                )
                children = RowBatch(self.levels[height - 1], child_indices)
                stack.append(
                    (
                        height - 1,
                        probes.only(np.repeat(to_expand, child_counts)),
                        children,
                    )
                )

    def _to_match(
        self, probes: RowBatch, point_indices: np.ndarray, query: RangeQuery
    ) -> np.ndarray:
        """Return the distance from each probe to its corresponding point, or infinity if the point does not match."""
        points = RowBatch(self.levels[0], point_indices)
        distance = query.distance(probes, points)
        passes_predicate = query.some(probes, points) if query.some else True
        return np.where((distance <= query.radius) & passes_predicate, distance, np.inf)

    def _ranked_by(self, name: str) -> np.ndarray:
        """Return point indices in ascending order of a measure, and store on each node the minimum rank of its points."""
        if name not in self._orders:
            self._orders[name] = np.argsort(self.levels[0][name], kind="stable")
            rank = self.levels[0][f"_rank_{name}"] = np.argsort(self._orders[name])
            for level in self.levels[1:]:
                rank = level[f"_rank_{name}"] = np.minimum.reduceat(
                    rank, level["_first_child"]
                )
        return self._orders[name]


_BatchSearchFunction = Callable[[_Forest, pa.RecordBatch], pa.RecordBatch]


def _identity_element(combine: np.ufunc, dtype: np.dtype) -> float:
    """Return the identity element of ``combine`` for the given dtype."""
    if combine is np.add:
        return 0
    if np.issubdtype(dtype, np.integer):
        return np.iinfo(dtype).min if combine is np.maximum else np.iinfo(dtype).max
    return -np.inf if combine is np.maximum else np.nan
