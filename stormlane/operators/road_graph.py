"""Routing and connectivity on a city road graph under multiple junction flooding scenarios.

Spark groups the trips into one query per flood map and target, and distributes the queries across tasks. Each task
processes hundreds of queries at once on the broadcast graph, using one backward search per query for all its sources.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from stormlane.functions.columns import or_default
from stormlane.operators.components import compute_component_labels
from stormlane.operators.joins import lookup
from stormlane.operators.together import TASK_COLUMN, cogroup_by_task
from stormlane.scratch import MaterializedTable, materialize
from stormlane.session import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

TRIP_KEY = ("scenario", "source", "target")
# The graph is broadcast at 32 bytes per edge. The largest cities have about a million edges.
MAX_EDGES = 4_000_000

# Queries are batched up to this many cells (queries times junctions).
_MAX_CELLS_PER_BATCH = 250_000
_ROUTES_PER_TASK = 500_000
_TRIPS_PER_BATCH = 2500


class CostFunction(NamedTuple):
    """Edge cost per metre, ``dry + level * wet``. Complex costs compare by real part, then by imaginary part."""

    dry: complex
    wet: complex


# SHORTEST minimizes length and breaks ties by length times flood level; DRIEST reverses the priority.
SHORTEST = CostFunction(1, 1j)
DRIEST = CostFunction(1j, 1)


class RoadGraph:
    """Directed graph of positive-length ``edges`` ``(tail, head, metres, segment_id)`` over junctions numbered from 1.

    ``flooded_df`` arguments hold distinct ``(scenario, junction)`` pairs, with a positive ``level`` that defaults to 1.
    An edge takes the higher flood level of its endpoints. Every set collected here is a set of junctions, so it is
    bounded by the validated graph size.
    """

    def __init__(self, edges: MaterializedTable, junction_count: int):
        if edges.count > MAX_EDGES:
            raise ValueError(
                f"The map has {edges.count} edges, over {MAX_EDGES}; route one region at a time."
            )
        self.junction_count = junction_count
        self._spark = edges.rows.sparkSession
        self._edges = self._spark.sparkContext.broadcast(edges.rows.toArrow())

    def routes(
        self,
        trips_df: DataFrame,
        flooded_df: DataFrame | None = None,
        objectives: Mapping[str, CostFunction] | None = None,
        path: str | None = None,
    ) -> DataFrame:
        """Return each distinct routable ``TRIP_KEY`` with its unflooded ``shortest_m`` and minimum cost per objective.

        The two cost components are ``<name>_first`` and ``<name>_second``. A ``path`` of ``junctions`` or ``segments``
        is reconstructed only on request: the best path for the last objective, or a shortest path if there is none.
        """
        edges, slots, objectives = (
            self._edges,
            self.junction_count + 1,
            objectives or {},
        )

        def route_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            graph = _LocalGraph(edges.value, slots)
            chunk_size = max(1, _MAX_CELLS_PER_BATCH // slots)
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    yield graph.answer(
                        batch[start : start + chunk_size], objectives, path
                    )

        by_target = trips_df.dropna(subset=list(TRIP_KEY)).groupBy("scenario", "target")
        queries_df = by_target.agg(F.collect_set("source").alias("sources"))
        if flooded_df is not None:
            queries_df = lookup(
                queries_df, _collect_flood_levels_by_scenario(flooded_df), ["scenario"]
            )
        queries_df = queries_df.withColumn(
            "map", F.lit(0) if flooded_df is None else F.xxhash64("water")
        )
        output_fields = [
            *(f"{name} long" for name in TRIP_KEY),
            *_route_fields(objectives, path),
        ]
        sorted_df = self._spread(queries_df, "target", "map").sortWithinPartitions(
            "target", "map"
        )
        return sorted_df.mapInArrow(route_partition, ", ".join(output_fields))

    def with_routes(
        self,
        trips_df: DataFrame,
        flooded_df: DataFrame,
        objectives: Mapping[str, CostFunction],
        path: str | None = None,
    ) -> DataFrame:
        """Add a ``routes`` array with one entry per scenario to rows with ``source``, ``target`` and ``scenarios``.

        Each entry holds the result of the ``routes`` method, or all nulls if there is no route. Rows are sent to the
        task that searches their target, so routes are never shuffled or joined. ``trips_df`` is scanned several times.
        """
        edges = self._edges
        slots = self.junction_count + 1

        def route_batch(
            state: tuple[_LocalGraph, pa.RecordBatch], batch: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            graph, flood_maps = state
            for start in range(0, len(batch), _TRIPS_PER_BATCH):
                chunk = batch[start : start + _TRIPS_PER_BATCH]
                yield chunk.append_column(
                    "routes",
                    graph.routes_by_scenario(chunk, flood_maps, objectives, path),
                )

        demand = materialize(
            trips_df.groupBy("target").agg(
                F.sum(F.array_size("scenarios")).alias("_routes")
            ),
            "demand",
        )
        total_routes = demand.rows.agg(F.sum("_routes")).first()[0] or 1
        num_tasks = max(
            math.ceil(total_routes / _ROUTES_PER_TASK),
            self._spark.sparkContext.defaultParallelism,
        )
        # Salt only skewed targets that would fill much of a task, since each salt bucket repeats the searches.
        num_salts = F.floor(F.col("_routes") / (total_routes / num_tasks / 4)) + 1
        row_hash = F.xxhash64(*trips_df.columns)
        task_id = F.pmod(
            F.xxhash64("target", F.coalesce(F.pmod(row_hash, num_salts), row_hash)),
            F.lit(num_tasks),
        )
        assigned_df = lookup(trips_df, demand, ["target"]).select(
            *trips_df.columns, task_id.alias(TASK_COLUMN)
        )
        task_scenarios_df = assigned_df.select(
            TASK_COLUMN, F.explode("scenarios").alias("scenario")
        ).distinct()
        flood_maps_df = _collect_flood_levels_by_scenario(flooded_df).withColumn(
            "map", F.xxhash64("water")
        )
        route_schema = StructType.fromDDL(", ".join(_route_fields(objectives, path)))
        return cogroup_by_task(
            assigned_df,
            lookup(task_scenarios_df, flood_maps_df, ["scenario"], "inner"),
            num_tasks,
            [or_default("target", 0), F.array_max("scenarios")],
            lambda flood_maps: (_LocalGraph(edges.value, slots), flood_maps),
            route_batch,
            StructType(list(trips_df.schema)).add("routes", ArrayType(route_schema)),
        )

    def cut_off(self, flooded_df: DataFrame) -> DataFrame:
        """Return each dry ``junction`` outside the largest dry connected component, per ``scenario``.

        Edge direction is ignored. ``area`` labels the junction's component by its smallest junction ID.
        """
        edges = self._edges
        slots = self.junction_count + 1

        def find_disconnected(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            graph = _LocalGraph(edges.value, slots)
            for batch in batches:
                yield from map(
                    graph.cut_off, batch["scenario"].to_pylist(), batch["water"]
                )

        partitioned_df = self._spread(
            _collect_flood_levels_by_scenario(flooded_df), "scenario"
        )
        return partitioned_df.mapInArrow(
            find_disconnected, "scenario long, junction long, area long"
        )

    def _spread(self, queries_df: DataFrame, *keys: str) -> DataFrame:
        # The rows are small but expensive to process, so AQE must not coalesce their partitions by size.
        return queries_df.repartition(
            get_shuffle_partitions(self._spark), F.xxhash64(*keys)
        )


def _route_fields(
    objectives: Mapping[str, CostFunction], path: str | None
) -> list[str]:
    cost_fields = [
        f"{name}_{suffix} double"
        for name in objectives
        for suffix in ("first", "second")
    ]
    return ["shortest_m long", *cost_fields, *(["path array<long>"] if path else [])]


def _collect_flood_levels_by_scenario(flooded_df: DataFrame) -> DataFrame:
    level = (
        F.col("level") if "level" in flooded_df.columns else F.lit(1.0).alias("level")
    )
    return flooded_df.groupBy("scenario").agg(
        F.sort_array(F.collect_list(F.struct("junction", level))).alias("water")
    )


class _LocalGraph:
    """Task-local graph for vectorized searches. Junction ``j`` of search ``s`` is stored at cell ``s * slots + j``."""

    def __init__(self, edges: pa.Table, slots: int):
        edges = edges.sort_by(
            [(name, "ascending") for name in ("head", "tail", "metres", "segment_id")]
        )
        self.tails, self.heads, self.metres = (
            edges[name].to_numpy() for name in ("tail", "head", "metres")
        )
        self.segments = edges["segment_id"].combine_chunks()
        self.first_incoming = np.searchsorted(self.heads, np.arange(slots + 1))
        self.incoming, self.head_to_tail = (
            np.diff(self.first_incoming),
            self.tails - self.heads,
        )
        self.slots = slots

    def routes_by_scenario(
        self,
        trips: pa.RecordBatch,
        flood_maps: pa.RecordBatch,
        objectives: Mapping[str, CostFunction],
        path: str | None,
    ) -> pa.ListArray:
        """Return each trip's route in each of its ``scenarios``, using one query per distinct flood map and target."""
        trip_idx = pc.list_parent_indices(trips["scenarios"]).to_numpy()
        scenarios = trips["scenarios"].flatten()
        # Junction 0 does not exist, so a null endpoint filled with 0 is unreachable.
        source, target = (
            trips[name].fill_null(0).cast(pa.int64()).to_numpy()[trip_idx]
            for name in ("source", "target")
        )
        first_map_idx = pc.index_in(flood_maps["map"], flood_maps["map"])
        dry_idx = len(flood_maps)
        map_idx = (
            first_map_idx.take(pc.index_in(scenarios, flood_maps["scenario"]))
            .fill_null(dry_idx)
            .to_numpy()
        )
        query_keys, query_idx = np.unique(
            target * (dry_idx + 1) + map_idx, return_inverse=True
        )
        route_keys, route_idx = np.unique(
            query_idx * self.slots + source, return_inverse=True
        )
        query_targets, query_maps = np.divmod(query_keys, dry_idx + 1)
        columns = {
            "scenario": np.arange(len(query_keys)),
            "target": query_targets,
            "sources": _to_list_array(
                route_keys // self.slots,
                len(query_keys),
                pa.array(route_keys % self.slots),
            ),
            "map": query_maps,
        }
        queries = pa.record_batch(columns)
        chunk_size = max(1, _MAX_CELLS_PER_BATCH // self.slots)
        chunk_results = []
        for start in range(0, max(len(queries), 1), chunk_size):
            chunk_maps = query_maps[start : start + chunk_size]
            chunk_levels = flood_maps["water"].take(
                pa.array(chunk_maps, mask=chunk_maps == dry_idx)
            )
            chunk = queries[start : start + chunk_size].append_column(
                "water", chunk_levels
            )
            chunk_results.append(self.answer(chunk, objectives, path))
        results = pa.concat_batches(chunk_results)
        result_idx = np.full(len(route_keys), -1)
        result_keys = (
            results["scenario"].to_numpy() * self.slots + results["source"].to_numpy()
        )
        result_idx[np.searchsorted(route_keys, result_keys)] = np.arange(len(results))
        indices = pa.array(
            result_idx[route_idx], mask=(result_idx[route_idx] < 0) | (target == 0)
        )
        return _to_list_array(
            trip_idx,
            len(trips),
            results.drop_columns(list(TRIP_KEY)).take(indices).to_struct_array(),
        )

    def answer(
        self,
        queries: pa.RecordBatch,
        objectives: Mapping[str, CostFunction],
        path: str | None,
    ) -> pa.RecordBatch:
        """Compute the routes for a batch of queries.

        The unflooded graph is searched first. A route found there that avoids all flooding is optimal for every
        objective, so only the remaining trips are searched again.
        """
        query_idx = pc.list_parent_indices(queries["sources"]).to_numpy()
        source = queries["sources"].flatten().to_numpy()
        target = queries["target"].to_numpy()
        dry_targets, dry_search_idx = np.unique(target, return_inverse=True)
        cells = dry_search_idx[query_idx] * self.slots + source
        metres, next_edge = self._search(dry_targets, cells)
        reachable = np.isfinite(metres)
        query_idx = query_idx[reachable]
        source = source[reachable]
        cells = cells[reachable]
        metres = metres[reachable]
        columns = dict(
            zip(
                TRIP_KEY,
                (queries["scenario"].take(query_idx), source, target[query_idx]),
            )
        )
        columns["shortest_m"] = metres.astype(np.int64)
        if objectives or path:
            trip_idx, edge_idx = self._trace(next_edge, cells)
        if objectives:
            # Queries with the same target and flood map are adjacent and share one search.
            is_first = np.append(
                True, (np.diff(target) != 0) | (np.diff(queries["map"]) != 0)
            )[: len(target)]
            search_idx = np.cumsum(is_first)[query_idx] - 1
            levels = self._levels(queries["water"].filter(is_first))
            level_sums = (
                levels[search_idx[trip_idx], self.tails[edge_idx]]
                + levels[search_idx[trip_idx], self.heads[edge_idx]]
            )
            is_wet = np.bincount(trip_idx[level_sums > 0], minlength=len(query_idx)) > 0
            rerun_idx, wet_search_idx = np.unique(
                search_idx[is_wet], return_inverse=True
            )
            cells = wet_search_idx * self.slots + source[is_wet]
            for name, objective in objectives.items():
                costs = metres * complex(objective.dry)
                costs[is_wet], next_edge = self._search(
                    target[is_first][rerun_idx],
                    cells,
                    levels[rerun_idx].ravel(),
                    objective,
                )
                columns |= {
                    f"{name}_first": costs.real.copy(),
                    f"{name}_second": costs.imag.copy(),
                }
            if path:
                (wet_trip_idx, wet_edge_idx), is_dry = (
                    self._trace(next_edge, cells),
                    ~is_wet[trip_idx],
                )
                trip_idx = np.append(
                    trip_idx[is_dry], np.flatnonzero(is_wet)[wet_trip_idx]
                )
                edge_idx = np.append(edge_idx[is_dry], wet_edge_idx)
        if path:
            columns["path"] = self._paths(source, trip_idx, edge_idx, path)
        return pa.record_batch(columns)

    def cut_off(self, scenario: int, flood_levels: pa.ListScalar) -> pa.RecordBatch:
        is_dry = np.ones(self.slots, dtype=bool)
        is_dry[0] = is_dry[flood_levels.values.field("junction")] = False
        is_passable = is_dry[self.tails] & is_dry[self.heads]
        labels = compute_component_labels(
            self.slots, self.tails[is_passable], self.heads[is_passable]
        )
        isolated = np.flatnonzero(
            is_dry & (labels != np.bincount(labels[is_dry], minlength=1).argmax())
        )
        return pa.record_batch(
            {
                "scenario": np.full(len(isolated), scenario),
                "junction": isolated,
                "area": labels[isolated],
            }
        )

    def _levels(self, flood_levels: pa.ListArray) -> np.ndarray:
        levels = np.zeros((len(flood_levels), self.slots))
        entries = flood_levels.flatten()
        levels[pc.list_parent_indices(flood_levels), entries.field("junction")] = (
            entries.field("level")
        )
        return levels

    def _search(
        self,
        targets: np.ndarray,
        sources: np.ndarray,
        levels: np.ndarray | None = None,
        objective: CostFunction = SHORTEST,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum cost from each cell in ``sources`` to its search's target, and the next edge per cell.

        Runs Bellman-Ford backwards from the targets. The frontier is pruned to cells whose cost has just improved and
        does not exceed the highest source cost in their search.
        """
        costs = np.full(
            len(targets) * self.slots, np.inf, float if levels is None else complex
        )
        next_edge = np.full(len(costs), -1)
        frontier = np.arange(len(targets)) * self.slots + targets
        costs[frontier] = 0
        search_idx = sources // self.slots
        while len(frontier):
            junction = frontier - frontier // self.slots * self.slots
            in_degree = self.incoming[junction]
            frontier_idx = np.repeat(np.arange(len(frontier)), in_degree)
            edge_idx = (
                np.arange(len(frontier_idx))
                + (self.first_incoming[junction + 1] - np.cumsum(in_degree))[
                    frontier_idx
                ]
            )
            tail = frontier[frontier_idx] + self.head_to_tail[edge_idx]
            head_costs = costs[frontier][frontier_idx]
            # Most edges lead back to cells that are already cheaper, so skip computing their costs.
            candidates = np.flatnonzero(head_costs < costs[tail])
            edge_idx = edge_idx[candidates]
            tail = tail[candidates]
            head = tail - self.head_to_tail[edge_idx]
            unit_cost = (
                1.0
                if levels is None
                else objective.dry
                + np.maximum(levels[tail], levels[head]) * objective.wet
            )
            new_costs = head_costs[candidates] + self.metres[edge_idx] * unit_cost
            improved = np.flatnonzero(new_costs < costs[tail])
            tail = tail[improved]
            edge_idx = edge_idx[improved]
            new_costs = new_costs[improved]
            pending_cells, pending_edges = tail, edge_idx
            while len(pending_cells):
                costs[pending_cells], next_edge[pending_cells] = (
                    new_costs,
                    pending_edges,
                )
                retry_idx = np.flatnonzero(new_costs < costs[pending_cells])
                pending_cells = pending_cells[retry_idx]
                pending_edges = pending_edges[retry_idx]
                new_costs = new_costs[retry_idx]
            frontier = tail[next_edge[tail] == edge_idx]
            max_source_cost = np.zeros(len(targets))
            np.maximum.at(max_source_cost, search_idx, costs.real[sources])
            frontier = frontier[
                costs.real[frontier] <= max_source_cost[frontier // self.slots]
            ]
        return costs[sources], next_edge

    def _trace(
        self, next_edge: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow each cell to its target, returning parallel arrays of ``cells`` indices and edges in step order."""
        trip_idx = np.arange(len(cells))
        steps = [np.empty((2, 0), np.int64)]
        while (has_next := next_edge[cells] >= 0).any():
            trip_idx, cells, edge_idx = (
                trip_idx[has_next],
                cells[has_next],
                next_edge[cells[has_next]],
            )
            steps.append(np.array([trip_idx, edge_idx]))
            cells = cells - self.tails[edge_idx] + self.heads[edge_idx]
        return tuple(np.hstack(steps))

    def _paths(
        self,
        source: np.ndarray,
        trip_idx: np.ndarray,
        edge_idx: np.ndarray,
        path_type: str,
    ) -> pa.ListArray:
        values = self.segments.take(edge_idx)
        if path_type == "junctions":
            trip_idx = np.append(np.arange(len(source)), trip_idx)
            values = pa.array(np.append(source, self.heads[edge_idx]))
        return _to_list_array(
            trip_idx, len(source), values.take(np.argsort(trip_idx, kind="stable"))
        )


def _to_list_array(
    parent_indices: np.ndarray, num_lists: int, values: pa.Array
) -> pa.ListArray:
    """Split ``values`` into ``num_lists`` lists, sized by how often each list's index occurs in ``parent_indices``."""
    offsets = np.append(0, np.cumsum(np.bincount(parent_indices, minlength=num_lists)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
