"""Tests of routing and connectivity against Floyd-Warshall on a small road network with edge cases."""

import functools
import itertools
import math
import random
import statistics

import pyarrow as pa
import pytest

from stormlane.operators import road_graph
from stormlane.plans import roads
from stormlane.plans.history import History
from stormlane.queries import places
from tests.support import (
    CENTRE,
    assert_same_rows,
    at,
    make_endpoints,
    to_local_time,
    metres,
    collect_rows,
    write_tables,
)

NO_ROUTE = (math.inf, math.inf)


class GridRoadNetwork:
    """A grid with one-way streets, parallel and invalid segments, a self-loop and a disconnected component."""

    def __init__(self):
        rng = random.Random(5)
        grid = {
            (y, x): (CENTRE[0] + y / 200, CENTRE[1] + x / 200)
            for y in range(3)
            for x in range(4)
        }
        streets = [
            (grid[a], grid[b])
            for a, b in itertools.permutations(grid, 2)
            if math.dist(a, b) == 1
        ]
        disconnected_edge = ((10.9, 106.9), (10.905, 106.9))
        isolated_node = (10.6, 106.5)
        self.edges = [
            (a, b, rng.choice((500, 500, 900)))
            for a, b in streets + streets[:4]
            if rng.random() < 0.85
        ]
        self.edges += [(*disconnected_edge, 600), (isolated_node, isolated_node, 50)]
        self.unusable = [
            (CENTRE, disconnected_edge[0], length) for length in (0, -1, None)
        ] + [(CENTRE, (math.nan, 106.7), 10)]
        self.junctions = sorted(
            {endpoint for edge in self.edges for endpoint in edge[:2]}
        )

        def jitter(point, max_offset):
            return tuple(
                degrees + rng.uniform(-max_offset, max_offset) for degrees in point
            )

        def random_point():
            return jitter(rng.choice(self.junctions), 0.003)

        self.orders = [
            (f"o{n}", at(rng.uniform(0, 240)), random_point(), random_point())
            for n in range(120)
        ]
        self.orders += [(None, None, CENTRE, CENTRE), *self.orders[:1] * 40]
        self.water = [
            (hour, jitter(point, 0.001))
            for hour in range(2)
            for point in rng.sample(self.junctions, 4)
        ]
        self.water += [(2, point) for point in self.junctions]
        self.water += self.water[:2]
        self.durations = [rng.choice((None, -50, 10, 200)) for _ in self.water]
        self.places = [
            *self.junctions,
            self.junctions[3],
            (10.5, 107.0),
            (math.nan, 106.7),
        ]

    def write(self, folder):
        segment_cols = (
            "segment_id",
            "from_lat",
            "from_lng",
            "to_lat",
            "to_lng",
            "length_m",
        )
        orders = [*self.orders, ("far", at(), CENTRE, (0.0, 0.0))]
        reports = [
            (*flood, 21.0, duration)
            for flood, duration in zip(self.water, self.durations)
        ] + [(3, CENTRE, 20.0, 9)]
        segments = enumerate(self.edges + self.unusable)
        report_cols = (
            "reported_at",
            "lat",
            "lng",
            "depth_cm",
            "duration_min",
            "verified",
        )
        point_cols = ("flood_point_id", "latitude", "longitude")
        return write_tables(
            folder,
            road_segments=[
                dict(zip(segment_cols, (n, *a, *b, length)))
                for n, (a, b, length) in segments
            ],
            flood_points=[
                dict(zip(point_cols, (f"p{n}", *point)))
                for n, point in enumerate(self.places)
            ],
            deliveries=[
                {"order_id": order_id, "created_at": created_at, **make_endpoints(a, b)}
                for order_id, created_at, a, b in orders
            ],
            flood_reports=[
                dict(zip(report_cols, (str(at(hours=hour)), *point, *measures, True)))
                for hour, point, *measures in reports
            ],
        )

    def trips(self, hour=None):
        for order_id, created_at, *endpoints in self.orders:
            if hour is None or (
                created_at and at(hours=hour) <= created_at < at(hours=hour + 1)
            ):
                snapped = tuple(
                    min(self.junctions, key=functools.partial(metres, endpoint))
                    for endpoint in endpoints
                )
                yield {
                    "order_id": order_id,
                    "created_at": to_local_time(created_at),
                }, snapped

    def flooded(self, hour):
        report_points = [
            point for report_hour, point in self.water if report_hour == hour
        ]
        return {
            junction
            for junction in self.junctions
            if any(metres(junction, point) <= 200 for point in report_points)
        }

    def severities(self, hour):
        reports = [
            (point, duration)
            for (report_hour, point), duration in zip(self.water, self.durations)
            if report_hour == hour
        ]
        scores = [
            (point, 0.7 * 21 + 0.3 * max(duration or 0, 0))
            for point, duration in reports
        ]
        return {
            junction: statistics.mean(
                [score for point, score in scores if metres(junction, point) <= 200]
                or [0]
            )
            for junction in self.junctions
        }

    def least_costs(self, edge_costs):
        """Return the minimum (primary, tie-breaker) path cost for all junction pairs, using Floyd-Warshall."""
        min_costs = {
            (a, b): (0, 0) if a == b else NO_ROUTE
            for a in self.junctions
            for b in self.junctions
        }
        for a, b, cost in edge_costs:
            min_costs[a, b] = min(min_costs[a, b], cost)
        for via, a, b in itertools.product(self.junctions, repeat=3):
            min_costs[a, b] = min(
                min_costs[a, b],
                tuple(map(sum, zip(min_costs[a, via], min_costs[via, b]))),
            )
        return min_costs


@pytest.fixture(scope="module")
def town():
    return GridRoadNetwork()


@pytest.fixture(scope="module")
def history(spark, town, tmp_path_factory):
    return History(spark, town.write(tmp_path_factory.mktemp("town")))


@pytest.fixture(scope="module")
def road_map(history):
    return roads.RoadNetwork(history.raw.read("road_segments"))


def known(length):
    return None if math.isinf(length) else length


def test_shortest_routes(town, history, road_map):
    shortest = town.least_costs((a, b, (length, 0)) for a, b, length in town.edges)
    columns = ("from_lat", "from_lng", "to_lat", "to_lng", "route_m")
    expected = [
        order | dict(zip(columns, (*a, *b, known(shortest[a, b][0]))))
        for order, (a, b) in town.trips()
    ]
    assert {None, 0} < {row["route_m"] for row in expected}
    assert_same_rows(roads.shortest_routes(history.orders, road_map), expected)


@pytest.fixture(scope="module")
def routes_in_floods(town):
    expected = []
    for hour in range(3):
        costs = [
            (a, b, (length, length * bool({a, b} & town.flooded(hour))))
            for a, b, length in town.edges
        ]
        shortest = town.least_costs(costs)
        safest = town.least_costs((a, b, cost[::-1]) for a, b, cost in costs)
        for order, trip in town.trips(hour):
            expected.append(
                order
                | dict(
                    zip(
                        roads.ROUTE_LENGTH_COLUMNS,
                        map(known, shortest[trip] + safest[trip][::-1]),
                    )
                )
            )
    assert any(row["safe_route_m"] != row["shortest_m"] for row in expected)
    return expected


def test_flood_aware_routes(history, road_map, routes_in_floods):
    assert_same_rows(
        roads.flood_aware_routes(history.orders, history.flood_reports, road_map),
        routes_in_floods,
    )


def test_search_is_reused_across_sources_and_hours_with_identical_flooding(monkeypatch):
    nodes = range(1, 50)
    edges = pa.table(
        {
            "tail": nodes,
            "head": [n + 1 for n in nodes],
            "metres": [10] * 49,
            "segment_id": nodes,
        }
    )
    local_graph = road_graph._LocalGraph(edges, 51)
    search_sizes = []
    original_search = local_graph._search
    monkeypatch.setattr(
        local_graph,
        "_search",
        lambda *args: search_sizes.append(len(args[0])) or original_search(*args),
    )
    query = {
        "target": 50,
        "sources": list(nodes),
        "water": [{"junction": 30, "level": 1.0}],
        "map": 7,
    }
    query_batch = pa.RecordBatch.from_pylist(
        [{"scenario": hour, **query} for hour in range(3)]
    )
    results = local_graph.answer(query_batch, {"safe": road_graph.DRIEST}, None)
    assert (
        search_sizes == [1, 1]
        and results["safe_first"].to_pylist() == ([20] * 29 + [10] + [0] * 19) * 3
    )


@pytest.mark.parametrize("penalty", [1.0, 0.02])
def test_severity_weighted_routes(town, history, road_map, penalty):
    routes_df = roads.severity_weighted_routes(
        history.orders, history.flood_reports, road_map, penalty
    )
    routes_by_order = {row["order_id"]: row for row in collect_rows(routes_df)}
    assert (
        routes_df.count() == len(town.orders) and routes_by_order[None]["route"] == []
    )
    for hour in range(4):
        severity = town.severities(hour)
        costs = [
            length / 1000 * (1 + penalty * max(severity[a], severity[b]))
            for a, b, length in town.edges
        ]
        weighted_edges = [
            (a, b, (length, cost)) for (a, b, length), cost in zip(town.edges, costs)
        ]
        shortest, cheapest = town.least_costs(weighted_edges), town.least_costs(
            (a, b, pair[::-1]) for a, b, pair in weighted_edges
        )
        for order, trip in town.trips(hour):
            *_, shortest_m, shortest_cost, min_cost, length, route = routes_by_order[
                order["order_id"]
            ].values()
            expected = [known(value) for value in (*shortest[trip], cheapest[trip][0])]
            assert [shortest_m, shortest_cost, min_cost] == pytest.approx(expected)
            if route is not None:
                tails, heads, lengths = (
                    [town.edges[n][field] for n in route] for field in range(3)
                )
                assert [*tails, trip[1]] == [trip[0], *heads] and sum(lengths) == length
                assert sum(costs[n] for n in route) == pytest.approx(min_cost)


def test_closure_impact_per_flood_point(town, history, road_map):
    def shortest_lengths(closed):
        return town.least_costs(
            (a, b, (length, 0)) for a, b, length in town.edges if not {a, b} & closed
        )

    def compute_impact(point):
        closed = {
            junction for junction in town.junctions if metres(junction, point) <= 200
        }
        before = shortest_lengths(set())
        after = shortest_lengths(closed)
        trips = [trip for _, trip in town.trips() if before[trip] != NO_ROUTE]
        detours = [
            after[trip][0] - before[trip][0]
            for trip in trips
            if after[trip] != NO_ROUTE and not {*trip} & closed
        ]
        return (
            len(closed),
            len(trips) - len(detours),
            sum(map(bool, detours)),
            sum(detours),
            max(detours),
        )

    impacts = list(map(compute_impact, town.places))
    assert any(detoured for _, _, detoured, *_ in impacts)
    ranks = [
        1 + sum(sum(other[1:3]) > sum(impact[1:3]) for other in impacts)
        for impact in impacts
    ]
    result_df = roads.closure_impact(
        history.orders, history.raw.read("flood_points"), road_map
    )
    expected = [
        (f"p{n}", *impact, rank) for n, (impact, rank) in enumerate(zip(impacts, ranks))
    ]
    assert_same_rows(result_df, [dict(zip(result_df.columns, row)) for row in expected])


def test_hourly_connectivity(town, history, road_map):
    def expected_row(hour):
        dry_junctions = set(town.junctions) - town.flooded(hour)
        undirected_edges = [
            (*pair, (0, 0))
            for a, b, _ in town.edges
            if {a, b} <= dry_junctions
            for pair in ((a, b), (b, a))
        ]
        path_costs = town.least_costs(undirected_edges)
        components = {
            a: frozenset(b for b in dry_junctions if path_costs[a, b] != NO_ROUTE)
            for a in dry_junctions
        }
        largest_size = max(map(len, components.values()), default=0)
        trips = [trip for _, trip in town.trips(hour)]
        return {
            "hour_timestamp": to_local_time(at(hours=hour)),
            "flooded_junctions": len(town.flooded(hour)),
            "area_count": len(set(components.values())),
            "largest_area": largest_size,
            "cut_off_junctions": len(dry_junctions) - largest_size,
            "order_count": len(trips),
            "stranded_orders": sum(b not in components.get(a, ()) for a, b in trips),
        }

    result_df = roads.compute_hourly_connectivity(
        history.orders, history.flood_reports, road_map
    )
    assert_same_rows(result_df, [expected_row(hour) for hour in range(3)])


def test_empty_road_network_gives_null_routes_and_no_flood_results(spark, tmp_path):
    folder = write_tables(
        tmp_path, deliveries=[{"order_id": "a", **make_endpoints(CENTRE, CENTRE)}]
    )
    (route,) = collect_rows(places.shortest_road_routes(spark, folder))
    assert set(route.values()) == {"a", None}
    assert places.flood_aware_routes(spark, folder).isEmpty()
    assert places.flood_cutoff_junctions(spark, folder).isEmpty()
    assert set(places.severity_weighted_routes(spark, folder).first()) == {"a", None}
    assert places.flood_point_closure_impact(spark, folder).isEmpty()
