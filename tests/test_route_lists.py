"""Tests for routing rows that each request multiple flood scenarios."""

import itertools

from stormlane.operators.road_graph import DRIEST, TRIP_KEY, RoadGraph
from stormlane.scratch import materialize
from stormlane.sources.formats import from_records
from tests.support import collect_rows


def test_with_routes_returns_one_route_per_scenario(spark, either_size):
    def create_df(schema, rows):
        columns = [field.split()[0] for field in schema.split(",")]
        return from_records(spark, (dict(zip(columns, row)) for row in rows), schema)

    edges = [(1, 2, 10, 1), (2, 3, 10, 2), (1, 4, 30, 3), (4, 3, 30, 4), (3, 1, 5, 5)]
    graph = RoadGraph(
        materialize(
            create_df("tail long, head long, metres long, segment_id long", edges),
            "edges",
        ),
        5,
    )
    flooded_df = create_df(
        "scenario long, junction long", [(1, 2), (2, 2), (3, 2), (3, 4)]
    )
    endpoints = (1, 2, 3, 5, None)
    trip_rows = [
        *itertools.product(endpoints, endpoints, ([3, 0, 1, 2, 1], [])),
        *[(1, 3, [1])] * 20,
    ]
    trips_df = create_df("source long, target long, scenarios array<long>", trip_rows)
    search_args = flooded_df, {"safe": DRIEST}, "junctions"

    routes_df = graph.routes(
        trips_df.selectExpr("source", "target", "explode(scenarios) AS scenario"),
        *search_args
    )
    expected = {
        tuple(row.pop(name) for name in TRIP_KEY): row
        for row in collect_rows(routes_df)
    }
    assert [expected[scenario, 1, 3]["path"] for scenario in (0, 1, 3)] == [
        [1, 2, 3],
        [1, 4, 3],
        [1, 2, 3],
    ]
    actual = collect_rows(graph.with_routes(trips_df, *search_args))
    no_route = dict.fromkeys(expected[0, 1, 3])
    assert len(actual) == len(trip_rows)
    for row in actual:
        assert row["routes"] == [
            expected.get((n, row["source"], row["target"]), no_route)
            for n in row["scenarios"]
        ]
