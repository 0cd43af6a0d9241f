"""Tests of the generic operators against brute-force results, on the small- and large-input code paths."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormlane.functions.geo import CoordinateColumns
from stormlane.operators import intervals, joins, nearby, ordered, versions
from stormlane.operators.components import connected_components
from stormlane.operators.correlations import pairwise_correlations
from stormlane.scratch import BROADCAST_BYTES_SETTING, materialize
from stormlane.session import overridden
from tests.support import CENTRE, assert_same_rows, at, make_df, metres, collect_rows

GROUPED_SCHEMA = {"group": "string", "position": "int", "value": "double"}


@pytest.fixture
def draw():
    return random.Random(3)


@pytest.fixture
def grouped(draw):
    """Return skewed rows, most of which belong to one hot key."""
    groups = draw.choices(["hot", "a", "b", None], [20, 2, 2, 1], k=400)
    return [
        {"group": group, "position": n, "value": float(draw.randrange(-20, 50))}
        for n, group in enumerate(groups)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_plain_join(spark, either_size, monkeypatch, grouped, how):
    monkeypatch.setattr(joins, "HOT_KEY_COUNT", 1)
    facts_df = make_df(spark, GROUPED_SCHEMA, grouped)
    keys_df = make_df(
        spark,
        {"group": "string"},
        [{"group": group} for group in ("hot", "a", "unused", None)],
    )
    lookup_df = keys_df.withColumn("name", F.upper("group"))
    assert_same_rows(
        joins.lookup(facts_df, lookup_df, ["group"], how),
        facts_df.join(lookup_df, "group", how),
    )


def test_lookup_spreads_hot_key_across_partitions(spark, as_on_a_cluster):
    facts_df = spark.range(0, 30_000, 1, 8).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    lookup_table = materialize(
        spark.range(30_000).select(F.col("id").alias("key"), "id"), "table"
    )
    with overridden(spark, {BROADCAST_BYTES_SETTING: lookup_table.bytes // 10}):
        joined_df = joins.lookup(facts_df, lookup_table, ["key"])
    partition_sizes = (
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("id")).collect()
    )
    assert sum(size for _, size in partition_sizes) == 30_000
    assert max(size for _, size in partition_sizes) < 5000


def test_running_aggregates_carry_across_blocks(spark, as_on_a_cluster, grouped):
    blocks = ordered.OrderedBlocks.of(
        make_df(spark, GROUPED_SCHEMA, grouped), ["position"], ["group"]
    )
    result_df = (
        blocks.running_sum("sum", "value")
        .running_max("best_before", "value", include_current=False)
        .rows
    )

    def expected_row(row):
        preceding = [
            other["value"]
            for other in grouped[: row["position"]]
            if other["group"] == row["group"]
        ]
        return {
            **row,
            "sum": sum(preceding) + row["value"],
            "best_before": max(preceding, default=None),
        }

    assert_same_rows(result_df, [expected_row(row) for row in grouped])


def test_row_number_and_rank(spark, either_size, grouped):
    df = make_df(spark, GROUPED_SCHEMA, grouped)
    numbered_df = ordered.with_row_number(df, [F.desc("position")], "number")
    assert_same_rows(
        numbered_df,
        [{**row, "number": len(grouped) - row["position"]} for row in grouped],
    )
    expected_ranks = [
        {**row, "rank": 1 + sum(other["value"] > row["value"] for other in grouped)}
        for row in grouped
    ]
    assert_same_rows(ordered.with_rank(df, "value", "rank"), expected_ranks)


def test_exact_quantiles(spark, either_size, grouped):
    probabilities = {"least": 0.0, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    rows_with_values = [*grouped, {"group": "alone", "value": 4.0}]
    df = make_df(
        spark,
        GROUPED_SCHEMA,
        [*rows_with_values, {"group": "hot"}, {"group": "only nulls"}],
    )

    def expected_row(group):
        values = [row["value"] for row in rows_with_values if row["group"] == group]
        return {
            "group": group,
            **{
                name: float(np.quantile(values, q)) for name, q in probabilities.items()
            },
        }

    quantiles_df = ordered.exact_quantiles(df, ["group"], "value", probabilities)
    assert_same_rows(
        quantiles_df, [expected_row(group) for group in ("hot", "a", "b", "alone")]
    )


def test_correlations_use_pairwise_complete_rows(spark, draw):
    rows = [
        {
            "a": n,
            "b": draw.choice((None, n + draw.gauss(0, 30))),
            "flat": 0.1,
            "unknown": None,
        }
        for n in range(99)
    ]
    complete_pairs = [(row["a"], row["b"]) for row in rows if row["b"] is not None]
    df = make_df(spark, {**dict.fromkeys(rows[0], "double"), "a": "int"}, rows)
    result = {
        (a, b): stats
        for a, b, *stats in pairwise_correlations(df, df.columns).collect()
    }
    assert result["a", "b"] == pytest.approx(
        [len(complete_pairs), np.corrcoef(*zip(*complete_pairs))[0, 1]]
    )
    assert (result["a", "flat"], result["b", "unknown"]) == ([99, None], [0, None])
    assert (
        pairwise_correlations(df.limit(0), df.columns).where("pair_count = 0").count()
        == len(result)
        == 6
    )


def test_latest_per_key_and_deduplication_with_conflict_status(spark):
    rows = [
        ("a", 1, 5.0),
        ("a", None, 9.0),
        ("a", 2, None),
        ("b", None, None),
        ("b", None, None),
        (None, 1, 1.0),
    ]
    df = make_df(
        spark, GROUPED_SCHEMA, (dict(zip(GROUPED_SCHEMA, row)) for row in rows)
    )
    latest = versions.get_latest_per_key(df, ["group"], ["position"]).collect()
    assert Counter(map(tuple, latest)) == Counter(
        [("a", 2, None), ("b", None, None), (None, 1, 1.0)]
    )
    deduplicated = versions.deduplicate_with_conflict_status(
        df, "group", "status"
    ).collect()
    assert sorted(map(tuple, deduplicated)) == [
        ("a", "conflict", None, None),
        ("b", "ok", None, None),
    ]


def test_collapse_and_expand_duplicates_round_trip(spark, grouped):
    df = make_df(spark, GROUPED_SCHEMA, grouped).drop("position")
    collapsed_df = versions.collapse_duplicates(df)
    assert collapsed_df.count() < len(grouped)
    assert_same_rows(versions.expand_duplicates(collapsed_df), df)


def test_ranges_are_aggregated_without_exploding_steps(spark, either_size, draw):
    steps = {
        step: draw.randrange(100) for step in range(-70, 70) if draw.random() < 0.8
    }
    ranges = {
        (first, first + draw.choice((-1, 0, 1, 5, 64, 10**6)))
        for first in range(-80, 80, 3)
    }
    steps_df = make_df(
        spark,
        {"step": "bigint", "sum": "bigint"},
        ({"step": k, "sum": v} for k, v in steps.items()),
    )
    ranges_df = make_df(
        spark,
        {"first": "bigint", "last": "bigint"},
        ({"first": a, "last": b} for a, b in ranges),
    )
    values_by_range = {
        (a, b): [value for step, value in steps.items() if a <= step <= b]
        for a, b in ranges
    }
    assert_same_rows(
        intervals.aggregate_ranges(
            ranges_df,
            steps_df.withColumn("max", F.col("sum")),
            {"sum": F.sum, "max": F.max},
        ),
        [
            {"first": a, "last": b, "sum": sum(values), "max": max(values)}
            for (a, b), values in values_by_range.items()
            if values
        ],
    )


def test_overlapping_intervals_merge_across_blocks(spark, as_on_a_cluster):
    minute_ranges = [
        (0, 500),
        *((start, start + 1) for start in range(2, 490, 4)),
        (500, 510),
        (511, 511),
        (511, 511),
    ]
    schema = {
        "street": "string",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "n": "int",
    }
    intervals_df = make_df(
        spark,
        schema,
        (
            dict(zip(schema, ("a", at(start), at(end), 1)))
            for start, end in minute_ranges
        ),
    )
    expected = [
        ("a", at(0), at(510), len(minute_ranges) - 2),
        ("a", at(511), at(511), 2),
    ]
    merged_df = intervals.merge_overlapping_intervals(
        intervals_df, ["street"], {"n": F.sum}
    )
    assert_same_rows(merged_df, [dict(zip(schema, row)) for row in expected])


@pytest.mark.parametrize("edges_per_task", [10_000, 100])
def test_connected_components(spark, draw, edges_per_task):
    chain = draw.sample(range(300), 300)
    star = range(1000, 1100)
    edges = [
        *itertools.pairwise(chain),
        *((1050, leaf) for leaf in star),
        (-5, -7),
        (-7, -5),
    ]
    edges_df = make_df(
        spark, {"a": "bigint", "b": "bigint"}, ({"a": a, "b": b} for a, b in edges)
    )
    expected = [
        {"node": node, "component": min(nodes)}
        for nodes in (chain, star, (-5, -7))
        for node in nodes
    ]
    assert_same_rows(connected_components(edges_df, edges_per_task), expected)


class TestSites:
    PLACE, SITE = CoordinateColumns("lat", "lng"), CoordinateColumns(
        "site_lat", "site_lng"
    )

    @pytest.fixture
    def positions(self, draw):
        def random_points(count):
            return [
                tuple(degrees + draw.uniform(-0.03, 0.03) for degrees in CENTRE)
                for _ in range(count)
            ]

        sites = random_points(1100)
        return random_points(60) + sites[:5] + [(-33.9, 18.4)], sites + sites[:200]

    def frames(self, spark, places, sites):
        def make_points_df(id_col, coord_cols, points):
            schema = {id_col: "int", **dict.fromkeys(coord_cols, "double")}
            return make_df(
                spark,
                schema,
                (dict(zip(schema, (n, *point))) for n, point in enumerate(points)),
            )

        invalid_points = [(None, 106.7), (math.nan, 106.7)]
        return make_points_df(
            "place", self.PLACE, places + invalid_points
        ), make_points_df("site", self.SITE, sites + invalid_points)

    def test_join_within_radius(self, spark, positions):
        (places, sites), (places_df, sites_df) = positions, self.frames(
            spark, *positions
        )
        pairs = itertools.product(enumerate(places), enumerate(sites))
        expected = [
            {"place": p, "site": s}
            for (p, place), (s, site) in pairs
            if metres(place, site) <= 300
        ]
        assert_same_rows(
            nearby.join_within_radius(
                places_df, self.PLACE, sites_df, self.SITE, 300
            ).select("place", "site"),
            expected,
        )

    @pytest.mark.parametrize("most_in_task", [nearby.MAX_SITES_PER_TASK, 10])
    def test_nearest_site_breaks_ties_by_smallest_key(
        self, spark, positions, most_in_task
    ):
        (places, sites), (places_df, sites_df) = positions, self.frames(
            spark, *positions
        )
        nearest_df = nearby.NearestSiteIndex(
            sites_df, self.SITE, "site", most_in_task
        ).attach(places_df, self.PLACE, "site")
        expected = [
            min((metres(place, site), n) for n, site in enumerate(sites))[1]
            for place in places
        ]
        assert [row["site"] for row in collect_rows(nearest_df.orderBy("place"))] == [
            *expected,
            None,
            None,
        ]
