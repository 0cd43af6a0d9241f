"""Order routing on the road network: shortest paths, flood-aware routes and connectivity during floods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlane.functions.columns import alias_columns, or_default
from stormlane.functions.conditions import IMPASSABLE_DEPTH_CM, weighted_severity
from stormlane.functions.geo import (
    CATALOG_COORDS,
    CITY_BBOX,
    RECEIVER_COORDS,
    REPORT_COORDS,
    SENDER_COORDS,
    Area,
    CoordinateColumns,
    endpoints_within_bbox,
)
from stormlane.functions.times import from_epoch, period_number
from stormlane.operators.joins import lookup
from stormlane.operators.nearby import (
    NearestSiteIndex,
    has_finite_coordinates,
    join_within_radius,
)
from stormlane.operators.ordered import with_row_number, with_rank
from stormlane.operators.road_graph import (
    DRIEST,
    SHORTEST,
    TRIP_KEY,
    CostFunction,
    RoadGraph,
)
from stormlane.plans.floods import with_water
from stormlane.scratch import MaterializedTable, materialize
from stormlane.session import run_concurrently

# A junction counts as flooded if there is impassable water within this radius, in metres.
JUNCTION_RADIUS_M = 200.0
ROUTE_LENGTH_COLUMNS = (
    "shortest_m",
    "shortest_flooded_m",
    "safe_route_m",
    "safe_flooded_m",
)
# Sentinel scenario ID shared by all hours with no flooded junction.
DRY_SCENARIO = -(2**62)

JUNCTION = CoordinateColumns("junction_lat", "junction_lng")
_FROM = CoordinateColumns("from_lat", "from_lng")
_TO = CoordinateColumns("to_lat", "to_lng")


class RoadNetwork:
    """A graph of the valid road segments. Junction IDs start at 1 and are ordered by latitude and longitude."""

    def __init__(self, segments: DataFrame):
        valid_segments = segments.where(
            (F.col("length_m") > 0)
            & has_finite_coordinates(_FROM)
            & has_finite_coordinates(_TO)
        )
        endpoints = (
            valid_segments.select(*_FROM)
            .union(valid_segments.select(*_TO))
            .toDF(*JUNCTION)
            .distinct()
        )
        self.junctions = materialize(
            with_row_number(endpoints, JUNCTION, "junction"), "junctions"
        )
        segments_with_tail = lookup(
            valid_segments, self.junctions_as(_FROM, "tail"), _FROM
        )
        edges = lookup(segments_with_tail, self.junctions_as(_TO, "head"), _TO).where(
            F.col("tail") != F.col("head")
        )
        metres = F.col("length_m").cast("long").alias("metres")
        edge_table, self._nearest = run_concurrently(
            segments.sparkSession,
            lambda: materialize(
                edges.select("tail", "head", metres, "segment_id"), "edges"
            ),
            lambda: NearestSiteIndex(self.junctions.rows, JUNCTION, "junction"),
        )
        self.graph = RoadGraph(edge_table, self.junctions.count)

    def junctions_as(self, coords: CoordinateColumns, id_col: str) -> MaterializedTable:
        return self.junctions.narrowed(self.junctions.rows.toDF(*coords, id_col))

    def snapped(self, orders: DataFrame) -> DataFrame:
        """Add the junctions nearest to each order's sender and receiver, as ``source`` and ``target``."""
        return self._nearest.attach(
            self._nearest.attach(orders, SENDER_COORDS, "source"),
            RECEIVER_COORDS,
            "target",
        )

    def at_junctions(
        self, flood_locations: DataFrame, coords: CoordinateColumns = REPORT_COORDS
    ) -> DataFrame:
        """Join each flood location to every ``junction`` within ``JUNCTION_RADIUS_M``."""
        return join_within_radius(
            flood_locations, coords, self.junctions.rows, JUNCTION, JUNCTION_RADIUS_M
        )


def _build_trips(orders: DataFrame, network: RoadNetwork, bbox: Area) -> DataFrame:
    orders_in_bbox = orders.where(endpoints_within_bbox(bbox)).select(
        "order_id", "created_at", *SENDER_COORDS, *RECEIVER_COORDS
    )
    return materialize(
        network.snapped(orders_in_bbox).drop(*SENDER_COORDS, *RECEIVER_COORDS), "trips"
    ).rows.withColumn("scenario", F.lit(DRY_SCENARIO))


def shortest_routes(
    orders: DataFrame, network: RoadNetwork, bbox: Area = CITY_BBOX
) -> DataFrame:
    """Return the endpoint junctions and shortest route length of each order with both endpoints in ``bbox``."""
    trips = _build_trips(orders, network, bbox)
    routed = lookup(
        trips, network.graph.routes(trips).drop("scenario"), ["source", "target"]
    )
    for endpoint, coords in (("source", _FROM), ("target", _TO)):
        routed = lookup(routed, network.junctions_as(coords, endpoint), [endpoint])
    return routed.select(
        "order_id", "created_at", *_FROM, *_TO, F.col("shortest_m").alias("route_m")
    )


def _impassable_reports_by_hour(reports: DataFrame) -> DataFrame:
    return with_water(reports, IMPASSABLE_DEPTH_CM).withColumn(
        "scenario", period_number("reported_at")
    )


def _flooded_junctions_by_hour(
    reports: DataFrame, network: RoadNetwork
) -> MaterializedTable:
    return materialize(
        network.at_junctions(_impassable_reports_by_hour(reports))
        .select("scenario", "junction")
        .distinct(),
        "flooded",
    )


def _build_flood_trips(
    orders: DataFrame,
    network: RoadNetwork,
    flooded_junctions: MaterializedTable,
    bbox: Area,
) -> DataFrame:
    orders_in_bbox = orders.where(endpoints_within_bbox(bbox)).withColumn(
        "scenario", period_number("created_at")
    )
    flood_hour_orders = lookup(
        orders_in_bbox,
        flooded_junctions.narrowed(
            flooded_junctions.rows.select("scenario").distinct()
        ),
        ["scenario"],
        "semi",
    )
    snapped = network.snapped(
        flood_hour_orders.select(
            "order_id", "created_at", "scenario", *SENDER_COORDS, *RECEIVER_COORDS
        )
    )
    return snapped.drop(*SENDER_COORDS, *RECEIVER_COORDS)


def flood_aware_routes(
    orders: DataFrame, reports: DataFrame, network: RoadNetwork, bbox: Area = CITY_BBOX
) -> DataFrame:
    """Compare the shortest and least-flooded routes for orders created in an hour with a flooded junction."""
    flooded_junctions = _flooded_junctions_by_hour(reports, network)
    trips = materialize(
        _build_flood_trips(orders, network, flooded_junctions, bbox), "trips"
    ).rows
    routes = network.graph.routes(
        trips, flooded_junctions.rows, {"shortest": SHORTEST, "safe": DRIEST}
    )
    cost_cols = ("shortest_first", "shortest_second", "safe_second", "safe_first")
    lengths = routes.select(
        *TRIP_KEY,
        *(
            F.col(cost_col).cast("long").alias(name)
            for cost_col, name in zip(cost_cols, ROUTE_LENGTH_COLUMNS)
        ),
    )
    return lookup(trips, lengths, TRIP_KEY).select(
        "order_id", "created_at", *ROUTE_LENGTH_COLUMNS
    )


def severity_weighted_routes(
    orders: DataFrame,
    reports: DataFrame,
    network: RoadNetwork,
    penalty: float = 1.0,
    bbox: Area = CITY_BBOX,
) -> DataFrame:
    """Find each order's lowest-cost route, where an edge costs ``length * (1 + penalty * severity)`` in the order's hour.

    A junction's severity is the mean over the reports that flood it, each floored at its depth-only score.
    """
    if penalty < 0:
        raise ValueError("The penalty cannot be negative.")
    severity = F.greatest("severity_score", weighted_severity("depth_cm", F.lit(0)))
    by_junction = network.at_junctions(_impassable_reports_by_hour(reports)).groupBy(
        "scenario", "junction"
    )
    severities = materialize(
        by_junction.agg(F.avg(severity).alias("level")), "severities"
    )
    flood_hours = severities.narrowed(
        severities.rows.select(F.col("scenario").alias("hour"), "scenario").distinct()
    )
    trips_with_hour = (
        _build_trips(orders, network, bbox)
        .drop("scenario")
        .withColumn("hour", period_number("created_at"))
    )
    trips = lookup(trips_with_hour, flood_hours, ["hour"]).withColumn(
        "scenario", or_default("scenario", DRY_SCENARIO)
    )
    objectives = {
        "shortest": SHORTEST,
        "weighted": CostFunction(dry=1 + 1j, wet=penalty),
    }
    routes = network.graph.routes(trips, severities.rows, objectives, path="segments")
    return lookup(trips, routes, TRIP_KEY).select(
        "order_id",
        "created_at",
        "shortest_m",
        ((F.col("shortest_m") + penalty * F.col("shortest_second")) / 1000).alias(
            "shortest_effective_km"
        ),
        (F.col("weighted_first") / 1000).alias("effective_distance_km"),
        F.col("weighted_second").try_cast("long").alias("weighted_route_m"),
        F.col("path").alias("route"),
    )


def closure_impact(
    orders: DataFrame, catalog: DataFrame, network: RoadNetwork, bbox: Area = CITY_BBOX
) -> DataFrame:
    """Simulate closing each flood point separately and measure the stranded orders and detours.

    A closure only affects trips whose baseline route passes through it, so only those trips are rerouted.
    """
    flood_points = with_row_number(
        catalog.select("flood_point_id", *CATALOG_COORDS),
        ["flood_point_id"],
        "scenario",
    )
    closed_junctions = materialize(
        network.at_junctions(flood_points, CATALOG_COORDS).select(
            "scenario", "junction"
        ),
        "closed",
    )
    demand = materialize(
        _build_trips(orders, network, bbox)
        .groupBy(*TRIP_KEY)
        .agg(F.count("*").alias("orders")),
        "demand",
    )
    baseline_routes = network.graph.routes(demand.rows, path="junctions")
    route_junctions = baseline_routes.select(
        "source", "target", F.explode("path").alias("junction")
    )
    rerouted = network.graph.routes(
        lookup(route_junctions, closed_junctions, ["junction"], "inner"),
        closed_junctions.rows,
        {"safe": DRIEST},
    )
    is_stranded = (F.col("safe_first") > 0) | (F.col("source") == F.col("target"))
    detour_m = F.when(
        ~is_stranded, F.col("safe_second").cast("long") - F.col("shortest_m")
    )
    metrics = {
        "stranded_orders": F.sum(F.when(is_stranded, F.col("orders"))),
        "detoured_orders": F.sum(F.when(detour_m > 0, F.col("orders"))),
        "extra_m": F.sum(detour_m * F.col("orders")),
        "max_extra_m": F.max(detour_m),
    }
    rerouted_demand = lookup(
        rerouted,
        demand.narrowed(demand.rows.drop("scenario")),
        ["source", "target"],
        "inner",
    )
    impact = (
        flood_points.select("scenario", "flood_point_id")
        .join(
            closed_junctions.rows.groupBy("scenario").agg(
                F.count("*").alias("closed_junctions")
            ),
            "scenario",
            "left",
        )
        .join(
            rerouted_demand.groupBy("scenario").agg(*alias_columns(metrics)),
            "scenario",
            "left",
        )
        .fillna(0)
    )
    affected = impact.withColumn(
        "affected", F.col("stranded_orders") + F.col("detoured_orders")
    )
    return with_rank(affected, "affected", "closure_rank").drop("scenario", "affected")


def compute_hourly_connectivity(
    orders: DataFrame, reports: DataFrame, network: RoadNetwork, bbox: Area = CITY_BBOX
) -> DataFrame:
    """Count the dry network's connected components and the stranded orders for each hour with a flooded junction."""
    flooded_junctions = _flooded_junctions_by_hour(reports, network)
    # Junctions not listed here belong to the hour's largest component. Flooded junctions get area 0.
    disconnected = materialize(
        network.graph.cut_off(flooded_junctions.rows).unionByName(
            flooded_junctions.rows.withColumn("area", F.lit(0))
        ),
        "apart",
    )
    is_dry = F.col("area") > 0
    hourly_stats = disconnected.rows.groupBy("scenario").agg(
        F.count_if(~is_dry).alias("flooded_junctions"),
        F.count_distinct(F.when(is_dry, F.col("area"))).alias("smaller_areas"),
        (network.junctions.count - F.count("*")).alias("largest_area"),
        F.count_if(is_dry).alias("cut_off_junctions"),
    )

    trips = _build_flood_trips(orders, network, flooded_junctions, bbox)
    for endpoint in ("source", "target"):
        trips = lookup(
            trips,
            disconnected.narrowed(
                disconnected.rows.toDF("scenario", endpoint, f"{endpoint}_area")
            ),
            ["scenario", endpoint],
        )
    is_stranded = ~F.col("source_area").eqNullSafe(F.col("target_area")) | (
        F.col("source_area") == 0
    )
    demand = trips.groupBy("scenario").agg(
        F.count("*").alias("orders"), F.count_if(is_stranded).alias("stranded")
    )
    return hourly_stats.join(demand, "scenario", "left").select(
        from_epoch("HOUR", "scenario").alias("hour_timestamp"),
        "flooded_junctions",
        (F.col("smaller_areas") + F.least("largest_area", F.lit(1))).alias(
            "area_count"
        ),
        "largest_area",
        "cut_off_junctions",
        or_default("orders", 0).alias("order_count"),
        or_default("stranded", 0).alias("stranded_orders"),
    )
