"""Spatiotemporal flood analyses, order flood exposure and flood-aware routing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlane.jobs import processing
from stormlane.plans import exposure, features, floods, hotspots, roads
from stormlane.plans.history import FLOODS, WEATHER, History
from stormlane.scratch import materialize
from stormlane.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def flood_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trusted flood reports into one city-wide row per hour."""
    return floods.aggregate_hourly(History(spark, data_dir).flood_reports)


def flood_hourly_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flood reports by hour, street and coordinates."""
    return processing.publish_floods_by_location(
        History(spark, data_dir).flood_reports, Warehouse.temporary(spark)
    )


def flood_severity_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted and multiplicative severity scores for each hour."""
    return floods.severity_variants(History(spark, data_dir).flood_reports)


def rain_flood_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged correlations between rainfall and street flooding."""
    return floods.compute_rain_lag_correlations(
        History(spark, data_dir, [WEATHER, FLOODS]).hours
    )


def flood_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping reports into episodes to measure how long streets stay flooded."""
    return floods.build_flood_episodes(History(spark, data_dir).flood_reports)


def flood_event_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster flood events in space and time to identify zones that routes should avoid."""
    return floods.cluster_flood_events(History(spark, data_dir).flood_reports)


def flood_point_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flood frequency and depth per catalog point, and log the number of unmatched reports."""
    history = History(spark, data_dir)
    catalog = history.raw.read("flood_points")
    reports_by_point = materialize(
        floods.reports_by_point(history.flood_reports, catalog), "reports-by-point"
    ).rows
    unmatched_count = (
        reports_by_point.where(F.col("flood_point_id").isNull())
        .agg(F.sum("report_count"))
        .first()[0]
    )
    log.info("%d flood reports match no catalog point.", unmatched_count or 0)
    return floods.point_activity(reports_by_point, catalog)


def flood_chance_by_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each catalog point's probability of flooding within two hours, given trailing three-hour rainfall."""
    history = History(spark, data_dir, [WEATHER])
    catalog = history.raw.read("flood_points")
    return floods.compute_flood_probability_by_rain(
        floods.reports_by_point(history.flood_reports, catalog), catalog, history.hours
    )


def flood_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the flood reports near each order's sender or receiver in the hour it was created."""
    history = History(spark, data_dir)
    return exposure.reports_near_ends(history.orders, history.flood_reports)


def active_flood_on_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each order's straight-line path passed an impassable flood during delivery."""
    history = History(spark, data_dir)
    return exposure.floods_on_line(history.orders, history.flood_reports)


def district_delay_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the city's districts by late fast-service orders."""
    history = History(spark, data_dir, [FLOODS])
    return hotspots.rank_districts(history.features, history.raw.read("flood_points"))


def late_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lateness for each grid cell and its neighbourhood, in flooded and dry hours."""
    return hotspots.late_heatmap(History(spark, data_dir, [FLOODS]).features)


def flood_point_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank flood points by the late deliveries near them while they are flooded."""
    history = History(spark, data_dir)
    orders = features.with_delays(history.orders)
    return hotspots.rank_flood_points(
        orders, history.flood_reports, history.raw.read("flood_points")
    )


def shortest_road_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each order's shortest route on the road network."""
    history = History(spark, data_dir)
    return roads.shortest_routes(
        history.orders, roads.RoadNetwork(history.raw.read("road_segments"))
    )


def flood_aware_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's shortest route with the least-flooded route for the hour it was created."""
    history = History(spark, data_dir)
    network = roads.RoadNetwork(history.raw.read("road_segments"))
    return roads.flood_aware_routes(history.orders, history.flood_reports, network)


def severity_weighted_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's shortest route with its lowest-cost route when edges are weighted by flood severity."""
    history = History(spark, data_dir)
    network = roads.RoadNetwork(history.raw.read("road_segments"))
    return roads.severity_weighted_routes(
        history.orders, history.flood_reports, network
    )


def flood_point_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank flood points by the number of orders that closing each would strand or detour."""
    history = History(spark, data_dir)
    network = roads.RoadNetwork(history.raw.read("road_segments"))
    return roads.closure_impact(
        history.orders, history.raw.read("flood_points"), network
    )


def flood_cutoff_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the road network's connected components and the orders with no dry route in each flooded hour."""
    history = History(spark, data_dir)
    network = roads.RoadNetwork(history.raw.read("road_segments"))
    return roads.compute_hourly_connectivity(
        history.orders, history.flood_reports, network
    )
