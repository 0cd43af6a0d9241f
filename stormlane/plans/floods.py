"""Flood aggregations by hour, location, street and event. ``reports`` always means cleaned flood reports."""

from __future__ import annotations

import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.functions import conditions
from stormlane.functions.columns import (
    all_present,
    case_when,
    to_indicator,
    alias_columns,
    or_default,
)
from stormlane.functions.geo import (
    CATALOG_COORDS,
    REPORT_COORDS,
    great_circle_m,
    to_grid_cell,
)
from stormlane.functions.statistics import correlation
from stormlane.functions.text import normalize_name
from stormlane.functions.times import from_epoch, period_number
from stormlane.operators.components import EDGES_PER_TASK, connected_components
from stormlane.operators.intervals import merge_overlapping_intervals
from stormlane.operators.joins import lookup
from stormlane.operators.nearby import NearestSiteIndex
from stormlane.scratch import MaterializedTable, materialize

SEVERITY_FORMULAS = {
    "weighted": conditions.weighted_severity,
    "product": conditions.product_severity,
}
# Maximum distance in metres for matching a report to a catalog point.
POINT_RADIUS_M = 300.0
EVENT_CELLS_PER_DEGREE = 100
# Flood warning settings: the rainfall lookback, the lower bounds of the rainfall bands and the forecast horizon.
RAIN_HOURS = 3
RAIN_BANDS_MM = (0, 1, 10, 25, 50)
WARNING_HOURS = 2

# Radix for cell-hour IDs, large enough for any positive or negative latitude or longitude cell index.
_CELL_SPAN = 400 * EVENT_CELLS_PER_DEGREE


def with_water(reports: DataFrame, depth_threshold_cm: float = 0.0) -> DataFrame:
    """Keep timestamped reports deeper than the threshold. The default excludes sensor tests, which have depth 0."""
    return reports.where(
        F.col("reported_at").isNotNull() & (F.col("depth_cm") > depth_threshold_cm)
    )


def flood_end_time() -> Column:
    """Return the end time of a reported flood, or ``reported_at`` if its duration is null or not positive."""
    return F.timestamp_add(
        "MINUTE", F.greatest("duration_min", F.lit(0)), "reported_at"
    )


def aggregate_hourly(reports: DataFrame) -> DataFrame:
    """Aggregate reports into one city-wide row per hour, omitting hours without reports."""
    return (
        reports.where(F.col("reported_at").isNotNull())
        .groupBy("hour_timestamp")
        .agg(
            F.avg("depth_cm").alias("flood_avg_depth_cm"),
            F.max("depth_cm").alias("flood_max_depth_cm"),
            F.avg("severity_score").alias("flood_avg_severity"),
            F.avg("rainfall_trigger_mm").alias("avg_rainfall_trigger_mm"),
            F.count("flood_id").alias("flood_point_count"),
        )
        .withColumn("has_flood", to_indicator(F.col("flood_point_count") > 0))
    )


def aggregate_hourly_by_location(reports: DataFrame) -> DataFrame:
    """Aggregate reports by hour, street, district and exact coordinates."""
    return reports.groupBy("hour_timestamp", "street", "district", "lat", "lng").agg(
        F.avg("depth_cm").alias("flood_avg_depth_cm"),
        F.avg("severity_score").alias("flood_avg_severity"),
        F.avg("duration_min").alias("flood_avg_duration"),
        F.count("flood_id").alias("point_report_count"),
        F.lit(1).alias("has_flood"),
    )


def severity_variants(
    reports: DataFrame,
    formulas: Mapping[str, conditions.SeverityFormula] = SEVERITY_FORMULAS,
) -> DataFrame:
    """Compute the mean hourly severity under each formula, using only reports that have all required inputs."""
    scores = {
        f"avg_{name}_severity": F.avg(formula("depth_cm", "duration_min"))
        for name, formula in formulas.items()
    }
    return (
        reports.where(all_present("reported_at", "depth_cm", "duration_min"))
        .groupBy("hour_timestamp")
        .agg(
            F.count("*").alias("report_count"),
            *alias_columns(scores),
            F.avg("duration_min").alias("avg_duration_min"),
        )
    )


def compute_rain_lag_correlations(
    hours: MaterializedTable, max_lag_hours: int = 12
) -> DataFrame:
    """Correlate hourly rainfall with later flood depth at each lag, with flood rates after heavy rain and dry hours."""
    lags = hours.rows.sparkSession.range(max_lag_hours + 1).select(
        F.col("id").cast("int").alias("lag_hours")
    )
    rain_by_lag = hours.rows.where(F.col("prcp_mm").isNotNull()).select(
        "prcp_mm",
        "hour_timestamp",
        F.explode(F.sequence(F.lit(0), F.lit(max_lag_hours))).alias("lag_hours"),
    )
    shifted_rain = rain_by_lag.withColumn(
        "hour_timestamp", F.timestamp_add("HOUR", "lag_hours", "hour_timestamp")
    )
    hourly_floods = hours.narrowed(
        hours.rows.select("hour_timestamp", "has_flood", "flood_avg_depth_cm")
    )
    pairs = lookup(shifted_rain, hourly_floods, ["hour_timestamp"]).fillna(
        0, ["has_flood", "flood_avg_depth_cm"]
    )
    # Add a null placeholder row per lag so that lags without any pairs still appear in the output.
    return (
        pairs.unionByName(lags, allowMissingColumns=True)
        .groupBy("lag_hours")
        .agg(
            F.count("prcp_mm").alias("hour_count"),
            correlation("prcp_mm", "flood_avg_depth_cm").alias("correlation"),
            F.avg(F.when(conditions.is_wet(), F.col("has_flood"))).alias(
                "flood_rate_after_heavy"
            ),
            F.avg(F.when(F.col("prcp_mm") == 0, F.col("has_flood"))).alias(
                "flood_rate_after_dry"
            ),
        )
    )


def build_flood_episodes(reports: DataFrame) -> DataFrame:
    """Merge overlapping flood intervals into episodes per normalized district and street name."""
    street_reports = with_water(reports).where(all_present("district", "street"))
    raw_names = street_reports.select("district", "street").distinct()
    canonical = F.struct(
        *(normalize_name(name).alias(name) for name in raw_names.columns)
    )
    intervals = lookup(
        street_reports, raw_names.withColumn("canonical", canonical), raw_names.columns
    ).select(
        "canonical.*",
        F.col("reported_at").alias("started_at"),
        flood_end_time().alias("ended_at"),
        F.lit(1).alias("report_count"),
        F.col("depth_cm").alias("max_depth_cm"),
    )
    return merge_overlapping_intervals(
        intervals,
        ["district", "street"],
        {"report_count": F.sum, "max_depth_cm": F.max},
    )


def cluster_flood_events(
    reports: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Cluster reports into events: connected components of flooded cell-hours adjacent in space and time."""
    cell_hours = materialize(
        with_water(reports)
        .groupBy(
            period_number("reported_at").alias("hour"),
            *to_grid_cell(REPORT_COORDS, EVENT_CELLS_PER_DEGREE),
        )
        .agg(
            F.count("*").alias("report_count"), F.max("depth_cm").alias("max_depth_cm")
        )
        .withColumn(
            "node",
            _encode_cell_hour_id(F.col("hour"), F.col("lat_cell"), F.col("lng_cell")),
        ),
        "spots",
    )
    # Adjacency is symmetric, so each node only needs to check the 13 neighbours with a higher ID.
    offsets = [
        _encode_cell_hour_id(*offset)
        for offset in itertools.product((-1, 0, 1), repeat=3)
        if offset > (0, 0, 0)
    ]
    neighbours = cell_hours.rows.select(
        F.col("node").alias("a"), F.explode(F.lit(offsets)).alias("step")
    )
    edges = lookup(
        neighbours.withColumn("b", F.col("a") + F.col("step")),
        cell_hours.narrowed(cell_hours.rows.select(F.col("node").alias("b"))),
        ["b"],
        "semi",
    )
    by_cell = (
        cell_hours.rows.join(
            connected_components(edges, edges_per_task), "node", "left"
        )
        .groupBy(F.coalesce("component", "node").alias("event"), "lat_cell", "lng_cell")
        .agg(
            F.min("node").alias("node"),
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.count("*").alias("spot_count"),
            F.sum("report_count").alias("report_count"),
            F.max("max_depth_cm").alias("max_depth_cm"),
        )
    )
    return (
        by_cell.groupBy("event")
        .agg(
            from_epoch("HOUR", F.min("first_hour")).alias("first_hour"),
            F.min_by("lat_cell", "node").alias("lat_cell"),
            F.min_by("lng_cell", "node").alias("lng_cell"),
            from_epoch("HOUR", F.max("last_hour")).alias("last_hour"),
            F.sum("spot_count").alias("spot_count"),
            F.count("*").alias("cell_count"),
            F.sum("report_count").alias("report_count"),
            F.max("max_depth_cm").alias("max_depth_cm"),
        )
        .drop("event")
    )


def _encode_cell_hour_id(
    hour: Column | int, lat_cell: Column | int, lng_cell: Column | int
) -> Column | int:
    """Encode a cell-hour as a unique integer that sorts by hour, latitude and longitude."""
    return (hour * _CELL_SPAN + lat_cell) * _CELL_SPAN + lng_cell


def catalog_counts(catalog: DataFrame) -> DataFrame:
    """Count catalog points by severity, by district and in total."""
    labels = {
        "nominal_severity": F.col("nominal_severity"),
        "district": F.col("district"),
    }
    dimensions = F.create_map(
        *itertools.chain.from_iterable(
            (F.lit(name), value) for name, value in labels.items()
        )
    )
    by_label = catalog.select(
        F.explode(dimensions).alias("dimension", "label")
    ).groupBy("dimension", "label")
    grand_total = catalog.agg(
        F.lit("total").alias("dimension"), F.lit("all").alias("label"), F.count("*")
    )
    return by_label.agg(F.count("*").alias("point_count")).union(grand_total)


def reports_by_point(
    reports: DataFrame, catalog: DataFrame, radius_m: float = POINT_RADIUS_M
) -> DataFrame:
    """Aggregate positive-depth reports by hour and nearest catalog point. The point ID is null beyond ``radius_m``."""
    site_index = NearestSiteIndex(catalog, CATALOG_COORDS, "flood_point_id")
    flooded_reports = with_water(reports).select(
        "reported_at", "hour_timestamp", "lat", "lng", "depth_cm"
    )
    point_coords = catalog.select("flood_point_id", *CATALOG_COORDS)
    matched_reports = lookup(
        site_index.attach(flooded_reports, REPORT_COORDS, "flood_point_id"),
        point_coords,
        ["flood_point_id"],
    )
    point_id = F.when(
        great_circle_m(REPORT_COORDS, CATALOG_COORDS) <= radius_m,
        F.col("flood_point_id"),
    )
    return matched_reports.groupBy(
        point_id.alias("flood_point_id"), "hour_timestamp"
    ).agg(
        F.count("*").alias("report_count"),
        F.max("depth_cm").alias("max_depth_cm"),
        F.sum("depth_cm").alias("summed_depth_cm"),
        F.max("reported_at").alias("last_reported_at"),
    )


def point_activity(point_hours: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarise observed flood frequency and depth per catalog point from the output of ``reports_by_point``."""
    activity = point_hours.groupBy("flood_point_id").agg(
        F.sum("report_count").alias("report_count"),
        F.count("*").alias("flooded_hours"),
        F.count_distinct(F.col("hour_timestamp").cast("date")).alias("flooded_days"),
        F.max("max_depth_cm").alias("max_depth_cm"),
        (F.sum("summed_depth_cm") / F.sum("report_count")).alias("avg_depth_cm"),
        F.max("last_reported_at").alias("last_reported_at"),
    )
    all_points = catalog.select("flood_point_id", "nominal_severity").join(
        activity, "flood_point_id", "left"
    )
    return all_points.withColumns(
        {
            name: or_default(name, 0)
            for name in ("report_count", "flooded_hours", "flooded_days")
        }
    )


def compute_flood_probability_by_rain(
    point_hours: DataFrame, catalog: DataFrame, hours: MaterializedTable
) -> DataFrame:
    """Compute the fraction of hours followed by a flood within ``WARNING_HOURS``, per catalog point and rainfall band.

    Dispatchers can look up recent rainfall in this table to see which locations to avoid in the next few hours.
    """
    hour = period_number("hour_timestamp")
    rainfall_mm = F.round(F.sum(F.greatest("prcp_mm", F.lit(0.0))), 6)
    band = case_when((rainfall_mm >= mm, mm) for mm in reversed(RAIN_BANDS_MM))
    hourly_bands = materialize(
        hours.rows.where(F.col("prcp_mm").isNotNull())
        .withColumn("hour", F.explode(F.sequence(hour, hour + RAIN_HOURS - 1)))
        .groupBy("hour")
        .agg(F.count("*").alias("known"), band.alias("from_mm"))
        .where(F.col("known") == RAIN_HOURS),
        "rain-bands",
    )
    pre_flood_hours = point_hours.select(
        "flood_point_id",
        F.explode(F.sequence(hour - WARNING_HOURS, hour - 1)).alias("hour"),
    )
    flood_counts = (
        lookup(pre_flood_hours.distinct(), hourly_bands, ["hour"], "inner")
        .groupBy("flood_point_id", "from_mm")
        .count()
    )
    all_bands = F.explode(F.lit(list(RAIN_BANDS_MM))).alias("from_mm")
    point_bands = catalog.select("flood_point_id", "nominal_severity", all_bands)
    observed_bands = lookup(
        point_bands,
        hourly_bands.rows.groupBy("from_mm").agg(F.count("*").alias("hour_count")),
        ["from_mm"],
        "inner",
    )
    return observed_bands.join(
        flood_counts, ["flood_point_id", "from_mm"], "left"
    ).select(
        *point_bands.columns,
        "hour_count",
        or_default("count", 0).alias("followed_by_flood"),
        (or_default("count", 0) / F.col("hour_count")).alias("flood_chance"),
    )
