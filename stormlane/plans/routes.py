"""Impact of rain and floods on route duration and length. Distances are in metres, efficiency in metres per minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormlane.functions import delivery, statistics
from stormlane.functions.columns import positive, with_expensive_columns
from stormlane.functions.conditions import is_flooded, segment
from stormlane.functions.geo import (
    CITY_BBOX,
    RECEIVER_COORDS,
    SENDER_COORDS,
    Area,
    endpoints_within_bbox,
    great_circle_m,
    to_grid_cell,
)
from stormlane.operators.ordered import exact_quantiles

ROUTE_CELLS_PER_DEGREE = 50
CELL_PAIR_KEY = ("from_lat_cell", "from_lng_cell", "to_lat_cell", "to_lng_cell")


def efficiency_summary(features: DataFrame) -> DataFrame:
    """Aggregate distance, duration and efficiency per context segment for trips with a positive duration.

    Only ``avg_distance_all_m`` includes all trips, regardless of duration.
    """
    has_positive_duration = F.col("actual_duration_min") > 0

    def filtered_avg(value: Column) -> Column:
        return F.avg(F.when(has_positive_duration, value))

    return features.groupBy(segment("spatial").alias("context_segment")).agg(
        F.count_if(has_positive_duration).alias("volume"),
        filtered_avg(F.col("shipping_distance")).alias("avg_distance_m"),
        filtered_avg(F.col("actual_duration_min")).alias("avg_duration_min"),
        filtered_avg(delivery.per_minute("shipping_distance")).alias("avg_efficiency"),
        filtered_avg(F.col("traffic_congestion_index")).alias("avg_traffic"),
        F.avg("shipping_distance").alias("avg_distance_all_m"),
    )


def flood_duration_correlation(features: DataFrame) -> DataFrame:
    """Compute the correlation between flood severity and delivery duration in flooded hours."""
    return features.where(is_flooded() & F.col("actual_duration_min").isNotNull()).agg(
        F.count("*").alias("pair_count"),
        statistics.correlation("flood_avg_severity", "actual_duration_min").alias(
            "corr_severity_duration"
        ),
    )


def with_detours(orders: DataFrame, bbox: Area = CITY_BBOX) -> DataFrame:
    """Add the great-circle distance between endpoints, and the shipping distance's ratio to it and excess over it."""
    shipping_m = positive("shipping_distance")
    straight_m = positive("straight_m")
    orders_with_distance = with_expensive_columns(
        orders,
        straight_m=F.when(
            endpoints_within_bbox(bbox), great_circle_m(SENDER_COORDS, RECEIVER_COORDS)
        ),
    )
    return orders_with_distance.withColumns(
        {"detour_index": shipping_m / straight_m, "excess_m": shipping_m - straight_m}
    )


def detours_by_context(features: DataFrame) -> DataFrame:
    """Aggregate detour ratios, excess distance and excess fuel cost by rain and flood context."""
    detours = with_detours(features).where(F.col("detour_index").isNotNull())
    detours = detours.withColumn("context_segment", segment("spatial"))
    excess_km = F.col("excess_m") / 1000
    totals = detours.groupBy("context_segment").agg(
        F.count("*").alias("order_count"),
        (F.sum("shipping_distance") / F.sum("straight_m")).alias("overall_detour"),
        F.sum(excess_km).alias("excess_km"),
        F.sum(
            excess_km
            * float(delivery.FUEL_LITRES_PER_KM)
            * F.col("fuel_price_vnd_liter")
        ).alias("excess_fuel_vnd"),
    )
    medians = exact_quantiles(
        detours, ["context_segment"], "detour_index", {"median_detour": 0.5}
    )
    return totals.join(medians, "context_segment").select(
        "context_segment",
        "order_count",
        "overall_detour",
        "median_detour",
        "excess_km",
        "excess_fuel_vnd",
    )


def cell_pair_profiles(features: DataFrame, bbox: Area = CITY_BBOX) -> DataFrame:
    """Aggregate fast-service trips by grid cell pair and flood state, with the flooded-to-dry duration ratio."""
    cell_cols = [
        *to_grid_cell(SENDER_COORDS, ROUTE_CELLS_PER_DEGREE, "from_"),
        *to_grid_cell(RECEIVER_COORDS, ROUTE_CELLS_PER_DEGREE, "to_"),
    ]
    profiles = (
        features.where(delivery.is_plausible_fast_trip() & endpoints_within_bbox(bbox))
        .groupBy(*cell_cols, "has_flood")
        .agg(
            F.count("*").alias("trip_count"),
            F.avg("shipping_distance").alias("avg_distance_m"),
            F.avg("actual_duration_min").alias("avg_duration_min"),
            F.avg(delivery.per_minute("shipping_distance")).alias("avg_efficiency"),
            statistics.fraction_where(delivery.is_late()).alias("late_rate"),
        )
    )
    dry_duration = F.lag("avg_duration_min").over(
        Window.partitionBy(*CELL_PAIR_KEY).orderBy("has_flood")
    )
    return profiles.withColumn("slowdown", F.col("avg_duration_min") / dry_duration)
