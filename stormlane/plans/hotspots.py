"""Geographic hotspots of late deliveries for fast services."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.functions.columns import or_default
from stormlane.functions.conditions import is_flooded
from stormlane.functions.delivery import is_fast_service, is_late
from stormlane.functions.geo import (
    CATALOG_COORDS,
    CITY_BBOX,
    RECEIVER_COORDS,
    REPORT_COORDS,
    Area,
    to_grid_cell,
)
from stormlane.operators.joins import lookup
from stormlane.operators.nearby import NearestSiteIndex, join_within_radius
from stormlane.operators.ordered import with_rank
from stormlane.plans.floods import POINT_RADIUS_M, with_water

HEATMAP_CELLS_PER_DEGREE = 100
# Maximum distance in metres for a delivery to count as near a catalog point.
NEARBY_RADIUS_M = 1000.0


def rank_districts(
    features: DataFrame, catalog: DataFrame, bbox: Area = CITY_BBOX
) -> DataFrame:
    """Rank districts by late order count, assigning each receiver to the district of its nearest catalog point."""
    orders = features.where(is_fast_service() & bbox.contains(RECEIVER_COORDS))
    matched_orders = NearestSiteIndex(catalog, CATALOG_COORDS, "flood_point_id").attach(
        orders.select(*RECEIVER_COORDS, "is_late", "has_flood", "flood_avg_severity"),
        RECEIVER_COORDS,
        "flood_point_id",
    )
    by_point = matched_orders.groupBy("flood_point_id").agg(
        F.count("*").alias("orders"),
        F.count_if(is_late()).alias("late"),
        F.count_if(is_late() & is_flooded()).alias("late_flooded"),
        F.sum(F.when(is_late(), F.col("flood_avg_severity"))).alias("late_severity"),
    )
    districts = (
        by_point.join(catalog, "flood_point_id")
        .groupBy("district")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("late").alias("late_count"),
            F.sum("late_flooded").alias("late_flooded_count"),
            (100 * F.sum("late") / F.sum("orders")).alias("late_rate_pct"),
            F.try_divide(F.sum("late_severity"), F.sum("late")).alias(
                "avg_late_severity"
            ),
        )
    )
    return with_rank(districts, "late_count", "hotspot_rank")


def late_heatmap(features: DataFrame, bbox: Area = CITY_BBOX) -> DataFrame:
    """Compute the late rate of each grid cell and of its 3x3 neighbourhood, split by flooded and dry hours."""
    cells = (
        features.where(is_fast_service() & bbox.contains(RECEIVER_COORDS))
        .groupBy(*to_grid_cell(RECEIVER_COORDS, HEATMAP_CELLS_PER_DEGREE), "has_flood")
        .agg(F.count("*").alias("orders"), F.count_if(is_late()).alias("late"))
    )
    lat_offset = F.col("step")[0]
    lng_offset = F.col("step")[1]
    offsets = F.lit(
        [list(offset) for offset in itertools.product((-1, 0, 1), repeat=2)]
    )

    def sum_centre_cell(count_col: str) -> Column:
        return F.sum(F.when((lat_offset == 0) & (lng_offset == 0), F.col(count_col)))

    return (
        cells.withColumn("step", F.explode(offsets))
        .withColumns(
            {
                "lat_cell": F.col("lat_cell") + lat_offset,
                "lng_cell": F.col("lng_cell") + lng_offset,
            }
        )
        .groupBy("lat_cell", "lng_cell", "has_flood")
        .agg(
            sum_centre_cell("orders").alias("order_count"),
            sum_centre_cell("late").alias("late_count"),
            (sum_centre_cell("late") / sum_centre_cell("orders")).alias("late_rate"),
            (F.sum("late") / F.sum("orders")).alias("area_late_rate"),
        )
        .where(F.col("order_count").isNotNull())
    )


def rank_flood_points(
    orders: DataFrame, reports: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Rank catalog points by nearby late deliveries while flooded. ``orders`` must have the ``with_delays`` columns."""
    join_keys = ["flood_point_id", "hour_timestamp"]
    points = catalog.select("flood_point_id", *CATALOG_COORDS)
    flooded_hours = (
        join_within_radius(
            with_water(reports), REPORT_COORDS, points, CATALOG_COORDS, POINT_RADIUS_M
        )
        .select(*join_keys)
        .distinct()
    )
    eligible_orders = orders.where(is_fast_service() & F.col("delay_min").isNotNull())
    nearby_orders = lookup(
        join_within_radius(
            eligible_orders, RECEIVER_COORDS, points, CATALOG_COORDS, NEARBY_RADIUS_M
        ),
        flooded_hours.withColumn("wet", F.lit(True)),
        join_keys,
    )
    state_filters = {"wet": F.col("wet").isNotNull(), "dry": F.col("wet").isNull()}
    counts = {
        f"{state}_{name}": F.count_if(state_filter & metric_filter)
        for state, state_filter in state_filters.items()
        for name, metric_filter in (("orders", F.lit(True)), ("late", is_late()))
    }
    totals = nearby_orders.groupBy("flood_point_id").agg(
        *(count.alias(name) for name, count in counts.items()),
        *(
            F.avg(F.when(state_filter, F.col("delay_min"))).alias(
                f"{state}_avg_delay_min"
            )
            for state, state_filter in state_filters.items()
        ),
    )
    all_points = points.select("flood_point_id").join(totals, "flood_point_id", "left")
    return with_rank(
        all_points.withColumns({name: or_default(name, 0) for name in counts}),
        "wet_late",
        "impact_rank",
    )
