"""Shipper and fleet metrics: income, utilization, retention and load.

Orders can be heavily skewed towards one shipper account, so each plan pre-aggregates by day or month before
applying a window partitioned by shipper.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormlane.functions.columns import (
    build_agg_columns,
    all_present,
    case_when,
    or_default,
    positive,
)
from stormlane.functions.conditions import is_flooded, is_rainy
from stormlane.functions.delivery import has_plausible_duration
from stormlane.functions.times import MICROS_PER_MINUTE, epoch_micros, month_start
from stormlane.operators.intervals import (
    compute_hourly_deltas,
    merge_overlapping_intervals,
)
from stormlane.plans.delay import ALL_LABEL
from stormlane.plans.features import HOUR_KEY
from stormlane.plans.income import FEE_COLUMN
from stormlane.scratch import MaterializedTable

TRAILING_DAYS = 7
# A shipper's monthly flood exposure is high if at least 1 in this many orders falls in a flooded hour.
HIGH_EXPOSURE_DIVISOR = 5
# HyperLogLog sketches with 2**14 buckets estimate distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14


def daily_income(features: DataFrame) -> DataFrame:
    """Compute daily trips and income per shipper, with rain-or-flood subtotals and rolling 7-day income."""
    fee, is_adverse = F.col("fee"), F.col("adverse")
    trips = (
        features.where(
            all_present("order_id", "shipper") & (F.col("actual_duration_min") > 0)
        )
        .select(
            "order_id",
            "shipper",
            "created_at",
            or_default(FEE_COLUMN, 0).alias("fee"),
            or_default(is_rainy() | is_flooded(), False).alias("adverse"),
        )
        .distinct()
    )
    daily_totals = trips.groupBy(
        "shipper", F.col("created_at").cast("date").alias("work_date")
    ).agg(
        F.count("*").alias("trip_count"),
        F.sum(fee).alias("income_vnd"),
        F.count_if(is_adverse).alias("adverse_trips"),
        F.sum(F.when(is_adverse, fee).otherwise(0)).alias("adverse_income_vnd"),
    )
    trailing_window = (
        Window.partitionBy("shipper")
        .orderBy(F.unix_date("work_date"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    return daily_totals.withColumn(
        "income_7d_vnd", F.sum("income_vnd").over(trailing_window)
    )


def compute_busy_time(features: DataFrame) -> DataFrame:
    """Compute busy time (at least one open order) and income per busy minute, by shipper and start date.

    Shippers carry several orders at once, so a single order's fee per minute understates their earnings rate.
    """
    duration_min = (
        epoch_micros("ended_at") - epoch_micros("started_at")
    ) / MICROS_PER_MINUTE
    trips = (
        features.where(all_present("order_id", "shipper") & has_plausible_duration())
        .groupBy("shipper", "order_id", F.col("created_at").alias("started_at"))
        .agg(
            F.max("delivered_at").alias("ended_at"),
            F.max(or_default(FEE_COLUMN, 0)).alias("income_vnd"),
        )
        .withColumns({"trip_count": F.lit(1), "trip_min": duration_min})
    )
    aggregations = {"trip_count": F.sum, "trip_min": F.sum, "income_vnd": F.sum}
    return (
        merge_overlapping_intervals(trips, ["shipper"], aggregations)
        .groupBy("shipper", F.col("started_at").cast("date").alias("work_date"))
        .agg(
            F.count("*").alias("stint_count"),
            F.sum(duration_min).alias("busy_min"),
            *build_agg_columns(aggregations),
        )
        .withColumns(
            {
                "orders_at_once": F.col("trip_min") / F.col("busy_min"),
                "income_per_busy_min": F.col("income_vnd") / F.col("busy_min"),
            }
        )
    )


def compute_retention(features: DataFrame) -> DataFrame:
    """Compute active shippers and their next-month retention, by month and flood exposure."""
    flooded_count = F.count_if(is_flooded())
    month = F.col("month_start")
    exposure = case_when(
        [
            (flooded_count == 0, "none"),
            (HIGH_EXPOSURE_DIVISOR * flooded_count >= F.count("*"), "high"),
        ],
        "low",
    )
    shipper_window = Window.partitionBy("shipper").orderBy(month)
    cohorts = (
        features.where(all_present("shipper", "created_at"))
        .groupBy("shipper", month_start("created_at").alias("month_start"))
        .agg(exposure.alias("exposure"))
        .withColumn("is_new", F.lag(month).over(shipper_window).isNull())
        .withColumn(
            "stays", F.lead(month).over(shipper_window) == F.add_months(month, 1)
        )
        .groupBy(month, "exposure")
        .agg(
            F.count("*").alias("driver_count"),
            F.count_if("is_new").alias("new_drivers"),
            F.count_if("stays").alias("retained_drivers"),
        )
    )
    return (
        cohorts.withColumn(
            "has_outcome", month < F.max(month).over(Window.partitionBy())
        )
        .where("has_outcome")
        .drop("has_outcome")
        .withColumn("retention_rate", F.col("retained_drivers") / F.col("driver_count"))
    )


def hourly_load(orders: DataFrame, hours: MaterializedTable) -> DataFrame:
    """Count created and open orders for each hour in ``hours``, with the peak load per active vehicle."""
    created_counts = (
        orders.where(F.col("created_at").isNotNull())
        .groupBy(HOUR_KEY)
        .agg(F.count("*").alias("created_orders"))
    )
    known_hours = hours.rows.select(HOUR_KEY, "has_flood", "active_delivery_vehicles")
    timeline = known_hours.join(created_counts, HOUR_KEY, "left").join(
        compute_hourly_deltas(orders, "created_at", "delivered_at"), HOUR_KEY, "full"
    )
    # The unpartitioned window is safe: with one row per hour, its size is bounded by the date range.
    open_before_hour = or_default(
        F.sum("change").over(Window.orderBy(HOUR_KEY)), 0
    ) - or_default("change", 0)
    start_delta = or_default("at_start", 0)
    load = timeline.select(
        *known_hours.columns,
        or_default("created_orders", 0).alias("created_orders"),
        (open_before_hour + start_delta).alias("open_at_start"),
        (open_before_hour + F.greatest(start_delta, "highest")).alias("peak_open"),
    )
    return load.where(F.col("has_flood").isNotNull()).withColumn(
        "peak_per_vehicle", F.col("peak_open") / positive("active_delivery_vehicles")
    )


def estimate_active_counts(features: DataFrame) -> DataFrame:
    """Estimate distinct shippers and receiver addresses per month and rain level, with totals.

    Totals are computed by merging the per-group HLL sketches, so orders are scanned once and never expanded
    by the cube.
    """
    source_cols = {"driver_count": "shipper", "address_count": "receiver_address"}

    def build_sketch(name: str) -> Column:
        # HLL sketches ignore empty strings, so hash the values first to count them.
        return F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), SKETCH_BITS
        )

    sketches = (
        features.where(F.col("created_at").isNotNull())
        .select(
            month_start("created_at").alias("month"),
            "rain_level",
            *source_cols.values(),
        )
        .groupBy("month", "rain_level")
        .agg(
            F.count("*").alias("orders"),
            *(build_sketch(name).alias(name) for name in source_cols.values()),
        )
        .withColumn(
            "period", F.substring(F.col("month").cast("string"), 1, len("yyyy-MM"))
        )
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(output_col)
        for output_col, name in source_cols.items()
    )
    return (
        sketches.cube("period", "rain_level")
        .agg(F.sum("orders").alias("order_count"), *estimates)
        .where(F.col("order_count") > 0)
        .fillna(ALL_LABEL, ["period", "rain_level"])
    )
