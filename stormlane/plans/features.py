"""Hourly weather, flood and market conditions, and the wide feature table that joins them to orders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.functions import conditions
from stormlane.functions.columns import column, to_indicator, or_default
from stormlane.functions.delivery import meets_sla
from stormlane.functions.times import (
    MICROS_PER_HOUR,
    epoch_micros,
    round_minutes,
    minutes_between,
    period_number,
)
from stormlane.operators.intervals import aggregate_ranges
from stormlane.operators.joins import lookup
from stormlane.operators.versions import deduplicate_with_conflict_status
from stormlane.plans import floods
from stormlane.plans.cleaning import ELAPSED_TIME_COLUMNS
from stormlane.scratch import MaterializedTable

HOUR_KEY = "hour_timestamp"
STATUS_COLUMNS = ("weather_status", "market_status")
# Hours without reports are treated as not flooded. Their maximum depth stays null.
ZERO_FILL_FLOOD_COLUMNS = (
    "flood_avg_depth_cm",
    "flood_avg_severity",
    "avg_rainfall_trigger_mm",
    "flood_point_count",
    "has_flood",
)
CONTEXT_COLUMNS = (
    HOUR_KEY,
    *STATUS_COLUMNS,
    "prcp_mm",
    "condition_label",
    "is_heavy_rain",
    "traffic_congestion_index",
    "delivery_fee_avg_vnd",
    "fuel_price_vnd_liter",
    "active_delivery_vehicles",
    "has_flood",
    "flood_avg_depth_cm",
    "flood_avg_severity",
)


def settled_hours(feed: DataFrame, status: str) -> DataFrame:
    """Deduplicate a cleaned hourly feed to one row per hour, marking hours whose rows differ as ``conflict``."""
    return deduplicate_with_conflict_status(feed, HOUR_KEY, status).drop(
        "observed_at", "congestion_level"
    )


def find_conflicting_rows(
    feed: DataFrame, status: str = "status", hours: MaterializedTable | None = None
) -> DataFrame:
    """Return the rows of a cleaned hourly feed that conflict with another row for the same hour.

    Pass an ``hours`` table that already has the feed's ``status`` column to avoid deduplicating again.
    """
    deduplicated = hours.rows if hours else settled_hours(feed, status)
    conflicts = deduplicated.where(F.col(status) == "conflict").select(HOUR_KEY)
    return lookup(
        feed, hours.narrowed(conflicts) if hours else conflicts, [HOUR_KEY], "semi"
    )


def hourly_conditions(
    weather: DataFrame | None = None,
    flood_reports: DataFrame | None = None,
    market: DataFrame | None = None,
) -> DataFrame:
    """Combine the given cleaned sources into exactly one row per hour, so downstream joins do not fan out."""
    sources = [
        None if weather is None else settled_hours(weather, "weather_status"),
        None if flood_reports is None else floods.aggregate_hourly(flood_reports),
        None if market is None else settled_hours(market, "market_status"),
    ]
    hours, *others = (source for source in sources if source is not None)
    for other in others:
        hours = hours.join(other, HOUR_KEY, "full")
    return _fill_defaults(
        hours,
        {
            **dict.fromkeys(ZERO_FILL_FLOOD_COLUMNS, 0),
            **dict.fromkeys(STATUS_COLUMNS, "missing"),
        },
    )


def _fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    return df.withColumns(
        {
            name: or_default(name, defaults[name])
            for name in df.columns
            if name in defaults
        }
    )


def with_conditions(df: DataFrame, hours: MaterializedTable) -> DataFrame:
    """Left join ``hourly_conditions`` on the hour key. Preserves the row count and supports streaming input."""
    joined = lookup(df, hours.narrowed(hours.rows.drop(*STATUS_COLUMNS)), [HOUR_KEY])
    reordered = joined.select(*dict.fromkeys([*df.columns, *joined.columns]))
    return _fill_defaults(reordered, dict.fromkeys(ZERO_FILL_FLOOD_COLUMNS, 0))


def with_delays(orders: DataFrame) -> DataFrame:
    """Add duration, delay, late flag, hour and day-of-week columns to cleaned orders."""

    def elapsed_minutes(end_col: str) -> Column:
        return (
            F.col(ELAPSED_TIME_COLUMNS[end_col])
            if ELAPSED_TIME_COLUMNS[end_col] in orders.columns
            else minutes_between("created_at", end_col)
        )

    durations = {
        "actual_duration_min": elapsed_minutes("delivered_at"),
        "expected_duration_min": elapsed_minutes("expected_delivery_time"),
    }
    delay = round_minutes(
        column("actual_duration_min") - column("expected_duration_min")
    )
    derived_cols = {
        "is_late": to_indicator(column("delay_min") > 0),
        "order_hour": F.hour("created_at"),
        "order_dow": F.dayofweek("created_at"),
    }
    return (
        orders.withColumns(durations)
        .withColumn("delay_min", delay)
        .withColumns(derived_cols)
        .drop(*ELAPSED_TIME_COLUMNS.values())
    )


def order_features(orders: DataFrame, hours: MaterializedTable) -> DataFrame:
    """Enrich cleaned orders with hourly conditions, delays and, if ``hours`` has weather data, the rain level."""
    features = with_delays(with_conditions(orders, hours))
    if "prcp_mm" not in hours.rows.columns:
        return features
    return features.withColumn("rain_level", conditions.rain_level("prcp_mm"))


def context_segments(features: DataFrame) -> DataFrame:
    """Label each order with its segment under every segmentation policy."""
    labels = (
        conditions.segment(policy).alias(f"{policy}_segment")
        for policy in conditions.SEGMENT_POLICIES
    )
    return features.select("order_id", "created_at", *labels)


def risk_flags(features: DataFrame) -> DataFrame:
    is_extreme_weather = (F.col("rain_level") == "heavy") | F.col("coco_code").isin(
        *conditions.STORM_CODES
    )
    return features.select(
        "order_id",
        "created_at",
        F.month("created_at").alias("order_month"),
        to_indicator(is_extreme_weather).alias("is_extreme_weather"),
        to_indicator(conditions.is_flooded()).alias("is_flooded"),
        to_indicator(conditions.is_high_congestion()).alias("is_high_congestion"),
        to_indicator(meets_sla()).alias("sla_compliant"),
    )


def aggregate_conditions_en_route(
    orders: DataFrame, hours: MaterializedTable
) -> DataFrame:
    """Aggregate each order's rain and flood exposure over the hours between creation and delivery.

    Orders are never exploded into hourly rows. The full hours between a trip's first and last hour are
    aggregated once per distinct range; rainfall is prorated only for the two boundary hours.
    """
    start = F.col("start")
    end = F.col("end")
    first_hour = F.col("first_hour")
    last_hour = F.col("last_hour")
    trips = orders.where(F.col("delivered_at") > F.col("created_at")).select(
        "order_id",
        "created_at",
        "delivered_at",
        epoch_micros("created_at").alias("start"),
        epoch_micros("delivered_at").alias("end"),
        period_number("created_at").alias("first_hour"),
        period_number(F.col("delivered_at") - F.expr("INTERVAL 1 MICROSECOND")).alias(
            "last_hour"
        ),
    )
    hourly_metrics = hours.rows.select(
        period_number(HOUR_KEY).alias("step"),
        F.col("prcp_mm").alias("rain"),
        F.col("prcp_mm").alias("peak"),
        F.col("has_flood").alias("flooded"),
        to_indicator(F.col("prcp_mm").isNotNull()).alias("known"),
    )
    aggregations = {"rain": F.sum, "peak": F.max, "flooded": F.sum, "known": F.sum}

    def prefix_metrics(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in aggregations}
        )

    def join_hour(df: DataFrame, hour_index: Column, prefix: str) -> DataFrame:
        return lookup(
            df.withColumn("step", hour_index),
            hours.narrowed(prefix_metrics(hourly_metrics, prefix)),
            ["step"],
        )

    inner_ranges = trips.withColumns({"first": first_hour + 1, "last": last_hour - 1})
    exposure = lookup(
        inner_ranges,
        prefix_metrics(
            aggregate_ranges(inner_ranges, hourly_metrics, aggregations), "inner"
        ),
        ["first", "last"],
    )
    exposure = join_hour(
        join_hour(exposure, first_hour, "head"),
        F.when(last_hour > first_hour, last_hour),
        "tail",
    )

    def weighted_sum(
        name: str, head_weight: Column | int = 1, tail_weight: Column | int = 1
    ) -> Column:
        head, inner, tail = (
            or_default(f"{part}_{name}", 0) for part in ("head", "inner", "tail")
        )
        return head * head_weight + inner + tail * tail_weight

    head_weight = (
        F.least(end, (first_hour + 1) * MICROS_PER_HOUR) - start
    ) / MICROS_PER_HOUR
    tail_weight = (end - last_hour * MICROS_PER_HOUR) / MICROS_PER_HOUR
    return exposure.select(
        "order_id",
        "created_at",
        "delivered_at",
        (last_hour - first_hour + 1).alias("hours_touched"),
        weighted_sum("rain", head_weight, tail_weight).alias("rain_mm"),
        F.greatest("head_peak", "inner_peak", "tail_peak").alias("max_prcp_mm"),
        weighted_sum("flooded").alias("flood_hours"),
        (last_hour - first_hour + 1 - weighted_sum("known")).alias("unknown_hours"),
    )
