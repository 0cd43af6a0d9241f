"""Column expressions for SLAs, peak hours, fees and ETA model features."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormlane.functions.columns import (
    ColumnOrName,
    any_of,
    column,
    to_indicator,
    reusable,
    rounded_product,
    rounded_weighted_sum,
    map_values,
)

# Promised delivery time and SLA limit for each fast service, in minutes.
PROMISED_MIN = {"3h": 180, "5h": 300}
SLA_MIN = {"3h": 240, "5h": 360}
FAST_SERVICES = tuple(PROMISED_MIN)
# Longer trips are treated as recording errors.
MAX_TRIP_DURATION_MIN = 1440
# Inclusive local hour ranges of the morning and evening peaks.
PEAK_HOURS = ((7, 9), (16, 19))

# Fee multipliers for congestion levels, rainy market hours and the heavy-rain incentive.
CONGESTION_MULTIPLIERS = {"congested": 1.1, "heavy": 1.3, "gridlock": 1.5}
RAIN_MULTIPLIER = 1.2
RAIN_INCENTIVE_MULTIPLIER = 1.5
# Motorbike fuel consumption.
FUEL_LITRES_PER_KM = Decimal("0.02")
# Weights of the market pressure index.
PRESSURE_WEIGHTS = {
    "freight_cost_index": Decimal("0.4"),
    "traffic_congestion_index": Decimal("0.4"),
    "road_incidents": Decimal("0.2"),
}


@reusable
def is_fast_service() -> Column:
    return F.col("service_type").isin(*FAST_SERVICES)


@reusable
def promised_minutes() -> Column:
    """Return the promised delivery time for the row's service type, or null if it has none."""
    return map_values("service_type", PROMISED_MIN)


@reusable
def is_late() -> Column:
    return F.col("is_late") == 1


@reusable
def meets_sla() -> Column:
    return F.col("actual_duration_min") <= map_values("service_type", SLA_MIN)


@reusable
def has_plausible_duration() -> Column:
    duration = F.col("actual_duration_min")
    return (duration > 0) & (duration <= MAX_TRIP_DURATION_MIN)


def is_plausible_fast_trip() -> Column:
    return (
        is_fast_service() & has_plausible_duration() & (F.col("shipping_distance") > 0)
    )


@reusable
def is_peak(local_hour: ColumnOrName) -> Column:
    return any_of(column(local_hour).between(*hour_range) for hour_range in PEAK_HOURS)


def shipping_km() -> Column:
    return F.col("shipping_distance") / 1000


def per_minute(amount: ColumnOrName) -> Column:
    """Divide an amount by the delivery duration in minutes. Return null if the duration is zero."""
    return F.try_divide(amount, "actual_duration_min")


def congestion_multiplier(level: ColumnOrName) -> Column:
    return map_values(level, CONGESTION_MULTIPLIERS, 1.0)


def rain_multiplier(rain_flag: ColumnOrName) -> Column:
    return F.when(column(rain_flag) == 1, RAIN_MULTIPLIER).otherwise(1.0)


def fuel_cost_per_km(price_per_litre: ColumnOrName) -> Column:
    return rounded_product(price_per_litre, FUEL_LITRES_PER_KM).cast("double")


def market_pressure() -> Column:
    return rounded_weighted_sum(PRESSURE_WEIGHTS, digits=2)


def build_eta_features(
    distance_km: Column, local_hour: Column, in_flood: Column, severity: Column
) -> dict[str, Column]:
    """Build the five ETA model features. Shared by training and streaming inference."""
    peak_flag = to_indicator(is_peak(local_hour))
    return {
        "shipping_km": distance_km,
        "traffic_penalty": F.pow("traffic_congestion_index", 2),
        "flood_severity": severity,
        "flood_peak_interaction": to_indicator(in_flood) * peak_flag,
        "is_peak_hour": peak_flag,
    }
