"""Hourly delivery fee adjustments for traffic congestion and rain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.functions import delivery
from stormlane.functions.columns import rounded_product
from stormlane.functions.conditions import congestion_level
from stormlane.functions.times import LOCAL_OFFSET, round_to_hour, parse_plain
from stormlane.plans.cleaning import nullify_non_finite, with_local_time
from stormlane.sources.schemas import MARKET_HOURS

MARKET_MEASURES = tuple(name for name in MARKET_HOURS if name != "observed_at")


def _fee_multipliers() -> tuple[Column, Column]:
    level = congestion_level("traffic_congestion_index")
    return delivery.congestion_multiplier(level), delivery.rain_multiplier("rain_flag")


def adjusted_fee() -> Column:
    """Return the mean hourly fee with the congestion and rain multipliers applied, rounded to whole VND."""
    return rounded_product("delivery_fee_avg_vnd", *_fee_multipliers()).cast("double")


def fee_features(raw_market: DataFrame) -> DataFrame:
    """Compute fuel cost, market pressure and the adjusted fee for each market row, keyed by the nearest hour."""
    congestion_multiplier, rain_multiplier = _fee_multipliers()
    return with_local_time(
        nullify_non_finite(raw_market), "observed_at", LOCAL_OFFSET, parse_plain
    ).select(
        "observed_at",
        round_to_hour("observed_at").alias("hour_timestamp"),
        *(
            F.col(name) if name == "rain_flag" else F.col(name).cast("double")
            for name in MARKET_MEASURES
        ),
        congestion_level("traffic_congestion_index").alias("congestion_level"),
        delivery.fuel_cost_per_km("fuel_price_vnd_liter").alias("fuel_cost_per_km_vnd"),
        delivery.market_pressure().alias("market_pressure_index"),
        congestion_multiplier.alias("congestion_fee_multiplier"),
        rain_multiplier.alias("rain_fee_multiplier"),
        adjusted_fee().alias("adjusted_delivery_fee_vnd"),
    )


def fee_by_congestion(fees: DataFrame) -> DataFrame:
    """Compute the record count, mean fees and mean fuel cost per congestion level."""
    return fees.groupBy("congestion_level").agg(
        F.count("*").alias("record_count"),
        F.avg("delivery_fee_avg_vnd").alias("avg_base_fee"),
        F.avg("adjusted_delivery_fee_vnd").alias("avg_adjusted_fee"),
        F.avg("fuel_cost_per_km_vnd").alias("avg_fuel_cost_km"),
    )
