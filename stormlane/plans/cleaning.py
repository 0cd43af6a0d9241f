"""Clean the raw tables: convert to local time, add the hourly join key, and replace NaN and infinity with null."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.functions import conditions
from stormlane.functions.columns import finite, or_default, with_expensive_columns
from stormlane.functions.geo import CITY_BBOX, REPORT_COORDS, Area
from stormlane.functions.times import (
    LOCAL_OFFSET,
    Zone,
    minutes_between,
    parse_iso,
    period_start,
    to_local,
)

# Maps raw weather station columns to names with unit suffixes.
WEATHER_COLUMN_RENAMES = {
    "air_temp": "temp_c",
    "rhum": "rhum_pct",
    "prcp": "prcp_mm",
    "wdir": "wdir_deg",
    "wspd": "wspd_kmh",
    "cldc": "cldc_pct",
    "pres": "pres_hpa",
    "coco": "coco_code",
}
ORDER_TIME_COLUMNS = ("created_at", "delivered_at", "expected_delivery_time")
ELAPSED_TIME_COLUMNS = {
    "delivered_at": "minutes_to_delivery",
    "expected_delivery_time": "minutes_to_deadline",
}
# Sources whose flood reports need no verification.
TRUSTED_SOURCES = ("iot", "station")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: finite(name) for name, data_type in df.dtypes if data_type == "double"}
    )


def with_local_time(
    df: DataFrame, name: str, zone: Zone, parser: Callable[[str], Column] = parse_iso
) -> DataFrame:
    """Convert a column of UTC timestamp strings to local time. Unparseable values become null."""
    return with_expensive_columns(df, **{name: to_local(parser(name), zone)})


def clean_weather(raw_df: DataFrame, zone: Zone = LOCAL_OFFSET) -> DataFrame:
    """Return station readings with unit-suffixed column names, a condition label and the heavy-rain flag."""
    readings_df = (
        nullify_non_finite(raw_df)
        .withColumnsRenamed(WEATHER_COLUMN_RENAMES)
        .withColumns(
            {
                "observed_at": to_local("observed_at", zone),
                "prcp_mm": or_default("prcp_mm", 0.0),
            }
        )
    )
    return readings_df.select(
        "observed_at",
        period_start("observed_at").alias("hour_timestamp"),
        *WEATHER_COLUMN_RENAMES.values(),
        conditions.condition_label("coco_code").alias("condition_label"),
        conditions.heavy_rain_flag("prcp_mm", "coco_code").alias("is_heavy_rain"),
    )


def clean_orders(raw_df: DataFrame, zone: Zone = LOCAL_OFFSET) -> DataFrame:
    """Convert exported orders to local time and key them by creation hour. Duplicates are kept.

    Durations computed from local times are wrong across daylight saving transitions, so for a named time zone the
    ``ELAPSED_TIME_COLUMNS`` are also added, in minutes computed from UTC.
    """
    if isinstance(zone, str):
        raw_df = raw_df.withColumns(
            {
                name: minutes_between("created_at", end)
                for end, name in ELAPSED_TIME_COLUMNS.items()
            }
        )
    orders_df = nullify_non_finite(raw_df).withColumns(
        {name: to_local(name, zone) for name in ORDER_TIME_COLUMNS}
    )
    return orders_df.withColumn("hour_timestamp", period_start("created_at"))


def clean_flood_reports(
    raw_df: DataFrame,
    bbox: Area = CITY_BBOX,
    severity_formula: conditions.SeverityFormula = conditions.weighted_severity,
    zone: Zone = LOCAL_OFFSET,
) -> DataFrame:
    """Return trusted reports inside ``bbox`` with a severity score. Reports with unparseable timestamps are kept."""
    is_trusted = F.col("verified") | F.col("report_source").isin(*TRUSTED_SOURCES)
    reports_df = with_local_time(
        nullify_non_finite(raw_df.where(bbox.contains(REPORT_COORDS) & is_trusted)),
        "reported_at",
        zone,
    )
    return reports_df.withColumns(
        {
            "severity_score": severity_formula("depth_cm", "duration_min"),
            "hour_timestamp": period_start("reported_at"),
        }
    )


def clean_market(raw_df: DataFrame, zone: Zone = LOCAL_OFFSET) -> DataFrame:
    """Return traffic and price observations with their congestion level."""
    return with_local_time(nullify_non_finite(raw_df), "observed_at", zone).withColumns(
        {
            "congestion_level": conditions.congestion_level("traffic_congestion_index"),
            "hour_timestamp": period_start("observed_at"),
        }
    )
