"""Serving tables for dashboards and apps, updated incrementally as messages arrive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.functions.columns import or_default
from stormlane.functions.conditions import IMPASSABLE_DEPTH_CM, is_high_congestion
from stormlane.functions.delivery import is_fast_service
from stormlane.functions.geo import REPORT_COORDS, to_grid_cell
from stormlane.functions.times import MINUTE, instant_to_ntz, period_start, to_local
from stormlane.operators.joins import lookup
from stormlane.operators.versions import get_latest_per_key
from stormlane.plans.features import HOUR_KEY, settled_hours
from stormlane.plans.hotspots import HEATMAP_CELLS_PER_DEGREE
from stormlane.plans.quotes import current_quotes
from stormlane.sources.tables import KeyedTable
from stormlane.streaming.matching import filter_with_watermark, format_interval
from stormlane.streaming.messages import is_ok, has_valid_timestamp
from stormlane.streaming.service import Service

DASHBOARD_WINDOW = 30 * MINUTE
REFRESH_INTERVAL = 10 * MINUTE


def _add_upsert_sink(
    service: Service, name: str, agg_df: DataFrame, key_cols: Sequence[str]
) -> KeyedTable:
    table = service.keyed_table(name, agg_df.schema, key_cols)
    service.write(name, agg_df, table.upsert, "update")
    return table


def _local_window_start() -> Column:
    return to_local(instant_to_ntz("window.start")).alias("window_start")


def add_order_dashboard(service: Service, deduped_orders_df: DataFrame) -> KeyedTable:
    """Aggregate order count, distance and traffic per fast service over a 30-minute window sliding every 10 minutes."""
    agg_exprs = {
        "order_count": F.count("*"),
        "congested_orders": F.count_if(is_high_congestion()),
        "avg_distance_km": F.avg("distance_km"),
        "avg_traffic": F.avg("traffic_congestion_index"),
    }
    metrics_df = (
        filter_with_watermark(
            service, deduped_orders_df, "clock", is_ok() & is_fast_service()
        )
        .groupBy(
            F.window(
                "clock",
                format_interval(DASHBOARD_WINDOW),
                format_interval(REFRESH_INTERVAL),
            ),
            "service_type",
        )
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .select(_local_window_start(), "service_type", *agg_exprs)
    )
    return _add_upsert_sink(
        service, "order_dashboard", metrics_df, ["window_start", "service_type"]
    )


def add_flood_heatmap(service: Service, water_levels_df: DataFrame) -> KeyedTable:
    """Aggregate water levels per grid cell and 10-minute tumbling window, flagging cells impassable to motorbikes."""
    agg_exprs = {
        "reading_count": F.count("*"),
        "max_depth_cm": F.max("depth_cm"),
        "avg_depth_cm": F.avg("depth_cm"),
        "latest_depth_cm": F.max(F.struct("received_at", "msg_id", "depth_cm"))[
            "depth_cm"
        ],
        "impassable": F.max("depth_cm") > IMPASSABLE_DEPTH_CM,
    }
    heatmap_df = (
        filter_with_watermark(service, water_levels_df, "clock", is_ok(), timedelta(0))
        .groupBy(
            F.window("clock", format_interval(REFRESH_INTERVAL)),
            *to_grid_cell(REPORT_COORDS, HEATMAP_CELLS_PER_DEGREE),
        )
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .select(_local_window_start(), "lat_cell", "lng_cell", *agg_exprs)
    )
    return _add_upsert_sink(
        service, "flood_heatmap", heatmap_df, ["window_start", "lat_cell", "lng_cell"]
    )


def add_current_quotes(service: Service, posts_df: DataFrame) -> KeyedTable:
    """Maintain the latest quote per order. Late posts are never dropped, so the state holds one row per order."""
    return _add_upsert_sink(
        service, "current_quotes", current_quotes(posts_df), ["order_id"]
    )


def add_hourly_weather(
    service: Service, weather_df: DataFrame, station_df: DataFrame
) -> KeyedTable:
    """Maintain hourly weather: the cleaned station history, overridden by averages of live readings where available.

    Arbitrarily late readings still update their hour, so readings are stored in a table instead of streaming state.
    """
    arrival_order = ["received_at", "msg_id"]
    live_df = weather_df.where(has_valid_timestamp()).select(
        period_start(to_local("event_time")).alias(HOUR_KEY),
        "event_time",
        *arrival_order,
        "prcp_mm",
        "temp_c",
    )
    readings_table = service.keyed_table(
        "weather_readings",
        live_df.schema,
        [HOUR_KEY, "event_time"],
        newest_by=arrival_order,
    )
    valid_hours_df = settled_hours(station_df, "status").where(F.col("status") == "ok")
    history_df = valid_hours_df.select(
        HOUR_KEY,
        F.lit("station").alias("origin"),
        F.lit(0).cast("long").alias("reading_count"),
        "prcp_mm",
        "temp_c",
    )
    hourly_table = service.keyed_table(
        "hourly_weather", history_df.schema, [HOUR_KEY], newest_by=["reading_count"]
    )
    hourly_table.upsert(history_df)

    def upsert_batch(batch_df: DataFrame, idempotency_key: str) -> None:
        readings_table.upsert(
            get_latest_per_key(batch_df, readings_table.key, arrival_order),
            idempotency_key,
        )
        affected_readings_df = lookup(
            readings_table.read(),
            batch_df.select(HOUR_KEY).distinct(),
            [HOUR_KEY],
            "semi",
        )
        hourly_avg_df = affected_readings_df.groupBy(HOUR_KEY).agg(
            F.lit("live").alias("origin"),
            F.count("*").alias("reading_count"),
            or_default(F.avg("prcp_mm"), 0.0).alias("prcp_mm"),
            F.avg("temp_c").alias("temp_c"),
        )
        hourly_table.upsert(hourly_avg_df, idempotency_key)

    service.process("hourly_weather", live_df, upsert_batch)
    return hourly_table
