"""Declared schemas of the raw tables and messages. Raw timestamps are UTC, and schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import StructType

Schema = Mapping[str, str]

DELIVERIES: Schema = {
    "order_id": "string",
    "created_at": "timestamp_ntz",
    "delivered_at": "timestamp_ntz",
    "expected_delivery_time": "timestamp_ntz",
    "mdh": "string",
    "package_name": "string",
    "order_status": "string",
    "sender_address": "string",
    "sender_lat": "double",
    "sender_lng": "double",
    "receiver_address": "string",
    "receiver_lat": "double",
    "receiver_lng": "double",
    "shipping_distance": "double",
    "shipper": "string",
    "weight": "double",
    "service_type": "string",
    "image_path": "string",
}

WEATHER_HOURS: Schema = {
    "observed_at": "timestamp_ntz",
    "air_temp": "double",
    "rhum": "int",
    "prcp": "double",
    "wdir": "int",
    "wspd": "double",
    "cldc": "int",
    "pres": "double",
    "coco": "int",
}

MARKET_HOURS: Schema = {
    "observed_at": "string",
    "fuel_price_vnd_liter": "bigint",
    "traffic_congestion_index": "double",
    "avg_vehicle_speed_kmh": "double",
    "delivery_fee_avg_vnd": "bigint",
    "freight_cost_index": "double",
    "rice_price_vnd_kg": "bigint",
    "veg_price_vnd_kg": "bigint",
    "active_delivery_vehicles": "int",
    "rain_flag": "int",
    "road_incidents": "int",
}

FLOOD_REPORTS: Schema = {
    "flood_id": "string",
    "reported_at": "string",
    "street": "string",
    "district": "string",
    "lat": "double",
    "lng": "double",
    "depth_cm": "double",
    "duration_min": "int",
    "flood_level": "string",
    "traffic_impact": "string",
    "rainfall_trigger_mm": "double",
    "report_source": "string",
    "verified": "boolean",
}

FLOOD_POINTS: Schema = {
    "flood_point_id": "string",
    "street_name": "string",
    "district": "string",
    "latitude": "double",
    "longitude": "double",
    "nominal_severity": "string",
}

ROAD_SEGMENTS: Schema = {
    "segment_id": "bigint",
    "from_lat": "double",
    "from_lng": "double",
    "to_lat": "double",
    "to_lng": "double",
    "length_m": "int",
    "street_name": "string",
}

ETA_POSTS: Schema = {
    "post_id": "bigint",
    "received_at": "timestamp_ntz",
    "order_id": "string",
    "distance": "double",
    "original_eta": "double",
    "weather_adaptive_eta": "double",
    "current_context": "string",
}

# Message envelope for all streaming feeds. A row with a null ``msg_id`` is a heartbeat that only advances event time.
MESSAGES: Schema = {
    "msg_id": "bigint",
    "received_at": "timestamp_ntz",
    "payload": "string",
}

RAW_TABLES: Mapping[str, Schema] = {
    "deliveries": DELIVERIES,
    "delivery_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "csv_line": "string",
    },
    "weather_hours": WEATHER_HOURS,
    "market_hours": MARKET_HOURS,
    "flood_reports": FLOOD_REPORTS,
    "flood_points": FLOOD_POINTS,
    "road_segments": ROAD_SEGMENTS,
    "eta_posts": ETA_POSTS,
    "order_messages": {**MESSAGES, "file_name": "string"},
    "weather_messages": MESSAGES,
    "flood_messages": MESSAGES,
    "weather_polls": {
        "poll_id": "bigint",
        "polled_at": "timestamp_ntz",
        "payload": "string",
    },
}

# JSON payload schemas. Field names match the wire format.
ORDER_PAYLOAD: Schema = {
    "order_id": "string",
    "createdAt": "string",
    "distance_km": "double",
    "traffic_congestion_index": "double",
    "weight": "double",
    "sender_lat": "double",
    "sender_lng": "double",
    "receiver_lat": "double",
    "receiver_lng": "double",
    "serviceType": "string",
}

WEATHER_PAYLOAD: Schema = {
    "timestamp": "string",
    "prcp_mm": "double",
    "temp": "double",
    "wspd_kmh": "double",
    "coco_code": "int",
    "condition_label": "string",
}

FLOOD_PAYLOAD: Schema = {"lat": "double", "lng": "double", "depth_cm": "double"}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def columns_of_type(schema: Schema, data_type: str) -> list[str]:
    return [name for name, column_type in schema.items() if column_type == data_type]


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def field_names(ddl: str) -> list[str]:
    return to_struct_type(ddl).names
