"""Decoders for the JSON feeds. They work on both streaming and batch DataFrames.

Heartbeats and invalid messages are retained in the decoded feed because their arrival still advances the watermark.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.functions.columns import finite, case_when, with_expensive_columns
from stormlane.functions.geo import CITY_BBOX, REPORT_COORDS
from stormlane.functions.text import json_number, json_object, json_text
from stormlane.functions.times import MINUTE, parse_iso
from stormlane.sources.schemas import (
    FLOOD_PAYLOAD,
    ORDER_PAYLOAD,
    WEATHER_PAYLOAD,
    Schema,
    columns_of_type,
    to_ddl,
)

# A message is late if it arrives more than this long after its event time.
ALLOWED_LATENESS = 10 * MINUTE

OK, LATE, HEARTBEAT = "ok", "late", "heartbeat"

_ORDER_FIELD_RENAMES = {"createdAt": "event_time", "serviceType": "service_type"}
_WEATHER_FIELD_RENAMES = {"timestamp": "event_time", "temp": "temp_c"}


def is_ok() -> Column:
    return F.col("status") == OK


def has_valid_timestamp() -> Column:
    """Return whether a decoded message has a valid event time, even if it arrived late."""
    return F.col("status").isin(OK, LATE)


def is_heartbeat() -> Column:
    return F.col("msg_id").isNull()


def parse_payload(
    messages: DataFrame, schema: Schema, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Parse the JSON payload into one column per schema field, plus an ``is_object`` flag.

    Fields that do not match their declared type become null. Defaults apply only to missing fields, not to
    explicit nulls or type mismatches.
    """
    defaults = defaults or {}
    variant_fields = {*defaults, *columns_of_type(schema, "string")}

    def extract_field(name: str) -> Column:
        field_path = f"json.{name}"
        if name not in variant_fields:
            return finite(field_path) if schema[name] == "double" else F.col(field_path)
        value = (
            json_text(field_path)
            if schema[name] == "string"
            else json_number(field_path)
        )
        return (
            F.when(F.col(field_path).isNull(), defaults[name]).otherwise(value)
            if name in defaults
            else value
        )

    schema_ddl = to_ddl({**schema, **dict.fromkeys(variant_fields, "variant")})
    fields = {
        "is_object": F.col("json").isNotNull(),
        **{name: extract_field(name) for name in schema},
    }
    return (
        with_expensive_columns(messages, json=json_object("payload", schema_ddl))
        .withColumns(fields)
        .drop("json")
    )


def _decode(
    messages: DataFrame, schema: Schema, renames: Mapping[str, str]
) -> DataFrame:
    parsed = parse_payload(messages, schema).withColumnsRenamed(renames)
    received_at = F.col("received_at")
    event_time = F.col("event_time")
    status = case_when(
        [
            (is_heartbeat(), HEARTBEAT),
            (~F.col("is_object"), "malformed"),
            (event_time.isNull(), "no_time"),
            (received_at > event_time + ALLOWED_LATENESS, LATE),
            (received_at < event_time, "early"),
        ],
        OK,
    )
    timestamped = with_expensive_columns(parsed, event_time=parse_iso("event_time"))
    fields = (renames.get(name, name) for name in schema)
    return timestamped.select(
        "msg_id", "received_at", status.alias("status"), *fields, "payload"
    )


def decode_orders(messages: DataFrame) -> DataFrame:
    """Decode order messages and add a ``status``. Timestamps are in UTC.

    The status is one of ``heartbeat``, ``malformed``, ``no_time``, ``late``, ``early`` or ``ok``.
    """
    return _decode(messages, ORDER_PAYLOAD, _ORDER_FIELD_RENAMES)


def decode_weather(messages: DataFrame) -> DataFrame:
    """Like ``decode_orders``, for weather readings. Each of the two payload formats leaves the other's fields null."""
    return _decode(messages, WEATHER_PAYLOAD, _WEATHER_FIELD_RENAMES)


def decode_water_levels(messages: DataFrame) -> DataFrame:
    """Decode water level messages, using the arrival time as the event time.

    A message is ``ok`` if it is inside the city's bounding box and has a non-negative depth.
    """
    levels = parse_payload(messages, FLOOD_PAYLOAD).select(
        "msg_id", "received_at", *FLOOD_PAYLOAD
    )
    is_valid = CITY_BBOX.contains(REPORT_COORDS) & (F.col("depth_cm") >= 0)
    status = case_when([(is_heartbeat(), HEARTBEAT), (is_valid, OK)], "unusable")
    return levels.withColumns({"event_time": F.col("received_at"), "status": status})
