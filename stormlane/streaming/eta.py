"""Streaming ETA inference using saved models. No training happens here."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.functions.columns import all_present, or_default
from stormlane.functions.conditions import segment, weighted_severity
from stormlane.functions.delivery import build_eta_features, is_fast_service
from stormlane.functions.times import to_local
from stormlane.models.eta import FLOOD, NORMAL, EtaModels
from stormlane.plans.quotes import eta_change
from stormlane.sources.schemas import field_names
from stormlane.sources.tables import AppendTable
from stormlane.sources.topics import Topic, to_json_payload, to_messages
from stormlane.streaming.matching import (
    MATCH_WINDOW,
    filter_with_watermark,
    interval_join,
)
from stormlane.streaming.messages import is_ok
from stormlane.streaming.orders import (
    ENDPOINT_COLUMNS,
    ORDER_FIELDS,
    OrderContextBatch,
    add_order_context_handler,
    once,
)
from stormlane.streaming.service import Service

CONSOLE_COLUMNS = ("order_id", "context", "eta_min")
QUOTE_SCHEMA = (
    "order_id string, service_type string, weather_context string, max_depth_cm double, model_segment string, "
    "original_eta_min double, adaptive_eta_min double, eta_change_min double"
)


def is_scorable() -> Column:
    return is_fast_service() & all_present("distance_km", "traffic_congestion_index")


def with_local_hour(orders: DataFrame, utc_time_col: str) -> DataFrame:
    return orders.withColumn("order_hour", F.hour(to_local(utc_time_col)))


def build_live_features(
    distance_km: Column | None = None, depth_cm: Column | None = None
) -> dict[str, Column]:
    """Build the model features for orders that have ``order_hour`` (see ``with_local_hour``).

    Assumes no flooding unless a depth is given. Live water levels have no duration, so zero is used.
    """
    depth_cm = F.lit(0.0) if depth_cm is None else depth_cm
    distance_km = F.col("distance_km") if distance_km is None else distance_km
    return build_eta_features(
        distance_km,
        F.col("order_hour"),
        depth_cm > 0,
        weighted_severity(depth_cm, F.lit(0)),
    )


def join_weather_readings(
    service: Service, orders: DataFrame, weather: DataFrame, order_filter: Column
) -> DataFrame:
    """Join valid order messages matching ``order_filter`` to every weather reading within ``MATCH_WINDOW``.

    Each pair is emitted as soon as both sides have arrived.
    """
    valid_orders = filter_with_watermark(
        service, orders, "order_clock", is_ok() & order_filter
    ).select(
        "msg_id",
        "order_id",
        F.col("event_time").alias("order_time"),
        "order_clock",
        *ORDER_FIELDS,
    )
    valid_readings = filter_with_watermark(
        service, weather, "weather_clock", is_ok()
    ).select(
        F.col("msg_id").alias("weather_msg_id"),
        F.col("event_time").alias("weather_time"),
        "weather_clock",
        "prcp_mm",
    )
    watermark_cols = ("order_clock", "weather_clock")
    joined = interval_join(
        valid_orders,
        valid_readings,
        watermark_cols,
        MATCH_WINDOW,
        MATCH_WINDOW,
        service.salts,
    )
    derived_cols = {
        **build_live_features(),
        "order_msg_id": F.col("msg_id"),
        "context": segment("live"),
    }
    return with_local_hour(joined, "order_time").withColumns(derived_cols)


def add_live_features(
    service: Service, orders: DataFrame, weather: DataFrame
) -> AppendTable:
    """Write the model features for every order and weather reading pair within ``MATCH_WINDOW``."""
    features = join_weather_readings(service, orders, weather, F.lit(True)).select(
        "order_msg_id",
        "weather_msg_id",
        "order_id",
        "service_type",
        "order_time",
        "weather_time",
        "shipping_km",
        "traffic_penalty",
        "is_peak_hour",
        "prcp_mm",
        "context",
    )
    table = service.table("live_features", features.schema)
    service.write("live_features", features, table.append)
    return table


def add_eta_predictions(
    service: Service,
    orders: DataFrame,
    weather: DataFrame,
    models: EtaModels,
    topic: Topic,
    show: bool = False,
) -> AppendTable:
    """Publish the normal model's ETA for every scorable order and weather reading pair within ``MATCH_WINDOW``.

    All service types are scored by one expression after a single join, so the join state is not duplicated.
    If ``show`` is set, the first rows of each micro-batch are printed to the console.
    """
    predictions = join_weather_readings(service, orders, weather, is_scorable()).select(
        "order_msg_id",
        "weather_msg_id",
        "order_id",
        "service_type",
        "shipping_km",
        models.predict(F.lit(NORMAL)).alias("eta_min"),
        "context",
        "order_time",
    )
    table = service.table("arrival_times", predictions.schema)
    payload = to_json_payload(
        "order_id",
        F.col("service_type").alias("serviceType"),
        "shipping_km",
        "eta_min",
        "context",
    )

    def publish_batch(batch: DataFrame, label: str) -> None:
        table.append(batch, label)
        scored = table.read_labelled(label)
        topic.publish(to_messages(scored, payload, "order_msg_id", "order_time"), label)
        if show:
            scored.select(*CONSOLE_COLUMNS).show(truncate=False)

    service.write("arrival_times", predictions, publish_batch)
    return table


def predict_dry_eta(models: EtaModels) -> Column:
    """Predict the ETA in minutes assuming no flooding. Requires ``order_hour`` (see ``with_local_hour``)."""
    return models.predict(F.lit(NORMAL), build_live_features())


def predict_adaptive_eta(
    models: EtaModels, depth_cm: Column, distance_km: Column | None = None
) -> Column:
    """Like ``predict_dry_eta``, but use ``distance_km`` if given, and the flood model (if trained) near flooding."""
    flood_eta = models.predict(F.lit(FLOOD), build_live_features(distance_km, depth_cm))
    return F.when(_uses_flood_model(models, depth_cm), flood_eta).otherwise(
        models.predict(F.lit(NORMAL), build_live_features(distance_km))
    )


def _uses_flood_model(models: EtaModels, depth_cm: Column) -> Column:
    return depth_cm.isNotNull() & models.is_trained(F.lit(FLOOD))


def with_quotes(
    orders: DataFrame, models: EtaModels, distance_km: Column | None = None
) -> DataFrame:
    """Add the dry ETA, the adaptive ETA and the change between them. ``distance_km`` affects only the adaptive ETA."""
    depth_cm = F.col("max_depth_cm")
    quotes = with_local_hour(orders, "at").withColumns(
        {
            "model_segment": F.when(
                _uses_flood_model(models, depth_cm), FLOOD
            ).otherwise(NORMAL),
            "original_eta_min": predict_dry_eta(models),
            "adaptive_eta_min": predict_adaptive_eta(models, depth_cm, distance_km),
        }
    )
    return quotes.withColumn(
        "eta_change_min", eta_change("adaptive_eta_min", "original_eta_min")
    )


def add_flood_aware_quotes(
    service: Service,
    deduplicated_orders: DataFrame,
    weather: DataFrame,
    water_levels: DataFrame,
    models: EtaModels,
    topic: Topic,
) -> None:
    """Publish one quote per scorable order, with the fields of ``QUOTE_SCHEMA``."""

    def publish_batch(batch: OrderContextBatch, label: str) -> None:
        enriched = batch.with_closest_reading(batch.with_water(batch.orders))
        quotes = with_quotes(enriched, models).withColumnRenamed(
            "context", "weather_context"
        )
        topic.publish(
            to_messages(
                quotes, to_json_payload(*field_names(QUOTE_SCHEMA)), received_at="at"
            ),
            label,
        )

    scorable_orders = once(
        deduplicated_orders, (*ORDER_FIELDS, *ENDPOINT_COLUMNS), is_scorable()
    )
    add_order_context_handler(
        service, "quotes", publish_batch, scorable_orders, weather, water_levels
    )
