"""Customer alerts for orders affected by heavy rain or flooding."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlane.functions.columns import case_when, or_default
from stormlane.functions.conditions import HEAVY_RAIN_MM, is_wet
from stormlane.functions.delivery import PROMISED_MIN, is_fast_service, promised_minutes
from stormlane.functions.times import MICROS_PER_MINUTE, MINUTE, instant_to_ntz
from stormlane.operators.ordered import OrderedBlocks
from stormlane.sources.schemas import field_names
from stormlane.sources.topics import Topic, to_json_payload, to_messages
from stormlane.streaming.matching import filter_with_watermark, interval_join
from stormlane.streaming.messages import is_ok
from stormlane.streaming.orders import (
    ENDPOINT_COLUMNS,
    OrderContextBatch,
    add_order_context_handler,
    once,
)
from stormlane.streaming.service import Service

ALERT_SCHEMA = "order_id string, order_time timestamp_ntz, reason string, max_prcp_mm double, max_depth_cm double"
NOTICE_SCHEMA = "order_id string, onset_time timestamp_ntz, service_type string, prcp_mm double, minutes_left double"


def add_risk_alerts(
    service: Service,
    deduped_orders: DataFrame,
    weather: DataFrame,
    water_levels: DataFrame,
    topic: Topic,
) -> None:
    """Publish at most one alert per order, with the fields of ``ALERT_SCHEMA``."""
    has_rain = F.col("max_prcp_mm") > HEAVY_RAIN_MM
    has_flood = F.col("max_depth_cm").isNotNull()
    reason = case_when(
        [(has_rain & has_flood, "rain_flood"), (has_rain, "rain"), (has_flood, "flood")]
    )

    def process_batch(batch: OrderContextBatch, label: str) -> None:
        enriched = batch.with_heaviest_rain(
            batch.with_water(batch.orders).drop(*ENDPOINT_COLUMNS)
        )
        alerts = enriched.withColumns(
            {"reason": reason, "order_time": F.col("at")}
        ).where(F.col("reason").isNotNull())
        topic.publish(
            to_messages(
                alerts, to_json_payload(*field_names(ALERT_SCHEMA)), received_at="at"
            ),
            label,
        )

    add_order_context_handler(
        service,
        "risk_alerts",
        process_batch,
        once(deduped_orders, ENDPOINT_COLUMNS),
        weather,
        water_levels,
    )


def add_rain_onsets(service: Service, weather: DataFrame) -> DataFrame:
    """Return a time-ordered stream of heavy rain onsets, plus the last reading of each micro-batch.

    A reading is evaluated once the watermark has passed it. The last reading serves as the previous value for
    the next batch, and advances downstream watermarks during dry weather.
    """
    table = service.table(
        "rain_onsets", "event_time timestamp_ntz, prcp_mm double, is_onset boolean"
    )
    finalized_readings = (
        filter_with_watermark(
            service, weather, "clock", is_ok() & F.col("prcp_mm").isNotNull()
        )
        .groupBy("clock")
        .agg(F.max("prcp_mm").alias("prcp_mm"))
        .select(instant_to_ntz("clock").alias("event_time"), "prcp_mm")
    )
    reading = F.struct("event_time", "prcp_mm")

    def process_batch(batch: DataFrame, label: str) -> None:
        if table.has(label):
            return
        prior_readings = table.read(table.commits.recent()[-1:]).select(
            *batch.columns, F.lit(False).alias("is_new")
        )
        ordered = OrderedBlocks.of(
            batch.withColumn("is_new", F.lit(True)).union(prior_readings),
            ["event_time"],
        )
        with_previous = ordered.running_max(
            "previous", reading, include_current=False
        ).rows.where("is_new")
        is_onset = is_wet() & ~or_default(
            F.col("previous.prcp_mm") > HEAVY_RAIN_MM, False
        )
        last_reading = batch.agg(F.max(reading).alias("last")).select(
            "last.*", F.lit(False)
        )
        onsets = with_previous.where(is_onset).select(
            *batch.columns, F.lit(True).alias("is_onset")
        )
        table.append(onsets.union(last_reading.toDF(*onsets.columns)), label)

    service.process(
        "rain_onsets", finalized_readings, process_batch, waits_for_watermark=True
    )
    return table.read_stream()


def add_onset_notices(
    service: Service, deduped_orders: DataFrame, weather: DataFrame, topic: Topic
) -> None:
    """When heavy rain starts, publish a notice (``NOTICE_SCHEMA``) for each order still within its delivery window."""
    onsets = add_rain_onsets(service, weather).withColumn(
        "received_at", F.col("event_time")
    )
    onset_events = filter_with_watermark(
        service, onsets, "onset_clock", F.col("is_onset"), timedelta(0)
    ).select(F.col("event_time").alias("onset_time"), "onset_clock", "prcp_mm")
    fast_orders = filter_with_watermark(
        service, deduped_orders, "order_clock", is_ok() & is_fast_service()
    ).select("msg_id", "order_id", "service_type", "order_clock")
    max_window = max(PROMISED_MIN.values()) * MINUTE
    joined = interval_join(
        fast_orders,
        onset_events,
        ("order_clock", "onset_clock"),
        timedelta(0),
        max_window,
        service.salts,
    )
    elapsed_micros = F.unix_micros("onset_clock") - F.unix_micros("order_clock")
    minutes_left = (
        promised_minutes().cast("long") * MICROS_PER_MINUTE - elapsed_micros
    ) / MICROS_PER_MINUTE
    notices = joined.withColumn("minutes_left", minutes_left).where(
        F.col("minutes_left") > 0
    )
    messages = to_messages(
        notices, to_json_payload(*field_names(NOTICE_SCHEMA)), received_at="onset_time"
    )
    service.write("onset_notices", messages, topic.publish)
