"""Streaming order deduplication and enrichment with weather and flood data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormlane.functions.conditions import segment
from stormlane.functions.geo import RECEIVER_COORDS, REPORT_COORDS, SENDER_COORDS
from stormlane.functions.times import (
    MINUTE,
    epoch_micros,
    to_micros,
    period_start,
    to_instant,
    to_local,
)
from stormlane.operators.joins import broadcast_if_small
from stormlane.plans.exposure import with_sightings_near_ends
from stormlane.plans.features import HOUR_KEY, with_conditions
from stormlane.scratch import MaterializedTable, materialize
from stormlane.sources.tables import AppendTable
from stormlane.streaming.matching import (
    MATCH_WINDOW,
    BufferedFeed,
    select_feed_rows,
    buffer_by_slot,
    format_interval,
    slots_between,
)
from stormlane.streaming.messages import HEARTBEAT, OK, is_ok, has_valid_timestamp
from stormlane.streaming.service import Service

ORDER_FIELDS = ("service_type", "distance_km", "traffic_congestion_index")
ENDPOINT_COLUMNS = (*SENDER_COORDS, *RECEIVER_COORDS)

_WINDOW_MICROS = to_micros(MATCH_WINDOW)


def add_order_deduplication(service: Service, decoded: DataFrame) -> DataFrame:
    """Return a stream of the first ``ok`` message per order ID, no matter how much later a duplicate arrives.

    The earliest message per order and one-minute window is buffered until no earlier one can arrive. After that,
    only the ID is kept in state. ``dropDuplicates`` identifies the new IDs in a micro-batch but keeps an arbitrary
    row, so the batch handler selects the earliest. Heartbeats propagate the feed clock downstream, shifted back
    so that they never run ahead of the finalized windows.
    """
    slack = service.inbox.slack
    order_id = F.col("order_id")
    message = F.struct(
        "received_at", "msg_id", "event_time", *ORDER_FIELDS, *ENDPOINT_COLUMNS
    )
    with_heartbeats = decoded.withColumn(
        "is_heartbeat", F.explode(F.lit([False, True]))
    ).withColumns(
        {
            "order_id": F.when(is_ok() & ~F.col("is_heartbeat"), order_id),
            "received_at": F.col("received_at")
            - F.when(F.col("is_heartbeat"), slack + MINUTE).otherwise(timedelta(0)),
        }
    )
    earliest_per_window = (
        with_heartbeats.withColumn("clock", to_instant("received_at"))
        .withWatermark("clock", format_interval(slack))
        .groupBy(F.window("clock", format_interval(MINUTE)), order_id)
        .agg(F.min(message).alias("message"))
        .drop("window")
    )
    new_ids = (
        earliest_per_window.select(order_id)
        .dropDuplicates()
        .withColumn("is_new", F.lit(True))
    )

    def select_first_messages(batch: DataFrame) -> DataFrame:
        selected_message = (
            F.when(order_id.isNull(), F.max("message"))
            .otherwise(F.min("message"))
            .alias("message")
        )
        by_order = batch.groupBy(order_id).agg(
            selected_message, F.max("is_new").alias("is_new")
        )
        status = F.when(order_id.isNull(), HEARTBEAT).otherwise(OK).alias("status")
        return by_order.where(order_id.isNull() | F.col("is_new")).select(
            order_id, status, "message.*"
        )

    combined = earliest_per_window.unionByName(new_ids, allowMissingColumns=True)
    table = service.table("first_messages", select_first_messages(combined).schema)

    def write_batch(batch: DataFrame, label: str) -> None:
        table.append(select_first_messages(batch), label)

    service.write("first_messages", combined, write_batch, waits_for_watermark=True)
    return table.read_stream()


@dataclass(frozen=True)
class OrderContextBatch:
    """A micro-batch of orders from completed slots, with all related weather readings and flood sightings.

    To avoid joining every order to every reading, each slot is split into non-overlapping time intervals over
    which the lookup result is constant. An order's event time ``at`` matches at most one interval.
    """

    orders: DataFrame
    readings: DataFrame | None = None
    sightings: DataFrame | None = None

    def with_closest_reading(self, orders: DataFrame) -> DataFrame:
        """Add the reading closest in time and its ``context``. Ties go to the earlier reading, then the smaller ID."""
        reading_micros = epoch_micros("weather_time")
        slot_window = Window.partitionBy("slot").orderBy("weather_time")
        intervals = (
            self.readings.groupBy("slot", F.col("at").alias("weather_time"))
            .agg(
                *(
                    F.min_by(name, "weather_msg_id").alias(name)
                    for name in ("weather_msg_id", "prcp_mm")
                )
            )
            .withColumns(
                {
                    "from": F.greatest(
                        reading_micros - _WINDOW_MICROS,
                        F.shiftright(
                            F.lag(reading_micros).over(slot_window) + reading_micros, 1
                        )
                        + 1,
                    ),
                    "until": F.least(
                        reading_micros + _WINDOW_MICROS,
                        F.shiftright(
                            reading_micros + F.lead(reading_micros).over(slot_window), 1
                        ),
                    ),
                }
            )
        )
        return self._matched(orders, intervals).withColumn("context", segment("live"))

    def with_heaviest_rain(self, orders: DataFrame) -> DataFrame:
        """Add ``max_prcp_mm``, the maximum precipitation across readings within ``MATCH_WINDOW``."""
        reading_micros = epoch_micros("at")
        slot_window = Window.partitionBy("slot").orderBy("from")
        # The maximum can change only when a reading enters or leaves the match window.
        boundaries = F.explode(
            F.array(
                reading_micros - _WINDOW_MICROS,
                reading_micros,
                reading_micros + _WINDOW_MICROS + 1,
            )
        )
        intervals = (
            self.readings.withColumn("from", boundaries)
            .groupBy("slot", "from")
            .agg(
                F.max(F.when(F.col("from") == reading_micros, F.col("prcp_mm"))).alias(
                    "prcp_mm"
                )
            )
            .select(
                "slot",
                "from",
                (F.lead("from").over(slot_window) - 1).alias("until"),
                F.max("prcp_mm")
                .over(slot_window.rangeBetween(-_WINDOW_MICROS, _WINDOW_MICROS))
                .alias("max_prcp_mm"),
            )
        )
        return self._matched(orders, intervals)

    def with_water(self, orders: DataFrame) -> DataFrame:
        """Add ``sighting_count`` and ``max_depth_cm`` for sightings near either endpoint within ``MATCH_WINDOW``."""
        return with_sightings_near_ends(orders, self.sightings, MATCH_WINDOW)

    @staticmethod
    def _matched(orders: DataFrame, intervals: DataFrame) -> DataFrame:
        interval_lookup = broadcast_if_small(
            materialize(intervals.withColumnRenamed("slot", "its_slot"), "readings")
        )
        join_condition = (F.col("slot") == F.col("its_slot")) & F.col("micros").between(
            F.col("from"), F.col("until")
        )
        orders_with_micros = orders.withColumn("micros", epoch_micros("at"))
        return orders_with_micros.join(interval_lookup, join_condition, "left").drop(
            "micros", "its_slot", "from", "until"
        )


def once(
    orders: DataFrame, columns: Sequence[str], order_filter: Column | bool = True
) -> BufferedFeed:
    """Build a feed of the ``ok`` orders matching ``order_filter``, each assigned only to its event time's slot."""
    return BufferedFeed(
        orders,
        is_ok() & order_filter,
        ("msg_id", "order_id", *columns),
        slots_between(timedelta(0), timedelta(0)),
    )


def add_order_context_handler(
    service: Service,
    name: str,
    handler: Callable[[OrderContextBatch, str], None],
    orders: BufferedFeed,
    weather: DataFrame | None = None,
    water_levels: DataFrame | None = None,
    lingering: timedelta = MATCH_WINDOW,
) -> None:
    """Call ``handler`` with each slot's orders once their weather and flood data is complete; see ``buffer_by_slot``.

    A reading or sighting applies to slots up to ``lingering`` after its event time.
    """
    feeds = {"orders": orders}
    context_slots = slots_between(MATCH_WINDOW, lingering)
    if weather is not None:
        readings = weather.withColumnRenamed("msg_id", "weather_msg_id")
        feeds["readings"] = BufferedFeed(
            readings, is_ok(), ("weather_msg_id", "prcp_mm"), context_slots
        )
    if water_levels is not None:
        feeds["sightings"] = BufferedFeed(
            water_levels,
            is_ok() & (F.col("depth_cm") > 0),
            (*REPORT_COORDS, "depth_cm"),
            context_slots,
        )

    def process_batch(batch: DataFrame, label: str) -> None:
        handler(
            OrderContextBatch(
                **{
                    kind: select_feed_rows(batch, kind, feed)
                    for kind, feed in feeds.items()
                }
            ),
            label,
        )

    completed_slots = buffer_by_slot(feeds, service.inbox.slack, lingering)
    service.process(name, completed_slots, process_batch, waits_for_watermark=True)


def add_closest_weather(
    service: Service, deduplicated_orders: DataFrame, weather: DataFrame
) -> AppendTable:
    """Write one final row per order with its closest weather reading, if any."""
    table = service.table(
        "closest_weather",
        "order_id string, order_msg_id bigint, order_time timestamp_ntz, service_type string, weather_msg_id bigint, "
        "weather_time timestamp_ntz, prcp_mm double, context string",
    )

    def write_batch(batch: OrderContextBatch, label: str) -> None:
        enriched = batch.with_closest_reading(batch.orders)
        table.append(
            enriched.withColumnsRenamed({"msg_id": "order_msg_id", "at": "order_time"}),
            label,
        )

    add_order_context_handler(
        service,
        "closest_weather",
        write_batch,
        once(deduplicated_orders, ["service_type"]),
        weather,
    )
    return table


def add_flood_proximity(
    service: Service, orders: DataFrame, water_levels: DataFrame
) -> AppendTable:
    """Write one final row per order message with the count and maximum depth of flood sightings near its endpoints."""
    table = service.table(
        "flood_proximity",
        "msg_id bigint, order_id string, order_time timestamp_ntz, sighting_count bigint, max_depth_cm double",
    )

    def write_batch(batch: OrderContextBatch, label: str) -> None:
        table.append(
            batch.with_water(batch.orders).withColumnRenamed("at", "order_time"), label
        )

    add_order_context_handler(
        service,
        "flood_proximity",
        write_batch,
        once(orders, ENDPOINT_COLUMNS),
        water_levels=water_levels,
    )
    return table


def add_history_context(
    service: Service, orders: DataFrame, hourly_conditions: MaterializedTable
) -> AppendTable:
    """Enrich each order message that has a valid timestamp with the stored conditions for its hour.

    This is a stream-static join, so rows are emitted without waiting for a watermark.
    """
    hour = period_start(to_local("event_time")).alias(HOUR_KEY)
    keyed_orders = orders.where(has_valid_timestamp()).select(
        "msg_id", "order_id", hour
    )
    enriched = with_conditions(keyed_orders, hourly_conditions).select(
        *keyed_orders.columns,
        "prcp_mm",
        "delivery_fee_avg_vnd",
        "has_flood",
        "flood_avg_severity",
        segment("risk").alias("risk_segment"),
    )
    table = service.table("history_context", enriched.schema)
    service.write("history_context", enriched, table.append)
    return table
