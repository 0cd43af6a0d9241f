"""Streaming order pricing: the hourly base fee with multipliers for congestion and heavy rain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlane.functions.columns import rounded_product
from stormlane.functions.conditions import congestion_level, is_wet
from stormlane.functions.delivery import (
    RAIN_INCENTIVE_MULTIPLIER,
    congestion_multiplier,
)
from stormlane.functions.times import period_start, to_local
from stormlane.operators.joins import lookup
from stormlane.plans.features import HOUR_KEY, settled_hours
from stormlane.scratch import MaterializedTable, materialize
from stormlane.sources.schemas import field_names
from stormlane.sources.topics import Topic, to_json_payload, to_messages
from stormlane.streaming.orders import (
    OrderContextBatch,
    add_order_context_handler,
    once,
)
from stormlane.streaming.service import Service

PRICE_SCHEMA = "order_id string, base_fee_vnd bigint, congestion_multiplier double, weather_multiplier double, price_vnd bigint"


def compute_base_fees(market: DataFrame) -> MaterializedTable:
    """Materialize the base fee for each hour whose cleaned market rows do not conflict."""
    base_fees = settled_hours(market, "status").select(
        HOUR_KEY, F.col("delivery_fee_avg_vnd").alias("base_fee_vnd")
    )
    return materialize(base_fees, "base-fees")


def with_prices(
    orders: DataFrame, base_fees: MaterializedTable, utc_time_col: str
) -> DataFrame:
    """Add prices to orders already enriched with their closest weather reading. Unknown congestion adds no surcharge."""
    multipliers = {
        "congestion_multiplier": congestion_multiplier(
            congestion_level("traffic_congestion_index", "unknown")
        ),
        "weather_multiplier": F.when(is_wet(), RAIN_INCENTIVE_MULTIPLIER).otherwise(
            1.0
        ),
    }
    with_fee = lookup(
        orders.withColumn(HOUR_KEY, period_start(to_local(utc_time_col))),
        base_fees,
        [HOUR_KEY],
    ).drop(HOUR_KEY)
    price = rounded_product("base_fee_vnd", *multipliers.values()).try_cast("long")
    return with_fee.withColumns({**multipliers, "price_vnd": price})


def add_prices(
    service: Service,
    deduplicated_orders: DataFrame,
    weather: DataFrame,
    base_fees: MaterializedTable,
    topic: Topic,
) -> None:
    """Publish one price per order, with the fields of ``PRICE_SCHEMA``."""

    def publish_batch(batch: OrderContextBatch, label: str) -> None:
        prices = with_prices(batch.with_closest_reading(batch.orders), base_fees, "at")
        topic.publish(
            to_messages(
                prices, to_json_payload(*field_names(PRICE_SCHEMA)), received_at="at"
            ),
            label,
        )

    add_order_context_handler(
        service,
        "prices",
        publish_batch,
        once(deduplicated_orders, ["traffic_congestion_index"]),
        weather,
    )
