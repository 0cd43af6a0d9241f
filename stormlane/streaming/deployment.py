"""Connects the streaming services to their input feeds, stored tables and output topics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from stormlane.models.eta import EtaModels
from stormlane.plans.history import History
from stormlane.plans.roads import RoadNetwork
from stormlane.scratch import MaterializedTable
from stormlane.sources.formats import stream_parquet
from stormlane.sources.schemas import RAW_TABLES, to_ddl
from stormlane.sources.topics import Topic, open_topic
from stormlane.streaming import (
    alerts,
    archive,
    dispatch,
    eta,
    intake,
    messages,
    orders,
    pricing,
    serving,
)
from stormlane.streaming.service import Service

# Limits the micro-batch size when ingesting a backlog of landed files.
MAX_INGEST_BYTES_PER_BATCH = 1024**3
# Maps each archive feed name to its source topic.
ARCHIVED_TOPICS = {"order": "orders", "weather": "weather", "flood": "water_levels"}


@dataclass
class Deployment:
    """Lazily initialized inputs shared by all services.

    ``topics`` is a directory or ``kafka://<servers>``. It holds the ``orders``, ``weather`` and ``water_levels``
    feeds as well as the services' output topics. Weather polls and ETA posts land as Parquet files in ``raw``.
    """

    service: Service
    topics: str
    raw: str
    model_path: str

    def topic(self, name: str) -> Topic:
        return open_topic(self.service.spark, f"{self.topics}/{name}")

    def landing(self, table: str) -> DataFrame:
        path = f"{self.raw}/{table}.parquet"
        schema = to_ddl(RAW_TABLES[table])
        return stream_parquet(
            self.service.spark,
            path,
            schema,
            maxBytesPerTrigger=MAX_INGEST_BYTES_PER_BATCH,
        )

    def received(self, name: str) -> DataFrame:
        return self.service.receive(name, self.topic(name).subscribe())

    @cached_property
    def orders(self) -> DataFrame:
        return messages.decode_orders(self.received("orders"))

    @cached_property
    def first_orders(self) -> DataFrame:
        return orders.add_order_deduplication(self.service, self.orders)

    @cached_property
    def weather(self) -> DataFrame:
        return messages.decode_weather(self.received("weather"))

    @cached_property
    def water_levels(self) -> DataFrame:
        return messages.decode_water_levels(self.received("water_levels"))

    def every_order(self) -> DataFrame:
        """Stream orders directly from the topic, bypassing the inbox.

        Intended for services that have no watermark and can therefore accept arbitrarily late messages.
        """
        return messages.decode_orders(self.topic("orders").subscribe())

    def every_reading(self) -> DataFrame:
        return messages.decode_weather(self.topic("weather").subscribe())

    @property
    def all_feeds(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.first_orders, self.weather, self.water_levels

    @cached_property
    def history(self) -> History:
        return History(self.service.spark, self.raw)

    @cached_property
    def models(self) -> EtaModels:
        return EtaModels.load(self.service.spark, self.model_path)

    @cached_property
    def fees(self) -> MaterializedTable:
        return pricing.compute_base_fees(self.history.market)

    @cached_property
    def roads(self) -> RoadNetwork:
        return RoadNetwork(self.history.raw.read("road_segments"))


# Services keyed by output name, in dependency order (upstream first).
SERVICES: dict[str, Callable[[Deployment], object]] = {
    "weather": lambda ctx: intake.add_weather_intake(
        ctx.service, ctx.landing("weather_polls"), ctx.topic("weather")
    ),
    "feed_archive": lambda ctx: archive.add_feed_archive(
        ctx.service,
        {feed: ctx.topic(name).subscribe() for feed, name in ARCHIVED_TOPICS.items()},
    ),
    "order_archive": lambda ctx: intake.add_archive(
        ctx.service, "order_archive", ctx.every_order()
    ),
    "weather_archive": lambda ctx: intake.add_archive(
        ctx.service, "weather_archive", ctx.every_reading()
    ),
    "live_features": lambda ctx: eta.add_live_features(
        ctx.service, ctx.orders, ctx.weather
    ),
    "arrival_times": lambda ctx: eta.add_eta_predictions(
        ctx.service, ctx.orders, ctx.weather, ctx.models, ctx.topic("arrival_times")
    ),
    "quotes": lambda ctx: eta.add_flood_aware_quotes(
        ctx.service, *ctx.all_feeds, ctx.models, ctx.topic("quotes")
    ),
    "closest_weather": lambda ctx: orders.add_closest_weather(
        ctx.service, ctx.first_orders, ctx.weather
    ),
    "flood_proximity": lambda ctx: orders.add_flood_proximity(
        ctx.service, ctx.orders, ctx.water_levels
    ),
    "history_context": lambda ctx: orders.add_history_context(
        ctx.service, ctx.every_order(), ctx.history.hours
    ),
    "risk_alerts": lambda ctx: alerts.add_risk_alerts(
        ctx.service, *ctx.all_feeds, ctx.topic("risk_alerts")
    ),
    "onset_notices": lambda ctx: alerts.add_onset_notices(
        ctx.service, ctx.first_orders, ctx.weather, ctx.topic("onset_notices")
    ),
    "prices": lambda ctx: pricing.add_prices(
        ctx.service, ctx.first_orders, ctx.weather, ctx.fees, ctx.topic("prices")
    ),
    "advice": lambda ctx: dispatch.add_dispatch_advice(
        ctx.service,
        *ctx.all_feeds,
        ctx.models,
        ctx.fees,
        ctx.roads,
        ctx.topic("advice"),
    ),
    "order_dashboard": lambda ctx: serving.add_order_dashboard(
        ctx.service, ctx.first_orders
    ),
    "flood_heatmap": lambda ctx: serving.add_flood_heatmap(
        ctx.service, ctx.water_levels
    ),
    "hourly_weather": lambda ctx: serving.add_hourly_weather(
        ctx.service, ctx.every_reading(), ctx.history.weather
    ),
    "current_quotes": lambda ctx: serving.add_current_quotes(
        ctx.service, ctx.landing("eta_posts")
    ),
}
