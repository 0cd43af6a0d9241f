"""Replay recorded feeds through each streaming service and return its final output.

``portions`` is the number of micro-batches, with a restart after each one. It does not affect the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlane.models.eta import EtaModels
from stormlane.plans.history import History
from stormlane.plans.roads import RoadNetwork
from stormlane.queries.groundwork import saved_eta_models
from stormlane.session import run_concurrently
from stormlane.sources.formats import RawFolder
from stormlane.sources.schemas import field_names
from stormlane.sources.tables import AppendTable, KeyedTable
from stormlane.sources.topics import FolderTopic, read_payloads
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
from stormlane.streaming.live import LivePipeline
from stormlane.streaming.replay import Replay


class _FeedReplay(Replay):
    """A replay that exposes the decoded order, weather and flood streams and an output topic."""

    def __init__(self, spark: SparkSession, data_dir: str, portions: int | None):
        super().__init__(RawFolder(spark, data_dir), portions)
        self.output = FolderTopic(spark, self.service.path("output"))

    def orders(self) -> DataFrame:
        return messages.decode_orders(self.feed("order_messages"))

    def first_orders(self) -> DataFrame:
        return orders.add_order_deduplication(self.service, self.orders())

    def weather(self) -> DataFrame:
        return messages.decode_weather(self.feed("weather_messages"))

    def water_levels(self) -> DataFrame:
        return messages.decode_water_levels(self.feed("flood_messages"))

    def all_feeds(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.first_orders(), self.weather(), self.water_levels()

    def models(self) -> EtaModels:
        return EtaModels.load(
            self.raw.spark, saved_eta_models(self.raw.spark, self.raw.path)
        )

    def result(self, table: AppendTable | KeyedTable | FolderTopic) -> DataFrame:
        self.play()
        return table.read()

    def published(self, schema: str) -> DataFrame:
        self.play()
        return read_payloads(self.output, schema)


def order_file_intake(
    spark: SparkSession, data_dir: str, portions: int | None = None
) -> DataFrame:
    """Return the orders ingested from incoming files and published, with missing fields filled in."""
    replay = _FeedReplay(spark, data_dir, portions)
    intake.add_order_intake(
        replay.service, replay.feed("order_messages"), replay.output
    )
    published_df = messages.decode_orders(replay.result(replay.output)).where(
        ~messages.is_heartbeat()
    )
    return published_df.drop("received_at", "status", "payload").withColumnRenamed(
        "event_time", "created_at"
    )


def weather_poll_flatten(
    spark: SparkSession, data_dir: str, portions: int | None = None
) -> DataFrame:
    """Return the readings flattened from raw weather API responses and published."""
    replay = _FeedReplay(spark, data_dir, portions)
    intake.add_weather_intake(
        replay.service, replay.feed("weather_polls"), replay.output
    )
    published_df = messages.decode_weather(replay.result(replay.output)).where(
        ~messages.is_heartbeat()
    )
    return published_df.select(
        F.col("msg_id").alias("poll_id"),
        F.col("received_at").alias("observed_at"),
        "temp_c",
        "prcp_mm",
        "coco_code",
    )


def parse_order_messages(
    spark: SparkSession, data_dir: str, portions: int | None = None
) -> DataFrame:
    """Decode every order message and flag whether it is valid and on time."""
    replay = _FeedReplay(spark, data_dir, portions)
    archive_table, _ = intake.add_archive(replay.service, "orders", replay.orders())
    return replay.result(archive_table).drop("payload")


def parse_weather_messages(
    spark: SparkSession, data_dir: str, portions: int | None = None
) -> DataFrame:
    """Decode every weather message and flag whether it is valid and on time."""
    replay = _FeedReplay(spark, data_dir, portions)
    archive_table, _ = intake.add_archive(replay.service, "readings", replay.weather())
    return replay.result(archive_table).drop("payload")


def order_weather_join_stream(
    spark: SparkSession, data_dir: str, portions: int | None = None
) -> DataFrame:
    """Return model features for each order joined to every weather reading within ten minutes."""
    replay = _FeedReplay(spark, data_dir, portions)
    return replay.result(
        eta.add_live_features(replay.service, replay.orders(), replay.weather())
    )


def eta_stream(
    spark: SparkSession, data_dir: str, portions: int | None = None
) -> DataFrame:
    """Predict an ETA with the saved models for each order and weather reading within ten minutes of it."""
    replay = _FeedReplay(spark, data_dir, portions)
    table = eta.add_eta_predictions(
        replay.service,
        replay.orders(),
        replay.weather(),
        replay.models(),
        replay.output,
    )
    return replay.result(table).drop("order_time")


def live_run_all(
    spark: SparkSession, data_dir: str, portions: int | None = None
) -> DataFrame:
    """Run ingestion and scoring as one service and return the message count at each stage."""
    replay = _FeedReplay(spark, data_dir, portions)
    weather_topic = FolderTopic(spark, replay.played("weather_messages").path)
    model_path = saved_eta_models(spark, data_dir)
    pipeline = LivePipeline(
        replay.service,
        replay.feed("order_messages"),
        weather_topic,
        model_path,
        replay.output,
    )
    replay.play()
    return pipeline.account()


def order_nearest_weather_stream(
    spark: SparkSession, data_dir: str, portions: int | None = None
) -> DataFrame:
    """Deduplicate streaming orders and join each one to its nearest weather reading."""
    replay = _FeedReplay(spark, data_dir, portions)
    return replay.result(
        orders.add_closest_weather(
            replay.service, replay.first_orders(), replay.weather()
        )
    )


def order_history_context_stream(
    spark: SparkSession, data_dir: str, portions: int | None = None
) -> DataFrame:
    """Enrich streaming orders with the historical weather, flood and market conditions for their hour."""
    replay = _FeedReplay(spark, data_dir, portions)
    return replay.result(
        orders.add_history_context(
            replay.service, replay.orders(), History(spark, data_dir).hours
        )
    )


def order_flood_proximity_stream(
    spark: SparkSession, data_dir: str, portions: int | None = None
) -> DataFrame:
    """Return the live water levels near each streaming order's pickup and drop-off locations."""
    replay = _FeedReplay(spark, data_dir, portions)
    return replay.result(
        orders.add_flood_proximity(
            replay.service, replay.orders(), replay.water_levels()
        )
    )


def flood_aware_eta_stream(
    spark: SparkSession, data_dir: str, portions: int | None = None
) -> DataFrame:
    """Return one ETA quote per order and its difference from the dry quote, using the flood model near floods."""
    replay = _FeedReplay(spark, data_dir, portions)
    eta.add_flood_aware_quotes(
        replay.service, *replay.all_feeds(), replay.models(), replay.output
    )
    return replay.published(eta.QUOTE_SCHEMA)


def risk_alerts_stream(
    spark: SparkSession, data_dir: str, portions: int | None = None
) -> DataFrame:
    """Return at most one alert per streaming order affected by heavy rain or a nearby flood."""
    replay = _FeedReplay(spark, data_dir, portions)
    alerts.add_risk_alerts(replay.service, *replay.all_feeds(), replay.output)
    return replay.published(alerts.ALERT_SCHEMA)


def rain_onset_notices_stream(
    spark: SparkSession, data_dir: str, portions: int | None = None
) -> DataFrame:
    """Return the orders still within their promised delivery time at each onset of heavy rain."""
    replay = _FeedReplay(spark, data_dir, portions)
    alerts.add_onset_notices(
        replay.service, replay.first_orders(), replay.weather(), replay.output
    )
    return replay.published(alerts.NOTICE_SCHEMA)


def dynamic_pricing_stream(
    spark: SparkSession, data_dir: str, portions: int | None = None
) -> DataFrame:
    """Compute one price per streaming order from the hourly base fee, traffic and the rain incentive."""
    replay = _FeedReplay(spark, data_dir, portions)
    base_fees = pricing.compute_base_fees(History(spark, data_dir).market)
    pricing.add_prices(
        replay.service,
        replay.first_orders(),
        replay.weather(),
        base_fees,
        replay.output,
    )
    return replay.published(pricing.PRICE_SCHEMA)


def live_dashboard_stream(
    spark: SparkSession, data_dir: str, portions: int | None = None
) -> DataFrame:
    """Aggregate orders, distance and traffic per express service over 30-minute windows sliding every 10 minutes."""
    replay = _FeedReplay(spark, data_dir, portions)
    return replay.result(
        serving.add_order_dashboard(replay.service, replay.first_orders())
    )


def flood_heatmap_stream(
    spark: SparkSession, data_dir: str, portions: int | None = None
) -> DataFrame:
    """Aggregate live water levels by grid cell and ten-minute window."""
    replay = _FeedReplay(spark, data_dir, portions)
    return replay.result(
        serving.add_flood_heatmap(replay.service, replay.water_levels())
    )


def weather_hourly_upsert_stream(
    spark: SparkSession, data_dir: str, portions: int | None = None
) -> DataFrame:
    """Upsert streaming readings into the hourly weather history and return the updated table."""
    replay = _FeedReplay(spark, data_dir, portions)
    return replay.result(
        serving.add_hourly_weather(
            replay.service, replay.weather(), History(spark, data_dir).weather
        )
    )


def latest_eta_upsert_stream(
    spark: SparkSession, data_dir: str, portions: int | None = None
) -> DataFrame:
    """Upsert all ETA posts and return the latest quote for each order."""
    replay = _FeedReplay(spark, data_dir, portions)
    return replay.result(
        serving.add_current_quotes(replay.service, replay.feed("eta_posts"))
    )


def dispatch_advice_stream(
    spark: SparkSession, data_dir: str, portions: int | None = None
) -> DataFrame:
    """Return the latest dispatch advice for each order: ETA, price, bonus and a route that avoids floods."""
    replay = _FeedReplay(spark, data_dir, portions)
    static_inputs = run_concurrently(
        spark,
        replay.models,
        lambda: pricing.compute_base_fees(History(spark, data_dir).market),
        lambda: RoadNetwork(replay.raw.read("road_segments")),
    )
    advice_table = dispatch.add_dispatch_advice(
        replay.service, *replay.all_feeds(), *static_inputs, replay.output
    )
    return replay.result(advice_table).select(*field_names(dispatch.ADVICE_SCHEMA))


def live_archive_stream(
    spark: SparkSession, data_dir: str, portions: int | None = None
) -> DataFrame:
    """Archive the three raw feeds by day and return each day's volume and longest gap between messages."""
    replay = _FeedReplay(spark, data_dir, portions)
    feeds = {
        feed: replay.feed(f"{feed}_messages") for feed in ("order", "weather", "flood")
    }
    feed_archive = archive.add_feed_archive(replay.service, feeds)
    replay.play()
    return feed_archive.daily_volume()
