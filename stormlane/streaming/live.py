"""End-to-end streaming pipeline, from order file ingestion to published ETAs."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.models.eta import EtaModels
from stormlane.sources.drop_folder import DropFolder
from stormlane.sources.topics import FolderTopic, Topic
from stormlane.streaming.eta import add_eta_predictions, is_scorable
from stormlane.streaming.intake import FolderIntake, add_order_intake
from stormlane.streaming.messages import (
    decode_orders,
    decode_weather,
    is_heartbeat,
    is_ok,
)
from stormlane.streaming.service import Service


class LivePipeline:
    """Registers order ingestion and ETA scoring on a service. Scoring consumes the topic that ingestion publishes to.

    Order files come from a drop folder or, when replayed, from a stream. Models are loaded eagerly so that a
    missing model directory fails at startup rather than in a running query.
    """

    def __init__(
        self,
        service: Service,
        order_files: DropFolder | DataFrame,
        weather: Topic,
        model_path: str,
        arrival_times: Topic,
        orders: Topic | None = None,
        show: bool = False,
    ):
        models = EtaModels.load(service.spark, model_path)
        self.orders = orders or FolderTopic(service.spark, service.path("orders"))
        self.weather = weather
        self.arrival_times = arrival_times
        if isinstance(order_files, DropFolder):
            self._skipped_files = FolderIntake(
                service, order_files, self.orders
            ).skipped
        else:
            self._skipped_files = add_order_intake(
                service, order_files, self.orders
            ).read
        decoded_orders = decode_orders(
            service.receive("orders", self.orders.subscribe())
        )
        decoded_weather = decode_weather(
            service.receive("weather", weather.subscribe())
        )
        add_eta_predictions(
            service, decoded_orders, decoded_weather, models, arrival_times, show
        )

    def account(self) -> DataFrame:
        """Return the number of messages that reached each ``stage``, computed from the persisted output."""
        all_rows = F.lit(True)
        stage_counts = [
            _count_by_stage(self._skipped_files(), files_seen=all_rows),
            _count_by_stage(
                decode_orders(self.orders.read()).where(~is_heartbeat()),
                files_seen=all_rows,
                orders_published=all_rows,
                orders_on_time=is_ok(),
                orders_scorable=is_ok() & is_scorable(),
            ),
            _count_by_stage(
                decode_weather(self.weather.read()), readings_on_time=is_ok()
            ),
            _count_by_stage(self.arrival_times.read(), etas_published=all_rows),
        ]
        return (
            functools.reduce(DataFrame.union, stage_counts)
            .groupBy("stage")
            .agg(F.sum("rows").alias("row_count"))
        )


def _count_by_stage(df: DataFrame, **stage_conditions: Column) -> DataFrame:
    counts = df.agg(
        *(
            F.count_if(condition).alias(stage)
            for stage, condition in stage_conditions.items()
        )
    )
    return counts.unpivot([], None, "stage", "rows")
