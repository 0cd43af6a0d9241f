"""Archive of raw feed messages, partitioned by feed and arrival date for replay."""

from __future__ import annotations

import functools
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlane.functions.columns import or_default
from stormlane.functions.times import epoch_micros, to_local
from stormlane.operators.ordered import OrderedBlocks
from stormlane.sources.schemas import MESSAGES, to_ddl
from stormlane.sources.tables import AppendTable
from stormlane.streaming.messages import is_heartbeat
from stormlane.streaming.service import Service

_PARTITION_COLUMNS = ("feed", "arrival_date")


class FeedArchive:
    """Stores each message exactly once, unmodified. Writes are append-only, so no partition is rewritten."""

    def __init__(self, spark: SparkSession, path: str):
        self._messages = AppendTable(
            spark,
            path,
            f"{to_ddl(MESSAGES)}, feed string, arrival_date date",
            _PARTITION_COLUMNS,
        )

    def add(self, messages: DataFrame, label: str) -> None:
        """Append messages, partitioned by their ``feed`` column and local arrival date."""
        self._messages.append(
            messages.withColumn("arrival_date", to_local("received_at").cast("date")),
            label,
        )

    def read(self, feed: str, start_date: date, end_date: date) -> DataFrame:
        """Read one feed's messages within an inclusive date range, pruning partitions outside it."""
        partition_filter = (F.col("feed") == feed) & F.col("arrival_date").between(
            start_date, end_date
        )
        return self._messages.read().where(partition_filter).select(*MESSAGES)

    def daily_volume(self) -> DataFrame:
        """Return the message count, payload bytes and longest gap between messages per feed and day.

        A gap is attributed to the day on which it ends.
        """
        with_bytes = self._messages.read().withColumn(
            "bytes", F.octet_length("payload")
        )
        per_timestamp = with_bytes.groupBy(*_PARTITION_COLUMNS, "received_at").agg(
            F.count("*").alias("messages"),
            F.count("bytes").alias("payloads"),
            F.sum("bytes").alias("bytes"),
        )
        arrival_micros = epoch_micros("received_at")
        ordered = OrderedBlocks.of(per_timestamp, ["received_at"], ["feed"])
        gap_micros = F.coalesce(
            arrival_micros - F.col("previous"), F.when(F.col("messages") > 1, 0)
        )
        by_day = ordered.running_max(
            "previous", arrival_micros, include_current=False
        ).rows.groupBy(*_PARTITION_COLUMNS)
        return by_day.agg(
            F.sum("messages").alias("message_count"),
            F.sum(F.col("messages") - F.col("payloads")).alias("null_payloads"),
            or_default(F.sum("bytes"), 0).alias("payload_bytes"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            (F.max(gap_micros) / 1_000_000).alias("longest_silence_sec"),
        )


def add_feed_archive(service: Service, feeds: Mapping[str, DataFrame]) -> FeedArchive:
    """Archive the named message streams in the service's ``feed_archive`` directory."""
    archive = FeedArchive(service.spark, service.path("feed_archive"))
    tagged_feeds = (
        df.where(~is_heartbeat()).select(*MESSAGES, F.lit(name).alias("feed"))
        for name, df in feeds.items()
    )
    service.write(
        "feed_archive", functools.reduce(DataFrame.union, tagged_feeds), archive.add
    )
    return archive
