"""Streaming message sources and sinks. Every feed uses the ``schemas.MESSAGES`` schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlane.functions.times import instant_to_ntz
from stormlane.sources.schemas import MESSAGES, to_ddl
from stormlane.sources.tables import AppendTable

_JSON_FORMAT = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# A Kafka message's default ID packs its offset into this many low bits and its partition into the rest.
_OFFSET_BITS = 48


class Topic(Protocol):
    def subscribe(self) -> DataFrame:
        """Return the messages as a streaming DataFrame."""

    def read(self) -> DataFrame:
        """Return the messages published so far as a batch DataFrame."""

    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish messages. ``label`` is stable across retries of a micro-batch."""


def to_json_payload(*fields: Column | str) -> Column:
    return F.to_json(F.struct(*fields), _JSON_FORMAT)


def to_messages(
    df: DataFrame,
    payload: Column,
    msg_id: str = "msg_id",
    received_at: str = "received_at",
) -> DataFrame:
    return df.select(
        F.col(msg_id).alias("msg_id"),
        F.col(received_at).alias("received_at"),
        payload.alias("payload"),
    )


def read_payloads(topic: Topic, schema: str) -> DataFrame:
    """Parse the JSON payloads that this library published to a topic into columns."""
    return topic.read().select(
        F.inline(F.array(F.from_json("payload", schema, _JSON_FORMAT)))
    )


class FolderTopic:
    """A topic backed by a shared directory, with exactly-once publishing."""

    def __init__(self, spark: SparkSession, path: str):
        self.messages = AppendTable(spark, path, to_ddl(MESSAGES))

    def subscribe(self) -> DataFrame:
        return self.messages.read_stream()

    def read(self) -> DataFrame:
        return self.messages.read()

    def publish(self, messages: DataFrame, label: str) -> None:
        self.messages.append(messages, label)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector.

    New subscribers start from the earliest offset, so previously published messages are not missed. Spark's
    Kafka sink is at-least-once, so consumers may see duplicates after a failure.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def _settings(self, **extra_options: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            **extra_options,
            **self.options,
        }

    def reading_options(self) -> dict[str, str]:
        return self._settings(
            subscribe=self.name, startingOffsets="earliest", includeHeaders="true"
        )

    def subscribe(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self.reading_options())
            .load()
        )

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.reading_options()).load()
        )

    def publish(self, messages: DataFrame, label: str) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self._settings(topic=self.name)
        ).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. A record with a null value is a heartbeat.

    Unless set by headers, ``msg_id`` is derived from the partition and offset, and ``received_at`` from the
    record timestamp.
    """

    def get_header(name: str) -> Column:
        matches = F.filter("headers", lambda header: header["key"] == name)
        return F.get(matches, 0)["value"].cast("string").try_cast(MESSAGES[name])

    default_msg_id = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return records.select(
        F.when(
            F.col("value").isNotNull(), F.coalesce(get_header("msg_id"), default_msg_id)
        ).alias("msg_id"),
        F.coalesce(get_header("received_at"), instant_to_ntz("timestamp")).alias(
            "received_at"
        ),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records.

    Headers preserve the ID and arrival time so that a backlogged message is not treated as late.
    """
    headers = (
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in ("msg_id", "received_at")
    )
    key = F.col("msg_id").cast("string").alias("key")
    return messages.select(
        key, F.col("payload").alias("value"), F.array(*headers).alias("headers")
    )


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://<servers>/<name>``, or a ``FolderTopic`` for any other path."""
    if uri.startswith("kafka://"):
        return KafkaTopic(spark, *uri.removeprefix("kafka://").rsplit("/", 1))
    return FolderTopic(spark, uri)
