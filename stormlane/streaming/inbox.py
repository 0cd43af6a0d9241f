"""Ingestion layer that keeps the watermarks of a service's input feeds reliable.

Spark's watermark follows the slowest feed and silently drops rows that fall behind it. The inbox counts and
quarantines such overdue messages before any query reads them, and writes heartbeats to idle feeds.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stormlane.functions.times import MINUTE, epoch_micros, from_epoch, to_micros
from stormlane.sources.files import StoragePath
from stormlane.sources.formats import read_parquet
from stormlane.sources.tables import AppendTable

log = logging.getLogger(__name__)

# Tolerance for out-of-order arrival within a feed, for example across its partitions.
ARRIVAL_SLACK = MINUTE
# A feed with no messages for this long is considered idle and no longer holds back the watermark.
IDLE_TIMEOUT = 5 * MINUTE


class Feed:
    """Stores one feed's accepted ``messages`` and its quarantined ``overdue`` messages.

    The first column of the schema must be the message ID (null for heartbeats) and the second the arrival time.
    """

    def __init__(
        self, base_dir: StoragePath, schema: StructType | str, slack: timedelta
    ):
        self.messages = AppendTable(base_dir.spark, f"{base_dir.path}/messages", schema)
        self.overdue = AppendTable(base_dir.spark, f"{base_dir.path}/overdue", schema)
        self.last_heard = time.monotonic()
        self._slack = to_micros(slack)
        self._lock = threading.Lock()
        # Restore the latest arrival time and the feed clock, which heartbeats also advance (both in epoch microseconds).
        commit_metadata = self.messages.commits.note()
        self.newest = commit_metadata.get("newest")
        self._clock = commit_metadata.get("clock")

    @property
    def arrival(self) -> Column:
        return epoch_micros(self.messages.schema.names[1])

    def admit(self, df: DataFrame, label: str, silent_until: int | None = None) -> None:
        """Ingest a batch. If given, ``silent_until`` declares that no more messages will arrive before that time."""
        self._admit(df, label, silent_until)

    def admit_draft(
        self, staging_dir: StoragePath, label: str, silent_until: int | None = None
    ) -> None:
        """Like ``admit``, for a batch already staged as Parquet. A missing directory is treated as an empty batch.

        The staged files are committed as is, unless they contain overdue messages, in which case the remaining
        messages are rewritten.
        """
        df = read_parquet(
            staging_dir.spark,
            [staging_dir.path] if staging_dir.exists() else [],
            self.messages.schema,
        )
        self._admit(df, label, silent_until, staging_dir)

    def _admit(
        self,
        df: DataFrame,
        label: str,
        silent_until: int | None,
        staging_dir: StoragePath | None = None,
    ) -> None:
        with self._lock:
            if self.messages.has(label):
                return
            is_overdue = self.arrival.isNull()
            if self._clock is not None:
                is_overdue |= self.arrival <= self._clock - self._slack
            should_quarantine = (
                is_overdue & F.col(self.messages.schema.names[0]).isNotNull()
            )
            latest_arrival, overdue_count, all_on_time = df.agg(
                F.max(self.arrival), F.count_if(should_quarantine), F.every(~is_overdue)
            ).first()
            latest_arrival = _max_timestamp(self.newest, latest_arrival)
            if overdue_count:
                self.overdue.append(df.where(should_quarantine), label)
                log.warning(
                    "%d messages came too far out of order; they are kept in %s.",
                    overdue_count,
                    self.overdue.path,
                )
            if staging_dir and all_on_time:
                self._publish(staging_dir, label, latest_arrival, silent_until)
            else:
                self._append(df.where(~is_overdue), label, latest_arrival, silent_until)
            self.last_heard = time.monotonic()

    def advance(self, target_micros: int) -> None:
        """Write a heartbeat at ``target_micros``, unless it would advance the feed clock by less than a minute."""
        with self._lock:
            if self._clock is None or target_micros - self._clock >= to_micros(MINUTE):
                self._append(self.messages.read([]), None, self.newest, target_micros)

    def _append(
        self,
        df: DataFrame,
        label: str | None,
        latest_arrival: int | None,
        heartbeat_micros: int | None,
    ) -> None:
        if heartbeat_micros is not None:
            df = self._with_heartbeat(df, heartbeat_micros)
        clock = _max_timestamp(self._clock, latest_arrival, heartbeat_micros)
        self.messages.append(df, label, {"newest": latest_arrival, "clock": clock})
        self.newest, self._clock = latest_arrival, clock

    def _publish(
        self,
        staging_dir: StoragePath,
        label: str,
        latest_arrival: int,
        heartbeat_micros: int | None,
    ) -> None:
        if heartbeat_micros is not None:
            self._with_heartbeat(self.messages.read([]), heartbeat_micros).write.mode(
                "append"
            ).parquet(staging_dir.path)
        clock = _max_timestamp(self._clock, latest_arrival, heartbeat_micros)
        self.messages.commits.add(
            staging_dir, label, {"newest": latest_arrival, "clock": clock}
        )
        self.newest, self._clock = latest_arrival, clock

    def _with_heartbeat(self, df: DataFrame, heartbeat_micros: int) -> DataFrame:
        arrival_time = from_epoch("MICROSECOND", F.lit(heartbeat_micros)).alias(
            self.messages.schema.names[1]
        )
        return df.unionByName(
            df.sparkSession.range(0, 1, 1, 1).select(arrival_time),
            allowMissingColumns=True,
        )


class Inbox:
    def __init__(
        self,
        base_dir: StoragePath,
        slack: timedelta = ARRIVAL_SLACK,
        idle_timeout: timedelta = IDLE_TIMEOUT,
    ):
        if slack < timedelta(seconds=1):
            raise ValueError(
                "The slack must be a second or more, or equal times of arrival would be out of order."
            )
        self.slack = slack
        self.feeds: dict[str, Feed] = {}
        self._folder = base_dir
        self._idle_timeout = idle_timeout

    def feed(self, name: str, schema: StructType | str) -> Feed:
        if name not in self.feeds:
            self.feeds[name] = Feed(self._folder / name, schema, self.slack)
        return self.feeds[name]

    def level(self) -> None:
        """Advance lagging feeds to the latest arrival time minus the idle timeout.

        Call this once all feeds have been fully consumed.
        """
        if (
            latest_arrival := _max_timestamp(
                *(feed.newest for feed in self.feeds.values())
            )
        ) is not None:
            for feed in self.feeds.values():
                feed.advance(latest_arrival - to_micros(self._idle_timeout))

    def keep_time(self, waiting_feeds: Collection[str]) -> None:
        """Advance any ``waiting_feeds`` that have timed out to the current stream time minus the idle timeout.

        Call this while the service is running. The current stream time is estimated as the latest arrival time
        on any feed plus the wall-clock time elapsed since.
        """
        idle_durations = {
            name: timedelta(seconds=time.monotonic() - feed.last_heard)
            for name, feed in self.feeds.items()
        }
        time_estimates = [
            feed.newest + to_micros(idle_durations[name])
            for name, feed in self.feeds.items()
            if feed.newest is not None
        ]
        for name in waiting_feeds:
            if time_estimates and idle_durations[name] >= self._idle_timeout:
                self.feeds[name].advance(
                    max(time_estimates) - to_micros(self._idle_timeout)
                )


def _max_timestamp(*timestamps: int | None) -> int | None:
    return max((ts for ts in timestamps if ts is not None), default=None)
