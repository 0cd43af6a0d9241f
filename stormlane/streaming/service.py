"""A set of streaming queries that start, stop and resume together."""

from __future__ import annotations

import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stormlane.scratch import short_lived, materialize
from stormlane.session import overridden, get_shuffle_partitions
from stormlane.sources.files import StoragePath
from stormlane.sources.tables import AppendTable, KeyedTable
from stormlane.streaming.inbox import ARRIVAL_SLACK, IDLE_TIMEOUT, Inbox

log = logging.getLogger(__name__)

# Takes a micro-batch and an idempotency key that stays the same when the batch is retried after a failure.
BatchHandler = Callable[[DataFrame, str], None]

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
# Some services keep state for every order, so default to on-disk state unless the session overrides it.
_ROCKSDB_STATE_CONFIG = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 1.0


@dataclass(frozen=True)
class Step:
    name: str
    rows: DataFrame
    sink: BatchHandler
    output_mode: str = "append"
    waits_for_watermark: bool = False
    # True for ingestion steps, which populate a feed that other steps read and therefore run first in catch_up().
    takes_in: bool = False


class Service:
    """Manage streaming queries whose checkpoints and tables share one base directory.

    Restarting on the same directory resumes from its checkpoints.

    Joins salt each time bucket across ``salts`` keys, which defaults to the number of shuffle partitions.
    ``slack`` and ``idle_timeout`` configure the ``inbox``. ``chores`` holds callbacks that poll non-streaming sources.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        salts: int | None = None,
        slack: timedelta = ARRIVAL_SLACK,
        idle_timeout: timedelta = IDLE_TIMEOUT,
    ):
        self.spark = spark
        self.folder = StoragePath(spark, base_dir)
        self.steps: dict[str, Step] = {}
        self.chores: list[Callable[[], None]] = []
        self.inbox = Inbox(self.folder / "inbox", slack, idle_timeout)
        self.identity = self._remembered("identity", uuid.uuid4().hex[:12])
        self.salts = int(
            self._remembered("salts", salts or get_shuffle_partitions(spark))
        )

    def _remembered(self, name: str, initial_value: object) -> str:
        """Return a value persisted on first start. Checkpoints depend on it, so it must not change across restarts."""
        checkpoint_dir = self.folder / "checkpoints"
        metadata_file = checkpoint_dir / name
        if not metadata_file.exists():
            with checkpoint_dir.draft() as temp_file:
                temp_file.write_text(str(initial_value))
                metadata_file.publish(temp_file)
        return metadata_file.read_text()

    def path(self, name: str) -> str:
        return f"{self.folder.path}/{name}"

    def table(self, name: str, schema: StructType | str) -> AppendTable:
        return AppendTable(self.spark, self.path(name), schema)

    def keyed_table(
        self, name: str, schema: StructType | str, key_cols: Sequence[str], **options
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, key_cols, **options)

    def receive(self, name: str, messages_df: DataFrame) -> DataFrame:
        """Ingest a message stream through the inbox. Use this for every feed that advances a watermark."""
        feed = self.inbox.feed(name, messages_df.schema)
        self._add(Step(f"{name}_inbox", messages_df, feed.admit, takes_in=True))
        return feed.messages.read_stream()

    def write(
        self,
        name: str,
        df: DataFrame,
        sink: BatchHandler,
        output_mode: str = "append",
        waits_for_watermark: bool = False,
    ) -> None:
        """Register a query whose ``sink`` evaluates each micro-batch once and in full, as table and topic sinks do."""
        self._add(Step(name, df, sink, output_mode, waits_for_watermark))

    def process(
        self,
        name: str,
        df: DataFrame,
        handler: BatchHandler,
        waits_for_watermark: bool = False,
        takes_in: bool = False,
    ) -> None:
        """Register a query that materializes each micro-batch, so ``handler`` can run arbitrary batch plans on it.

        Set ``waits_for_watermark`` if the query can emit output even when there is no new input.
        """

        def sink(batch_df: DataFrame, idempotency_key: str) -> None:
            materialized = materialize(batch_df, name, read_by=self.spark)
            if materialized.count:
                handler(materialized.rows, idempotency_key)

        self._add(
            Step(
                name,
                df,
                sink,
                waits_for_watermark=waits_for_watermark,
                takes_in=takes_in,
            )
        )

    def _add(self, step: Step) -> None:
        if step.name in self.steps:
            raise ValueError(f"The service has a step named {step.name} already.")
        self.steps[step.name] = step

    def catch_up(self, conf: Mapping[str, object] | None = None) -> None:
        """Process all available data one step at a time, then return. ``conf`` applies only to the queries."""

        def run_to_completion(steps: Iterable[Step]) -> None:
            for step in steps:
                self._start(step, {"availableNow": True}, conf or {}).awaitTermination()

        self._do_chores()
        run_to_completion(step for step in self.steps.values() if step.takes_in)
        self.inbox.level()
        run_to_completion(step for step in self.steps.values() if not step.takes_in)

    def run(
        self, stop_event: threading.Event, trigger_interval: str = "10 seconds"
    ) -> None:
        """Run all steps until ``stop_event`` is set. If a query fails, stop all queries and raise its exception."""
        queries: dict[str, StreamingQuery] = {}
        next_poll_time = time.monotonic()

        def is_idle(feed: str) -> bool:
            query = queries.get(f"{feed}_inbox")
            return query is None or not (
                query.status["isTriggerActive"] and query.status["isDataAvailable"]
            )

        try:
            for step in self.steps.values():
                queries[step.name] = self._start(
                    step, {"processingTime": trigger_interval}, {}
                )
            while all(
                query.isActive for query in queries.values()
            ) and not stop_event.wait(_POLL_SECONDS):
                if time.monotonic() >= next_poll_time:
                    next_poll_time = (
                        time.monotonic()
                        + pd.Timedelta(trigger_interval).total_seconds()
                    )
                    self._do_chores()
                self.inbox.keep_time(
                    [feed for feed in self.inbox.feeds if is_idle(feed)]
                )
            failures = [
                failure for query in queries.values() if (failure := query.exception())
            ]
        finally:
            for query in queries.values():
                query.stop()
        if failures:
            raise failures[0]

    def _do_chores(self) -> None:
        for callback in self.chores:
            callback()

    def _start(
        self, step: Step, trigger: Mapping[str, object], conf: Mapping[str, object]
    ) -> StreamingQuery:
        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived(self.spark):
                step.sink(batch_df, f"{self.identity}.{step.name}.{batch_id}")
            log.info("Step %s finished batch %d.", step.name, batch_id)

        writer = (
            step.rows.writeStream.outputMode(step.output_mode)
            .foreachBatch(run_batch)
            .trigger(**trigger)
        )
        defaults = {
            name: self.spark.conf.get(name, value)
            for name, value in _ROCKSDB_STATE_CONFIG.items()
        }
        defaults["spark.sql.streaming.noDataMicroBatches.enabled"] = (
            step.waits_for_watermark
        )
        # A query copies the session config when it starts, so a temporary override is enough.
        with overridden(self.spark, {**defaults, **conf}):
            return writer.option(
                "checkpointLocation", self.path(f"checkpoints/{step.name}")
            ).start()
