"""Replay recorded feeds through a streaming service, for backfills and for testing changes on historical data."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlane.functions.times import DAY, to_micros
from stormlane.scratch import new_scratch_path
from stormlane.session import run_concurrently
from stormlane.sources.files import StoragePath
from stormlane.sources.formats import RawFolder, write_parquet
from stormlane.sources.schemas import RAW_TABLES, to_ddl
from stormlane.sources.tables import AppendTable
from stormlane.streaming.service import Service

# Target number of messages per core in a replay micro-batch, which bounds the streaming state size.
MESSAGES_PER_CORE = 250_000
# Send a final heartbeat this long after the last message so that the watermark flushes all buffered rows.
_FINAL_WATERMARK_ADVANCE = DAY
_MIN_PARTITION_ROWS = 10_000

# Replay checkpoints are temporary and have a single writer, so skip the concurrent-write and corruption safeguards.
_TEMP_CHECKPOINT_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# Delivers one batch to its feed. Takes the batch label and the ``silent_until`` time (see ``Feed.admit``).
_DeliveryCallback = Callable[[str, int | None], None]


class Replay:
    """Replays raw tables into the inbox of ``service`` in batches, ordered by arrival time.

    The service is restarted for each batch. ``portions`` sets the number of batches, which by default is derived
    from the total row count.
    """

    def __init__(self, raw: RawFolder, portions: int | None = None):
        self.raw = raw
        self.portions = portions
        self._spark = raw.spark
        self._cores = self._spark.sparkContext.defaultParallelism
        self._folder = new_scratch_path(self._spark, "replay")
        self.service = Service(
            self._spark, f"{self._folder}/service", salts=self._cores
        )

    def played(self, table_name: str) -> AppendTable:
        """Return the inbox table that receives the replayed messages of ``table_name``."""
        return self.service.inbox.feed(
            table_name, to_ddl(RAW_TABLES[table_name])
        ).messages

    def feed(self, table_name: str) -> DataFrame:
        return self.played(table_name).read_stream()

    def play(self) -> None:
        """Replay every table registered through ``feed`` to completion."""
        feeds = {
            table_name: feed
            for table_name, feed in self.service.inbox.feeds.items()
            if table_name in RAW_TABLES
        }
        source_dfs = {
            table_name: self.raw.read(table_name).withColumn("at", feed.arrival)
            for table_name, feed in feeds.items()
        }
        arrivals = functools.reduce(
            DataFrame.union, (df.select("at") for df in source_dfs.values())
        )
        row_count, latest_arrival = arrivals.agg(F.count("*"), F.max("at")).first()
        num_batches = self.portions or math.ceil(
            row_count / (MESSAGES_PER_CORE * self._cores)
        )
        quantiles = [i / num_batches for i in range(1, num_batches)]
        boundaries = (
            sorted(set(arrivals.agg(F.percentile_approx("at", quantiles)).first()[0]))
            if quantiles and row_count
            else []
        )
        num_partitions = min(
            self._cores, 1 + row_count // (len(boundaries) + 1) // _MIN_PARTITION_ROWS
        )

        callbacks = {
            table_name: self._cut(table_name, df, boundaries, num_partitions)
            for table_name, df in source_dfs.items()
        }
        for i in range(len(boundaries) + 1):
            silent_until = (
                (latest_arrival or 0) + to_micros(_FINAL_WATERMARK_ADVANCE)
                if i == len(boundaries)
                else None
            )
            tasks = (
                functools.partial(callbacks[table_name][i], f"portion{i}", silent_until)
                for table_name in feeds
            )
            run_concurrently(self._spark, *tasks)
            self.service.catch_up(
                {
                    "spark.sql.shuffle.partitions": num_partitions,
                    **_TEMP_CHECKPOINT_CONFIG,
                }
            )

    def _cut(
        self, table_name: str, df: DataFrame, boundaries: list[int], num_partitions: int
    ) -> list[_DeliveryCallback]:
        """Split ``df`` into batches at the arrival-time ``boundaries`` and return a delivery callback for each.

        Multiple batches are staged in a single partitioned write rather than filtered one by one. The feed commits
        the staged files directly, so each message is shuffled and written once regardless of the number of batches.
        """
        feed = self.service.inbox.feeds[table_name]
        if not boundaries:
            return [functools.partial(feed.admit, df.repartition(num_partitions))]
        batch_index = F.array_size(
            F.filter(
                F.lit(boundaries).cast("array<long>"),
                lambda boundary: boundary <= feed.arrival,
            )
        )
        range_partitioned = df.drop("at").repartitionByRange(
            (len(boundaries) + 1) * num_partitions, feed.arrival, df.columns[0]
        )
        staging_dir = StoragePath(self._spark, f"{self._folder}/portions/{table_name}")
        write_parquet(
            range_partitioned.withColumn("portion", batch_index),
            staging_dir.path,
            partition_by=["portion"],
        )
        return [
            functools.partial(feed.admit_draft, staging_dir / f"portion={i}")
            for i in range(len(boundaries) + 1)
        ]
