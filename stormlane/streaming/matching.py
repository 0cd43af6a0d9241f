"""Time-based stream joins and buffering, with watermark-bounded state that does not skew under traffic spikes."""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.functions.columns import alias_columns, reusable
from stormlane.functions.times import MINUTE, to_micros, period_number, to_instant
from stormlane.streaming.messages import ALLOWED_LATENESS
from stormlane.streaming.service import Service

# Maximum event-time difference for two messages to match.
MATCH_WINDOW = 10 * MINUTE
SLOT = 10 * MINUTE


def format_interval(duration: timedelta) -> str:
    return f"{math.ceil(duration.total_seconds())} seconds"


def filter_with_watermark(
    service: Service,
    decoded: DataFrame,
    watermark_col: str,
    condition: Column,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return the rows matching ``condition``, with their event time as the watermarked column ``watermark_col``.

    Filtered-out rows still advance the watermark using their arrival time. This is safe because no future
    on-time event can precede that time by more than ``lateness``.
    """
    watermark_time = F.when(condition, F.col("event_time")).otherwise(
        F.col("received_at")
    )
    delay = format_interval(lateness + service.inbox.slack)
    return _filter_after_watermark(
        decoded.withColumn(watermark_col, to_instant(watermark_time)).withWatermark(
            watermark_col, delay
        ),
        watermark_col,
        condition,
    )


def _filter_after_watermark(
    df: DataFrame, watermark_col: str, condition: Column
) -> DataFrame:
    """Filter rows with a generator expression to prevent predicate pushdown.

    Spark would push a plain ``where`` below the watermark, so filtered-out rows would no longer advance it.
    """
    values = F.struct(*(name for name in df.columns if name != watermark_col))
    return df.select(watermark_col, F.inline(F.when(condition, F.array(values))))


def interval_join(
    large_df: DataFrame,
    small_df: DataFrame,
    time_cols: tuple[str, str],
    before: timedelta,
    after: timedelta,
    num_salts: int,
) -> DataFrame:
    """Join each ``large_df`` row at time ``t`` to the ``small_df`` rows in ``[t - before, t + after]``.

    ``time_cols`` names the watermarked column of each side. Stream-stream joins require an equality key, and a
    constant key would put all state in one task, so the join key is a time bucket plus a salt. ``large_df`` rows
    are salted by ``msg_id``, and each ``small_df`` row is replicated to all salts of the two buckets it can match.
    """
    large_time, small_time = (F.col(name) for name in time_cols)

    def time_bucket(timestamp: Column) -> Column:
        return F.floor(F.unix_seconds(timestamp) / (before + after).total_seconds())

    salted = large_df.withColumns(
        {
            "_period": time_bucket(large_time),
            "_salt": F.pmod(F.xxhash64("msg_id"), F.lit(num_salts)),
        }
    )
    replicated = small_df.withColumn(
        "_sparse_period",
        F.explode(
            F.sequence(
                time_bucket(small_time - after), time_bucket(small_time + before)
            )
        ),
    ).withColumn(
        "_sparse_salt",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_salts - 1))),
    )
    keys_match = (F.col("_period") == F.col("_sparse_period")) & (
        F.col("_salt") == F.col("_sparse_salt")
    )
    in_range = (small_time >= large_time - before) & (small_time <= large_time + after)
    return salted.join(replicated, keys_match & in_range).drop(
        "_period", "_salt", "_sparse_period", "_sparse_salt"
    )


@dataclass(frozen=True)
class BufferedFeed:
    """An input to ``buffer_by_slot``: a decoded feed, its row filter, the columns to select and each row's ``slots``."""

    decoded: DataFrame
    keep: Column
    columns: tuple[str, ...]
    slots: Column


@reusable
def slots_between(before: timedelta, after: timedelta) -> Column:
    """Return the numbers of the slots that overlap ``[event_time - before, event_time + after]``."""
    event_time = F.col("event_time")
    return F.sequence(
        period_number(event_time - before, SLOT),
        period_number(event_time + after, SLOT),
    )


def buffer_by_slot(
    feeds: Mapping[str, BufferedFeed],
    slack: timedelta,
    horizon: timedelta = MATCH_WINDOW,
) -> DataFrame:
    """Buffer rows until their time slot is complete, then emit the whole slot in one micro-batch.

    A row's slots may start up to ``horizon`` after its arrival and end up to ``MATCH_WINDOW`` before its event
    time. Each micro-batch therefore contains orders with all their related rows, and any batch plan can process it.

    A row is stored once per slot it belongs to. State is keyed by the entire row and holds no joined pairs, so hot
    locations and traffic spikes do not cause skew. Output rows include the feed name as ``kind``, the ``slot``,
    the event time as ``at`` and the number of identical rows as ``copies``.
    """
    # A slot's timestamp is its start minus ``horizon``, so it is never later than its rows' arrival times. Only
    # arrivals advance the watermark, which reaches that timestamp once no more on-time rows can arrive for the slot.
    delay = horizon + SLOT + MATCH_WINDOW + ALLOWED_LATENESS + slack
    slot = F.col("slot")
    watermark_time = F.coalesce(
        F.timestamp_micros(slot * to_micros(SLOT) - to_micros(horizon)),
        to_instant("received_at"),
    )

    def assign_slots(kind: str, feed: BufferedFeed) -> DataFrame:
        null_slot = F.array(F.lit(None).cast("long"))
        slots = F.when(feed.keep, F.concat(null_slot, feed.slots)).otherwise(null_slot)
        metadata_cols = {
            "clock": watermark_time,
            "slot": slot,
            "kind": F.lit(kind),
            "at": F.col("event_time"),
        }
        exploded = feed.decoded.withColumn("slot", F.explode(slots)).select(
            *alias_columns(metadata_cols), *feed.columns
        )
        return _filter_after_watermark(
            exploded.withWatermark("clock", format_interval(delay)),
            "clock",
            slot.isNotNull(),
        )

    union_by_name = functools.partial(DataFrame.unionByName, allowMissingColumns=True)
    combined = functools.reduce(
        union_by_name, itertools.starmap(assign_slots, feeds.items())
    )
    return (
        combined.groupBy(*combined.columns)
        .agg(F.count("*").alias("copies"))
        .drop("clock")
    )


def select_feed_rows(
    completed_slots: DataFrame, kind: str, feed: BufferedFeed
) -> DataFrame:
    return completed_slots.where(F.col("kind") == kind).select(
        "slot", "at", "copies", *feed.columns
    )
