"""Aggregates over intervals of any length, without exploding them into individual steps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormlane.functions.columns import Aggregate, build_agg_columns, or_default
from stormlane.functions.times import HOUR, MINUTE, period_start
from stormlane.operators.joins import lookup
from stormlane.operators.ordered import OrderedBlocks
from stormlane.scratch import materialize


def aggregate_ranges(
    ranges_df: DataFrame, steps_df: DataFrame, measures: Mapping[str, Aggregate]
) -> DataFrame:
    """Aggregate the steps in each distinct integer range, from ``first`` to ``last`` inclusive.

    ``steps_df`` has a ``step`` number and the measures, whose aggregates must support re-aggregation (sum, min,
    max). As in a segment tree, steps are pre-aggregated into aligned blocks of size 1, 2, 4, ... Each range is
    covered by at most two blocks of each size, so its cost is logarithmic in its length.
    """
    start = F.col("first")
    end = F.col("last") + 1
    level = F.col("_level")
    ranges_df = materialize(
        ranges_df.select("first", "last").where(start < end).distinct(), "spans"
    ).rows
    max_length = ranges_df.agg(F.max(end - start)).first()[0] or 1
    exploded_levels = F.explode(
        F.sequence(F.lit(0), F.lit(max_length.bit_length() - 1))
    )
    agg_cols = build_agg_columns(measures)
    blocks_df = (
        steps_df.withColumn("_level", exploded_levels)
        .groupBy("_level", _shift_right(F.col("step"), level).alias("_block"))
        .agg(*agg_cols)
    )
    start_block = -_shift_right(-start, level)
    end_block = _shift_right(end, level)
    left_block = F.when(start_block % 2 != 0, start_block)
    right_block = F.when(end_block % 2 != 0, end_block - 1)
    covering_blocks_df = (
        ranges_df.withColumn("_level", exploded_levels)
        .where(start_block < end_block)
        .withColumn("_block", F.explode(F.array(left_block, right_block)))
    )
    return (
        lookup(covering_blocks_df, blocks_df, ["_level", "_block"], "inner")
        .groupBy("first", "last")
        .agg(*agg_cols)
    )


def _shift_right(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftright", value, num_bits)


def merge_overlapping_intervals(
    intervals_df: DataFrame, group_cols: list[str], measures: Mapping[str, Aggregate]
) -> DataFrame:
    """Merge overlapping or adjacent intervals (``started_at`` to ``ended_at``) within each group."""
    agg_cols = build_agg_columns({"ended_at": F.max, **measures})
    ordered_by_start = OrderedBlocks.of(
        intervals_df.groupBy(*group_cols, "started_at").agg(*agg_cols),
        ["started_at"],
        group_cols,
    )
    overlaps_previous = F.col("started_at") <= F.col("_covered_until")
    with_merged_start = ordered_by_start.running_max(
        "_covered_until", "ended_at", include_current=False
    ).running_max(
        "_opened_at", F.when(~or_default(overlaps_previous, False), F.col("started_at"))
    )
    return with_merged_start.rows.groupBy(
        *group_cols, F.col("_opened_at").alias("started_at")
    ).agg(*agg_cols)


def compute_hourly_deltas(
    intervals_df: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Compute changes in the number of active intervals for each ``hour_timestamp`` in which one starts or ends.

    Values are relative to the count just before the hour: ``at_start`` is the delta exactly on the hour, ``highest``
    is the peak after any event, and ``change`` is the net delta at the end of the hour. Events are rolled up by
    minute and then by hour, so no window sorts more than one minute's distinct timestamps.
    """
    boundary_events = F.array(
        *(
            F.struct(F.col(time_col).alias("at"), F.lit(delta).alias("by"))
            for time_col, delta in ((start_col, 1), (end_col, -1))
        )
    )
    events_by_time = (
        intervals_df.where(F.col(end_col) > F.col(start_col))
        .select(F.inline(boundary_events))
        .groupBy("at")
    )
    deltas_df = events_by_time.agg(
        *(F.sum("by").alias(name) for name in ("change", "highest", "at_start"))
    )
    for granularity in (MINUTE, HOUR):
        prior_change = F.sum("change").over(
            Window.partitionBy("_period").orderBy("at")
        ) - F.col("change")
        deltas_df = (
            deltas_df.withColumn("_period", period_start("at", granularity))
            .withColumn("highest", prior_change + F.col("highest"))
            .groupBy("_period")
            .agg(
                F.sum("change").alias("change"),
                F.max("highest").alias("highest"),
                F.sum(
                    F.when(
                        F.col("at") == F.col("_period"), F.col("at_start")
                    ).otherwise(0)
                ).alias("at_start"),
            )
            .withColumnRenamed("_period", "at")
        )
    return deltas_df.withColumnRenamed("at", "hour_timestamp")
