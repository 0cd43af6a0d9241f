"""Running aggregates, row numbers and exact quantiles over groups of any size.

A standard window function sorts an entire group in one task. Here the rows are range-partitioned into blocks, the
window is evaluated within each block, and the result is combined with a carry-over value from the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormlane.functions.columns import ColumnOrName, or_default
from stormlane.operators.joins import join_null_safe, lookup
from stormlane.scratch import MaterializedTable, materialize

_BLOCK_COLUMN = "_block"
# ``monotonically_increasing_id`` stores a row's position within its partition in this many low-order bits.
_POSITION_BITS = 33


@dataclass(frozen=True)
class OrderedBlocks:
    """Rows range-partitioned into consecutive blocks. ``order`` must be unique within each group."""

    blocks: DataFrame
    group: tuple[str, ...]
    order: tuple[ColumnOrName, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[ColumnOrName],
        group_cols: Sequence[str] = (),
    ) -> OrderedBlocks:
        # Range boundaries are sampled, so materialize the block IDs to keep them stable across evaluations.
        blocks_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
            _BLOCK_COLUMN, F.spark_partition_id()
        )
        return cls(
            materialize(blocks_df, "ordered").rows, tuple(group_cols), tuple(order_by)
        )

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop(_BLOCK_COLUMN)

    def running_sum(self, output_col: str, value: ColumnOrName) -> OrderedBlocks:
        """Add the cumulative sum of ``value`` within each group, including the current row."""
        return self._running(
            output_col,
            value,
            F.sum,
            Window.currentRow,
            lambda block_sum, carry: block_sum + or_default(carry, 0),
        )

    def running_max(
        self, output_col: str, value: ColumnOrName, include_current: bool = True
    ) -> OrderedBlocks:
        """Add the cumulative maximum of ``value`` within each group, including the current row by default."""
        return self._running(
            output_col,
            value,
            F.max,
            Window.currentRow if include_current else -1,
            F.greatest,
        )

    def _running(
        self,
        output_col: str,
        value: ColumnOrName,
        aggregate: Callable[[ColumnOrName], Column],
        frame_end: int,
        combine: Callable[[Column, Column], Column],
    ) -> OrderedBlocks:
        keys = [*self.group, _BLOCK_COLUMN]
        preceding_blocks_window = (
            Window.partitionBy(*self.group)
            .orderBy(_BLOCK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # At most one group spans each block boundary, so there are fewer carry-over values than blocks.
        carry_df = (
            self.blocks.groupBy(*keys)
            .agg(aggregate(value).alias("_total"))
            .select(
                *keys, aggregate("_total").over(preceding_blocks_window).alias("_carry")
            )
            .where(F.col("_carry").isNotNull())
        )
        block_window = (
            Window.partitionBy(*keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        running_value = combine(aggregate(value).over(block_window), F.col("_carry"))
        return replace(
            self,
            blocks=join_null_safe(self.blocks, carry_df, keys)
            .withColumn(output_col, running_value)
            .drop("_carry"),
        )


def materialize_with_positions(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> MaterializedTable:
    """Materialize the rows with IDs that increase in sort order, consecutive within a block but with gaps between blocks."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id()), "positioned"
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global row number that starts at 1 and has no gaps."""
    blocks_df = materialize_with_positions(df, order_by, output_col).rows.withColumn(
        _BLOCK_COLUMN, F.shiftright(output_col, _POSITION_BITS)
    )
    offsets_df = (
        blocks_df.groupBy(_BLOCK_COLUMN)
        .agg(F.count("*").alias("_size"), F.max(output_col).alias("_last"))
        .select(
            _BLOCK_COLUMN,
            (F.sum("_size").over(Window.orderBy(_BLOCK_COLUMN)) - F.col("_last")).alias(
                "_shift"
            ),
        )
    )
    # Safe to broadcast: there is one offset per block, and therefore per task.
    joined_df = blocks_df.join(F.broadcast(offsets_df), _BLOCK_COLUMN)
    return joined_df.select(
        *df.columns, (F.col(output_col) + F.col("_shift")).alias(output_col)
    )


def with_rank(df: DataFrame, score_col: str, output_col: str) -> DataFrame:
    """Add a global rank by descending score: 1 plus the number of rows with a higher score, so ties share a rank."""
    materialized = materialize(df, "ranked")
    df = materialized.rows
    if materialized.fits_broadcast:
        return df.withColumn(
            output_col, F.rank().over(Window.orderBy(F.desc(score_col)))
        )
    score_counts_df = df.groupBy(score_col).agg(F.count("*").alias("_ties"))
    cumulative_df = (
        OrderedBlocks.of(score_counts_df, [F.desc(score_col)])
        .running_sum("_so_far", "_ties")
        .rows
    )
    ranks_df = cumulative_df.select(
        score_col, (F.col("_so_far") - F.col("_ties") + 1).cast("int").alias(output_col)
    )
    return lookup(df, ranks_df, [score_col]).select(*df.columns, output_col)


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles of the non-null values per non-null group, interpolated at position ``q * (n - 1)``.

    Unlike Spark's ``percentile``, this does not buffer a group's values in a single task's memory.
    """
    value_counts_df = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    ordered_counts = OrderedBlocks.of(value_counts_df, [value_col], group_cols)
    group_sizes_df = ordered_counts.rows.groupBy(*group_cols).agg(
        F.sum("_copies").alias("_size")
    )
    cumulative_df = lookup(
        ordered_counts.running_sum("_end", "_copies").rows,
        group_sizes_df,
        group_cols,
        "inner",
    )

    def value_at(position: Column) -> Column:
        contains_position = (position >= F.col("_end") - F.col("_copies")) & (
            position < F.col("_end")
        )
        return F.max(F.when(contains_position, F.col(value_col)))

    def interpolate_quantile(q: float) -> Column:
        position = q * (F.col("_size") - 1)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return cumulative_df.groupBy(*group_cols).agg(
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items())
    )
