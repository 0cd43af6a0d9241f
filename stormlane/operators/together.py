"""Process rows against a co-partitioned lookup table inside each task, using a single shuffle and no join."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stormlane.functions.columns import ColumnOrName

T = TypeVar("T")

# Rows with the same value in this column are sent to the same task.
TASK_COLUMN = "_task"


def cogroup_by_task(
    df: DataFrame,
    lookup_df: DataFrame,
    num_tasks: int,
    order_by: Sequence[ColumnOrName],
    build_state: Callable[[pa.RecordBatch], T],
    process_batch: Callable[[T, pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: StructType,
    derived_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Co-partition both tables by ``TASK_COLUMN`` and process ``df`` in batches against state built from ``lookup_df``.

    Only a task's lookup rows are held in memory. Rows of ``df`` are streamed in ``order_by`` order, whose first key
    must never be null. ``derived_columns`` are added after the sort, so they are neither shuffled nor sorted.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered, state = [], None
        for batch in batches:
            lookup_count = len(batch) - batch["_known"].null_count
            if state is None:
                buffered.append(batch["_known"][:lookup_count])
                if lookup_count == len(batch):
                    continue
                buffered, state = [], build_state(
                    pa.RecordBatch.from_struct_array(pa.concat_arrays(buffered))
                )
            yield from process_batch(state, batch[lookup_count:].drop_columns("_known"))

    sort_keys = [f"_order_{i}" for i in range(len(order_by))]
    packed_df = lookup_df.select(
        TASK_COLUMN, F.struct(*lookup_df.drop(TASK_COLUMN).columns).alias("_known")
    )
    union_df = (
        df.select("*", *order_by)
        .toDF(*df.columns, *sort_keys)
        .unionByName(packed_df, allowMissingColumns=True)
    )
    partitioned_df = union_df.repartitionById(
        num_tasks, F.pmod(TASK_COLUMN, F.lit(num_tasks)).cast("int")
    )
    # Lookup rows have null sort keys, so they sort first.
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).drop(
        TASK_COLUMN, *sort_keys
    )
    return sorted_df.withColumns(dict(derived_columns or {})).mapInArrow(
        process_partition, schema.toNullable()
    )
