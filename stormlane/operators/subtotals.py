"""Pre-aggregated sums and counts that can be rolled up into several coarser summaries without another scan.

The aggregate helpers accept either detail rows or their subtotals, so one summary definition works for both.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stormlane.functions import statistics
from stormlane.functions.columns import ColumnOrName, column

_ROW_COUNT_COLUMN = "_subtotal_rows"


def compute_subtotals(grouped: GroupedData, *measures: ColumnOrName) -> DataFrame:
    """Return each group's row count, plus the sum and non-null count of each measure."""
    sums = (
        F.sum(column(measure).cast("double")).alias(
            _subtotal_column_name("sum", measure)
        )
        for measure in measures
    )
    counts = (
        F.count(measure).alias(_subtotal_column_name("count", measure))
        for measure in measures
    )
    return grouped.agg(F.count("*").alias(_ROW_COUNT_COLUMN), *sums, *counts)


def with_group_key(df: DataFrame, name: str, key: Column) -> DataFrame:
    """Add a grouping column. Pre-aggregated input already has it and is returned unchanged."""
    return df if _is_preaggregated(df) else df.withColumn(name, key)


def count(df: DataFrame) -> Column:
    return F.sum(_ROW_COUNT_COLUMN) if _is_preaggregated(df) else F.count("*")


def percent(df: DataFrame, condition: Column) -> Column:
    """Return the percentage of rows matching ``condition``, which for subtotals may only reference grouping keys."""
    return statistics.percent_where(
        condition, F.col(_ROW_COUNT_COLUMN) if _is_preaggregated(df) else None
    )


def mean(df: DataFrame, measure: ColumnOrName) -> Column:
    """Return the mean of the non-null values, or null if there are none."""
    if _is_preaggregated(df):
        return F.try_divide(
            F.sum(_subtotal_column_name("sum", measure)),
            F.sum(_subtotal_column_name("count", measure)),
        )
    return F.avg(measure)


def _is_preaggregated(df: DataFrame) -> bool:
    return _ROW_COUNT_COLUMN in df.columns


def _subtotal_column_name(agg_name: str, measure: ColumnOrName) -> str:
    """Derive the name from the expression, so a measure that was not summed fails instead of giving a wrong mean."""
    return f"_{agg_name}_{measure if isinstance(measure, str) else hashlib.sha256(str(measure).encode()).hexdigest()[:16]}"
