"""Aggregation-based deduplication to one row per key.

A ranking window sends all rows of a key to one task; these functions partially aggregate them before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with nulls lowest. Other columns break ties deterministically."""
    other_columns = [
        name for name in df.columns if name not in {*key_columns, *order_by}
    ]
    latest_df = df.groupBy(*key_columns).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_newest")
    )
    return latest_df.select(*key_columns, "_newest.*").select(*df.columns)


def deduplicate_with_conflict_status(
    df: DataFrame, key_column: str, status_column: str
) -> DataFrame:
    """Return one row per non-null key, with status ``ok`` if its rows are equal, else ``conflict`` and null values."""
    values = F.struct(*(name for name in df.columns if name != key_column))
    min_values = F.min(values)
    all_equal = min_values == F.max(values)
    return (
        df.where(F.col(key_column).isNotNull())
        .groupBy(key_column)
        .agg(
            F.when(all_equal, "ok").otherwise("conflict").alias(status_column),
            F.when(all_equal, min_values).alias("_row"),
        )
        .select(key_column, status_column, "_row.*")
    )


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Collapse identical rows into one with a ``_copies`` count. Grouping by these rows again needs no shuffle.

    Duplicates are counted per input partition, so a very frequent row is still spread across many tasks.
    """
    hashed_df = df.select(
        F.xxhash64(*df.columns, F.spark_partition_id()).alias("_hash"), "*"
    ).repartition("_hash")
    return hashed_df.groupBy(*hashed_df.columns).agg(F.count("*").alias("_copies"))


def expand_duplicates(collapsed_df: DataFrame) -> DataFrame:
    """Restore the duplicate rows removed by ``collapse_duplicates``."""
    return collapsed_df.withColumn(
        "_copies", F.explode(F.sequence(F.lit(1), "_copies"))
    ).drop("_copies", "_hash")
