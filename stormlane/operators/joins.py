"""Join helpers that broadcast based on measured table size and otherwise handle skew by isolating hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.functions.columns import all_of
from stormlane.scratch import MaterializedTable, get_broadcast_threshold, materialize

# Once this many of the most frequent keys are isolated, no remaining key accounts for more than 0.1% of the rows.
HOT_KEY_COUNT = 1000


def lookup(
    facts_df: DataFrame,
    table: DataFrame | MaterializedTable,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join facts to a lookup table that has at most a few rows per join key.

    A small table is broadcast to avoid shuffling the facts. Otherwise only the table's rows for the hot
    keys are broadcast and the remaining facts use a shuffle join. ``how`` is ``left``, ``inner``,
    ``semi`` or ``anti``.
    """
    keys = list(keys)
    table = (
        table if isinstance(table, MaterializedTable) else materialize(table, "lookup")
    )
    if table.fits_broadcast or facts_df.isStreaming:
        return facts_df.join(broadcast_if_small(table), keys, how)

    key_counts_df = (
        facts_df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .orderBy(F.desc("_rows"))
    )
    hot_keys_df = materialize(
        key_counts_df.limit(HOT_KEY_COUNT).select(*_alias_join_keys(keys)), "hot-keys"
    ).rows

    def filter_by_hot_keys(df: DataFrame, join_type: str) -> DataFrame:
        return df.join(
            F.broadcast(hot_keys_df), _null_safe_join_condition(keys), join_type
        )

    hot_table = materialize(filter_by_hot_keys(table.rows, "semi"), "hot-rows")
    # The hash table overhead is small for so few keys, so only the data size needs checking.
    can_broadcast = hot_table.bytes <= get_broadcast_threshold(
        hot_table.rows.sparkSession
    )
    hot_joined_df = filter_by_hot_keys(facts_df, "semi").join(
        F.broadcast(hot_table.rows) if can_broadcast else hot_table.rows, keys, how
    )
    return hot_joined_df.unionByName(
        filter_by_hot_keys(facts_df, "anti").join(table.rows, keys, how)
    )


def broadcast_if_small(table: MaterializedTable) -> DataFrame:
    return F.broadcast(table.rows) if table.fits_broadcast else table.rows


def join_null_safe(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join using null-safe equality. The caller must ensure that ``small_df`` is small enough to broadcast."""
    renamed_df = small_df.select(
        *_alias_join_keys(keys),
        *(name for name in small_df.columns if name not in keys),
    )
    return df.join(
        F.broadcast(renamed_df), _null_safe_join_condition(keys), "left"
    ).drop(*(f"_key_{key}" for key in keys))


def _alias_join_keys(keys: Sequence[str]) -> list[Column]:
    return [F.col(key).alias(f"_key_{key}") for key in keys]


def _null_safe_join_condition(keys: Sequence[str]) -> Column:
    return all_of(F.col(key).eqNullSafe(F.col(f"_key_{key}")) for key in keys)
