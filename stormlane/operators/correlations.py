"""Pairwise column correlations, computed in a single aggregation over long-format data."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlane.functions.columns import all_present, alias_columns
from stormlane.functions.statistics import correlation


def pairwise_correlations(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the Pearson ``correlation`` of each pair of measures and the ``pair_count`` of rows that have both.

    The correlation is null if either measure is constant over those rows. Each task pre-aggregates to one row per
    pair using co-moments around the running means, which is numerically stable for a large mean with small variance.
    """
    pairs = list(itertools.combinations(measures, 2))
    # Add an all-null row so that every pair appears in the output even when the input is empty.
    null_row_df = df.sparkSession.range(0, 1, 1, 1).select(
        *alias_columns(dict.fromkeys(measures, F.lit(None)))
    )
    pair_structs = (
        F.struct(
            *(F.col(name).cast("double").alias(side) for side, name in zip("ab", pair))
        )
        for pair in pairs
    )
    exploded_df = (
        df.select(*measures)
        .union(null_row_df)
        .select(F.posexplode(F.array(*pair_structs)))
        .select("pos", "col.*")
    )
    stats_df = exploded_df.groupBy("pos").agg(
        F.count_if(all_present("a", "b")).alias("pair_count"),
        correlation("a", "b").alias("correlation"),
    )
    name_cols = (
        F.get(F.lit(list(names)), "pos").alias(f"measure_{side}")
        for side, names in zip("ab", zip(*pairs))
    )
    return stats_df.select(*name_cols, "pair_count", "correlation")
