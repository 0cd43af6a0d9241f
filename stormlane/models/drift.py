"""Detect feature drift between live orders and the ETA models' training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.functions.columns import bucketize, to_indicator, sum_columns
from stormlane.functions.times import to_local
from stormlane.models.training_data import usable_rows
from stormlane.operators.joins import lookup

# Bin boundaries for each monitored feature.
BIN_EDGES = {"shipping_km": (1, 2, 4, 8, 16), "traffic_penalty": (4, 16, 36, 64, 100)}
# Conventional upper bounds for the population stability index (PSI).
PSI_THRESHOLDS = {"stable": 0.1, "shifting": 0.25}

_BIN_COUNT = 1 + max(map(len, BIN_EDGES.values()))
# Pseudocount added to every bin to avoid log(0) for empty bins.
_SMOOTHING = 0.5


def compute_input_drift(training_df: DataFrame, live_orders_df: DataFrame) -> DataFrame:
    """Compute the PSI of live orders against the training data, per local date, service and feature.

    ``live_orders_df`` must contain a UTC ``event_time`` and the model features.
    """
    join_keys = ["service_type", "input"]
    expected_df = _compute_bin_proportions(
        usable_rows(training_df), ["service_type"]
    ).select(*join_keys, F.col("shares").alias("expected"))
    dated_df = live_orders_df.withColumn(
        "order_date", to_local("event_time").cast("date")
    )
    joined_df = lookup(
        _compute_bin_proportions(dated_df, ["order_date", "service_type"]),
        expected_df,
        join_keys,
        "inner",
    )
    psi_terms = F.zip_with(
        "shares",
        "expected",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    psi_df = joined_df.select(
        "order_date", *join_keys, "order_count", psi.alias("stability_index")
    )
    return psi_df.withColumn(
        "verdict", bucketize("stability_index", PSI_THRESHOLDS, "drifted")
    )


def _compute_bin_proportions(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return the row count and smoothed bin proportions (``shares``) per group and ``input``."""
    bins = {
        name: sum_columns(to_indicator(F.col(name) >= edge) for edge in edges)
        for name, edges in BIN_EDGES.items()
    }
    binned_df = df.withColumns(bins).unpivot(group_cols, list(bins), "input", "bin")

    def bin_proportion(bin_index: int) -> Column:
        return (F.count_if(F.col("bin") == bin_index) + _SMOOTHING) / (
            F.count("*") + _SMOOTHING * _BIN_COUNT
        )

    proportions = F.array(*map(bin_proportion, range(_BIN_COUNT)))
    return binned_df.groupBy(*group_cols, "input").agg(
        F.count("*").alias("order_count"), proportions.alias("shares")
    )
