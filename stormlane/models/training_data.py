"""Training data preparation for the ETA models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.functions import delivery
from stormlane.functions.columns import all_present, to_indicator, or_default
from stormlane.functions.conditions import is_under_water, segment
from stormlane.functions.statistics import varies

LABEL = "actual_duration_min"
SEGMENT_COLUMNS = ("service_type", "context_segment")
BASIC_FEATURES = (
    "shipping_km",
    "traffic_penalty",
    "flood_severity",
    "flood_peak_interaction",
    "is_peak_hour",
)
WIDE_FEATURES = (
    "shipping_km",
    "weight",
    "traffic_penalty",
    "avg_vehicle_speed_kmh",
    "active_delivery_vehicles",
    "has_flood",
    "flood_severity",
    "flood_peak_interaction",
    "is_peak_hour",
)
# Cutoff for time-based splits: orders created before this local time are the training set, the rest the test set.
TRAIN_CUTOFF = datetime(2024, 7, 1)


def is_before(cutoff: datetime) -> Column:
    return F.col("created_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def with_eta_features(features_df: DataFrame) -> DataFrame:
    """Return fast-service orders with the ETA model features. Only actual flooding counts; flood drills do not."""
    hour = F.col("order_hour")
    severity = F.col("flood_avg_severity")
    feature_exprs = delivery.build_eta_features(
        delivery.shipping_km(), hour, is_under_water(), severity
    )
    return features_df.where(delivery.is_fast_service()).withColumns(
        {
            **feature_exprs,
            "has_flood": to_indicator(is_under_water()),
            "context_segment": segment("training"),
        }
    )


def build_training_table(features_df: DataFrame) -> DataFrame:
    """Return fast-service orders delivered within a day, with their features and an SLA compliance flag."""
    return with_eta_features(
        features_df.where(F.col(LABEL) <= delivery.MAX_TRIP_DURATION_MIN)
    ).select(
        "order_id",
        "created_at",
        "service_type",
        LABEL,
        "shipping_km",
        "traffic_penalty",
        "is_peak_hour",
        "has_flood",
        "flood_severity",
        "flood_peak_interaction",
        "context_segment",
        to_indicator(delivery.meets_sla()).alias("sla_compliant"),
        "weight",
        "avg_vehicle_speed_kmh",
        "active_delivery_vehicles",
        "is_heavy_rain",
    )


def is_sla_compliant() -> Column:
    return F.col("sla_compliant") == 1


def usable_rows(
    training_df: DataFrame, feature_cols: Sequence[str] = BASIC_FEATURES
) -> DataFrame:
    """Filter the training table to SLA-compliant rows with no missing features."""
    return training_df.where(is_sla_compliant() & all_present(*feature_cols))


def compute_scaling_stats(
    training_df: DataFrame, feature_cols: Sequence[str] = BASIC_FEATURES
) -> DataFrame:
    """Compute each feature's mean, standard deviation and minimum and maximum z-scores per segment."""

    def summary_stats(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias("feature"),
            F.avg(value).alias("mean_value"),
            F.when(varies(value), F.stddev_samp(value))
            .otherwise(0.0)
            .alias("std_value"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )

    def z_score(name: str) -> Column:
        return or_default(
            F.try_divide(F.col(name) - F.col("mean_value"), "std_value"), 0.0
        )

    return (
        usable_rows(training_df, feature_cols)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.array(*map(summary_stats, feature_cols)).alias("inputs"),
        )
        .select(*SEGMENT_COLUMNS, "row_count", F.inline("inputs"))
        .select(
            *SEGMENT_COLUMNS,
            "feature",
            "row_count",
            "mean_value",
            "std_value",
            z_score("least").alias("min_scaled"),
            z_score("greatest").alias("max_scaled"),
        )
    )
