"""Derive promised delivery times from predicted ETAs to meet a target on-time rate."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlane.functions.delivery import has_plausible_duration, promised_minutes
from stormlane.functions.statistics import fraction_where
from stormlane.models import eta
from stormlane.models.training_data import (
    TRAIN_CUTOFF,
    LABEL,
    SEGMENT_COLUMNS,
    is_before,
    build_training_table,
)
from stormlane.operators.joins import lookup
from stormlane.operators.ordered import exact_quantiles

TARGET_ON_TIME_RATE = 0.9


def compute_promise_margins(
    features_df: DataFrame,
    on_time_rate: float = TARGET_ON_TIME_RATE,
    cutoff: datetime = TRAIN_CUTOFF,
) -> DataFrame:
    """Compute each segment's margin in minutes to add to the ETA so that ``on_time_rate`` of orders arrive on time.

    Models and margins are fitted on orders before ``cutoff``. Later orders are used to compare the resulting
    promise's on-time rate and average duration with those of the service's fixed promise.
    """
    models = eta.train(build_training_table(features_df.where(is_before(cutoff))))
    trips_df = eta.with_predictions(features_df.where(has_plausible_duration()), models)
    trips_df = trips_df.withColumn("overrun", F.col(LABEL) - F.col("eta_min"))
    margins_df = exact_quantiles(
        trips_df.where(is_before(cutoff)),
        SEGMENT_COLUMNS,
        "overrun",
        {"margin_min": on_time_rate},
    )
    return (
        lookup(trips_df.where(~is_before(cutoff)), margins_df, SEGMENT_COLUMNS, "inner")
        .groupBy(*SEGMENT_COLUMNS, "margin_min")
        .agg(
            F.count("*").alias("later_orders"),
            F.avg(F.col("eta_min") + F.col("margin_min")).alias("avg_promise_min"),
            fraction_where(F.col("overrun") <= F.col("margin_min")).alias("kept_rate"),
            F.max(promised_minutes()).alias("fixed_promise_min"),
            fraction_where(F.col(LABEL) <= promised_minutes()).alias("fixed_kept_rate"),
        )
    )
