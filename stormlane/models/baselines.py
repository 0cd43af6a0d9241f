"""Baselines for the segmented models: two global models, each trained on all services with outliers included."""

from __future__ import annotations

import logging

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlane.functions.columns import all_present, deterministic_random
from stormlane.functions.delivery import shipping_km
from stormlane.functions.statistics import root_mean_square
from stormlane.models.eta import BASIC_CONFIG
from stormlane.models.training_data import LABEL
from stormlane.scratch import materialize
from stormlane.session import run_concurrently

log = logging.getLogger(__name__)

FEATURE_COLUMNS = (
    "shipping_km",
    "weight",
    "prcp_mm",
    "traffic_congestion_index",
    "flood_avg_severity",
)
PREDICTION_COLUMNS = ("linear_min", "forest_min")


def compare_baselines(
    features_df: DataFrame, seed: int = BASIC_CONFIG.seed
) -> DataFrame:
    """Return linear regression and random forest predictions for each complete order, and log their test RMSE.

    The train/test split is keyed on the order ID, so duplicates of a test order cannot leak into training.
    """
    is_test = deterministic_random(seed, "order_id") < BASIC_CONFIG.test_share
    orders_df = materialize(
        features_df.withColumn("shipping_km", shipping_km())
        .where(all_present(LABEL, *FEATURE_COLUMNS))
        .select(
            "order_id", "created_at", *FEATURE_COLUMNS, LABEL, is_test.alias("is_test")
        ),
        "baseline-rows",
    ).rows
    min_duration, max_duration = (
        orders_df.where(~F.col("is_test")).agg(F.min(LABEL), F.max(LABEL)).first()
    )
    if min_duration is None:
        log.warning("No training rows for the baselines.")
        return orders_df.withColumns(
            dict.fromkeys(PREDICTION_COLUMNS, F.lit(None).cast("double"))
        )

    assembled_df = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(orders_df)
    train_df = assembled_df.where(~F.col("is_test")).select("features", LABEL)
    linear, forest = run_concurrently(
        orders_df.sparkSession,
        lambda: LinearRegression(labelCol=LABEL, predictionCol="linear_min").fit(
            train_df
        ),
        lambda: RandomForestRegressor(
            labelCol=LABEL, predictionCol="forest_min", seed=seed
        ).fit(train_df),
    )
    # A random forest averages training labels, so only floating-point error can push it outside their range.
    clamped = F.least(
        F.greatest("forest_min", F.lit(min_duration)), F.lit(max_duration)
    )
    scored_df = (
        forest.transform(linear.transform(assembled_df))
        .withColumn("forest_min", clamped)
        .drop("features")
    )
    predictions_df = materialize(scored_df, "baselines").rows
    log.info("Test RMSE in minutes: %s", compute_test_errors(predictions_df))
    return predictions_df


def compute_test_errors(predictions_df: DataFrame) -> dict[str, float | None]:
    rmse_exprs = (
        root_mean_square(F.col(name) - F.col(LABEL)).alias(name)
        for name in PREDICTION_COLUMNS
    )
    return predictions_df.where("is_test").agg(*rmse_exprs).first().asDict()
