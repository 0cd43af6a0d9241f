"""Predict the probability that a fast-service order will be late, using features available at order creation."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlane.functions import delivery
from stormlane.functions.columns import (
    clipped,
    to_indicator,
    alias_columns,
    or_default,
    positive,
    sum_columns,
)
from stormlane.functions.geo import (
    CITY_BBOX,
    RECEIVER_COORDS,
    SENDER_COORDS,
    endpoints_within_bbox,
    great_circle_m,
)
from stormlane.models.training_data import TRAIN_CUTOFF, is_before
from stormlane.scratch import materialize
from stormlane.session import run_concurrently
from stormlane.sources.tables import CommitLog

log = logging.getLogger(__name__)

# Keeps predicted probabilities strictly between 0 and 1.
MIN_PROBABILITY = 1e-6

_MAX_ITERATIONS = 10_000
_PASSTHROUGH_COLUMNS = ("order_id", "created_at", "service_type", "is_late")


def build_risk_features() -> dict[str, Column]:
    """Build non-null features, clipped to plausible ranges so that a single bad record cannot skew the fit."""
    # Fall back to the great-circle distance when the recorded distance is missing or shorter.
    great_circle_km = F.when(
        endpoints_within_bbox(CITY_BBOX),
        great_circle_m(SENDER_COORDS, RECEIVER_COORDS) / 1000,
    )
    km = clipped(
        or_default(F.greatest(positive(delivery.shipping_km()), great_circle_km), 5.0),
        0,
        60,
    )
    traffic = clipped(or_default("traffic_congestion_index", 5.0), 0, 10)
    return {
        "is_slower_service": to_indicator(
            F.col("service_type") == delivery.FAST_SERVICES[-1]
        ),
        "log_promised": F.log(
            clipped("expected_duration_min", 30, delivery.MAX_TRIP_DURATION_MIN)
        ),
        "km": km,
        "log_km": F.log1p(km),
        "log_weight": F.log1p(clipped(or_default("weight", 1.0), 0, 100)),
        "traffic": traffic,
        "traffic_squared": F.pow(traffic, 2),
        "log_rain": F.log1p(clipped(or_default("prcp_mm", 0.0), 0, 100)),
        "flooded": F.col("has_flood"),
        "log_depth": F.log1p(clipped("flood_avg_depth_cm", 0, 200)),
        "log_severity": F.log1p(clipped("flood_avg_severity", 0, 500)),
        "is_peak": to_indicator(delivery.is_peak("order_hour")),
    }


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``late_probability`` as a single column expression. Requires the ``build_risk_features`` columns."""
    assembler, regression = model.stages
    terms = zip(regression.coefficients.toArray().tolist(), assembler.getInputCols())
    log_odds = regression.intercept + sum_columns(
        weight * F.col(name) for weight, name in terms
    )
    probability = clipped(
        1 / (1 + F.exp(-log_odds)), MIN_PROBABILITY, 1 - MIN_PROBABILITY
    )
    return df.withColumn("late_probability", probability)


def save(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Commit the model as the latest version under ``path``."""
    commit_log = CommitLog(spark, path)
    with commit_log.folder.draft() as staging_dir:
        model.save(staging_dir.path)
        commit_log.add(staging_dir, "model")


def load(spark: SparkSession, path: str) -> PipelineModel:
    if version_dir := CommitLog(spark, path).latest():
        return PipelineModel.load(version_dir.path)
    raise FileNotFoundError(f"No late-risk model is saved in {path}; train it first.")


def train_and_predict(
    features_df: DataFrame, path: str, cutoff: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Fit and save a logistic regression on orders before ``cutoff``, then score the rest and log test metrics."""
    feature_exprs = build_risk_features()
    labeled_df = features_df.where(
        delivery.is_fast_service() & F.col("delay_min").isNotNull()
    )
    orders_df = materialize(
        labeled_df.select(*_PASSTHROUGH_COLUMNS, *alias_columns(feature_exprs)),
        "late-risk",
    ).rows
    train_df = orders_df.where(is_before(cutoff))
    test_df = orders_df.where(~is_before(cutoff))
    if train_df.isEmpty():
        log.warning("No orders before %s to learn the late risk from.", cutoff)
        return test_df.select(
            *_PASSTHROUGH_COLUMNS, F.lit(None).cast("double").alias("late_probability")
        )

    regression = LogisticRegression(
        labelCol="is_late",
        family="binomial",
        regParam=1e-4,
        maxIter=_MAX_ITERATIONS,
        tol=1e-5,
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
            regression,
        ]
    ).fit(train_df)
    if model.stages[-1].summary.totalIterations >= _MAX_ITERATIONS:
        log.warning(
            "The late-risk model did not converge in %d steps.", _MAX_ITERATIONS
        )

    def score_test_set() -> DataFrame:
        predictions = materialize(
            predict(model, test_df).select(*_PASSTHROUGH_COLUMNS, "late_probability"),
            "late-risks",
        ).rows
        log.info("Late risk on the later orders: %s", quality(predictions))
        return predictions

    return run_concurrently(
        orders_df.sparkSession,
        score_test_set,
        lambda: save(orders_df.sparkSession, model, path),
    )[0]


def quality(predictions: DataFrame) -> dict[str, float | None]:
    """Return the log loss and ROC AUC of the predictions."""
    probability = F.col("late_probability")
    true_class_probability = F.when(delivery.is_late(), probability).otherwise(
        1 - probability
    )
    log_loss = predictions.agg(F.avg(-F.log(true_class_probability))).first()[0]
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="late_probability", labelCol="is_late"
    )
    return {
        "log_loss": log_loss,
        "area_under_roc": None if log_loss is None else evaluator.evaluate(predictions),
    }
