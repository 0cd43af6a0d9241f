"""Model training, evaluation and scoring queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlane.jobs import training
from stormlane.models import (
    backtest,
    baselines,
    drift,
    eta,
    impact,
    late_risk,
    promises,
    training_data,
)
from stormlane.plans.history import History
from stormlane.queries.groundwork import saved_eta_models, build_feature_warehouse
from stormlane.scratch import new_scratch_path
from stormlane.sources.formats import RawFolder
from stormlane.streaming.eta import is_scorable, build_live_features, with_local_hour
from stormlane.streaming.messages import decode_orders, is_ok


def _load_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_data.build_training_table(History(spark, data_dir).features)


def eta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table for the ETA models."""
    return _load_training_table(spark, data_dir)


def eta_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and spread per segment to reveal constant features and outliers."""
    return training_data.compute_scaling_stats(_load_training_table(spark, data_dir))


def train_eta_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a five-feature model per fast service and flood context, returning errors and coefficients."""
    models = training.train_eta(build_feature_warehouse(spark, data_dir))
    indexed_features = enumerate(eta.BASIC_CONFIG.inputs)
    coefficients = {
        f"coef_{name}": F.col("coefficients")[index] for index, name in indexed_features
    }
    return models.summary(spark).withColumns(coefficients).drop("coefficients")


def train_eta_nine_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a nine-feature model per fast service and context (normal, rainy or flooded)."""
    return eta.EtaModels.load(
        spark, saved_eta_models(spark, data_dir, eta.WIDE_CONFIG)
    ).summary(spark)


def score_eta_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each fast-service order's ETA with the saved model for its segment."""
    warehouse = build_feature_warehouse(spark, data_dir)
    training.train_eta(warehouse)
    return training.score_history(warehouse)


def publish_eta_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ETA models for use in any Spark job, and return the reloaded models' scaling, weights and predictions."""
    warehouse = build_feature_warehouse(spark, data_dir)
    training.train_eta(warehouse)
    return training.publish_eta(warehouse)


def eta_baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from unsegmented linear and random forest baseline models."""
    return baselines.compare_baselines(History(spark, data_dir).features)


def eta_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a monthly walk-forward backtest, comparing model error with that of the fixed delivery promise."""
    return backtest.monthly_backtest(_load_training_table(spark, data_dir))


def eta_promise_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin to add to predicted ETAs for a 90% on-time rate, and evaluate it on later orders."""
    return promises.compute_promise_margins(History(spark, data_dir).features)


def eta_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of live orders' distance and traffic features from the training data."""
    orders = decode_orders(RawFolder(spark, data_dir).read("order_messages")).where(
        is_ok() & is_scorable()
    )
    live_orders = with_local_hour(orders, "event_time").withColumns(
        build_live_features()
    )
    return drift.compute_input_drift(_load_training_table(spark, data_dir), live_orders)


def late_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier fast-service orders and predict the probability of late delivery for later ones."""
    return late_risk.train_and_predict(
        History(spark, data_dir).features, new_scratch_path(spark, "late-risk-model")
    )


def weather_impact_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order's route difficulty from rain, flooding and traffic, using weights fitted on historical trips."""
    features = History(spark, data_dir).features
    return impact.compute_impact_scores(features, impact.fit_impact_model(features))
