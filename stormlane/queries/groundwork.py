"""Helpers that build upstream job outputs in a scratch directory so that a query can run from raw tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from stormlane.jobs.processing import FEATURES
from stormlane.models import eta
from stormlane.models.training_data import build_training_table
from stormlane.plans.history import History
from stormlane.scratch import new_scratch_path
from stormlane.sources.warehouse import Warehouse


def build_feature_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse with the full feature table, in the same layout as the batch jobs write."""
    warehouse = Warehouse.temporary(spark)
    warehouse.write(FEATURES, History(spark, data_dir).features, by_period=True)
    return warehouse


def saved_eta_models(
    spark: SparkSession, data_dir: str, config: eta.TrainingConfig = eta.BASIC_CONFIG
) -> str:
    """Train the ETA models on historical orders, save them and return the output path."""
    path = new_scratch_path(spark, "models")
    eta.train(build_training_table(History(spark, data_dir).features), config).save(
        spark, path
    )
    return path
