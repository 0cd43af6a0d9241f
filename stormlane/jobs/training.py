"""Train ETA models on the stored features and batch-score historical orders with the saved models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stormlane.functions.delivery import is_fast_service
from stormlane.jobs.processing import FEATURES
from stormlane.models import eta, portable
from stormlane.models.training_data import (
    BASIC_FEATURES,
    SEGMENT_COLUMNS,
    build_training_table,
)
from stormlane.scratch import materialize
from stormlane.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ETA_MODELS = "eta"
WIDE_ETA_MODELS = "eta_wide"
PORTABLE_MODELS = "eta_pipelines"
PREDICTIONS_TABLE = "eta_predictions"


def train_eta(
    out: Warehouse,
    recipe: eta.TrainingConfig = eta.BASIC_CONFIG,
    name: str = ETA_MODELS,
) -> eta.EtaModels:
    """Train the models on the stored features and save them, overwriting any existing models with the same name."""
    models = eta.train(build_training_table(out.read(FEATURES)), recipe)
    models.save(out.spark, out.model_path(name))
    return models


def train_wide_eta(out: Warehouse) -> eta.EtaModels:
    """Train the nine-feature models. They are saved separately because live orders lack some of those features."""
    return train_eta(out, eta.WIDE_CONFIG, WIDE_ETA_MODELS)


def publish_eta(out: Warehouse) -> DataFrame:
    """Publish the saved models as MLlib pipelines, reload them, and return verification results on the stored features."""
    models = eta.EtaModels.load(out.spark, out.model_path(ETA_MODELS))
    publish_path = out.model_path(PORTABLE_MODELS)
    portable.publish(out.spark, models, publish_path)
    inputs = materialize(
        build_training_table(out.read(FEATURES)).select(
            *SEGMENT_COLUMNS, *BASIC_FEATURES
        ),
        "model-inputs",
    ).rows
    return portable.verify_published_models(models, publish_path, inputs)


def score_history(out: Warehouse) -> DataFrame:
    """Write predictions for fast-service orders and log how many were skipped because of missing features."""
    models = eta.EtaModels.load(out.spark, out.model_path(ETA_MODELS))
    skipped_observation = Observation()
    orders = (
        out.read(FEATURES)
        .where(is_fast_service())
        .observe(skipped_observation, F.count_if(~eta.is_scorable()).alias("rows"))
    )
    predictions, _ = out.write(PREDICTIONS_TABLE, eta.score(orders, models))
    log.info(
        "Skipped %d orders for missing inputs.", skipped_observation.get.get("rows", 0)
    )
    return predictions
