"""Export the ETA models as MLlib pipelines that any Spark job can load and apply without this library."""

from __future__ import annotations

import functools
import logging
import math

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScalerModel, VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlane.models.eta import EtaModels, SegmentModel
from stormlane.session import run_concurrently
from stormlane.sources.formats import from_records

log = logging.getLogger(__name__)

_VERIFICATION_SCHEMA = (
    "service_type string, context_segment string, model_name string, published boolean, feature_means array<double>, "
    "feature_stds array<double>, weights array<double>, scaled_intercept double, scored_rows bigint, "
    "skipped_rows bigint, avg_eta_min double"
)


def to_pipeline_model(spark: SparkSession, model: SegmentModel) -> PipelineModel:
    """Build a pipeline that maps unscaled feature columns to ``prediction``, skipping rows with a null feature.

    The stages are constructed in the JVM from the fitted parameters, so predictions match this library's exactly.
    The PySpark API can only create these stages by refitting.
    """
    jvm_ml = spark._jvm.org.apache.spark.ml
    name = model.name

    def to_java_vector(values: np.ndarray) -> object:
        java_array = spark.sparkContext._gateway.new_array(
            spark._jvm.double, len(values)
        )
        for i, value in enumerate(values.tolist()):
            java_array[i] = value
        return jvm_ml.linalg.DenseVector(java_array)

    means = np.array(model.input_means)
    weights = np.array(model.coefficients)
    stds = np.array(model.input_spreads) * math.sqrt(
        model.train_rows / max(1, model.train_rows - 1)
    )
    java_scaler = jvm_ml.feature.StandardScalerModel(
        f"{name}_scaler", to_java_vector(stds), to_java_vector(means)
    )
    intercept = float(model.intercept + weights @ means)
    java_regression = jvm_ml.regression.LinearRegressionModel(
        f"{name}_regression", to_java_vector(weights * stds), intercept
    )
    scaler = (
        StandardScalerModel(java_scaler).setInputCol("inputs").setOutputCol("features")
    )
    scaler.set(scaler.withMean, True)
    assembler = VectorAssembler(
        inputCols=list(model.inputs), outputCol="inputs", handleInvalid="skip"
    )
    return PipelineModel([assembler, scaler, LinearRegressionModel(java_regression)])


def publish(spark: SparkSession, models: EtaModels, model_dir: str) -> None:
    """Save each trained model to ``<model_dir>/<service>_<context>``, overwriting any existing model there."""

    def save_model(model: SegmentModel) -> None:
        if model.trained:
            to_pipeline_model(spark, model).write().overwrite().save(
                f"{model_dir}/{model.name}"
            )
        else:
            log.warning(
                "There is no model to publish for %s, which has %d rows.",
                model.name,
                model.row_count,
            )

    run_concurrently(
        spark, *(functools.partial(save_model, model) for model in models.segments)
    )


def verify_published_models(
    models: EtaModels, model_dir: str, training_df: DataFrame
) -> DataFrame:
    """Load each published model with MLlib and report its parameters and predictions on its segment's rows."""

    def verify_model(model: SegmentModel) -> dict:
        segment = {
            "service_type": model.service_type,
            "context_segment": model.context_segment,
        }
        record = {**segment, "model_name": model.name, "published": model.trained}
        if not model.trained:
            return record
        pipeline_model = PipelineModel.load(f"{model_dir}/{model.name}")
        segment_df = training_df.where(model.applies(F.col("context_segment")))
        _, scaler, regression = pipeline_model.stages
        scored_count, avg_eta = (
            pipeline_model.transform(segment_df)
            .agg(F.count("*"), F.avg("prediction"))
            .first()
        )
        return record | {
            "feature_means": scaler.mean.toArray().tolist(),
            "feature_stds": scaler.std.toArray().tolist(),
            "weights": regression.coefficients.toArray().tolist(),
            "scaled_intercept": regression.intercept,
            "scored_rows": scored_count,
            "skipped_rows": segment_df.count() - scored_count,
            "avg_eta_min": avg_eta,
        }

    spark = training_df.sparkSession
    records = run_concurrently(
        spark, *(functools.partial(verify_model, model) for model in models.segments)
    )
    return from_records(spark, records, _VERIFICATION_SCHEMA)
