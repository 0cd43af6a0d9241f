"""ETA models: one elastic net regression of delivery duration per fast service and context.

A single aggregation over the orders is enough to train and evaluate every segment's model. Coefficients are stored
in the original feature units, so any number of models can score a table or stream in one column expression.
"""

from __future__ import annotations

import itertools
import json
import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlane.functions.columns import (
    all_present,
    case_when,
    deterministic_random,
    sum_columns,
    with_expensive_columns,
)
from stormlane.functions.conditions import segment
from stormlane.functions.delivery import FAST_SERVICES
from stormlane.models.moments import Moments, moments_of
from stormlane.models.training_data import (
    BASIC_FEATURES,
    LABEL,
    SEGMENT_COLUMNS,
    WIDE_FEATURES,
    is_sla_compliant,
    with_eta_features,
)
from stormlane.sources.formats import from_records
from stormlane.sources.tables import CommitLog

log = logging.getLogger(__name__)

NORMAL = "normal"
RAIN = "rain_only"
FLOOD = "flood_only"

_SUMMARY_SCHEMA = (
    "service_type string, context_segment string, row_count long, usable_rows long, trained boolean, "
    "train_rows long, test_rows long, test_rmse double, intercept double, coefficients array<double>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Features and hyperparameters for training. About ``test_share`` of the rows form each model's test set.

    If ``rain_models`` is set, separate models are trained for rainy hours without flooding.
    """

    inputs: Sequence[str] = BASIC_FEATURES
    rain_models: bool = False
    fewest_rows: int = 50
    test_share: float = 0.2
    seed: int = 42
    strength: float = 0.1
    l1_share: float = 0.5

    @property
    def contexts(self) -> tuple[str, ...]:
        return (NORMAL, RAIN, FLOOD) if self.rain_models else (NORMAL, FLOOD)


BASIC_CONFIG = TrainingConfig()
WIDE_CONFIG = TrainingConfig(WIDE_FEATURES, rain_models=True)


@dataclass(frozen=True)
class SegmentModel:
    """One segment's model and feature scaling statistics. ``trained`` is false if the segment was skipped."""

    service_type: str
    context_segment: str
    inputs: Sequence[str]
    row_count: int = 0
    usable_rows: int = 0
    trained: bool = False
    train_rows: int | None = None
    test_rows: int | None = None
    test_rmse: float | None = None
    intercept: float | None = None
    coefficients: Sequence[float] | None = None
    input_means: Sequence[float] | None = None
    input_spreads: Sequence[float] | None = None

    @property
    def name(self) -> str:
        return f"{self.service_type}_{self.context_segment}"

    def applies(self, context: Column) -> Column:
        return (F.col("service_type") == self.service_type) & context.isin(
            self.context_segment
        )

    def minutes(self, feature_overrides: Mapping[str, Column]) -> Column:
        values = (feature_overrides.get(name, F.col(name)) for name in self.inputs)
        return self.intercept + sum_columns(
            weight * value for weight, value in zip(self.coefficients, values)
        )


@dataclass(frozen=True)
class EtaModels:
    """The models for all segments, including skipped ones."""

    segments: Sequence[SegmentModel]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EtaModels:
        version_dir = CommitLog(spark, path).latest()
        if version_dir is None:
            raise FileNotFoundError(
                f"No arrival-time models are saved in {path}; train them first."
            )
        return cls(
            [
                SegmentModel(**json.loads((version_dir / name).read_text()))
                for name in version_dir.children()
            ]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Replace all saved models atomically, so readers never load a mix of old and new versions."""
        commit_log = CommitLog(spark, path)
        with commit_log.folder.draft() as staging_dir:
            for model in self.segments:
                (staging_dir / f"{model.name}.json").write_text(
                    json.dumps(asdict(model))
                )
            commit_log.add(staging_dir, "models")

    @property
    def trained(self) -> list[SegmentModel]:
        return [model for model in self.segments if model.trained]

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per segment with its row counts, test RMSE and coefficients."""
        return from_records(spark, map(asdict, self.segments), _SUMMARY_SCHEMA)

    def is_trained(self, context: Column) -> Column:
        """Return whether a trained model exists for the row's service and the given context."""
        return case_when(
            ((model.applies(context), True) for model in self.trained), False
        )

    def predict(
        self, context: Column, feature_overrides: Mapping[str, Column] | None = None
    ) -> Column:
        """Predict the duration in minutes for the row's service and the given context, or null if no model exists.

        Features are read from the columns of the same name unless supplied in ``feature_overrides``.
        """
        cases = (
            (model.applies(context), model.minutes(feature_overrides or {}))
            for model in self.trained
        )
        return case_when(cases).cast("double")


def train(training_df: DataFrame, config: TrainingConfig = BASIC_CONFIG) -> EtaModels:
    """Train and evaluate a model for each segment of the training table that has enough rows."""
    moments_df = (
        with_train_test_split(training_df, config)
        .groupBy(*SEGMENT_COLUMNS, "is_test")
        .agg(moments_of(config.inputs, LABEL))
    )
    splits_by_segment = defaultdict(dict)
    for service_type, context, is_test, moments in moments_df.collect():
        splits_by_segment[service_type, context][is_test] = moments
    segments = itertools.product(FAST_SERVICES, config.contexts)
    return EtaModels(
        [_fit_segment(*key, splits_by_segment[key], config) for key in sorted(segments)]
    )


def with_train_test_split(training_df: DataFrame, config: TrainingConfig) -> DataFrame:
    """Return the SLA-compliant rows with an ``is_test`` flag, which is null if any feature is missing.

    The split depends only on the seed and the row's own values, not on other rows, statistics or partitioning.
    Duplicate rows therefore land in the same split and cannot leak from the training set into the test set.
    """
    compliant_df = training_df.where(is_sla_compliant())
    if config.rain_models:
        compliant_df = compliant_df.withColumn("context_segment", segment("three_way"))
    # Cast to float to drop the low-order bits of the hourly mean severity, which depend on summation order.
    random_value = deterministic_random(
        config.seed, *(F.col(name).cast("float") for name in (LABEL, *config.inputs))
    )
    return compliant_df.withColumn(
        "is_test", F.when(all_present(*config.inputs), random_value < config.test_share)
    )


def _fit_segment(
    service_type: str,
    context: str,
    splits: Mapping[bool | None, Mapping],
    config: TrainingConfig,
) -> SegmentModel:
    usable_splits = [
        Moments.of(splits[is_test]) for is_test in (False, True) if is_test in splits
    ]
    row_count = sum(split["rows"] for split in splits.values())
    usable_rows = sum(split.rows for split in usable_splits)
    untrained_model = SegmentModel(
        service_type, context, list(config.inputs), row_count, usable_rows
    )
    if row_count < config.fewest_rows or not usable_splits:
        log.warning(
            "Skipped %s %s: %d rows, %d of them usable.",
            service_type,
            context,
            row_count,
            usable_rows,
        )
        return untrained_model

    # If all rows fall into one split, train on that split and skip evaluation.
    train_moments, test_moments = [*usable_splits, None][:2]
    intercept, weights = train_moments.fit(config.strength, config.l1_share)
    test_rmse = test_moments.rmse(intercept, weights) if test_moments else None
    log.info("%s %s: test RMSE %s minutes.", service_type, context, test_rmse)
    return replace(
        untrained_model,
        trained=True,
        train_rows=train_moments.rows,
        test_rows=usable_rows - train_moments.rows,
        test_rmse=test_rmse,
        intercept=intercept,
        coefficients=weights.tolist(),
        input_means=train_moments.means[:-1].tolist(),
        input_spreads=train_moments.spreads[:-1].tolist(),
    )


def is_scorable() -> Column:
    return all_present("created_at", "shipping_distance", "traffic_congestion_index")


def with_predictions(features_df: DataFrame, models: EtaModels) -> DataFrame:
    """Return scorable fast-service orders with ``eta_min`` from their context's model, falling back to the normal one."""
    candidate_contexts = (F.col("context_segment"), F.lit(NORMAL))
    model_segment = case_when(
        (models.is_trained(context), context) for context in candidate_contexts
    )
    orders_df = with_expensive_columns(
        with_eta_features(features_df.where(is_scorable())), model_segment=model_segment
    )
    return orders_df.withColumn("eta_min", models.predict(F.col("model_segment")))


def score(features_df: DataFrame, models: EtaModels) -> DataFrame:
    """Return each order's predicted ETA with the model segment and features used."""
    output_cols = (
        "order_id",
        "created_at",
        *SEGMENT_COLUMNS,
        "model_segment",
        *BASIC_FEATURES,
        "eta_min",
    )
    return with_predictions(features_df, models).select(*output_cols)
