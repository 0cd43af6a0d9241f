"""Monthly walk-forward backtest of the ETA models against the static promised delivery time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stormlane.functions.delivery import promised_minutes
from stormlane.functions.statistics import root_mean_square
from stormlane.functions.times import month_start
from stormlane.models.eta import BASIC_CONFIG, TrainingConfig
from stormlane.models.moments import Moments, moments_of
from stormlane.models.training_data import LABEL, SEGMENT_COLUMNS, usable_rows
from stormlane.sources.formats import from_records

_SCHEMA = (
    "service_type string, context_segment string, month_start date, train_rows long, test_rows long, "
    "static_rmse double, model_rmse double"
)


def monthly_backtest(
    features_df: DataFrame, config: TrainingConfig = BASIC_CONFIG
) -> DataFrame:
    """Return, per segment and month, the RMSE of the static baseline and of a model trained on all earlier months.

    Orders are scanned once and aggregated into four rows of moments per month, from which all fits and errors are
    computed.
    """
    monthly_stats_df = (
        usable_rows(features_df, config.inputs)
        .groupBy(*SEGMENT_COLUMNS, month_start("created_at").alias("month_start"))
        .agg(
            root_mean_square(promised_minutes() - F.col(LABEL)).alias("static_rmse"),
            moments_of(config.inputs, LABEL).alias("moments"),
        )
    )
    sorted_stats = sorted(monthly_stats_df.collect(), key=lambda row: row.month_start)
    return from_records(
        features_df.sparkSession, _walk_forward(sorted_stats, config), _SCHEMA
    )


def _walk_forward(
    monthly_stats: Iterable[Row], config: TrainingConfig
) -> Iterator[dict]:
    moments_by_segment: dict[tuple[str, str], Moments] = {}
    for row in monthly_stats:
        segment = (row.service_type, row.context_segment)
        test_moments = Moments.of(row.moments)
        train_moments = moments_by_segment.get(segment)
        if train_moments and train_moments.rows >= config.fewest_rows:
            model_rmse = test_moments.rmse(
                *train_moments.fit(config.strength, config.l1_share)
            )
            yield {
                **row.asDict(),
                "train_rows": train_moments.rows,
                "test_rows": test_moments.rows,
                "model_rmse": model_rmse,
            }
        moments_by_segment[segment] = (
            train_moments.merged(test_moments) if train_moments else test_moments
        )
