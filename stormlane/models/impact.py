"""Weather impact score: route difficulty due to rain, flooding and traffic, from 0 to 100.

Each factor is normalized to [0, 1] and weighted by its share of the combined slowdown, estimated from
historical trips while controlling for service type and distance.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.functions import delivery
from stormlane.functions.columns import (
    all_present,
    bucketize,
    clipped,
    alias_columns,
    or_default,
    sum_columns,
)
from stormlane.models.moments import Moments, moments_of

log = logging.getLogger(__name__)

# Each factor's source column and the value at which the factor saturates.
FACTOR_SCALES = {
    "rain": ("prcp_mm", 20.0),
    "flood": ("flood_avg_severity", 100.0),
    "traffic": ("traffic_congestion_index", 10.0),
}
# Upper bounds of the difficulty levels.
IMPACT_LEVEL_THRESHOLDS = {"low": 20.0, "moderate": 40.0, "high": 60.0}


@dataclass(frozen=True)
class Impact:
    """Each factor's log slowdown at its maximum (``effects``) and its mean, used to impute nulls (``usual``)."""

    effects: Mapping[str, float]
    usual: Mapping[str, float]

    @property
    def weights(self) -> dict[str, float]:
        """The effects normalized to sum to 1, or equal weights if all effects are zero."""
        total = sum(self.effects.values())
        return {
            name: effect / total if total else 1 / len(self.effects)
            for name, effect in self.effects.items()
        }


def _normalized_factors() -> dict[str, Column]:
    return {
        name: clipped(F.col(source_col) / max_value, 0, 1)
        for name, (source_col, max_value) in FACTOR_SCALES.items()
    }


def fit_impact_model(features_df: DataFrame) -> Impact:
    """Regress the log duration of plausible fast-service trips on the factors, controlling for service and distance."""
    factors = _normalized_factors()
    trips_df = (
        features_df.where(delivery.is_plausible_fast_trip())
        .select(
            "service_type",
            *alias_columns(factors),
            F.log1p(delivery.shipping_km()).alias("length"),
            F.log("actual_duration_min").alias("time"),
        )
        .where(all_present(*factors))
    )
    service_rows = (
        trips_df.groupBy("service_type")
        .agg(moments_of([*factors, "length"], "time"))
        .collect()
    )
    if not service_rows:
        return Impact(dict.fromkeys(factors, 0.0), dict.fromkeys(factors, 0.0))
    service_moments = (Moments.of(aggregate) for _, aggregate in sorted(service_rows))
    pooled = functools.reduce(
        functools.partial(Moments.merged, same_level=False), service_moments
    )
    _, effects = pooled.fit(never_negative=range(len(factors)))
    impact = Impact(
        dict(zip(factors, effects.tolist())), dict(zip(factors, pooled.means.tolist()))
    )
    log.info("Impact weights from %d trips: %s", pooled.rows, impact.weights)
    return impact


def compute_impact_scores(features_df: DataFrame, impact: Impact) -> DataFrame:
    """Return each order's factors, weights, impact score, difficulty level and expected extra time in percent."""
    imputed_factors = {
        f"{name}_factor": or_default(factor, impact.usual[name])
        for name, factor in _normalized_factors().items()
    }

    def weighted_sum(weights: Mapping[str, float]) -> Column:
        return sum_columns(
            weight * F.col(f"{name}_factor") for name, weight in weights.items()
        )

    score = clipped(100 * weighted_sum(impact.weights), 0, 100)
    return features_df.select(
        "order_id", "created_at", "service_type", *alias_columns(imputed_factors)
    ).withColumns(
        {
            **{
                f"{name}_weight": F.lit(weight)
                for name, weight in impact.weights.items()
            },
            "impact_score": score,
            "difficulty": bucketize(score, IMPACT_LEVEL_THRESHOLDS, "severe"),
            "extra_time_pct": 100 * F.expm1(weighted_sum(impact.effects)),
        }
    )
