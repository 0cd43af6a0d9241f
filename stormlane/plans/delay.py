"""Impact of rain, floods and traffic on fast-service delivery delays. ``features`` is the order features table."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormlane.functions import statistics
from stormlane.functions.columns import case_when, alias_columns, or_default
from stormlane.functions.conditions import is_flooded, is_wet, rain_level, segment
from stormlane.functions.delivery import (
    has_plausible_duration,
    is_fast_service,
    is_late,
    is_peak,
    is_plausible_fast_trip,
    meets_sla,
)
from stormlane.functions.times import month_start
from stormlane.operators import subtotals
from stormlane.operators.correlations import pairwise_correlations
from stormlane.operators.ordered import exact_quantiles
from stormlane.plans.features import with_conditions
from stormlane.scratch import MaterializedTable

CORRELATED_MEASURES = (
    "prcp_mm",
    "flood_avg_severity",
    "traffic_congestion_index",
    "shipping_distance",
    "weight",
    "actual_duration_min",
    "delay_min",
)
# The z-score for a 95% confidence interval.
Z_95 = 1.96
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Label for a rolled-up dimension in a subtotal row.
ALL_LABEL = "all"


def _filter_known_delay(features: DataFrame) -> DataFrame:
    return features.where(is_fast_service() & F.col("delay_min").isNotNull())


def lateness_subtotals(features: DataFrame) -> DataFrame:
    """Pre-aggregate the features into a small input for ``rain_impact``, ``compound_risk`` and ``late_hotspots``."""
    fast_orders_df = features.where(is_fast_service())
    grouped = fast_orders_df.groupBy(
        "service_type", "rain_level", segment("risk").alias("risk_segment"), "is_late"
    )
    return subtotals.compute_subtotals(
        grouped,
        "delay_min",
        "prcp_mm",
        "traffic_congestion_index",
        "flood_avg_severity",
    )


def rain_impact(features: DataFrame) -> DataFrame:
    """Summarize lateness by service and rain level. A null delay counts as not late."""
    return (
        features.where(is_fast_service())
        .groupBy("service_type", "rain_level")
        .agg(
            subtotals.count(features).alias("total_orders"),
            subtotals.mean(features, "delay_min").alias("avg_delay_min"),
            subtotals.percent(features, is_late()).alias("late_rate_percentage"),
            subtotals.mean(features, "prcp_mm").alias("avg_actual_prcp"),
        )
    )


def compound_risk(features: DataFrame) -> DataFrame:
    """Compute the probability of late delivery under heavy rain, flooding, both or neither."""
    return (
        subtotals.with_group_key(
            features.where(is_fast_service()), "risk_segment", segment("risk")
        )
        .groupBy("risk_segment")
        .agg(
            subtotals.count(features).alias("order_volume"),
            subtotals.mean(features, "delay_min").alias("avg_delay_min"),
            subtotals.mean(features, "traffic_congestion_index").alias(
                "avg_traffic_index"
            ),
            subtotals.percent(features, is_late()).alias("late_probability_pct"),
        )
    )


def late_hotspots(features: DataFrame) -> DataFrame:
    """Count late orders by service and rain level, with the average flood severity in their creation hour."""
    return (
        features.where(is_fast_service() & is_late())
        .groupBy("service_type", "rain_level")
        .agg(
            subtotals.count(features).alias("late_order_count"),
            subtotals.mean(features, "flood_avg_severity").alias(
                "avg_flood_severity_at_delivery"
            ),
        )
    )


def compute_delay_distribution(features: DataFrame) -> DataFrame:
    """Compute moments and exact quantiles of the delay by service, heavy rain and flood status."""
    group_keys = ["service_type", "over_5mm", "has_flood"]
    delays_df = _filter_known_delay(features).withColumn(
        "over_5mm", or_default(is_wet(), False)
    )
    row_count = F.count("*")
    moments_df = delays_df.groupBy(*group_keys).agg(
        row_count.alias("order_count"),
        F.avg("delay_min").alias("mean_delay"),
        F.when(row_count > 1, F.var_samp("delay_min")).alias("delay_variance"),
        F.when(
            (row_count > 2) & statistics.varies("delay_min"), F.skewness("delay_min")
        ).alias("delay_skewness"),
    )
    quantiles_df = exact_quantiles(
        delays_df, group_keys, "delay_min", {"median_delay": 0.5, "p90_delay": 0.9}
    )
    return moments_df.join(quantiles_df, group_keys).select(
        *group_keys,
        "order_count",
        "mean_delay",
        "median_delay",
        "p90_delay",
        "delay_variance",
        "delay_skewness",
    )


def approximate_quantiles(features: DataFrame) -> DataFrame:
    """Estimate monthly delay and duration percentiles using sketches that are merged before the shuffle."""
    quantiles_df = (
        _filter_known_delay(features)
        .groupBy(
            month_start("created_at").alias("month_start"), "service_type", "has_flood"
        )
        .agg(
            F.count("*").alias("order_count"),
            F.percentile_approx("delay_min", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "delays"
            ),
            F.percentile_approx("actual_duration_min", 0.9, QUANTILE_ACCURACY).alias(
                "duration_p90"
            ),
        )
    )
    delay_columns = {
        f"delay_p{percentile}": F.col("delays")[i]
        for i, percentile in enumerate((50, 90, 99))
    }
    return quantiles_df.select(
        "month_start",
        "service_type",
        "has_flood",
        "order_count",
        *alias_columns(delay_columns),
        "duration_p90",
    )


def peak_hour_cube(features: DataFrame) -> DataFrame:
    """Summarize lateness by service, period, rain level and flood status, including all subtotals.

    Orders are pre-aggregated at the finest grain first, because the cube expands each input row sixteen times.
    """
    dimensions = {
        "service_type": F.col("service_type"),
        "period": F.when(is_peak("order_hour"), "peak").otherwise("off_peak"),
        "rain_level": F.col("rain_level"),
        "flood_state": F.when(is_flooded(), "flood").otherwise("dry"),
    }
    preaggregated_df = (
        features.where(is_fast_service() & F.col("created_at").isNotNull())
        .groupBy(*alias_columns(dimensions))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_late()).alias("late"),
            F.sum("delay_min").alias("delay"),
            F.count("delay_min").alias("known"),
        )
    )
    return (
        preaggregated_df.cube(*dimensions)
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("late").alias("late_count"),
            (100 * F.sum("late") / F.sum("orders")).alias("late_rate_pct"),
            F.try_divide(F.sum("delay"), F.sum("known")).alias("avg_delay_min"),
        )
        .where(F.col("order_count") > 0)
        .fillna(ALL_LABEL, list(dimensions))
    )


def normal_segment_value(column_name: str) -> Column:
    """Return the column's value in the service's ``NORMAL`` row. Expects one row per service and risk segment."""
    return F.max(F.when(F.col("risk_segment") == "NORMAL", F.col(column_name))).over(
        Window.partitionBy("service_type")
    )


def late_rate_intervals(features: DataFrame, z_score: float = Z_95) -> DataFrame:
    """Compute each risk segment's late rate and confidence interval, and compare it with the ``NORMAL`` interval."""
    lower, upper = statistics.wilson_interval("late_rate", "order_count", z_score)
    rates_df = (
        _filter_known_delay(features)
        .groupBy("service_type", segment("risk").alias("risk_segment"))
        .agg(
            F.count("*").alias("order_count"),
            statistics.fraction_where(is_late()).alias("late_rate"),
        )
        .withColumns({"lower_bound": lower, "upper_bound": upper})
    )
    normal_lower = normal_segment_value("lower_bound")
    normal_upper = normal_segment_value("upper_bound")
    comparison = case_when(
        [
            (F.col("lower_bound") > normal_upper, "higher"),
            (F.col("upper_bound") < normal_lower, "lower"),
        ],
        "unclear",
    )
    is_comparable = (F.col("risk_segment") != "NORMAL") & normal_lower.isNotNull()
    return rates_df.withColumn("versus_normal", F.when(is_comparable, comparison))


def monthly_trend(features: DataFrame) -> DataFrame:
    """Compute monthly late, flood and SLA rates, along with the late rate one month and one year earlier."""
    monthly_df = (
        features.where(is_fast_service() & F.col("created_at").isNotNull())
        .groupBy("service_type", month_start("created_at").alias("month_start"))
        .agg(
            F.count("*").alias("order_count"),
            statistics.percent_where(is_late()).alias("late_rate_pct"),
            statistics.percent_where(is_flooded()).alias("flooded_pct"),
            statistics.percent_where(meets_sla()).alias("sla_pct"),
        )
    )
    month_window = Window.partitionBy("service_type").orderBy(
        12 * F.year("month_start") + F.month("month_start")
    )

    def lag_late_rate(months: int) -> Column:
        return F.max("late_rate_pct").over(month_window.rangeBetween(-months, -months))

    return monthly_df.withColumns(
        {
            "prev_month_late_pct": lag_late_rate(1),
            "prev_year_late_pct": lag_late_rate(12),
        }
    )


def estimate_flood_effect(features: DataFrame) -> DataFrame:
    """Estimate the unadjusted and stratified effect of flooded hours on trip duration and late rate, per service.

    Flooding is confounded with rain and time of day, so the stratified estimate compares each flooded trip only with
    dry trips that share its hour of day, rain level and log2 distance bucket.
    """
    outcomes = {"extra_min": "actual_duration_min", "extra_late_rate": "is_late"}
    cohorts = {"flooded": is_flooded(), "dry": ~is_flooded()}
    outcome_sums = {
        f"{cohort}_{name}": F.sum(F.when(condition, F.col(outcome)))
        for (cohort, condition), (name, outcome) in itertools.product(
            cohorts.items(), outcomes.items()
        )
    }
    strata_df = (
        features.where(is_plausible_fast_trip())
        .groupBy(
            "service_type",
            "order_hour",
            "rain_level",
            F.rint(F.log2("shipping_distance")),
        )
        .agg(
            *(
                F.count_if(condition).alias(cohort)
                for cohort, condition in cohorts.items()
            ),
            *alias_columns(outcome_sums),
        )
    )
    matched_count = or_default(F.sum(F.when(F.col("dry") > 0, F.col("flooded"))), 0)

    def compute_unadjusted_effect(name: str) -> Column:
        flooded_mean, dry_mean = (
            F.try_divide(F.sum(f"{cohort}_{name}"), F.sum(cohort)) for cohort in cohorts
        )
        return (flooded_mean - dry_mean).alias(f"plain_{name}")

    def compute_stratified_effect(name: str) -> Column:
        counterfactual_sum = F.col("flooded") * F.try_divide(f"dry_{name}", "dry")
        return F.try_divide(
            F.sum(F.col(f"flooded_{name}") - counterfactual_sum), matched_count
        ).alias(name)

    return strata_df.groupBy("service_type").agg(
        F.sum("flooded").alias("flooded_orders"),
        matched_count.alias("compared_orders"),
        *map(compute_unadjusted_effect, outcomes),
        *map(compute_stratified_effect, outcomes),
    )


def compute_cancellation_rates(
    orders_df: DataFrame, hourly_conditions: MaterializedTable
) -> DataFrame:
    """Compute the cancellation rate of distinct orders by rain level and flood status, and its lift over dry hours."""
    is_cancelled = F.col("order_status").rlike(r"(?i)\A *cancelled *\z")
    deduplicated_df = (
        orders_df.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("hour_timestamp").alias("hour_timestamp"),
            F.bool_or(is_cancelled).alias("cancelled"),
        )
    )
    rates_df = (
        with_conditions(deduplicated_df, hourly_conditions)
        .groupBy(rain_level("prcp_mm").alias("rain_level"), "has_flood")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if("cancelled").alias("cancelled_count"),
            statistics.percent_where(F.col("cancelled")).alias("cancel_rate_pct"),
        )
    )
    is_dry = (F.col("rain_level") == "no_rain") & ~is_flooded()
    dry_rate = F.max(F.when(is_dry, F.col("cancel_rate_pct"))).over(
        Window.partitionBy()
    )
    return rates_df.withColumn("lift", F.try_divide("cancel_rate_pct", dry_rate))


def compute_correlations(
    features: DataFrame, measures: Sequence[str] = CORRELATED_MEASURES
) -> DataFrame:
    """Correlate each pair of measures over the plausible fast-service trips where both are non-null."""
    return pairwise_correlations(
        features.where(is_fast_service() & has_plausible_duration()), measures
    )
