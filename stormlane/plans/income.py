"""Impact of rain and floods on driver income, and simulations of incentives to offset it.

An order's fee is the mean fee of its hour. ``features`` is the table of order features.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from stormlane.functions import delivery
from stormlane.functions.columns import to_indicator, or_default, positive, map_values
from stormlane.functions.conditions import is_flooded, is_wet, segment
from stormlane.functions.delivery import per_minute
from stormlane.functions.statistics import fraction_where
from stormlane.operators import subtotals
from stormlane.plans.delay import normal_segment_value
from stormlane.plans.market import adjusted_fee

FEE_COLUMN = "delivery_fee_avg_vnd"
# Simulated surcharge multipliers by economic segment.
SURCHARGES = {"rain_flood": 1.5, "rain_only": 1.3}
# Income in adverse conditions should not fall below this fraction of normal income.
INCOME_FLOOR_RATIO = 0.9
# Parameter grid for the incentive search: rain thresholds in mm and bonuses in percent.
RAIN_THRESHOLDS_MM = (0.0, 2.5, 5.0, 7.5)
BONUS_PERCENTS = tuple(range(10, 101, 10))


def _group_by_economic_segment(features: DataFrame) -> GroupedData:
    return subtotals.with_group_key(
        features, "context_segment", segment("economic")
    ).groupBy("context_segment")


def _apply_surcharge(fee: str, surcharges: Mapping[str, float]) -> Column:
    return F.col(fee) * map_values("context_segment", surcharges, 1.0)


def economic_subtotals(
    features: DataFrame,
    surcharges: Mapping[str, float] = SURCHARGES,
    fee: str = FEE_COLUMN,
) -> DataFrame:
    """Pre-aggregate features by economic segment.

    ``economic_penalty`` and ``pricing_simulation`` accept the result in place of ``features``, provided they
    use the same ``fee`` and ``surcharges``.
    """
    incomes = per_minute(fee), per_minute(_apply_surcharge(fee, surcharges))
    grouped = _group_by_economic_segment(features)
    return subtotals.compute_subtotals(
        grouped, "actual_duration_min", "traffic_congestion_index", *incomes
    )


def economic_penalty(features: DataFrame, fee: str = FEE_COLUMN) -> DataFrame:
    """Compute mean delivery time and income per minute under rain, flood, both or neither."""
    return _group_by_economic_segment(features).agg(
        subtotals.count(features).alias("order_volume"),
        subtotals.mean(features, "actual_duration_min").alias("avg_time_mins"),
        subtotals.mean(features, per_minute(fee)).alias("income_per_min_raw"),
        subtotals.mean(features, "traffic_congestion_index").alias("avg_traffic"),
    )


def pricing_simulation(
    features: DataFrame,
    surcharges: Mapping[str, float] = SURCHARGES,
    fee: str = FEE_COLUMN,
) -> DataFrame:
    """Compare each segment's mean income per minute before and after surcharges."""
    return _group_by_economic_segment(features).agg(
        subtotals.mean(features, per_minute(fee)).alias("old_income_min"),
        subtotals.mean(features, per_minute(_apply_surcharge(fee, surcharges))).alias(
            "new_income_min"
        ),
    )


def net_income(features: DataFrame) -> DataFrame:
    """Compute each order's net income (adjusted fee minus fuel cost) in total, per kilometre and per minute."""
    distance_km = positive(delivery.shipping_km())
    net_vnd = F.col("net_income_vnd")
    priced_orders = features.withColumns(
        {
            "adjusted_fee_vnd": adjusted_fee(),
            "fuel_cost_vnd": delivery.fuel_cost_per_km("fuel_price_vnd_liter")
            * distance_km,
        }
    )
    return priced_orders.withColumn(
        "net_income_vnd", F.col("adjusted_fee_vnd") - F.col("fuel_cost_vnd")
    ).select(
        "order_id",
        "created_at",
        "shipper",
        "adjusted_fee_vnd",
        "fuel_cost_vnd",
        net_vnd,
        (net_vnd / distance_km).alias("income_per_km"),
        (net_vnd / positive("actual_duration_min")).alias("income_per_min"),
    )


def evaluate_floor_policy(
    features: DataFrame,
    multiplier: float = delivery.RAIN_INCENTIVE_MULTIPLIER,
    floor_ratio: float = INCOME_FLOOR_RATIO,
) -> DataFrame:
    """Check whether each risk segment meets the income floor with the heavy-rain incentive, and compute the multiplier needed."""
    base_income = F.col("base_income_per_min")
    floor_income = F.col("floor_income_per_min")
    incomes = (
        features.where(
            delivery.is_fast_service()
            & (F.col("actual_duration_min") > 0)
            & F.col(FEE_COLUMN).isNotNull()
        )
        .groupBy("service_type", segment("risk").alias("risk_segment"))
        .agg(
            F.count("*").alias("order_count"),
            F.avg(per_minute(FEE_COLUMN)).alias("base_income_per_min"),
            F.avg(
                per_minute(
                    F.col(FEE_COLUMN) * F.when(is_wet(), multiplier).otherwise(1.0)
                )
            ).alias("policy_income_per_min"),
        )
        .withColumn(
            "floor_income_per_min",
            floor_ratio * normal_segment_value("base_income_per_min"),
        )
    )
    needed_multiplier = floor_income / positive(base_income)
    return incomes.withColumns(
        {
            "meets_floor": F.col("policy_income_per_min") >= floor_income,
            "needed_multiplier": F.when(needed_multiplier < 1, 1.0).otherwise(
                needed_multiplier
            ),
        }
    )


def grid_search_incentives(
    features: DataFrame,
    thresholds_mm: Sequence[float] = RAIN_THRESHOLDS_MM,
    bonus_percents: Sequence[int] = BONUS_PERCENTS,
    floor_ratio: float = INCOME_FLOOR_RATIO,
) -> DataFrame:
    """Evaluate each incentive's cost and effect, flagging the cheapest that meets the income floor in adverse conditions.

    Cost and added income are linear in the bonus, so every incentive is derived from sums computed in one pass.
    """
    is_adverse = or_default(is_wet() | is_flooded(), False)
    income = F.col("income")
    # Pre-aggregate orders by the set of rain thresholds they exceed.
    threshold_flags = [
        to_indicator(F.col("prcp_mm") > threshold).alias(f"over_{i}")
        for i, threshold in enumerate(thresholds_mm)
    ]
    bucket_totals = (
        features.where((F.col("actual_duration_min") > 0) & (F.col(FEE_COLUMN) > 0))
        .groupBy(is_adverse.alias("adverse"), "has_flood", *threshold_flags)
        .agg(
            F.count("*").alias("orders"),
            F.sum(F.col(FEE_COLUMN).cast("decimal(20,0)")).alias("fees"),
            F.sum(per_minute(FEE_COLUMN)).alias("income"),
        )
    )

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value))

    def aggregate_coverage(threshold_index: int, covers_flood: bool) -> Column:
        is_eligible = (F.col(f"over_{threshold_index}") == 1) | (
            is_flooded() & F.lit(covers_flood)
        )
        return F.struct(
            F.lit(float(thresholds_mm[threshold_index])).alias("rain_threshold_mm"),
            F.lit(covers_flood).alias("covers_flood"),
            or_default(sum_if(F.col("orders"), is_eligible), 0).alias("boosted_orders"),
            or_default(sum_if(F.col("fees"), is_eligible), 0).alias("boosted_fees"),
            or_default(sum_if(income, is_eligible & F.col("adverse")), 0).alias(
                "boosted_income"
            ),
        )

    coverage_grid = itertools.product(range(len(thresholds_mm)), (False, True))
    totals = bucket_totals.agg(
        F.array(*itertools.starmap(aggregate_coverage, coverage_grid)).alias(
            "coverages"
        ),
        sum_if(income, F.col("adverse")).alias("adverse_income"),
        sum_if(F.col("orders"), F.col("adverse")).alias("adverse_orders"),
        (
            sum_if(income, ~F.col("adverse"))
            / sum_if(F.col("orders"), ~F.col("adverse"))
        ).alias("normal_mean"),
    )
    bonus_pct = F.col("bonus_pct")
    mean_with_bonus = (
        F.col("adverse_income") + F.col("boosted_income") * bonus_pct / 100
    ) / F.col("adverse_orders")
    policies = (
        totals.select("*", F.inline("coverages"))
        .withColumn("bonus_pct", F.explode(F.lit(list(bonus_percents))))
        .withColumns(
            {
                "cost": F.col("boosted_fees") * bonus_pct,
                "income_ratio": mean_with_bonus / F.col("normal_mean"),
            }
        )
    )
    meets_floor = or_default(F.col("income_ratio") >= floor_ratio, False)
    rank_window = Window.orderBy(
        ~meets_floor, "cost", bonus_pct, F.desc("rain_threshold_mm"), "covers_flood"
    )
    return policies.select(
        "rain_threshold_mm",
        "covers_flood",
        bonus_pct,
        "boosted_orders",
        (F.col("cost").cast("double") / 100).alias("extra_cost_vnd"),
        "income_ratio",
        (meets_floor & (F.row_number().over(rank_window) == 1)).alias("is_best"),
    )


def find_difficult_hours(features: DataFrame) -> DataFrame:
    """Compute pace and income rates for each of the 168 hours of the week.

    ``is_black_spot`` flags hours with both more minutes per km and less income per minute than the week overall.
    """
    hourly_totals = (
        features.where(
            delivery.has_plausible_duration()
            & (F.col("shipping_distance") > 0)
            & F.col(FEE_COLUMN).isNotNull()
        )
        .groupBy("order_dow", "order_hour")
        .agg(
            F.count("*").alias("order_count"),
            F.sum(F.col(FEE_COLUMN).cast("double")).alias("fee"),
            F.sum(delivery.shipping_km()).alias("km"),
            F.sum("actual_duration_min").alias("minutes"),
            fraction_where(is_flooded()).alias("flooded_share"),
        )
    )

    def ratio(numerator: str, denominator: str) -> Column:
        return F.try_divide(numerator, denominator)

    def weekly_ratio(numerator: str, denominator: str) -> Column:
        return F.try_divide(
            *(
                F.sum(name).over(Window.partitionBy())
                for name in (numerator, denominator)
            )
        )

    is_slower = ratio("minutes", "km") > weekly_ratio("minutes", "km")
    has_lower_income = ratio("fee", "minutes") < weekly_ratio("fee", "minutes")
    return hourly_totals.select(
        "order_dow",
        "order_hour",
        "order_count",
        ratio("fee", "km").alias("income_per_km"),
        ratio("fee", "minutes").alias("income_per_min"),
        ratio("minutes", "km").alias("minutes_per_km"),
        "flooded_share",
        (is_slower & has_lower_income).alias("is_black_spot"),
    )
