"""Delay, income, fleet and route analyses of the order history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormlane.jobs import reports, stores
from stormlane.plans import delay, features, fleet, income, quotes, routes
from stormlane.plans.history import FLOODS, MARKET, WEATHER, History
from stormlane.queries.groundwork import build_feature_warehouse
from stormlane.scratch import new_scratch_path
from stormlane.sources.formats import RawFolder
from stormlane.sources.warehouse import Warehouse


def delay_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three delay reports and return the effect of rain on fast-service lateness."""
    return reports.analyse_delays(build_feature_warehouse(spark, data_dir))


def compound_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of late delivery under heavy rain, flooding, both or neither."""
    return reports.compound_risk(
        History(spark, data_dir).features, Warehouse.temporary(spark)
    )


def late_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate late orders and their flood severity by service and rain level."""
    return reports.late_hotspots(
        History(spark, data_dir, [WEATHER, FLOODS]).features, Warehouse.temporary(spark)
    )


def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how heavy rain and floods shift the median, tail, variance and skewness of delays."""
    return delay.compute_delay_distribution(
        History(spark, data_dir, [WEATHER, FLOODS]).features
    )


def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delay and duration percentiles per month, service and flood state."""
    return delay.approximate_quantiles(History(spark, data_dir, [FLOODS]).features)


def peak_hour_delay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lateness cube over service, peak hour, rain level and flood state, including all subtotals."""
    return delay.peak_hour_cube(History(spark, data_dir, [WEATHER, FLOODS]).features)


def late_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late-rate confidence intervals to distinguish real differences from small-sample noise."""
    return delay.late_rate_intervals(
        History(spark, data_dir, [WEATHER, FLOODS]).features
    )


def monthly_sla_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly lateness and service level, with month-over-month and year-over-year comparisons."""
    return delay.monthly_trend(History(spark, data_dir, [FLOODS]).features)


def flood_delay_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of floods on trips, both unadjusted and controlling for hour, rain and distance."""
    return delay.estimate_flood_effect(
        History(spark, data_dir, [WEATHER, FLOODS]).features
    )


def cancellation_by_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order cancellation rates by rain and flood context."""
    history = History(spark, data_dir, [WEATHER, FLOODS])
    return delay.compute_cancellation_rates(history.orders, history.hours)


def context_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between rain, flooding, traffic, distance, weight, delivery duration and delay."""
    return delay.compute_correlations(History(spark, data_dir).features)


def rain_during_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rain and flood conditions over the full duration of each order's trip."""
    history = History(spark, data_dir, [WEATHER, FLOODS])
    return features.aggregate_conditions_en_route(history.orders, history.hours)


def income_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the two income reports and return drivers' per-minute income loss from rain and floods."""
    return reports.analyse_income(build_feature_warehouse(spark, data_dir))


def pricing_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare drivers' income per minute before and after weather surcharges."""
    return reports.pricing_simulation(
        History(spark, data_dir).features, Warehouse.temporary(spark)
    )


def order_net_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's net income (fee minus fuel cost) in total, per kilometre and per minute."""
    return income.net_income(History(spark, data_dir, [MARKET]).features)


def income_floor_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the rain incentive keeps income per minute within 10% of normal."""
    return income.evaluate_floor_policy(History(spark, data_dir).features)


def incentive_threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search 80 incentive configurations for cost and effect, flagging the cheapest that meets the target."""
    return income.grid_search_incentives(History(spark, data_dir).features)


def difficult_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours of the week with slow routes and low driver income."""
    return income.find_difficult_hours(
        History(spark, data_dir, [FLOODS, MARKET]).features
    )


def driver_daily_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and income per driver and day, with a trailing 7-day window."""
    return fleet.daily_income(History(spark, data_dir).features)


def driver_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's daily busy time, merging overlapping trips, and income per busy minute."""
    return fleet.compute_busy_time(History(spark, data_dir, [MARKET]).features)


def driver_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare next-month driver churn across levels of flood exposure."""
    return fleet.compute_retention(History(spark, data_dir, [FLOODS]).features)


def fleet_load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare in-progress orders with active vehicles for each hour."""
    history = History(spark, data_dir)
    return fleet.hourly_load(history.orders, history.hours)


def active_drivers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of active drivers and served addresses per month and rain level."""
    return fleet.estimate_active_counts(History(spark, data_dir, [WEATHER]).features)


def route_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five route reports and return distance, duration and efficiency by rain and flood context."""
    return reports.analyse_routes(build_feature_warehouse(spark, data_dir))


def flood_duration_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between flood severity and delivery duration in flooded hours."""
    return reports.flood_duration_correlation(
        History(spark, data_dir, [FLOODS]).features, Warehouse.temporary(spark)
    )


def detour_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's shipping distance with the great-circle distance between its endpoints."""
    detours = routes.with_detours(History(spark, data_dir).orders)
    return detours.select(
        "order_id",
        "created_at",
        "shipping_distance",
        "straight_m",
        "detour_index",
        "excess_m",
    )


def detour_by_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate detours and their fuel cost by rain and flood context."""
    return routes.detours_by_context(History(spark, data_dir).features)


def route_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of trip profiles keyed by grid cell pair and flood state."""
    route_store = stores.RouteStore(spark, new_scratch_path(spark, "route-profiles"))
    route_store.refresh(History(spark, data_dir, [FLOODS]).features)
    return route_store.table.read()


def eta_result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid ETA quotes and return them ranked by recency."""
    result_store = stores.ResultStore(spark, new_scratch_path(spark, "results"))
    result_store.add(RawFolder(spark, data_dir).read("eta_posts"))
    return result_store.with_recency()


def eta_quote_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the weather-adaptive and original ETA quotes against actual delivery durations."""
    raw_data = RawFolder(spark, data_dir)
    return quotes.compute_quote_accuracy(
        raw_data.read("eta_posts"), raw_data.read("deliveries")
    )
