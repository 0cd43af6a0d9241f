"""Delay, income and route reports. Written output is rounded and sorted; returned DataFrames are unrounded."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlane.jobs.processing import FEATURES
from stormlane.plans import delay, income, routes
from stormlane.scratch import materialize
from stormlane.session import run_concurrently
from stormlane.sources.warehouse import Warehouse

# Single-metric reports selected from the route summary, as report name -> metric column.
ROUTE_EXTRACTS = {
    "route_distance": "avg_distance_all_m",
    "route_duration": "avg_duration_min",
    "route_efficiency": "avg_efficiency",
}
_EFFICIENCY_DIGITS = {"avg_efficiency": 4}

Report = Callable[[DataFrame, Warehouse], DataFrame]


def _publish(
    out: Warehouse, name: str, report: DataFrame, *sort_cols, digits=2
) -> DataFrame:
    materialized_df = materialize(report, name).rows
    out.publish_report(name, materialized_df, sort_cols, digits)
    return materialized_df


def rain_impact(features: DataFrame, out: Warehouse) -> DataFrame:
    return _publish(
        out,
        "delay_analysis",
        delay.rain_impact(features),
        "service_type",
        "avg_delay_min",
    )


def compound_risk(features: DataFrame, out: Warehouse) -> DataFrame:
    return _publish(
        out,
        "compound_risk",
        delay.compound_risk(features),
        F.desc("late_probability_pct"),
    )


def late_hotspots(features: DataFrame, out: Warehouse) -> DataFrame:
    return _publish(
        out, "late_hotspots", delay.late_hotspots(features), F.desc("late_order_count")
    )


def economic_penalty(features: DataFrame, out: Warehouse) -> DataFrame:
    return _publish(
        out,
        "income_analysis",
        income.economic_penalty(features),
        F.desc("income_per_min_raw"),
    )


def pricing_simulation(features: DataFrame, out: Warehouse) -> DataFrame:
    return _publish(
        out,
        "pricing_simulation",
        income.pricing_simulation(features),
        "context_segment",
    )


def route_summary(features: DataFrame, out: Warehouse) -> DataFrame:
    """Write the route summary and its three extracts from a single scan."""
    summary = materialize(routes.efficiency_summary(features), "route_analysis").rows

    def make_writer(name: str, report: DataFrame, metric: str) -> Callable[[], None]:
        return functools.partial(
            out.publish_report, name, report, [F.desc(metric)], _EFFICIENCY_DIGITS
        )

    extract_writers = (
        make_writer(name, summary.select("context_segment", metric), metric)
        for name, metric in ROUTE_EXTRACTS.items()
    )
    run_concurrently(
        out.spark,
        make_writer("route_analysis", summary, "avg_efficiency"),
        *extract_writers,
    )
    return summary


def flood_duration_correlation(features: DataFrame, out: Warehouse) -> DataFrame:
    report = routes.flood_duration_correlation(features)
    return _publish(out, "flood_duration_correlation", report, "pair_count", digits=3)


def _write_reports(
    out: Warehouse,
    *reports: Report,
    subtotals: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Write reports from the stored features and return the first. With ``subtotals``, they share one scan."""
    features = out.read(FEATURES)
    if subtotals:
        # Subtotals stay small regardless of order volume. Coalesce to one partition to re-aggregate without a shuffle.
        features = materialize(subtotals(features), "subtotals").rows.coalesce(1)
    return run_concurrently(
        out.spark, *(functools.partial(report, features, out) for report in reports)
    )[0]


def analyse_delays(out: Warehouse) -> DataFrame:
    """Write the three delay reports from the stored features and return the rain impact report."""
    return _write_reports(
        out,
        rain_impact,
        compound_risk,
        late_hotspots,
        subtotals=delay.lateness_subtotals,
    )


def analyse_income(out: Warehouse) -> DataFrame:
    """Write the two income reports from the stored features and return the economic penalty report."""
    return _write_reports(
        out, economic_penalty, pricing_simulation, subtotals=income.economic_subtotals
    )


def analyse_routes(out: Warehouse) -> DataFrame:
    """Write the five route reports from the stored features and return the route summary."""
    return _write_reports(out, route_summary, flood_duration_correlation)
