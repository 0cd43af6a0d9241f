"""Queries for the processed tables, the order feature table and their data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormlane.jobs import cities, processing, stores
from stormlane.jobs.batch import BatchRun
from stormlane.plans import features, market, quality
from stormlane.plans.history import FLOODS, WEATHER, History
from stormlane.scratch import new_scratch_path
from stormlane.session import run_concurrently
from stormlane.sources.formats import RawFolder
from stormlane.sources.warehouse import Warehouse


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station readings in local time, with condition labels, the heavy-rain flag and the hourly join key."""
    return processing.process_weather(
        RawFolder(spark, data_dir), Warehouse.temporary(spark)
    )


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported orders in local time, with the hourly join key."""
    return processing.process_orders(
        RawFolder(spark, data_dir), Warehouse.temporary(spark)
    )


def clean_flood_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trusted flood reports within the city bounds, with their severity."""
    return processing.process_floods(
        RawFolder(spark, data_dir), Warehouse.temporary(spark)
    )


def clean_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly traffic and prices in local time, with the congestion level."""
    return processing.process_market(
        RawFolder(spark, data_dir), Warehouse.temporary(spark)
    )


def market_fee_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fuel cost, market pressure and the congestion- and rain-adjusted fee for each market row."""
    return processing.derive_market_fees(
        RawFolder(spark, data_dir), Warehouse.temporary(spark)
    )


def fee_by_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency, mean fees and mean fuel cost of each congestion level."""
    return processing.summarise_fees(
        market.fee_features(RawFolder(spark, data_dir).read("market_hours"))
    )


def load_flood_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish the catalog of flood-prone locations and return a breakdown by severity and district."""
    return processing.publish_catalog(
        RawFolder(spark, data_dir), Warehouse.temporary(spark)
    )


def final_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for analyses: each order with its delay and hourly weather, flood and market data."""
    history = History(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark,
        lambda: warehouse.write(processing.ORDERS, history.orders, by_period=True),
        lambda: warehouse.write(processing.WEATHER, history.weather),
        lambda: warehouse.write(processing.FLOOD_REPORTS, history.flood_reports),
        lambda: warehouse.write(processing.MARKET, history.market),
    )
    return processing.build_features(warehouse)


def batch_run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline from raw tables to reports and return the row count of each dataset."""
    batch_run = BatchRun(RawFolder(spark, data_dir), Warehouse.temporary(spark))
    batch_run.run()
    return batch_run.row_counts()


def city_profile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for two cities' time zones and bounds and return their hourly orders and conditions."""
    return cities.run_profiles(RawFolder(spark, data_dir), Warehouse.temporary(spark))


def hourly_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row of weather, flood and market conditions per hour, quarantining conflicting rows."""
    history = History(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    feeds = history.weather, history.market
    hourly, _ = run_concurrently(
        spark,
        lambda: history.hours,
        lambda: processing.quarantine_conflicts(*feeds, warehouse),
    )
    return hourly.rows.select(*features.CONTEXT_COLUMNS)


def order_context_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each order under all six definitions of rain and flood context."""
    return features.context_segments(
        History(spark, data_dir, [WEATHER, FLOODS]).features
    )


def order_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's month and its flags for extreme weather, flood, congestion and service level."""
    return features.risk_flags(History(spark, data_dir).features)


def order_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, incomplete and invalid orders in the export."""
    return processing.check_orders(
        RawFolder(spark, data_dir), Warehouse.temporary(spark)
    )


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order IDs that appear more than once in the export, as exact duplicates or conflicting versions."""
    return quality.find_duplicate_orders(History(spark, data_dir).orders)


def hourly_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and conflicting intervals in the hourly feeds, and the orders left without context as a result."""
    history = History(spark, data_dir)
    return quality.find_feed_gaps(
        {"weather": history.weather, "market": history.market}, history.orders
    )


def order_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw export lines into typed rows, flagging and quarantining malformed lines."""
    return stores.load_export_lines(
        RawFolder(spark, data_dir).read("delivery_csv_lines"),
        Warehouse.temporary(spark),
    )


def order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert later exports into the initial one and return the current row for each order."""
    table = stores.OrderTable(spark, new_scratch_path(spark, "orders"))
    table.merge_load(RawFolder(spark, data_dir))
    return table.current.read(
        ["order_id", "line_id", "created_at", "delivered_at", "order_status"]
    )
