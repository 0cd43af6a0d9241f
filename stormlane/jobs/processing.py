"""ETL jobs that build the processed tables and order features from raw files. Each returns its table as stored."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from stormlane.plans import cleaning, features, floods, market, quality
from stormlane.scratch import MaterializedTable, materialize
from stormlane.session import run_concurrently
from stormlane.sources.formats import RawFolder, observe_row_count, write_csv
from stormlane.sources.schemas import FLOOD_POINTS
from stormlane.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

WEATHER = "clean_weather"
ORDERS = "clean_orders"
MARKET = "clean_market"
FLOOD_REPORTS = "clean_flood_reports"
FLOOD_PLACES = "flood_hourly_by_place"
FEATURES = "final_features"
MARKET_FEES = "market_fee_features"
ORDER_QUALITY = "order_quality_report"

EXPECTED_CATALOG_SIZE = 159
SAMPLE_SIZE = 1000


def process_weather(raw: RawFolder, out: Warehouse) -> DataFrame:
    readings = raw.read("weather_hours")
    if readings.isEmpty():
        raise ValueError(
            f"The weather input in {raw.path} has no rows; the processed table was left as it was."
        )
    return out.publish(WEATHER, cleaning.clean_weather(readings, raw.city.zone))


def process_orders(raw: RawFolder, out: Warehouse) -> DataFrame:
    return out.publish(
        ORDERS,
        cleaning.clean_orders(raw.read("deliveries"), raw.city.zone),
        by_period=True,
    )


def process_market(raw: RawFolder, out: Warehouse) -> DataFrame:
    return out.publish(
        MARKET, cleaning.clean_market(raw.read("market_hours"), raw.city.zone)
    )


def process_floods(raw: RawFolder, out: Warehouse) -> DataFrame:
    """Write the cleaned flood reports and their aggregate by hour and location."""
    cleaned = cleaning.clean_flood_reports(
        raw.read("flood_reports"), raw.city.area, zone=raw.city.zone
    )
    reports, _ = out.write(FLOOD_REPORTS, cleaned)
    run_concurrently(
        out.spark,
        lambda: out.copy_as_csv(FLOOD_REPORTS, reports),
        lambda: publish_floods_by_location(reports, out),
    )
    return reports


def publish_floods_by_location(reports: DataFrame, out: Warehouse) -> DataFrame:
    return out.publish(FLOOD_PLACES, floods.aggregate_hourly_by_location(reports))


def derive_market_fees(raw: RawFolder, out: Warehouse) -> DataFrame:
    market_df, observation = observe_row_count(raw.read("market_hours"))
    fees, written_count = out.write(MARKET_FEES, market.fee_features(market_df))
    log.info(
        "Market fees: read %d rows and wrote %d.",
        observation.get["rows"],
        written_count,
    )
    summarise_fees(fees)
    return fees


def summarise_fees(fees: DataFrame) -> DataFrame:
    """Return the fee summary for the five congestion levels, logging it by descending count and adjusted fee."""
    summary = materialize(market.fee_by_congestion(fees), "fee-summary").rows
    levels = summary.collect()
    for metric in ("record_count", "avg_adjusted_fee"):
        ranking = sorted(levels, key=lambda level: level[metric] or 0, reverse=True)
        log.info(
            "Congestion levels by %s:\n%s",
            metric,
            "\n".join(str(level.asDict()) for level in ranking),
        )
    return summary


def find_catalog_errors(
    raw: RawFolder, expected_size: int = EXPECTED_CATALOG_SIZE
) -> list[str]:
    columns = raw.column_names("flood_points")
    row_count = raw.read("flood_points").count()
    checks = {
        f"its columns are {columns}, not {list(FLOOD_POINTS)}": columns
        == list(FLOOD_POINTS),
        f"it has {row_count} rows, not {expected_size}": row_count == expected_size,
    }
    return [message for message, passed in checks.items() if not passed]


def publish_catalog(
    raw: RawFolder, out: Warehouse, expected_size: int = EXPECTED_CATALOG_SIZE
) -> DataFrame:
    """Publish the catalog of flood-prone locations if it passes validation, and return its counts either way."""
    catalog = raw.read("flood_points")
    if errors := find_catalog_errors(raw, expected_size):
        log.error(
            "The flood catalog failed its checks and was not published: %s.",
            "; ".join(errors),
        )
    else:
        write_csv(catalog, out.csv_path("flood_points"))
    return floods.catalog_counts(catalog)


def quarantine_conflicts(
    weather: DataFrame,
    market_df: DataFrame,
    out: Warehouse,
    conditions: MaterializedTable | None = None,
) -> None:
    """Quarantine weather and market rows that conflict within the same hour. Those hours are treated as missing."""

    def quarantine_feed(name: str, feed: DataFrame) -> None:
        _, count = out.write(
            f"conflicting_{name}",
            features.find_conflicting_rows(feed, f"{name}_status", conditions),
        )
        if count:
            log.warning(
                "%d %s rows conflict within their hour and were set aside.", count, name
            )

    run_concurrently(
        out.spark,
        lambda: quarantine_feed("weather", weather),
        lambda: quarantine_feed("market", market_df),
    )


def _validate_join_cardinality(
    orders: DataFrame, conditions: MaterializedTable
) -> None:
    """Raise if the joins drop or duplicate orders. One scan of the join key yields the input and output counts."""
    observed_orders, observation = observe_row_count(orders)
    output_count = features.order_features(observed_orders, conditions).count()
    # Observed metrics can be missing for an empty stage or doubled for a repeated one, so fall back to count().
    counts_match = output_count > 0 and output_count == observation.get["rows"]
    if not counts_match and output_count != (input_count := orders.count()):
        raise RuntimeError(
            f"The joins turned {input_count} orders into {output_count} rows; {FEATURES} was not written."
        )


def build_features(out: Warehouse) -> DataFrame:
    """Join the four processed tables into the order feature table and export a sample."""
    spark = out.spark
    orders, weather, reports, market_df = run_concurrently(
        spark,
        *(
            lambda name=name: out.read(name)
            for name in (ORDERS, WEATHER, FLOOD_REPORTS, MARKET)
        ),
    )

    conditions = materialize(
        features.hourly_conditions(weather, reports, market_df), "hours"
    )
    # Validate before writing so that a failure leaves the existing table intact.
    run_concurrently(
        spark,
        lambda: _validate_join_cardinality(orders, conditions),
        lambda: quarantine_conflicts(weather, market_df, out, conditions),
    )
    features_df, _ = out.write(
        FEATURES, features.order_features(orders, conditions), by_period=True
    )
    out.export_sample(f"{FEATURES}_sample", features_df, SAMPLE_SIZE)
    return features_df


def check_orders(raw: RawFolder, out: Warehouse) -> DataFrame:
    report, _ = out.write(
        ORDER_QUALITY,
        quality.count_failed_order_checks(
            cleaning.clean_orders(raw.read("deliveries"))
        ),
    )
    return report
