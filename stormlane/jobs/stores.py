"""Persistent serving tables for applications: current orders, posted quotes and route profiles."""

from __future__ import annotations

import logging
import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlane.functions.columns import all_of
from stormlane.functions.times import month_start
from stormlane.jobs.processing import FEATURES
from stormlane.operators.versions import get_latest_per_key
from stormlane.plans import exports, quotes, routes
from stormlane.session import run_concurrently
from stormlane.sources.formats import RawFolder
from stormlane.sources.schemas import DELIVERIES, ETA_POSTS, to_ddl
from stormlane.sources.tables import AppendTable, KeyedTable
from stormlane.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_export_lines(lines: DataFrame, out: Warehouse) -> DataFrame:
    """Parse, write and return raw export lines as typed rows, copying malformed lines to a quarantine table."""
    is_malformed = ~F.col("is_clean")
    parsed = exports.parse_lines(lines).withColumn(
        "csv_line", F.when(is_malformed, F.col("csv_line"))
    )
    loaded_df, loaded_count = out.write("order_lines", parsed)
    _, quarantined_count = out.write(
        "order_lines_quarantine", loaded_df.where(is_malformed).select(*lines.columns)
    )
    log.info(
        "Loaded %d lines, of which %d are damaged.", loaded_count, quarantined_count
    )
    return loaded_df.select("line_id", *DELIVERIES, "is_clean")


class OrderTable:
    """The latest version of each order. Merges are commutative and idempotent, so exports may arrive out of order."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        schema = to_ddl({**DELIVERIES, "line_id": "bigint"})
        self.current = KeyedTable(
            spark,
            f"{path}/current",
            schema,
            ["order_id"],
            exports.VERSION_ORDER_COLUMNS,
        )
        self.without_id = AppendTable(spark, f"{path}/without_id", schema)

    def merge_export(self, deliveries: DataFrame, name: str) -> None:
        """Upsert rows of the order export. Rows with a null order id are quarantined once per ``name``."""
        versions = exports.to_order_versions(deliveries)
        run_concurrently(
            deliveries.sparkSession,
            lambda: self.without_id.append(
                versions.where(F.col("order_id").isNull()), name
            ),
            lambda: self.current.upsert(exports.get_latest_orders(versions)),
        )

    def merge_lines(self, loaded_df: DataFrame, name: str) -> None:
        """Merge the well-formed rows returned by ``load_export_lines``."""
        self.merge_export(loaded_df.where("is_clean"), name)

    def merge_load(self, raw: RawFolder) -> None:
        """Merge a folder's order export and raw export lines. Parsed and quarantined lines are stored per load."""
        export_version = raw.version("deliveries")
        lines_version = raw.version("delivery_csv_lines")
        load_warehouse = Warehouse(raw.spark, f"{self.path}/loads/{lines_version}")
        lines, _ = run_concurrently(
            raw.spark,
            lambda: load_export_lines(
                raw.read_or_empty("delivery_csv_lines"), load_warehouse
            ),
            lambda: self.merge_export(
                raw.read_or_empty("deliveries"), f"{export_version}.export"
            ),
        )
        self.merge_lines(lines, f"{lines_version}.lines")


class ResultStore:
    """Append-only store of valid posted quotes, deduplicated by post id and partitioned by month received."""

    _SCHEMA = (
        "post_id bigint, received_at timestamp_ntz, order_id string, distance_km double, original_eta_min double, "
        "adaptive_eta_min double, eta_change_min double, current_context string, month date"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._records = AppendTable(
            spark, f"{path}/records", self._SCHEMA, partition_by=["month"]
        )
        self._rejected = AppendTable(spark, f"{path}/rejected", to_ddl(ETA_POSTS))

    def add(self, posts: DataFrame) -> int:
        """Append new valid posts, quarantine new invalid ones, and return the number of invalid posts in the input."""
        min_id, max_id = posts.agg(F.min("post_id"), F.max("post_id")).first()

        def exclude_existing(df: DataFrame, table: AppendTable) -> DataFrame:
            # Ids increase over time, so min/max file statistics let the scan skip almost all stored data.
            in_range = F.col("post_id").between(F.lit(min_id), F.lit(max_id))
            return df.join(
                table.read().where(in_range).select("post_id"), "post_id", "anti"
            )

        records = get_latest_per_key(
            quotes.format_result_records(posts), ["post_id"], ["received_at"]
        )
        records = records.withColumn("month", month_start("received_at"))
        invalid_posts = posts.where(~quotes.is_valid_post())
        *_, invalid_count = run_concurrently(
            posts.sparkSession,
            lambda: self._records.append(exclude_existing(records, self._records)),
            lambda: self._rejected.append(
                exclude_existing(invalid_posts, self._rejected)
            ),
            invalid_posts.count,
        )
        log.info("Rejected %d invalid posts.", invalid_count)
        return invalid_count

    def newest(self, count: int) -> DataFrame:
        """Return the latest ``count`` records, doubling the number of recent month partitions read until enough are found."""
        records = self._records.read()
        months = sorted(
            {
                *re.findall(
                    r"/month=([\d-]+)/[^/]+$",
                    "\n".join(records.inputFiles()),
                    re.MULTILINE,
                )
            }
        )
        lookback_months = 1
        while lookback_months < len(months):
            recent = records.where(F.col("month") >= months[-lookback_months])
            if recent.limit(count).count() == count:
                records = recent
                break
            lookback_months *= 2
        return records.drop("month").orderBy(*quotes.newest_first()).limit(count)

    def with_recency(self) -> DataFrame:
        return quotes.with_recency(self._records.read().drop("month"))


class RouteStore:
    """Trip statistics between grid cells, sorted by cell pair for lookups."""

    _SCHEMA = (
        "from_lat_cell int, from_lng_cell int, to_lat_cell int, to_lng_cell int, has_flood int, trip_count bigint, "
        "avg_distance_m double, avg_duration_min double, avg_efficiency double, late_rate double, slowdown double"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, self._SCHEMA, [*routes.CELL_PAIR_KEY, "has_flood"]
        )

    def refresh(self, features: DataFrame) -> None:
        """Upsert the profiles of the cell pairs in ``features``, leaving other rows unchanged."""
        self.table.upsert(routes.cell_pair_profiles(features))

    def look_up(
        self, sender: tuple[float, float], receiver: tuple[float, float]
    ) -> DataFrame:
        """Return the dry and flooded route profiles between two coordinates, where available."""
        cells = (
            math.floor(routes.ROUTE_CELLS_PER_DEGREE * degrees)
            for degrees in (*sender, *receiver)
        )
        return self.table.read().where(
            all_of(
                F.col(name) == cell for name, cell in zip(routes.CELL_PAIR_KEY, cells)
            )
        )


def refresh_route_profiles(out: Warehouse) -> RouteStore:
    """Refresh the warehouse's route profiles from its stored features."""
    profiles = RouteStore(out.spark, f"{out.path}/route_profiles")
    profiles.refresh(out.read(FEATURES))
    return profiles
