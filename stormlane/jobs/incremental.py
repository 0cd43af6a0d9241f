"""Incremental maintenance of the order feature table.

Each load is one commit containing the load's flood reports, the features of every affected date, and an index
that maps each date to the commit with its current rows. Other date partitions are neither read nor written.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stormlane.functions.city import DEFAULT_CITY, City
from stormlane.functions.conditions import is_flooded
from stormlane.functions.delivery import is_late
from stormlane.plans import cleaning
from stormlane.plans.features import hourly_conditions, order_features
from stormlane.scratch import materialize
from stormlane.session import run_concurrently, overridden
from stormlane.sources.formats import RawFolder, read_parquet
from stormlane.sources.schemas import field_names
from stormlane.sources.tables import CommitLog

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "flood_id string, reported_at timestamp_ntz, hour_timestamp timestamp_ntz, depth_cm double, "
    "severity_score double, rainfall_trigger_mm double"
)
_PARTITION_COLUMN = "order_date"
# Each date partition needs a file regardless of its row count, so spread even a small load across many tasks.
_MAX_PARALLELISM_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1kb"
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Partition value for orders with a null creation timestamp.
_NULL_DATE_PARTITION = "unknown"


def _date_partition(timestamp_col: str) -> Column:
    return F.coalesce(
        F.col(timestamp_col).cast("date").cast("string"), F.lit(_NULL_DATE_PARTITION)
    )


class FeatureTable:
    def __init__(self, spark: SparkSession, path: str, city: City = DEFAULT_CITY):
        city.check_zone(spark)
        self.spark = spark
        self.city = city
        self._loads = CommitLog(spark, path)

    def apply_new_files(
        self, raw: RawFolder, weather: DataFrame, market: DataFrame
    ) -> list[str]:
        """Ingest the folder's order and flood report files that have not been applied yet.

        Applied rows cannot be rolled back, so a file modified after ingestion raises ``ValueError``.
        """
        applied_files = self._loads.note().get("files", {})
        files_by_table = {
            table: raw.files(table) for table in ("deliveries", "flood_reports")
        }
        files = {
            path: state
            for listing in files_by_table.values()
            for path, state in listing.items()
        }
        if modified_files := [
            path
            for path, state in files.items()
            if applied_files.get(path, state) != state
        ]:
            raise ValueError(
                f"{', '.join(modified_files)} changed after being applied; deliver new rows in new files."
            )
        if files.keys() <= applied_files.keys():
            return []
        new_dfs = (
            raw.read(table, sorted(listing.keys() - applied_files.keys()))
            for table, listing in files_by_table.items()
        )
        return self.apply_load(
            f"files{self._loads.next_number()}", *new_dfs, weather, market, files
        )

    def apply_load(
        self,
        name: str,
        deliveries: DataFrame,
        flood_reports: DataFrame,
        weather: DataFrame,
        market: DataFrame,
        files: Mapping[str, str] | None = None,
    ) -> list[str]:
        """Ingest raw orders and flood reports, joined to the cleaned hourly feeds, and return the rewritten dates.

        Loads are idempotent and atomic: an already committed name is skipped, and a failed load commits nothing.
        """
        if any(commit.partition("-")[2] == name for commit in self._loads.names()):
            log.warning("Load %s has been applied before and is ignored.", name)
            return []
        previous_index = self._loads.note()
        stored_dates = previous_index.get("dates", {})
        applied_files = {**previous_index.get("files", {}), **(files or {})}
        orders = cleaning.clean_orders(deliveries, self.city.zone)
        reports = cleaning.clean_flood_reports(
            flood_reports, self.city.area, zone=self.city.zone
        )
        reports = reports.where(F.col("reported_at").isNotNull()).select(
            *field_names(_REPORT_SCHEMA)
        )
        order_dates, flood_dates = run_concurrently(
            self.spark,
            lambda: _collect_partition_dates(orders, "created_at"),
            lambda: _collect_partition_dates(reports, "reported_at"),
        )
        affected_dates = sorted(order_dates | (flood_dates & set(stored_dates)))

        stored_reports = self._read_folders(
            (f"{commit}/reports" for commit in self._loads.names()), _REPORT_SCHEMA
        )
        all_reports = stored_reports.unionByName(reports).where(
            _build_date_filter("reported_at", affected_dates)
        )
        conditions = materialize(
            hourly_conditions(weather, all_reports, market), "hours"
        )
        if dates_to_merge := [day for day in affected_dates if day in stored_dates]:
            renames = dict(
                zip(
                    ("actual_duration_min", "expected_duration_min"),
                    cleaning.ELAPSED_TIME_COLUMNS.values(),
                )
            )
            orders = orders.unionByName(
                self.read(dates_to_merge)
                .withColumnsRenamed(renames)
                .select(*orders.columns)
            )
        # Rebalance to write few files per date while splitting skewed dates that are too large for one task.
        rebalanced_orders = orders.withColumn(
            _PARTITION_COLUMN, _date_partition("created_at")
        ).hint("rebalance", _PARTITION_COLUMN)
        features = order_features(rebalanced_orders, conditions)

        with self._loads.folder.draft() as staging, overridden(
            self.spark, _MAX_PARALLELISM_CONF
        ):
            run_concurrently(
                self.spark,
                lambda: features.write.partitionBy(_PARTITION_COLUMN).parquet(
                    f"{staging.path}/features"
                ),
                lambda: reports.write.parquet(f"{staging.path}/reports"),
            )
            commit_by_date = {
                **stored_dates,
                **dict.fromkeys(affected_dates, self._loads.next_name(name)),
            }
            index = {
                "schema": features.drop(_PARTITION_COLUMN).schema.jsonValue(),
                "dates": commit_by_date,
                "files": applied_files,
            }
            self._loads.add(staging, name, index)
        log.info("Load %s rewrote %d dates.", name, len(affected_dates))
        return affected_dates

    def read(self, dates: list[str] | None = None) -> DataFrame:
        """Read the current features for all dates, or for the given stored dates in ``yyyy-MM-dd`` format."""
        if not (index := self._loads.note()):
            raise FileNotFoundError(
                f"No load has been applied to {self._loads.folder.path}."
            )
        commit_by_date = index["dates"]
        folders = (
            f"{commit_by_date[day]}/features/{_PARTITION_COLUMN}={day}"
            for day in (commit_by_date if dates is None else dates)
        )
        return self._read_folders(folders, StructType.fromJson(index["schema"]))

    def _read_folders(
        self, folders: Iterable[str], schema: StructType | str
    ) -> DataFrame:
        # Cap file listing parallelism; by default, Spark launches one task per directory.
        with overridden(
            self.spark,
            {_LISTING_PARALLELISM_KEY: self.spark.sparkContext.defaultParallelism},
        ):
            return read_parquet(
                self.spark,
                [f"{self._loads.folder.path}/{name}" for name in folders],
                schema,
            )


def _collect_partition_dates(df: DataFrame, timestamp_col: str) -> set[str]:
    """Collect the distinct date partitions to the driver. The result is small, with at most one value per day."""
    return {
        row[0] for row in df.select(_date_partition(timestamp_col)).distinct().collect()
    }


def _build_date_filter(timestamp_col: str, dates: list[str]) -> Column:
    """Build a predicate matching timestamps on the given dates. The range condition enables file skipping."""
    valid_dates = [day for day in dates if day != _NULL_DATE_PARTITION]
    if not valid_dates:
        return F.lit(False)
    day = F.col(timestamp_col).cast("date")
    date_array = F.split(F.lit(" ".join(valid_dates)), " ").cast("array<date>")
    return day.between(
        F.array_min(date_array), F.array_max(date_array)
    ) & F.array_contains(date_array, day)


def daily_summary(features: DataFrame) -> DataFrame:
    """Aggregate order, delay and flood metrics by local creation date."""
    return features.groupBy(F.col("created_at").cast("date").alias("order_date")).agg(
        F.count("*").alias("order_count"),
        F.count_if(is_late()).alias("late_count"),
        F.count_if(is_flooded()).alias("flooded_count"),
        F.avg("delay_min").alias("avg_delay_min"),
        F.avg("flood_avg_severity").alias("avg_flood_severity"),
    )
