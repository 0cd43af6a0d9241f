"""Output storage for the batch jobs."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlane.functions.columns import ColumnOrName
from stormlane.scratch import new_scratch_path
from stormlane.session import run_concurrently
from stormlane.sources.files import StoragePath
from stormlane.sources.formats import write_csv, write_parquet

log = logging.getLogger(__name__)

# Partition column of order-level tables: the start date of the period in which the order was created.
PERIOD_COLUMN = "period"
PERIOD_GRANULARITIES = ("month", "week", "day")

_ORDER_TIME_COLUMN = "created_at"


@dataclass(frozen=True)
class Warehouse:
    """Stores Parquet tables under ``tables/``, CSV copies under ``csv/`` and models under ``models/``.

    If ``csv_copies`` is false, only reports and samples are written as CSV, not full tables. ``period`` is one of
    ``PERIOD_GRANULARITIES``; use a finer granularity once a partition holds several gigabytes of orders.
    """

    spark: SparkSession
    path: str
    csv_copies: bool = True
    period: str = "month"

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table_path(self, name: str) -> str:
        return f"{self.path}/tables/{name}"

    def csv_path(self, name: str) -> str:
        return f"{self.path}/csv/{name}"

    def model_path(self, name: str) -> str:
        return f"{self.path}/models/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name)).drop(PERIOD_COLUMN)

    def read_dates(self, name: str, start_date: date, end_date: date) -> DataFrame:
        """Read the orders created within an inclusive date range, pruning partitions outside it."""
        df = self.spark.read.parquet(self.table_path(name))
        if PERIOD_COLUMN in df.columns:
            df = df.where(
                F.col(PERIOD_COLUMN).between(
                    self._period_of(F.lit(start_date)), end_date
                )
            ).drop(PERIOD_COLUMN)
        return df.where(
            F.col(_ORDER_TIME_COLUMN).cast("date").between(start_date, end_date)
        )

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name, including its ``period`` column if present."""
        for name in StoragePath(self.spark, self.table_path("")).children():
            self.spark.read.parquet(self.table_path(name)).createOrReplaceTempView(name)

    def write(
        self, name: str, df: DataFrame, by_period: bool = False
    ) -> tuple[DataFrame, int]:
        """Overwrite a table, optionally partitioned by creation period. Return the stored table and its row count."""
        partition_cols = (
            {PERIOD_COLUMN: self._period_of(F.col(_ORDER_TIME_COLUMN).cast("date"))}
            if by_period
            else {}
        )
        row_count = write_parquet(
            df.withColumns(partition_cols),
            self.table_path(name),
            partition_by=list(partition_cols),
        )
        if by_period and not row_count:
            # An empty partitioned write creates no data files, so write an unpartitioned one to preserve the schema.
            write_parquet(df.limit(0), self.table_path(name))
        log.info("Wrote %d rows to %s.", row_count, name)
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.table_path(name))
            .drop(PERIOD_COLUMN),
            row_count,
        )

    def _period_of(self, date_col: Column) -> Column:
        return date_col if self.period == "day" else F.trunc(date_col, self.period)

    def copy_as_csv(self, name: str, df: DataFrame) -> None:
        if self.csv_copies:
            write_csv(df, self.csv_path(name))

    def publish(self, name: str, df: DataFrame, by_period: bool = False) -> DataFrame:
        """Overwrite a table and its CSV copy, and return the stored table."""
        stored_df, _ = self.write(name, df, by_period)
        self.copy_as_csv(name, stored_df)
        return stored_df

    def export_sample(self, name: str, df: DataFrame, num_rows: int) -> None:
        """Overwrite a single CSV file with up to ``num_rows`` arbitrary rows of a stored table."""
        # Coalesce first so one task scans files until the limit. Limiting first would shuffle num_rows from each split.
        write_csv(df.coalesce(1).limit(num_rows), self.csv_path(name))

    def publish_report(
        self,
        name: str,
        report: DataFrame,
        order_by: Sequence[ColumnOrName],
        decimals: int | Mapping[str, int] = 2,
    ) -> None:
        """Sort and round a small report, then overwrite both its table and its single CSV file.

        ``decimals`` is either the scale for all double columns or per-column overrides of the default of 2.
        """
        default_scale, overrides = (
            (decimals, {}) if isinstance(decimals, int) else (2, decimals)
        )
        double_cols = [
            column for column, data_type in report.dtypes if data_type == "double"
        ]
        sorted_df = report.coalesce(1).sortWithinPartitions(*order_by)
        rounded_df = sorted_df.withColumns(
            {
                column: F.round(column, overrides.get(column, default_scale))
                for column in double_cols
            }
        )
        run_concurrently(
            self.spark,
            lambda: rounded_df.write.mode("overwrite").parquet(self.table_path(name)),
            lambda: write_csv(rounded_df, self.csv_path(name)),
        )
