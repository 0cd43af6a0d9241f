"""Cleaned views over a folder of raw historical tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stormlane.functions.city import DEFAULT_CITY, City
from stormlane.plans import cleaning
from stormlane.plans.features import hourly_conditions, order_features
from stormlane.scratch import MaterializedTable, materialize
from stormlane.sources.formats import RawFolder

# Sources of the hourly conditions.
WEATHER = "weather"
FLOODS = "flood_reports"
MARKET = "market"


class History:
    """Lazy views for ad-hoc analysis, so that each query scans only the raw columns and rows that it needs.

    Only the small ``hours`` table is materialized. ``hours`` and ``features`` include condition columns from
    the selected ``sources`` only; other sources are not read to build them.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        sources: Sequence[str] = (WEATHER, FLOODS, MARKET),
        city: City = DEFAULT_CITY,
    ):
        self.raw = RawFolder(spark, data_dir, city=city)
        self.city = city
        self.sources = sources

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw.read("deliveries"), self.city.zone)

    @cached_property
    def weather(self) -> DataFrame:
        return cleaning.clean_weather(self.raw.read("weather_hours"), self.city.zone)

    @cached_property
    def market(self) -> DataFrame:
        return cleaning.clean_market(self.raw.read("market_hours"), self.city.zone)

    @cached_property
    def flood_reports(self) -> DataFrame:
        return cleaning.clean_flood_reports(
            self.raw.read("flood_reports"), self.city.area, zone=self.city.zone
        )

    @cached_property
    def hours(self) -> MaterializedTable:
        return materialize(
            hourly_conditions(
                **{source: getattr(self, source) for source in self.sources}
            ),
            "hours",
        )

    @cached_property
    def features(self) -> DataFrame:
        return order_features(self.orders, self.hours)
