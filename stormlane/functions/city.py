"""Per-city configuration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import DateTimeException
from pyspark.sql import SparkSession

from stormlane.functions.geo import CITY_BBOX, Area
from stormlane.functions.times import LOCAL_OFFSET, Zone


@dataclass(frozen=True)
class City:
    """A city's time zone and bounding box. Flood reports outside the box are dropped."""

    zone: Zone = LOCAL_OFFSET
    area: Area = CITY_BBOX

    def check_zone(self, spark: SparkSession) -> None:
        """Validate the time zone name against Spark, since Spark performs the conversions."""
        if isinstance(self.zone, str):
            try:
                spark.sql(
                    "SELECT convert_timezone('UTC', ?, TIMESTAMP_NTZ '2000-01-01')",
                    [self.zone],
                ).collect()
            except DateTimeException as error:
                raise ValueError(f"There is no time zone named {self.zone}.") from error


DEFAULT_CITY = City()
