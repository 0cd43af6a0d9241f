"""Build the feature table for multiple cities, each with its own time zone, bounding box and output directory."""

from __future__ import annotations

import functools
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlane.functions.city import DEFAULT_CITY, City
from stormlane.functions.delivery import is_late
from stormlane.functions.geo import Area
from stormlane.jobs.batch import PROCESSING_STAGES, BatchRun
from stormlane.jobs.processing import FEATURES
from stormlane.plans.features import HOUR_KEY
from stormlane.session import run_concurrently
from stormlane.sources.formats import RawFolder
from stormlane.sources.warehouse import Warehouse

# The default city with its IANA time zone (including historical offsets), and its centre with a half-hour offset and DST.
CITY_PROFILES = {
    "home": replace(DEFAULT_CITY, zone="Asia/Ho_Chi_Minh"),
    "trial": City(
        "Australia/Adelaide", Area(south=10.7, north=10.85, west=106.6, east=106.75)
    ),
}

_HOURLY_CONDITION_COLUMNS = ("prcp_mm", "traffic_congestion_index", "flood_point_count")


def run_profiles(
    raw: RawFolder, out: Warehouse, profiles: Mapping[str, City] = CITY_PROFILES
) -> DataFrame:
    """Build each profile's tables in its own subdirectory and return order and condition metrics per local hour.

    An unknown time zone in any profile raises an error before anything is written.
    """
    runs = {
        name: BatchRun(replace(raw, city=city), replace(out, path=f"{out.path}/{name}"))
        for name, city in profiles.items()
    }

    def run_and_summarise(name: str) -> DataFrame:
        runs[name].run([*PROCESSING_STAGES, "features"])
        by_hour = (
            runs[name]
            .out.read(FEATURES)
            .groupBy(F.lit(name).alias("profile"), HOUR_KEY)
        )
        return by_hour.agg(
            F.count("*").alias("order_count"),
            F.count_if(is_late()).alias("late_count"),
            F.avg("actual_duration_min").alias("avg_duration_min"),
            *(
                F.max(col_name).alias(col_name)
                for col_name in _HOURLY_CONDITION_COLUMNS
            ),
        )

    summaries = run_concurrently(
        raw.spark, *(functools.partial(run_and_summarise, name) for name in runs)
    )
    return functools.reduce(DataFrame.union, summaries)
