"""Weather, flood and traffic conditions, and the policies that segment orders by them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormlane.functions.columns import (
    ColumnOrName,
    all_of,
    bucketize,
    column,
    case_when,
    to_indicator,
    or_default,
    reusable,
)

# Labels for the weather station's condition codes 1 to 27.
CONDITION_LABELS = (
    "Clear",
    "Fair",
    "Cloudy",
    "Overcast",
    "Foggy",
    "Freezing Fog",
    "Light Rain",
    "Rain",
    "Heavy Rain",
    "Freezing Rain",
    "Heavy Freezing Rain",
    "Sleet",
    "Heavy Sleet",
    "Light Snowfall",
    "Snowfall",
    "Heavy Snowfall",
    "Rain Shower",
    "Heavy Rain Shower",
    "Sleet Shower",
    "Heavy Sleet Shower",
    "Snow Shower",
    "Heavy Snow Shower",
    "Lightning",
    "Hail",
    "Thunderstorm",
    "Heavy Thunderstorm",
    "Storm",
)
# Codes that count as heavy rain regardless of measured precipitation: rain of any intensity and rain showers.
RAIN_CODES = (7, 8, 9, 17, 18)
# Codes for lightning, hail and storms.
STORM_CODES = (23, 24, 25, 26, 27)
# Labels that count as rain in the route analysis.
HEAVY_RAIN_LABELS = ("Heavy Rain", "Thunderstorm")

# Hourly precipitation thresholds (exclusive) for heavy rain, and for rain in the streaming services.
HEAVY_RAIN_MM = 5.0
LIVE_RAIN_THRESHOLD_MM = 10.0
# Water deeper than this is impassable by motorbike.
IMPASSABLE_DEPTH_CM = 20.0

# Upper bounds of the rain levels (mm per hour) and the congestion levels (index from 0 to 10).
RAIN_LEVELS = {"light": 2.5, "moderate": 7.5}
CONGESTION_LEVELS = {"free_flow": 2.0, "normal": 4.0, "congested": 6.0, "heavy": 8.0}

# Weights of depth (cm) and duration (minutes) in the flood severity score.
SEVERITY_PER_CM = 0.7
SEVERITY_PER_MINUTE = 0.3


@reusable
def condition_label(code: ColumnOrName) -> Column:
    code = column(code)
    label = F.when(
        code.between(1, len(CONDITION_LABELS)),
        F.element_at(F.lit(list(CONDITION_LABELS)), code),
    )
    return or_default(label, "Unknown")


@reusable
def heavy_rain_flag(prcp_mm: ColumnOrName, code: ColumnOrName) -> Column:
    return to_indicator(
        (column(prcp_mm) > HEAVY_RAIN_MM) | column(code).isin(*RAIN_CODES)
    )


@reusable
def rain_level(prcp_mm: ColumnOrName) -> Column:
    """Bucket precipitation into ``no_rain`` (zero or null), ``light``, ``moderate`` or ``heavy``."""
    return F.when(or_default(prcp_mm, 0.0) == 0, "no_rain").otherwise(
        bucketize(prcp_mm, RAIN_LEVELS, "heavy")
    )


@reusable
def congestion_level(index: ColumnOrName, unknown: str = "gridlock") -> Column:
    """Bucket the index into five levels. Null maps to ``unknown``, so by default it is priced as the worst level."""
    return F.when(column(index).isNull(), unknown).otherwise(
        bucketize(index, CONGESTION_LEVELS, "gridlock")
    )


def is_high_congestion(index: ColumnOrName = "traffic_congestion_index") -> Column:
    return column(index) >= CONGESTION_LEVELS["congested"]


@reusable
def weighted_severity(depth_cm: ColumnOrName, duration_min: ColumnOrName) -> Column:
    return SEVERITY_PER_CM * column(depth_cm) + SEVERITY_PER_MINUTE * column(
        duration_min
    )


def product_severity(depth_cm: ColumnOrName, duration_min: ColumnOrName) -> Column:
    return column(depth_cm) * column(duration_min) / 100


SeverityFormula = Callable[[ColumnOrName, ColumnOrName], Column]


@reusable
def is_wet() -> Column:
    return F.col("prcp_mm") > HEAVY_RAIN_MM


@reusable
def is_flooded() -> Column:
    return F.col("has_flood") == 1


def is_rainy() -> Column:
    return F.col("is_heavy_rain") == 1


def is_under_water() -> Column:
    return F.col("flood_avg_depth_cm") > 0


def _is_heavy_rain() -> Column:
    return is_wet() | F.col("condition_label").isin(*HEAVY_RAIN_LABELS)


def _is_live_rain() -> Column:
    return F.col("prcp_mm") > LIVE_RAIN_THRESHOLD_MM


# Each policy maps labels, in precedence order, to predicates that must all be true. The last label is the default.
SEGMENT_POLICIES: dict[str, dict[str, tuple[Callable[[], Column], ...]]] = {
    "risk": {
        "CRITICAL_Rain_Flood": (is_wet, is_flooded),
        "HIGH_Rain_Only": (is_wet,),
        "STRESS_Flood_Only": (is_flooded,),
        "NORMAL": (),
    },
    "economic": {
        "rain_flood": (is_rainy, is_flooded),
        "flood_only": (is_flooded,),
        "rain_only": (is_rainy,),
        "normal": (),
    },
    "spatial": {
        "rain_flood": (is_wet, is_flooded),
        "flood_only": (is_flooded,),
        "rain_only": (_is_heavy_rain,),
        "normal": (),
    },
    "training": {"flood_only": (is_under_water,), "normal": ()},
    "three_way": {"flood_only": (is_flooded,), "rain_only": (is_rainy,), "normal": ()},
    "live": {"rain": (_is_live_rain,), "normal": ()},
}


@reusable
def segment(policy: str) -> Column:
    """Return the row's segment label under one of ``SEGMENT_POLICIES``. The result is never null."""
    *cases, (default_label, _) = SEGMENT_POLICIES[policy].items()
    return case_when(
        ((all_of(pred() for pred in predicates), label) for label, predicates in cases),
        default_label,
    )
