"""Geospatial points, distances and grid cells. Coordinates are in degrees and distances in metres."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormlane.functions.columns import (
    ColumnOrName,
    column,
    or_default,
    reusable,
    sum_columns,
)

EARTH_RADIUS_M = 6_371_000.0

# Metres per degree in the local planar projection used for point-to-segment distances.
PLANE_M_PER_LAT = 111_200.0
PLANE_M_PER_LNG = 109_200.0


class CoordinateColumns(NamedTuple):
    """The latitude and longitude columns of a point."""

    lat: ColumnOrName
    lng: ColumnOrName

    def columns(self) -> tuple[Column, Column]:
        return column(self.lat), column(self.lng)

    def where(self, condition: Column) -> CoordinateColumns:
        """Return these coordinates where the condition is true, and nulls elsewhere."""
        return CoordinateColumns(
            *(F.when(condition, coordinate) for coordinate in self.columns())
        )


SENDER_COORDS = CoordinateColumns("sender_lat", "sender_lng")
RECEIVER_COORDS = CoordinateColumns("receiver_lat", "receiver_lng")
REPORT_COORDS = CoordinateColumns("lat", "lng")
CATALOG_COORDS = CoordinateColumns("latitude", "longitude")


@dataclass(frozen=True)
class Area:
    """A latitude/longitude bounding box with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    @reusable
    def contains(self, coords: CoordinateColumns) -> Column:
        lat, lng = coords.columns()
        return lat.between(self.south, self.north) & lng.between(self.west, self.east)


# Bounding box of the default city.
CITY_BBOX = Area(south=10.4, north=11.2, west=106.3, east=107.1)


def endpoints_within_bbox(bbox: Area) -> Column:
    return bbox.contains(SENDER_COORDS) & bbox.contains(RECEIVER_COORDS)


@reusable
def great_circle_m(a: CoordinateColumns, b: CoordinateColumns) -> Column:
    """Return the haversine distance, which is symmetric and exactly 0 for identical points."""
    (lat_a, lng_a), (lat_b, lng_b) = a.columns(), b.columns()
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lng_term = (
        F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * F.pow(F.sin(F.radians(lng_b - lng_a) / 2), 2)
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(lat_term + lng_term))


def to_ecef(coords: CoordinateColumns) -> list[Column]:
    """Convert to earth-centred (ECEF) x, y and z in metres, so proximity checks need no trigonometry."""
    lat, lng = (F.radians(coordinate) for coordinate in coords.columns())
    return [
        EARTH_RADIUS_M * axis
        for axis in (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    ]


def arc_to_chord(arc_m: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def chord_to_arc(chord_m: ColumnOrName) -> Column:
    return 2 * EARTH_RADIUS_M * F.asin(column(chord_m) / (2 * EARTH_RADIUS_M))


def project_to_plane(coords: CoordinateColumns) -> list[Column]:
    """Convert to x and y in metres in the local planar projection."""
    lat, lng = coords.columns()
    return [lng * PLANE_M_PER_LNG, lat * PLANE_M_PER_LAT]


@reusable
def straight_distance(a: Sequence[ColumnOrName], b: Sequence[ColumnOrName]) -> Column:
    return F.sqrt(
        sum_columns(F.pow(column(p) - column(q), 2) for p, q in zip(a, b, strict=True))
    )


@dataclass(frozen=True)
class SegmentColumns:
    """Names of the columns that describe a line segment in the local planar projection."""

    middle_x: str = "middle_x"
    middle_y: str = "middle_y"
    half_length: str = "half_length"
    heading_x: str = "heading_x"
    heading_y: str = "heading_y"

    def between(
        self, start: CoordinateColumns, end: CoordinateColumns
    ) -> dict[str, Column]:
        """Build the columns for the segment from ``start`` to ``end``, which may have zero length."""
        (x0, y0), (x1, y1) = project_to_plane(start), project_to_plane(end)
        length = straight_distance((x0, y0), (x1, y1))
        return {
            self.middle_x: (x0 + x1) / 2,
            self.middle_y: (y0 + y1) / 2,
            self.half_length: length / 2,
            self.heading_x: or_default(F.try_divide(x1 - x0, length), 1.0),
            self.heading_y: or_default(F.try_divide(y1 - y0, length), 0.0),
        }

    @reusable
    def distance_to(self, point: Sequence[str]) -> Column:
        x, y = point
        dx = column(x) - column(self.middle_x)
        dy = column(y) - column(self.middle_y)
        along_track = dx * column(self.heading_x) + dy * column(self.heading_y)
        cross_track = dx * column(self.heading_y) - dy * column(self.heading_x)
        overshoot = F.greatest(
            F.abs(along_track) - column(self.half_length), F.lit(0.0)
        )
        return F.sqrt(F.pow(overshoot, 2) + F.pow(cross_track, 2))


def z_order(*axes: Column, bits: int = 20) -> Column:
    """Interleave the low bits of the axes into a Z-order (Morton) sort key that mostly preserves locality."""
    # Parsing the binary digits in a larger base leaves gaps for the bits of the other axes.
    spread_axes = (
        F.conv(F.bin(F.pmod(F.floor(axis), F.lit(1 << bits))), 1 << len(axes), 10)
        for axis in axes
    )
    return sum_columns(
        F.shiftleft(axis_bits.cast("long"), shift)
        for shift, axis_bits in enumerate(spread_axes)
    )


def to_grid_cell(
    coords: CoordinateColumns, cells_per_degree: int, prefix: str = ""
) -> list[Column]:
    """Return the ``lat_cell`` and ``lng_cell`` indices of a point on a square grid."""
    return [
        F.floor(coordinate * cells_per_degree).cast("int").alias(f"{prefix}{axis}_cell")
        for axis, coordinate in zip(CoordinateColumns._fields, coords.columns())
    ]
