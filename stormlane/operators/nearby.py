"""Geospatial radius joins and nearest-neighbour lookups against a catalog of sites."""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlane.functions.columns import all_of, finite, alias_columns
from stormlane.functions.geo import (
    CoordinateColumns,
    great_circle_m,
    to_ecef,
    project_to_plane,
    z_order,
)
from stormlane.operators.ball_tree import BallTree, min_distance_from
from stormlane.operators.joins import lookup
from stormlane.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Up to this many sites, an in-memory search within each task is cheaper than a shuffle.
MAX_SITES_PER_TASK = 4096
# Sites whose distances differ by less than this many metres are treated as tied.
TIE_TOLERANCE_M = 1e-7

_AXES = ("_x", "_y", "_z")
_CUBE_BITS = 20
_MAX_PAIRS_PER_BATCH = 32_768


def has_finite_coordinates(location: CoordinateColumns) -> Column:
    return all_of(finite(coordinate).isNotNull() for coordinate in location.columns())


def join_within_radius(
    df: DataFrame,
    location: CoordinateColumns,
    sites_df: DataFrame,
    site: CoordinateColumns,
    radius_m: float,
) -> DataFrame:
    """Inner join each row to the sites within ``radius_m`` of it.

    Coordinates are bucketed into a 3D grid of cubes at least as wide as the radius. Each site is replicated to its
    own cube and the 26 neighbouring ones, which makes this an equi-join that needs no shuffle of ``df``.
    """
    cube_width = max(1.001 * radius_m, 50.0)

    def get_cube_id(coords: CoordinateColumns) -> Column:
        return _encode_cube_id(
            *(F.floor(axis / cube_width) for axis in to_ecef(coords))
        )

    neighbour_offsets = F.lit(
        [_encode_cube_id(*offset) for offset in itertools.product((-1, 0, 1), repeat=3)]
    )
    replicated_sites_df = sites_df.where(has_finite_coordinates(site)).withColumn(
        "_step", F.explode(neighbour_offsets)
    )
    replicated_sites_df = replicated_sites_df.withColumn(
        "_cube", get_cube_id(site) + F.col("_step")
    ).drop("_step")
    candidates_df = lookup(
        df.where(has_finite_coordinates(location)).withColumn(
            "_cube", get_cube_id(location)
        ),
        replicated_sites_df,
        ["_cube"],
        "inner",
    )
    return candidates_df.where(great_circle_m(location, site) <= radius_m).drop("_cube")


def _encode_cube_id(x: Column | int, y: Column | int, z: Column | int) -> Column | int:
    return (x * (1 << _CUBE_BITS) + y) * (1 << _CUBE_BITS) + z


class NearestSiteIndex:
    """Nearest-neighbour index over a table of sites, with no distance limit. Ties go to the smallest ``key`` value."""

    def __init__(
        self,
        sites_df: DataFrame,
        site: CoordinateColumns,
        key: str,
        max_sites_per_task: int = MAX_SITES_PER_TASK,
    ):
        self._key_type = sites_df.schema[key].dataType
        site_coords_df = sites_df.where(has_finite_coordinates(site)).select(
            *alias_columns(dict(zip(_AXES, to_ecef(site)))),
            z_order(*project_to_plane(site)).alias("_curve"),
            key,
        )
        collected_sites = (
            site_coords_df.select(key, *_AXES)
            .orderBy(key)
            .limit(max_sites_per_task + 1)
            .collect()
        )
        self._sites = (
            collected_sites if len(collected_sites) <= max_sites_per_task else None
        )
        if self._sites is None:
            keyed_df = site_coords_df.withColumns(
                {"_all": F.lit(0), "_site": F.col(key)}
            )
            self._tree = BallTree.build(
                keyed_df, ["_all"], _AXES, [F.col("_curve")], {"_site": F.min}
            )

    def attach(
        self, df: DataFrame, location: CoordinateColumns, output_col: str
    ) -> DataFrame:
        """Add the nearest site's key as ``output_col``, or null if the row has no valid location or there are no sites."""
        if self._sites is None:
            return self._attach_by_tree(df, location, output_col)
        if not self._sites:
            return df.withColumn(output_col, F.lit(None).cast(self._key_type))
        site_keys = [site[0] for site in self._sites]
        site_coords = np.array([site[1:] for site in self._sites])
        # Marked as non-deterministic only to stop Spark from re-evaluating the UDF in downstream filters.
        nearest_site_udf = F.pandas_udf(
            _make_nearest_site_lookup(site_keys, site_coords), self._key_type
        ).asNondeterministic()
        return df.withColumn(
            output_col,
            F.when(
                has_finite_coordinates(location), nearest_site_udf(*to_ecef(location))
            ),
        )

    def _attach_by_tree(
        self, df: DataFrame, location: CoordinateColumns, output_col: str
    ) -> DataFrame:
        probe_cols = [f"_probe{axis}" for axis in _AXES]
        probes_df = df.withColumns(
            {
                **dict(zip(probe_cols, to_ecef(location))),
                "_all": F.when(has_finite_coordinates(location), 0),
            }
        )
        nearest_df = self._tree.closest(
            probes_df, min_distance_from([probe_cols], _AXES), TIE_TOLERANCE_M
        )
        return nearest_df.select(*df.columns, F.col("_site").alias(output_col))


def _make_nearest_site_lookup(
    site_keys: list, site_coords: np.ndarray
) -> Callable[[pd.Series, pd.Series, pd.Series], pd.Series]:
    def find_nearest_site(x: pd.Series, y: pd.Series, z: pd.Series) -> pd.Series:
        site_indices = _find_nearest_site_indices(
            np.nan_to_num(np.column_stack([x, y, z])), site_coords
        )
        return pd.Series(site_keys).take(site_indices).reset_index(drop=True)

    return find_nearest_site


def _find_nearest_site_indices(points: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest site, recursively bisecting the points to prune candidate sites."""
    bbox_min = points.min(axis=0)
    bbox_max = points.max(axis=0)
    # Centre the coordinates on the bounding box to keep the dot products, and their rounding errors, small.
    points = points - (bbox_min + bbox_max) / 2
    sites = sites - (bbox_min + bbox_max) / 2
    centre_distances = np.linalg.norm(sites, axis=1)
    candidates = np.flatnonzero(
        centre_distances
        <= centre_distances.min()
        + np.linalg.norm(bbox_max - bbox_min)
        + TIE_TOLERANCE_M
    )
    if len(points) * len(candidates) > _MAX_PAIRS_PER_BATCH:
        nearest_indices = np.empty(len(points), dtype=np.int64)
        for half in np.array_split(
            points[:, (bbox_max - bbox_min).argmax()].argsort(), 2
        ):
            nearest_indices[half] = _find_nearest_site_indices(
                points[half], sites[candidates]
            )
        return candidates[nearest_indices]
    # Half the squared distance, minus a term that is constant across sites.
    scores = centre_distances[candidates] ** 2 / 2 - points @ sites[candidates].T
    distances = np.linalg.norm(
        points - sites[candidates[scores.argmin(axis=1)]], axis=1
    )
    return candidates[
        (scores <= (scores.min(axis=1) + distances * TIE_TOLERANCE_M)[:, None]).argmax(
            axis=1
        )
    ]
