"""Exact nearest-neighbour join on the sphere.

Space is partitioned into a 3D grid, and each point is compared only with sites in the cells within its
search radius. Dense cells are subdivided into eight, as in an octree, and cells that cannot contain
the point's nearest site are pruned. This keeps the cost per point low even in a dense city centre,
without ever missing the nearest site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.functions.geo import cartesian_m, great_circle_m
from sensorloom.functions.vectors import magnitude
from sensorloom.operators.columns import union_by_name
from sensorloom.operators.joins import anti_join, semi_join, join_dimension
from sensorloom.sources.scratch import materialize

COORDINATE_COLUMNS = ["latitude", "longitude"]

_AXES = ("x", "y", "z")
_GRID_CELL_COLUMNS = [f"cube_{axis}" for axis in _AXES]
# Distances equal to the nearest micrometre are ties; smaller differences are rounding error.
_TIE_TOLERANCE_M = 1e-6
_SEARCH_MARGIN_M = 10 * _TIE_TOLERANCE_M


def join_nearest_site(
    points_df: DataFrame,
    sites_df: DataFrame,
    site_id_col: str,
    radius_m: float,
    max_sites_per_cell: int = 128,
) -> DataFrame:
    """Join each point to the nearest site within ``radius_m``.

    Both inputs need ``latitude`` and ``longitude``. Ties are broken by the lowest ``site_id_col``, which
    must be unique. Points with null coordinates or no site in range are kept, with null site columns.
    Cells with more than ``max_sites_per_cell`` sites are subdivided; this affects performance only.
    """
    # Deduplicate coordinates on both sides so that each location is searched once.
    query_df = _with_cartesian_coordinates(
        points_df.select(*COORDINATE_COLUMNS).dropna().distinct(), prefix=""
    )
    distinct_sites_df = (
        sites_df.dropna(subset=COORDINATE_COLUMNS)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.min(site_id_col).alias("site"))
    )
    site_coords_df = _with_cartesian_coordinates(
        distinct_sites_df, prefix="site_"
    ).withColumnsRenamed({name: f"site_{name}" for name in COORDINATE_COLUMNS})

    euclidean_m = magnitude([F.col(axis) - F.col(f"site_{axis}") for axis in _AXES])
    nearest_df = (
        _find_candidate_pairs(
            query_df, site_coords_df, radius_m + _SEARCH_MARGIN_M, max_sites_per_cell
        )
        .filter(euclidean_m <= radius_m + _SEARCH_MARGIN_M)
        .withColumn(
            "metres",
            great_circle_m(*COORDINATE_COLUMNS, "site_latitude", "site_longitude"),
        )
        .filter(F.col("metres") <= radius_m)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(
            F.min(F.struct(F.rint(F.col("metres") / _TIE_TOLERANCE_M), "site"))[
                "site"
            ].alias(site_id_col)
        )
    )
    return join_dimension(
        points_df,
        join_dimension(nearest_df, sites_df.drop(*COORDINATE_COLUMNS), site_id_col),
        COORDINATE_COLUMNS,
    )


def _with_cartesian_coordinates(df: DataFrame, prefix: str) -> DataFrame:
    return df.withColumns(
        {
            prefix + axis: coord
            for axis, coord in zip(_AXES, cartesian_m(*COORDINATE_COLUMNS))
        }
    )


def _find_candidate_pairs(
    points_df: DataFrame, sites_df: DataFrame, radius_m: float, max_sites_per_cell: int
) -> DataFrame:
    """Return candidate point-site pairs, guaranteed to include each point's nearest site within the radius."""
    cell_size_m = 2 * radius_m
    probes_df = points_df.withColumn("reach", F.lit(radius_m))
    for axis, cell_col in zip(_AXES, _GRID_CELL_COLUMNS):
        cell_range = F.sequence(
            F.floor((F.col(axis) - radius_m) / cell_size_m),
            F.floor((F.col(axis) + radius_m) / cell_size_m),
        )
        probes_df = probes_df.withColumn(cell_col, F.explode(cell_range))

    pair_dfs = []
    while True:
        sites_df = sites_df.withColumns(
            {
                cell_col: F.floor(F.col(f"site_{axis}") / cell_size_m)
                for axis, cell_col in zip(_AXES, _GRID_CELL_COLUMNS)
            }
        )
        dense_cells_df = _find_dense_cells(sites_df, max_sites_per_cell)
        if cell_size_m < _SEARCH_MARGIN_M or dense_cells_df.isEmpty():
            return union_by_name(
                [
                    *pair_dfs,
                    join_dimension(probes_df, sites_df, _GRID_CELL_COLUMNS, "inner"),
                ]
            )
        dense_cells_df = materialize(dense_cells_df)
        pair_dfs.append(
            join_dimension(
                probes_df,
                anti_join(sites_df, dense_cells_df, _GRID_CELL_COLUMNS),
                _GRID_CELL_COLUMNS,
                "inner",
            )
        )
        sites_df = materialize(semi_join(sites_df, dense_cells_df, _GRID_CELL_COLUMNS))
        probes_df = materialize(_prune_dense_cell_probes(probes_df, dense_cells_df))
        for cell_col in _GRID_CELL_COLUMNS:
            probes_df = probes_df.withColumn(
                cell_col,
                F.explode(F.array(F.col(cell_col) * 2, F.col(cell_col) * 2 + 1)),
            )
        cell_size_m /= 2


def _find_dense_cells(sites_df: DataFrame, max_sites_per_cell: int) -> DataFrame:
    """Return cells with more than ``max_sites_per_cell`` sites, each with the bounding box of its sites."""
    lower_bounds = [F.min(f"site_{axis}").alias(f"low_{axis}") for axis in _AXES]
    upper_bounds = [F.max(f"site_{axis}").alias(f"high_{axis}") for axis in _AXES]
    cells_df = sites_df.groupBy(*_GRID_CELL_COLUMNS).agg(
        F.count("*").alias("sites"), *lower_bounds, *upper_bounds
    )
    return cells_df.filter(F.col("sites") > max_sites_per_cell).drop("sites")


def _prune_dense_cell_probes(
    probes_df: DataFrame, dense_cells_df: DataFrame
) -> DataFrame:
    """Tighten each point's search radius and keep the probes of dense cells that may contain its nearest site."""

    def get_bbox_offsets(axis: str) -> tuple[Column, Column]:
        return F.col(f"low_{axis}") - F.col(axis), F.col(axis) - F.col(f"high_{axis}")

    min_distance = magnitude(
        [F.greatest(*get_bbox_offsets(axis), F.lit(0.0)) for axis in _AXES]
    )
    max_distance = magnitude([F.least(*get_bbox_offsets(axis)) for axis in _AXES])
    upper_bound = (
        F.min(max_distance).over(Window.partitionBy(*COORDINATE_COLUMNS))
        + _SEARCH_MARGIN_M
    )
    return (
        join_dimension(probes_df, dense_cells_df, _GRID_CELL_COLUMNS, "inner")
        .withColumn("reach", F.least("reach", upper_bound))
        .filter(min_distance <= F.col("reach"))
        .select(*probes_df.columns)
    )
