"""Tests that compare the nearest-site join with a brute-force search."""

from __future__ import annotations

import math
import random

import pytest

from sensorloom.functions.geo import EARTH_RADIUS_M
from sensorloom.operators.nearest import join_nearest_site
from tests.building import create_df

POINTS_SCHEMA = "point int, latitude double, longitude double"
SITES_SCHEMA = "site_id int, latitude double, longitude double"


def haversine_metres(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_M
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def generate_coordinates(rng, count):
    """Yield random coordinates in a city, on both sides of the antimeridian and near the North Pole."""
    for _ in range(count):
        yield 41.9 + rng.gauss(0, 0.004), -87.6 + rng.gauss(0, 0.004)
        yield rng.uniform(-0.02, 0.02), rng.choice([-1, 1]) * rng.uniform(179.99, 180)
        yield rng.uniform(89.99, 90), rng.uniform(-180, 180)


@pytest.mark.parametrize("crowd", [128, 8])
def test_nearest_site_matches_brute_force_at_any_density_threshold(spark, crowd):
    rng = random.Random(5)
    points = list(generate_coordinates(rng, 150))
    sites = list(generate_coordinates(rng, 60)) * 2

    def find_nearest_site(point):
        distance, site_id = min(
            (haversine_metres(point, site), i) for i, site in enumerate(sites)
        )
        return site_id if distance <= 500 else None

    result_df = join_nearest_site(
        create_df(
            spark, POINTS_SCHEMA, [(i, *point) for i, point in enumerate(points)]
        ),
        create_df(spark, SITES_SCHEMA, [(i, *site) for i, site in enumerate(sites)]),
        "site_id",
        500,
        crowd,
    )
    assert sorted((row.point, row.site_id) for row in result_df.collect()) == list(
        enumerate(map(find_nearest_site, points))
    )


def test_breaks_ties_by_lowest_id_and_keeps_unmatched_points(spark):
    degrees_per_metre = math.degrees(1 / EARTH_RADIUS_M)
    sites = create_df(
        spark,
        SITES_SCHEMA,
        [(7, 0.0, 0.001), (4, 0.0, -0.001), (1, None, 0.0), (9, 10.0, 10.0)],
    )
    boundary_positions = [
        (10 + distance * degrees_per_metre, 10.0) for distance in (499.999, 500.001)
    ]
    positions = [(0.0, 0.0), (-0.0, 0.0), (None, 0.0), *boundary_positions]
    points = create_df(
        spark, POINTS_SCHEMA, [(i, *position) for i, position in enumerate(positions)]
    )
    result_df = join_nearest_site(points, sites, "site_id", 500)
    assert [row.site_id for row in result_df.orderBy("point").collect()] == [
        4,
        4,
        None,
        9,
        None,
    ]
