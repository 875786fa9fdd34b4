"""Geospatial expressions on a spherical Earth model. Latitudes and longitudes are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorloom.functions.values import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0


def great_circle_m(
    latitude_a: ColumnOrName,
    longitude_a: ColumnOrName,
    latitude_b: ColumnOrName,
    longitude_b: ColumnOrName,
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(as_column(latitude_b) - as_column(latitude_a)) / 2)
    sin_half_dlon = F.sin(
        F.radians(as_column(longitude_b) - as_column(longitude_a)) / 2
    )
    cos_lats = F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b))
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(
            F.sqrt(
                sin_half_dlat * sin_half_dlat + cos_lats * sin_half_dlon * sin_half_dlon
            )
        )
    )


def cartesian_m(
    latitude: ColumnOrName, longitude: ColumnOrName
) -> tuple[Column, Column, Column]:
    """Return Earth-centred (x, y, z) coordinates in metres, which are continuous at the poles and antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = EARTH_RADIUS_M * F.cos(lat_rad)
    return (
        xy_radius * F.cos(lon_rad),
        xy_radius * F.sin(lon_rad),
        EARTH_RADIUS_M * F.sin(lat_rad),
    )


def coordinate_key(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Build a ``"lat, lon"`` key with exactly six decimals, rounded half away from zero, with no negative zero."""
    lat_str, lon_str = (
        as_column(coord).try_cast("decimal(38,6)").cast("string")
        for coord in (latitude, longitude)
    )
    return F.concat(lat_str, F.lit(", "), lon_str)
