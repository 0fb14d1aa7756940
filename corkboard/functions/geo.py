"""Geospatial expressions for coordinates in degrees, assuming a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Return true if both coordinates are non-null and in range. The result is never null."""
    return F.coalesce(
        latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False)
    )


def grid_cell(degrees: Column, cells_per_degree: int = 1) -> Column:
    """Return the grid cell index of a latitude or longitude. Cell 0 starts at 0 degrees."""
    return F.floor(degrees * cells_per_degree).cast("int")


def cartesian_km(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z``, which are continuous at the antimeridian and the poles."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat_rad) * F.cos(lon_rad),
        "y": EARTH_RADIUS_KM * F.cos(lat_rad) * F.sin(lon_rad),
        "z": EARTH_RADIUS_KM * F.sin(lat_rad),
    }


def great_circle_km(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Return the great-circle distance using the haversine formula, which stays accurate at short distances."""

    def haversine(degrees: Column) -> Column:
        return F.sin(F.radians(degrees) / 2) ** 2

    cos_lat_product = F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b))
    hav_central_angle = haversine(
        latitude_b - latitude_a
    ) + cos_lat_product * haversine(longitude_b - longitude_a)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(hav_central_angle, F.lit(1.0))))
