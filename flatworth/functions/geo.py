"""Geospatial distances and a locality-preserving sort key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
GRID_STEPS = 2**30


def great_circle_km(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Return the haversine distance in km, which is exactly 0 for identical coordinates."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lng_term = F.pow(F.sin(F.radians(lng_b - lng_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lng_term
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))))
    )


def unit_vector(lat: Column, lng: Column) -> dict[str, Column]:
    """Convert latitude and longitude to x, y and z on the unit sphere.

    Euclidean distance between these points gives the same ordering as great-circle distance, with
    no special case at the poles or the antimeridian.
    """
    phi, theta = F.radians(lat), F.radians(lng)
    return {
        "x": F.cos(phi) * F.cos(theta),
        "y": F.cos(phi) * F.sin(theta),
        "z": F.sin(phi),
    }


def z_order(lat: Column, lng: Column) -> Column:
    """Return the Z-order (Morton) code of the coordinates on a grid of roughly 4 cm cells."""

    def spread_bits(degrees: Column) -> Column:
        cell_index = F.floor(F.pmod(degrees + 180, 360) / 360 * GRID_STEPS)
        # Parsing the binary digits as base 4 inserts a zero between adjacent bits, ready for interleaving.
        return F.conv(F.bin(cell_index), 4, 10).cast("bigint")

    return spread_bits(lat) * 2 + spread_bits(lng)
