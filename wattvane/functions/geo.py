"""Geospatial expressions for a spherical Earth, with coordinates in degrees."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


class BoundingBox(NamedTuple):
    """A longitude and latitude range with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float

    def contains(self, lat_col: str = "lat", lon_col: str = "lon") -> Column:
        """Return whether the coordinates in the given columns are inside the bounding box."""
        return F.col(lat_col).between(self.south, self.north) & F.col(lon_col).between(
            self.west, self.east
        )


# The area that forecasts are cropped to: Denmark and the waters around it.
FORECAST_BOX = BoundingBox(west=7.0, south=54.0, east=16.0, north=58.0)


def great_circle_km(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Return the haversine distance between two points, in kilometres."""
    sin_half_dlat = F.sin((F.radians(lat2) - F.radians(lat1)) / 2)
    sin_half_dlon = F.sin((F.radians(lon2) - F.radians(lon1)) / 2)
    haversine = sin_half_dlat * sin_half_dlat + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * (sin_half_dlon * sin_half_dlon)
    # Floating-point error can push the value just outside the domain of sqrt and asin.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.abs(haversine), F.lit(1.0))))


def unit_vector(lat_col: str = "lat", lon_col: str = "lon") -> dict[str, Column]:
    """Convert coordinates to ``x``, ``y``, ``z`` on the unit sphere.

    This avoids discontinuities at the poles and the antimeridian.
    """
    cos_lat = F.cos(F.radians(lat_col))
    return {
        "x": cos_lat * F.cos(F.radians(lon_col)),
        "y": cos_lat * F.sin(F.radians(lon_col)),
        "z": F.sin(F.radians(lat_col)),
    }


def bounding_box() -> list[Column]:
    """Return the aggregates ``min_x`` to ``max_z`` that bound a group of unit vectors."""
    return [
        agg_func(axis).alias(f"{prefix}_{axis}")
        for axis in "xyz"
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]


def vector_length(x: Column, y: Column, z: Column) -> Column:
    """Return the Euclidean length of a vector."""
    return F.sqrt(x * x + y * y + z * z)


def z_order(lat_col: str = "lat", lon_col: str = "lon") -> Column:
    """Return a Z-order sort key that clusters nearby points by interleaving coordinate bits."""

    def spread_bits(coord_col: str) -> Column:
        quantized = F.floor(F.pmod(F.col(coord_col) + 180, F.lit(360.0)) / 360 * 2**30)
        # Parsing the binary digits as base 4 inserts a zero bit between adjacent bits.
        return F.conv(F.bin(quantized), 4, 10).cast("long")

    return spread_bits(lat_col) * 2 + spread_bits(lon_col)
