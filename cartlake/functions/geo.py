"""Coordinate validation and distance expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt

from cartlake.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0

# Bounding box of the country served, in degrees. Swapped and zeroed coordinates fall outside it.
LATITUDE_RANGE = (-35.0, 6.0)
LONGITUDE_RANGE = (-75.0, -30.0)


def in_service_area(lat: ColumnOrName, lng: ColumnOrName) -> Column:
    """Return whether a point is within the country's bounding box (inclusive)."""
    return as_column(lat).between(*LATITUDE_RANGE) & as_column(lng).between(
        *LONGITUDE_RANGE
    )


def distance_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the haversine great-circle distance in kilometers; exactly 0 for identical points."""
    sin_half_dlat = sin(radians(as_column(lat_b) - as_column(lat_a)) / 2)
    sin_half_dlng = sin(radians(as_column(lng_b) - as_column(lng_a)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlng * sin_half_dlng
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(haversine))
