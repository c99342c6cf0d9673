"""Great-circle distance and the coarse box around the receiver."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytrack.settings import EARTH_RADIUS_NM, NM_PER_DEGREE, STATION, Station


def haversine_nm(lat: Column, lon: Column, station: Station = STATION) -> Column:
    """Distance in nautical miles from the station; null if either input is null."""
    # Differences are taken in degrees and then converted, as the feed's
    # geofence defines them; the term is clamped so rounding never exceeds 1.
    phi1 = math.radians(station.lat)
    dphi = F.radians(lat - F.lit(station.lat))
    dlam = F.radians(lon - F.lit(station.lon))
    a = F.pow(F.sin(dphi / 2), 2) + F.lit(math.cos(phi1)) * F.cos(F.radians(lat)) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * EARTH_RADIUS_NM) * F.asin(F.sqrt(F.when(a > 1, F.lit(1.0)).otherwise(a)))


def great_circle_nm(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in nautical miles between two positions; null if any input is null."""
    across = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2) * F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    a = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + across
    return F.lit(2 * EARTH_RADIUS_NM) * F.asin(F.sqrt(F.when(a > 1, F.lit(1.0)).otherwise(a)))


def bounding_box(station: Station = STATION) -> tuple[float, float, float, float]:
    """(lat_min, lat_max, lon_min, lon_max), each rounded to four decimals."""
    dlat = station.radius_nm / NM_PER_DEGREE
    dlon = station.radius_nm / (NM_PER_DEGREE * math.cos(math.radians(station.lat)))
    return (
        round(station.lat - dlat, 4),
        round(station.lat + dlat, 4),
        round(station.lon - dlon, 4),
        round(station.lon + dlon, 4),
    )


def in_box(lat: Column, lon: Column, station: Station = STATION) -> Column:
    """Literal range predicates, so the optimizer can push them into scans."""
    lat_min, lat_max, lon_min, lon_max = bounding_box(station)
    return lat.between(lat_min, lat_max) & lon.between(lon_min, lon_max)
