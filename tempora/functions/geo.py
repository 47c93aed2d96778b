"""Great-circle distance as a Spark column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in km used by the forecast model.
EARTH_RADIUS_KM = 6367.0


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    ``a`` is capped at 1 so rounding can never make ``asin`` return NaN.
    Arguments may be columns or numbers.
    """
    lat1, lon1, lat2, lon2 = (c if isinstance(c, Column) else F.lit(float(c)) for c in (lat1, lon1, lat2, lon2))
    rlat1, rlat2 = F.radians(lat1), F.radians(lat2)
    dlat = rlat2 - rlat1
    dlon = F.radians(lon2) - F.radians(lon1)
    s_lat, s_lon = F.sin(dlat / 2), F.sin(dlon / 2)
    a = s_lat * s_lat + F.cos(rlat1) * F.cos(rlat2) * (s_lon * s_lon)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(a))


def place_distance_km(lat, lon, station_lat: Column, station_lon: Column, legacy: bool = False) -> Column:
    """Distance from a place to a station.

    ``legacy`` swaps latitude and longitude for both points, reproducing the
    original script, which passed (lat, lon) to a function expecting (lon, lat).
    """
    if legacy:
        return haversine_km(lon, lat, station_lon, station_lat)
    return haversine_km(lat, lon, station_lat, station_lon)
