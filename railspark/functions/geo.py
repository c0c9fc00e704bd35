"""Planar distance in raw degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def planar_distance(lat: Column, lon: Column, lat0: float, lon0: float) -> Column:
    """Euclidean distance in degrees, treating longitude and latitude alike.

    This is the historical nearest-station metric, not a geodesic; NULL when a
    coordinate is NULL.
    """
    return F.sqrt(F.pow(lat - F.lit(lat0), 2) + F.pow(lon - F.lit(lon0), 2))
