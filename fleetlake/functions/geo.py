"""Positions and great-circle geometry as built-in column expressions.

A feed's ``location`` is JSON text ``[lat,lon]`` in decimal degrees (WGS84). It is
usable only when it is a JSON array of exactly two finite numbers; anything else
(null, other text, other lengths, strings inside) leaves the row without a position.
Distances are haversine distances on a sphere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def position(location: Column | str) -> Column:
    """``struct<lat double, lon double>`` parsed from location text, or null."""
    loc = F.col(location) if isinstance(location, str) else location
    arr = F.from_json(loc, "array<double>")
    lat, lon = F.get(arr, 0), F.get(arr, 1)
    usable = arr.isNotNull() & (F.size(arr) == 2) & _finite(lat) & _finite(lon)
    return F.when(usable, F.struct(lat.alias("lat"), lon.alias("lon")))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    # Rounding may take the root just above 1. ``least`` would turn a missing position into 1.
    root = F.sqrt(a)
    return F.lit(2 * radius_km) * F.asin(F.when(root > 1, 1.0).otherwise(root))


def initial_bearing_deg(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Initial great-circle bearing from point 1 to point 2, degrees clockwise from north in [0, 360)."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dlmb = F.radians(lon2 - lon1)
    y = F.sin(dlmb) * F.cos(phi2)
    x = F.cos(phi1) * F.sin(phi2) - F.sin(phi1) * F.cos(phi2) * F.cos(dlmb)
    deg = F.pmod(F.degrees(F.atan2(y, x)), F.lit(360.0))
    return F.when(deg >= 360.0, F.lit(0.0)).otherwise(deg)


def location_text(lat: Column, lon: Column) -> Column:
    """Compact ``[lat,lon]`` JSON text of a position, as the decoder renders arrays."""
    return F.to_json(F.array(lat, lon))


def grid_cell(coord: Column, cells_per_degree: int) -> Column:
    """Index of the grid cell holding ``coord``: floor(coord * cells_per_degree) as bigint."""
    return F.floor(coord * F.lit(float(cells_per_degree))).cast("bigint")
