"""Great-circle distance and coordinate helpers as native Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from oohreach.config import EARTH_RADIUS_M


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres; null when any coordinate is null.

    ``a`` is clamped into [0, 1] with ``when`` rather than ``least``/``greatest``
    because those skip nulls and would turn a missing coordinate into a value.
    The formula equals the chord-based distance between the 3-D unit vectors of
    the two points, so it stays meaningful for out-of-range latitudes too.
    """
    p1 = F.radians(_col(lat1))
    p2 = F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).when(a < 0.0, F.lit(0.0)).otherwise(a)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(a))


def canonical_lat_lon(lat, lon) -> tuple[Column, Column]:
    """Map any (lat, lon) pair to the same point with lat in [-90, 90], lon in [-180, 180).

    Used only to place points in search cells; distances are always computed
    from the stored values, which describe the same point on the sphere.
    """
    lat = _col(lat)
    lon = _col(lon)
    # Fold latitude into (-180, 180] first.
    lat_w = F.lit(180.0) - F.pmod(F.lit(180.0) - lat, F.lit(360.0))
    over = lat_w > 90.0
    under = lat_w < -90.0
    clat = F.when(over, F.lit(180.0) - lat_w).when(under, F.lit(-180.0) - lat_w).otherwise(lat_w)
    lon_s = F.when(over | under, lon + 180.0).otherwise(lon)
    clon = F.pmod(lon_s + 180.0, F.lit(360.0)) - 180.0
    return clat, clon


def degrees_for_metres(metres: float, radius_m: float = EARTH_RADIUS_M) -> float:
    """Angular distance in degrees subtended by ``metres`` on the sphere."""
    return math.degrees(metres / radius_m)


def grid_label(c, decimals: int) -> Column:
    """Reporting-grid label: the coordinate rounded, half away from zero."""
    return F.round(_col(c), decimals)
