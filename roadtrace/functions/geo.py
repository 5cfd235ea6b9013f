"""Column expressions for distances, times and rounding.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in km used for great-circle distances.
EARTH_RADIUS_KM = 6371.009
# Metres per degree of latitude in the local matching plane.
METRES_PER_DEGREE = 111195.08


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def round_half_even(x, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, as ``rint(x * 10^d) / 10^d``."""
    scale = float(10 ** digits)
    return F.rint(_c(x) * F.lit(scale)) / F.lit(scale)


def great_circle_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance on a sphere; the haversine term is capped at 1."""
    y1, y2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dy = y2 - y1
    dx = F.radians(_c(lon2)) - F.radians(_c(lon1))
    h = F.pow(F.sin(dy / 2), 2) + F.cos(y1) * F.cos(y2) * F.pow(F.sin(dx / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(h))


def planar_degrees(lat1, lon1, lat2, lon2) -> Column:
    """Euclidean distance in degrees, with no scaling by latitude."""
    return F.sqrt(F.pow(_c(lat2) - _c(lat1), 2) + F.pow(_c(lon2) - _c(lon1), 2))


def elapsed_seconds(t1, t2) -> Column:
    """Seconds from timestamp ``t1`` to ``t2``, at microsecond precision."""
    return (F.unix_micros(_c(t2)) - F.unix_micros(_c(t1))) / F.lit(1e6)


def segment_distance_m(plat, plon, alat, alon, blat, blon) -> Column:
    """Distance in metres from a point to the straight segment A-B.

    Measured in a local plane at the point: metres north are
    ``METRES_PER_DEGREE`` per degree latitude, metres east the same times the
    cosine of the point's latitude. The projection parameter is clamped to the
    segment; a zero-length segment is its end point.
    """
    kx = F.lit(METRES_PER_DEGREE) * F.cos(F.radians(_c(plat)))
    ky = F.lit(METRES_PER_DEGREE)
    ax, ay = (_c(alon) - _c(plon)) * kx, (_c(alat) - _c(plat)) * ky
    bx, by = (_c(blon) - _c(plon)) * kx, (_c(blat) - _c(plat)) * ky
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, -(ax * dx + ay * dy) / len2).otherwise(F.lit(0.0))
    t = F.when(t < 0, F.lit(0.0)).when(t > 1, F.lit(1.0)).otherwise(t)
    cx, cy = ax + t * dx, ay + t * dy
    return F.sqrt(cx * cx + cy * cy)


def segment_distance_degrees(plat, plon, alat, alon, blat, blon) -> Column:
    """Planar distance in degrees from a point to segment A-B, with no latitude scaling."""
    ax, ay = _c(alon) - _c(plon), _c(alat) - _c(plat)
    bx, by = _c(blon) - _c(plon), _c(blat) - _c(plat)
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, -(ax * dx + ay * dy) / len2).otherwise(F.lit(0.0))
    t = F.when(t < 0, F.lit(0.0)).when(t > 1, F.lit(1.0)).otherwise(t)
    cx, cy = ax + t * dx, ay + t * dy
    return F.sqrt(cx * cx + cy * cy)


def text_to_long(text) -> Column:
    """Integral text to BIGINT (surrounding spaces allowed); anything else gives NULL."""
    t = F.trim(_c(text))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def text_to_double(text) -> Column:
    """Numeric text to DOUBLE; empty, non-numeric, ``nan`` and infinite text give NULL."""
    t = F.trim(_c(text))
    return F.when(t.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"),
                  t.try_cast("double"))


def parse_pair(text) -> Column:
    """Parse tuple text such as ``(3, None)`` into ``struct(first, second)`` of longs.

    ``None`` gives NULL; text that is not a two-item tuple gives both NULL.
    """
    pattern = r"^\s*\(\s*([^,()]*?)\s*,\s*([^,()]*?)\s*\)\s*$"
    t = _c(text)
    items = [F.regexp_extract(t, pattern, i) for i in (1, 2)]
    ok = t.rlike(pattern)
    for item in items:
        ok = ok & ((item == "None") | text_to_long(item).isNotNull())
    first, second = (F.when(ok, text_to_long(item)) for item in items)
    return F.struct(first.alias("first"), second.alias("second"))


# WGS84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
# UTM: scale on the central meridian, false easting, false northing south of the equator (m).
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0


def utm_zone(mean_lon: float) -> int:
    """UTM zone number of a longitude: ``floor((lon + 180) / 6) + 1``."""
    import math
    return int(math.floor((mean_lon + 180.0) / 6.0)) + 1


def utm_xy(lat, lon, zone: int, south: bool) -> tuple[Column, Column]:
    """Easting and northing (m) of WGS84 degrees in a UTM zone, by the Krueger series.

    Third-order series in the third flattening; within a zone it is accurate
    to well under a millimetre.
    """
    import math
    n = WGS84_F / (2 - WGS84_F)
    big_a = WGS84_A / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    alpha = (n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16,
             13 * n ** 2 / 48 - 3 * n ** 3 / 5,
             61 * n ** 3 / 240)
    c = 2 * math.sqrt(n) / (1 + n)
    lon0 = math.radians((zone - 1) * 6 - 180 + 3)
    phi = F.radians(_c(lat))
    dl = F.radians(_c(lon)) - F.lit(lon0)
    sphi = F.sin(phi)
    t = F.sinh(F.atanh(sphi) - F.lit(c) * F.atanh(F.lit(c) * sphi))
    xi = F.atan2(t, F.cos(dl))
    eta = F.atanh(F.sin(dl) / F.sqrt(F.lit(1.0) + t * t))
    e_sum, n_sum = eta, xi
    for j, a_j in enumerate(alpha, start=1):
        e_sum = e_sum + F.lit(a_j) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
        n_sum = n_sum + F.lit(a_j) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
    x = F.lit(UTM_FALSE_EASTING) + F.lit(UTM_K0 * big_a) * e_sum
    y = F.lit(UTM_FALSE_NORTHING_SOUTH if south else 0.0) + F.lit(UTM_K0 * big_a) * n_sum
    return x, y
