"""Dense tracks of panel members: fixes, visits to billboards, and billboards passed between two fixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oohreach.config import DEFAULT, EARTH_RADIUS_M, Settings
from oohreach.functions.geo import haversine_m
from oohreach.functions.timecols import utc_date
from oohreach.operators.sequence import with_predecessor
from oohreach.operators.spatial import within_radius

# Handsets with ad tracking off all report this id.
SHARED_ID = "00000000-0000-0000-0000-000000000000"
RADIUS_M = 100.0
SITE_KEY = ["billboard_id", "billboard_name"]


def positions(panel: DataFrame) -> DataFrame:
    """Distinct (id, datetime, latitude, longitude) of single devices, ids in lower case and nothing missing."""
    rows = panel.select(F.lower("id").alias("id"), "datetime", "latitude", "longitude").dropna()
    return rows.where(F.col("id") != SHARED_ID).distinct()


def fixes(panel: DataFrame) -> DataFrame:
    """One fix for each device and time, at the mean of its distinct positions."""
    return positions(panel).groupBy("id", "datetime").agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))


def _sites(billboards: DataFrame) -> DataFrame:
    return billboards.select(F.col("uuid").alias("billboard_id"), F.col("name").alias("billboard_name"),
                             F.col("latitude").alias("site_latitude"), F.col("longitude").alias("site_longitude"))


def _joined_stays(parts: DataFrame, keys: list[str], max_gap_s: int) -> DataFrame:
    """Join stays (visit_start, visit_end, fixes) of the same keys that lie at most ``max_gap_s`` apart."""
    before = Window.partitionBy(*keys).orderBy("visit_start", "visit_end")
    gap = F.unix_micros("visit_start") - F.unix_micros(F.lag("visit_end").over(before))
    number = F.sum(F.when(gap <= max_gap_s * 1_000_000, 0).otherwise(1)).over(before.rowsBetween(Window.unboundedPreceding, 0))
    return parts.withColumn("_visit", number).groupBy(*keys, "_visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("fixes").alias("fixes")).drop("_visit")


def site_visits(panel_fixes: DataFrame, billboards: DataFrame, max_gap_s: int = 1800, settings: Settings = DEFAULT) -> DataFrame:
    """Visits of devices to billboards: fixes within 100 m of one, each at most ``max_gap_s`` after the one before.

    Fixes are first joined within a day, then the few visits of each day across midnights.
    """
    near = within_radius(panel_fixes.withColumnRenamed("id", "device_id"), _sites(billboards).distinct(), RADIUS_M, settings=settings)
    keys = [*SITE_KEY, "device_id"]
    single = near.select(*keys, "datetime").distinct().select(
        *keys, utc_date("datetime").alias("_day"), F.col("datetime").alias("visit_start"), F.col("datetime").alias("visit_end"), F.lit(1).cast("long").alias("fixes"))
    return _joined_stays(_joined_stays(single, [*keys, "_day"], max_gap_s), keys, max_gap_s).select(*keys, "visit_start", "visit_end", "fixes")


Vector = tuple[Column, Column, Column]


def _vector(lat: str, lon: str) -> Vector:
    """The point as a vector of the unit sphere."""
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(lon))
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def _dot(a: Vector, b: Vector) -> Column:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def _minus(a: Vector, b: Vector) -> Vector:
    return a[0] - b[0], a[1] - b[1], a[2] - b[2]


def _cross(a: Vector, b: Vector) -> Vector:
    return a[1] * b[2] - a[2] * b[1], a[2] * b[0] - a[0] * b[2], a[0] * b[1] - a[1] * b[0]


def _stored(vector: Vector, name: str) -> Column:
    return F.struct(*[x.alias(k) for x, k in zip(vector, "xyz", strict=True)]).alias(name)


def _read(name: str) -> Vector:
    return F.col(f"{name}.x"), F.col(f"{name}.y"), F.col(f"{name}.z")


def legs(panel_fixes: DataFrame, max_gap_s: int = 300, settings: Settings = DEFAULT) -> DataFrame:
    """Paths between consecutive fixes of a device that are close in time and not faster than the speed limit."""
    pairs = with_predecessor(panel_fixes, settings).where(F.col("prev_datetime").isNotNull())
    seconds = (F.unix_micros("datetime") - F.unix_micros("prev_datetime")) / 1e6
    metres = haversine_m("prev_latitude", "prev_longitude", "latitude", "longitude")
    return pairs.withColumn("leg_m", metres).where((seconds <= max_gap_s) & (F.col("leg_m") / 1000 <= settings.max_speed_kmh * seconds / 3600))


def pass_by_exposure(panel_fixes: DataFrame, billboards: DataFrame, spacing_m: float = 200.0, settings: Settings = DEFAULT) -> DataFrame:
    """Billboards within 100 m of the path between two fixes that are both farther away.

    Each leg is marked by points ``spacing_m`` apart. A billboard near the path
    is near the point closest to its foot on the path, so a radius join of
    points and billboards finds every pair, and only that point reports it.
    """
    steps = F.greatest(F.ceil(F.col("leg_m") / spacing_m), F.lit(1)).cast("int")
    path = legs(panel_fixes, settings=settings).where("leg_m > 0").select(
        F.col("id").alias("device_id"), F.col("prev_datetime").alias("from_datetime"), F.col("datetime").alias("to_datetime"), steps.alias("steps"),
        "prev_latitude", "prev_longitude", "latitude", "longitude", _stored(_vector("prev_latitude", "prev_longitude"), "a"), _stored(_vector("latitude", "longitude"), "b"))
    marked = path.withColumn("step", F.explode(F.sequence(F.lit(0), F.col("steps"))))
    share = F.col("step") / F.col("steps")
    x, y, z = (p + share * (q - p) for p, q in zip(_read("a"), _read("b"), strict=True))
    marked = marked.withColumn("mark_latitude", F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))).withColumn("mark_longitude", F.degrees(F.atan2(y, x)))
    # One metre more makes up for points that are not evenly spaced to the last digit.
    near = within_radius(marked, _sites(billboards), RADIUS_M + spacing_m / 2 + 1, "mark_latitude", "mark_longitude", settings=settings).drop("distance_meters")

    near = near.withColumn("s", _stored(_vector("site_latitude", "site_longitude"), "s"))
    a, b, s = _read("a"), _read("b"), _read("s")
    normal = _cross(a, _minus(b, a))
    size = F.sqrt(_dot(normal, normal))
    off_path = F.abs(_dot(s, _cross(_minus(a, s), _minus(b, s)))) / size
    # Angle from the first fix to the foot of the billboard, as a share of the leg.
    along = F.atan2(_dot(_cross(normal, a), s) / size, _dot(a, s)) / F.atan2(size, _dot(a, b))
    near = near.withColumn("distance_meters", EARTH_RADIUS_M * F.asin(F.least(off_path, F.lit(1.0)))).withColumn("along", along)
    away = [haversine_m("site_latitude", "site_longitude", lat, lon) > RADIUS_M for lat, lon in (("prev_latitude", "prev_longitude"), ("latitude", "longitude"))]
    found = near.where((F.col("distance_meters") <= RADIUS_M) & F.col("along").between(0, 1) & away[0] & away[1] & (F.round(F.col("along") * F.col("steps")) == F.col("step")))
    return found.select(*SITE_KEY, "device_id", "from_datetime", "to_datetime", "distance_meters")
