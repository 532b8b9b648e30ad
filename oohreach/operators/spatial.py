"""Spatial joins: every site within a radius, and the nearest site.

Spark has no spatial index and a pure range condition plans as a nested-loop
join. Instead both sides get integer search cells on a regular lat/lon grid:
each point falls in one cell, and each site is exploded over every cell that
its search circle can touch. An equi-join on the cell then yields each
(site, point) candidate pair exactly once, and the exact haversine distance
decides. Cells wrap at the antimeridian, a circle holding a pole covers every
longitude, and coordinates outside the usual ranges are folded onto the same
sphere point first, so no pair within the radius is ever missed.

The exploded site side is broadcast only after its row count is checked;
beyond the limit the join shuffles on the cell with the point side salted so
that dense cells spread over several tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oohreach.config import DEFAULT, EARTH_RADIUS_M, Settings
from oohreach.functions.geo import canonical_lat_lon, degrees_for_metres, haversine_m

# Cell sizes in degrees; each divides 360 so longitude cells wrap exactly.
CELL_LADDER = (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 1.0, 2.0, 5.0, 10.0, 20.0, 45.0, 90.0)
_SALTS = 16


def broadcast_checked(df: DataFrame, max_rows: int, what: str = "table") -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else leave it to a shuffle join."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def cell_size_for(radius_m: float) -> float:
    """Smallest ladder cell at least as wide as the search circle."""
    need = 2.0 * degrees_for_metres(radius_m)
    for c in CELL_LADDER:
        if c >= need:
            return c
    return CELL_LADDER[-1]


def _lon_cells(c: float) -> int:
    return int(round(360.0 / c))


def point_cells(df: DataFrame, lat: str, lon: str, cell: float) -> DataFrame:
    """Add ``_clat``/``_clon``: the search cell of each point (null coordinates get none)."""
    clat, clon = canonical_lat_lon(lat, lon)
    n_lon = _lon_cells(cell)
    return df.withColumn("_clat", F.floor((clat + 90.0) / cell).cast("long")).withColumn(
        "_clon", F.pmod(F.floor((clon + 180.0) / cell).cast("long"), F.lit(n_lon))
    )


def site_cells(df: DataFrame, lat: str, lon: str, radius: Column | float, cell: float) -> DataFrame:
    """Explode each site over every search cell its circle of ``radius`` metres can touch.

    Sites with a null coordinate or radius are dropped: they match nothing.
    """
    radius_c = radius if isinstance(radius, Column) else F.lit(float(radius))
    clat, clon = canonical_lat_lon(lat, lon)
    n_lon = _lon_cells(cell)
    ang = radius_c / F.lit(EARTH_RADIUS_M)  # radians
    margin = 1e-9
    dlat = F.degrees(ang) * (1 + margin) + margin
    # Longitude half-width of a spherical cap: asin(sin(r/R) / cos(lat)).
    ratio = F.sin(ang) / F.cos(F.radians(clat))
    polar = (clat + dlat >= 90.0) | (clat - dlat <= -90.0) | (ratio >= 1.0)
    dlon = F.degrees(F.asin(F.when(ratio >= 1.0, F.lit(1.0)).otherwise(ratio))) * (1 + margin) + margin
    lat_lo = F.greatest(F.floor((clat - dlat + 90.0) / cell), F.lit(0)).cast("long")
    lat_hi = F.least(F.floor((clat + dlat + 90.0) / cell), F.lit(int(round(180.0 / cell)))).cast("long")
    lon_lo = F.floor((clon - dlon + 180.0) / cell).cast("long")
    lon_hi = F.floor((clon + dlon + 180.0) / cell).cast("long")
    full = polar | (lon_hi - lon_lo + 1 >= n_lon)
    lon_seq = F.when(full, F.sequence(F.lit(0).cast("long"), F.lit(n_lon - 1).cast("long"))).otherwise(
        F.transform(F.sequence(lon_lo, lon_hi), lambda k: F.pmod(k, F.lit(n_lon).cast("long")))
    )
    usable = df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull() & radius_c.isNotNull())
    return (
        usable.withColumn("_clat", F.explode(F.sequence(lat_lo, lat_hi)))
        .withColumn("_clon", F.explode(lon_seq))
    )


def within_radius(points: DataFrame, sites: DataFrame, radius_m: float | str,
                  point_lat: str = "latitude", point_lon: str = "longitude",
                  site_lat: str = "site_latitude", site_lon: str = "site_longitude",
                  max_radius_m: float | None = None, settings: Settings = DEFAULT, salts: int = _SALTS) -> DataFrame:
    """All (site row, point row) pairs within ``radius_m`` metres, with ``distance_meters``.

    ``radius_m`` is a number or the name of a site column holding each site's
    radius (then ``max_radius_m`` must bound it). Column names of the two
    sides must not clash. Duplicate rows on either side give duplicate pairs.
    The points of a search cell are dealt over ``salts`` tasks if the sites
    are too many to broadcast; 1 will do where no cell holds many points.
    """
    if isinstance(radius_m, str):
        if max_radius_m is None:
            raise ValueError("max_radius_m is required with a per-site radius column")
        radius_c = F.col(radius_m)
        reach = float(max_radius_m)
    else:
        radius_c = F.lit(float(radius_m))
        reach = float(radius_m)
    cell = cell_size_for(reach)
    sc = site_cells(sites, site_lat, site_lon, radius_c, cell)
    pc = point_cells(points.where(F.col(point_lat).isNotNull() & F.col(point_lon).isNotNull()),
                     point_lat, point_lon, cell)
    n = sc.count()
    if n <= settings.max_broadcast_rows:
        joined = pc.join(F.broadcast(sc), on=["_clat", "_clon"], how="inner")
    else:
        # Salt the point side so a dense cell spreads over several tasks; replicate sites per salt.
        pcs = pc.withColumn("_salt", F.pmod(F.xxhash64(*points.columns), F.lit(salts)))
        scs = sc.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
        joined = pcs.join(scs, on=["_clat", "_clon", "_salt"], how="inner").drop("_salt")
    dist = haversine_m(site_lat, site_lon, point_lat, point_lon)
    return (
        joined.withColumn("distance_meters", dist)
        .where(F.col("distance_meters") <= radius_c)
        .drop("_clat", "_clon")
    )


# Cubes of the nearest-site search have edges of 2 ** -level Earth radii: from 1,600 km down to 390 m.
CUBE_LEVELS = (2, 5, 8, 11, 14)


def _cube(lat: str, lon: str) -> Column:
    """The finest cube that holds a point of the unit sphere."""
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(lon))
    axes = {"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}
    return F.struct(*[F.floor((v + 1.0) * 2.0 ** CUBE_LEVELS[-1]).cast("int").alias(k) for k, v in axes.items()])


def _around(cube: str, level: int) -> Column:
    """The cube of a coarser level that holds ``cube``; level -2 has one cube for the whole sphere."""
    return F.struct(*[F.shiftright(F.col(f"{cube}.{k}"), CUBE_LEVELS[-1] - level).alias(k) for k in "xyz"])


def nearest_distance(points: DataFrame, key_cols: list[str], sites: DataFrame,
                     point_lat: str, point_lon: str, site_lat: str = "site_latitude",
                     site_lon: str = "site_longitude") -> DataFrame:
    """Distance from each distinct point key to its nearest site, with no search limit.

    Points and sites are put in nested cubes around the unit sphere. From the
    coarsest level on, each cube of points keeps only the cubes of sites that
    can hold a nearest site: those whose centre is at most two cube diagonals
    farther than the nearest one. So no point meets all sites, however far
    away they are. Returns ``key_cols`` + ``distance_meters`` for points that
    have a usable site; points with null coordinates are absent.
    """
    usable = sites.select(site_lat, site_lon).dropna().distinct().withColumn("_site", _cube(site_lat, site_lon))
    placed = points.select(*key_cols, F.col(point_lat).alias("_lat"), F.col(point_lon).alias("_lon")).dropna(
        subset=["_lat", "_lon"]).withColumn("_point", _cube("_lat", "_lon"))
    point_cubes, site_cubes = placed.select("_point").distinct(), usable.select("_site").distinct()

    gap = F.sqrt(sum(F.pow((F.col(f"_point.{k}") - F.col(f"_site.{k}")).cast("double"), 2.0) for k in "xyz"))
    nearest = F.min("_gap").over(Window.partitionBy("_point"))
    pairs, outer = None, -2
    for level in CUBE_LEVELS:
        inner_points = point_cubes.select(_around("_point", level).alias("_point")).distinct()
        inner_sites = site_cubes.select(_around("_site", level).alias("_site")).distinct()
        up = level - outer
        inner_points = inner_points.withColumn("_in_point", F.struct(*[F.shiftright(f"_point.{k}", up).alias(k) for k in "xyz"]))
        inner_sites = inner_sites.withColumn("_in_site", F.struct(*[F.shiftright(f"_site.{k}", up).alias(k) for k in "xyz"]))
        if pairs is None:
            met = inner_points.join(inner_sites, F.col("_in_point") == F.col("_in_site"))
        else:
            met = (pairs.select(F.col("_point").alias("_in_point"), F.col("_site").alias("_in_site"))
                   .join(inner_points, "_in_point").join(inner_sites, "_in_site"))
        pairs = (met.select("_point", "_site", gap.alias("_gap")).withColumn("_nearest", nearest)
                 .where(F.col("_gap") <= F.col("_nearest") + 2 * math.sqrt(3) + 1e-6).select("_point", "_site"))
        outer = level
    return placed.join(pairs, "_point").join(usable, "_site").groupBy(*key_cols).agg(
        F.min(haversine_m(site_lat, site_lon, "_lat", "_lon")).alias("distance_meters"))
