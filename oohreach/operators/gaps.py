"""Coverage gaps: distance from each occupied grid cell to its nearest site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oohreach.config import DEFAULT, Settings
from oohreach.functions.ratios import rounded_ratio
from oohreach.operators.spatial import nearest_distance

GRID_KEY = ["grid_lat", "grid_long"]
GAP_COLUMNS = ["grid_lat", "grid_long", "point_count", "unique_devices", "distance_to_nearest_billboard",
               "is_opportunity_gap"]


def opportunity_gap(grid: DataFrame, billboards: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every grid cell with its nearest-site distance and the gap flag (distance above ``gap_m``).

    Cells with a null label, or with no usable site, get a null distance and
    are not gaps. With no site rows at all there are no output rows.
    """
    sites = billboards.select(F.col("latitude").alias("site_latitude"), F.col("longitude").alias("site_longitude"))
    cells = grid.select(*GRID_KEY).where(F.col("grid_lat").isNotNull() & F.col("grid_long").isNotNull())
    near = nearest_distance(cells, GRID_KEY, sites, "grid_lat", "grid_long").withColumnRenamed(
        "distance_meters", "distance_to_nearest_billboard")
    near = near.select(*[F.col(c).alias(f"_n_{c}") for c in GRID_KEY], "distance_to_nearest_billboard")
    cond = (F.col("grid_lat") == F.col("_n_grid_lat")) & (F.col("grid_long") == F.col("_n_grid_long"))
    out = grid.join(near, on=cond, how="left").select(
        "grid_lat", "grid_long", "point_count", "unique_devices", "distance_to_nearest_billboard",
        F.coalesce(F.col("distance_to_nearest_billboard") > settings.gap_m, F.lit(False)).alias("is_opportunity_gap"),
    )
    # No site rows at all: no output rows (a semi join against a one-row probe).
    any_site = billboards.limit(1).select(F.lit(1).alias("_any"))
    return out.join(F.broadcast(any_site), how="left_semi")


def top_gap_zones(gaps: DataFrame, k: int = 30) -> DataFrame:
    return (gaps.where(F.col("is_opportunity_gap"))
            .orderBy(F.col("point_count").desc(), F.col("grid_lat").asc(), F.col("grid_long").asc()).limit(k))


def gap_summary(gaps: DataFrame) -> DataFrame:
    agg = gaps.agg(F.count_if(F.col("is_opportunity_gap")).alias("total_gap_zones"),
                   F.count(F.lit(1)).alias("total_grid_zones"))
    return agg.withColumn("pct_gap_zones", rounded_ratio("total_gap_zones", "total_grid_zones", 2, scale=100))


def distance_band(settings: Settings = DEFAULT) -> Column:
    d = F.col("distance_to_nearest_billboard")
    return (F.when(d <= settings.near_field_max_m, "Near-field (500-1500m)")
            .when(d > settings.mid_range_max_m, "Far-field (>3000m)")
            .otherwise("Mid-range (1500-3000m)"))


def gap_distance_bands(top: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return top.select(*GAP_COLUMNS, distance_band(settings).alias("gap_category"))


def map_layers(grid: DataFrame, billboards: DataFrame, top: DataFrame, k: int = 1500) -> DataFrame:
    """The densest cells, every site and the top gap cells as one table of map points."""
    from oohreach.operators.mobility import densest_cells

    density = densest_cells(grid, k).select(
        F.lit("density").alias("layer"), F.col("grid_lat").alias("latitude"), F.col("grid_long").alias("longitude"),
        "point_count", F.lit(None).cast("double").alias("distance_meters"), F.lit(None).cast("string").alias("label"))
    sites = billboards.select(
        F.lit("billboard").alias("layer"), "latitude", "longitude", F.lit(None).cast("long").alias("point_count"),
        F.lit(None).cast("double").alias("distance_meters"), F.col("name").alias("label"))
    label = F.format_string("Point Count: %d | Distance to Nearest Billboard: %.0fm", F.col("point_count"),
                            F.col("distance_to_nearest_billboard"))
    gap = top.select(
        F.lit("gap").alias("layer"), F.col("grid_lat").alias("latitude"), F.col("grid_long").alias("longitude"),
        "point_count", F.col("distance_to_nearest_billboard").alias("distance_meters"), label.alias("label"))
    return density.unionByName(sites).unionByName(gap)
