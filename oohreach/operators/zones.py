"""Expansion zones: neighbouring busy cells without a billboard, taken together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oohreach.config import DEFAULT, Settings
from oohreach.functions.geo import grid_label
from oohreach.operators.components import connected_components
from oohreach.operators.exposure import reach_thresholds
from oohreach.operators.gaps import distance_band
from oohreach.session import materialize

_ROW = 10_000_000


def _steps(label: str, settings: Settings) -> Column:
    return F.round(F.col(label) * 10**settings.grid_decimals).cast("long")


def gap_zones(gaps: DataFrame, master: DataFrame, summary: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Zones of gap cells that have at least as many devices as a typical billboard reaches.

    Cells that touch at a side or a corner belong together. Each zone is named
    by its busiest cell, and counts a device once however many of its cells it was in.
    """
    cell = (_steps("grid_lat", settings) * _ROW + _steps("grid_long", settings)).alias("cell")
    typical = reach_thresholds(summary).select("median_reach")
    busy = materialize(gaps.where("is_opportunity_gap").crossJoin(F.broadcast(typical)).where("unique_devices >= median_reach").drop("median_reach").select("*", cell))
    # Half of the eight neighbours; the other half finds this cell.
    neighbours = F.explode(F.array(*[F.col("cell") + step for step in (1, _ROW - 1, _ROW, _ROW + 1)]))
    links = busy.select(F.col("cell").alias("a"), neighbours.alias("b")).join(busy.select(F.col("cell").alias("b")), "b")
    joined = busy.join(connected_components(links.select("a", "b")), F.col("cell") == F.col("node"), "left").withColumn("zone", F.coalesce("root", "cell"))

    first = F.min(F.struct((-F.col("unique_devices")).alias("d"), (-F.col("point_count")).alias("p"), "grid_lat", "grid_long")).alias("first")
    sizes = joined.groupBy("zone").agg(first, F.count("*").alias("cells"), F.sum("point_count").alias("point_count"),
                                       F.min("distance_to_nearest_billboard").alias("distance_to_nearest_billboard"))
    labels = {"grid_lat": grid_label("latitude", settings.grid_decimals), "grid_long": grid_label("longitude", settings.grid_decimals)}
    seen = master.select("id", *[x.alias(name) for name, x in labels.items()]).join(joined.select("grid_lat", "grid_long", "zone"), list(labels))
    devices = seen.groupBy("zone").agg(F.count_distinct("id").alias("unique_devices"))
    return sizes.join(devices, "zone").select("first.grid_lat", "first.grid_long", "cells", "point_count", "unique_devices", "distance_to_nearest_billboard",
                                              distance_band(settings).alias("gap_category"))
