"""Correcting published hourly exposure with pings that arrive after their window has closed.

Published windows are stored by day, and beside them the distinct devices that
each window has counted. A late ping adds an impression, and its device adds to
the reach only if the window has not counted it. Deliveries that have been
dealt with are listed with the change itself, so each is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oohreach.config import DEFAULT, Settings
from oohreach.functions.timecols import utc_hour_start
from oohreach.operators.spatial import within_radius
from oohreach.plans.incremental import fix_day
from oohreach.sources.parts import PartStore
from oohreach.streaming.pings import WINDOW_KEY, counted_pairs

_WINDOW = "billboard_id string, billboard_name string, window_start timestamp"
COUNTS = ["published_impressions", "corrected_impressions", "published_reach", "corrected_reach"]
SCHEMAS = {"hourly": f"{_WINDOW}, {', '.join(f'{x} long' for x in COUNTS)}, late_pairs long", "devices": f"{_WINDOW}, device_id string"}
RADIUS_M = 100.0


def _by_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("part", fix_day("window_start"))


def _same_window(names: dict[str, str]) -> object:
    condition = F.lit(True)
    for name, other in names.items():
        condition = condition & F.col(name).eqNullSafe(F.col(other))
    return condition


def publish_hours(spark: SparkSession, pings: DataFrame, batches: DataFrame, billboards: DataFrame, folder: str, settings: Settings = DEFAULT) -> None:
    """Store the hourly exposure of all pings that arrived in time, unless ``folder`` has it already."""
    store = PartStore(spark, folder, SCHEMAS)
    if store.published():
        return
    pairs = counted_pairs(pings, batches, billboards, settings, RADIUS_M)
    store.add(store.write("devices", _by_day(pairs.where(F.col("device_id").isNotNull()).select(*WINDOW_KEY, "device_id").distinct())))
    hours = pairs.groupBy(*WINDOW_KEY).agg(F.count(F.lit(1)).alias("impressions"), F.count_distinct("device_id").alias("reach"))
    store.add(store.write("hourly", _by_day(hours.select(
        *WINDOW_KEY, *[F.col(x.split("_")[1]).alias(x) for x in COUNTS], F.lit(0).cast("long").alias("late_pairs")))))
    store.publish()


def restate_hours(spark: SparkSession, late: DataFrame, billboards: DataFrame, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Count the ``late`` pings of deliveries not dealt with before, and return every window corrected so far.

    Only days with such pings are written again.
    """
    store = PartStore(spark, folder, SCHEMAS)
    done = store.history().where("table = 'restated'").select(F.col("part").cast("long").alias("batch_id")).distinct()
    late = late.join(done, "batch_id", "left_anti")
    sites = billboards.select(F.col("uuid").alias("billboard_id"), F.col("name").alias("billboard_name"), F.col("latitude").alias("site_latitude"), F.col("longitude").alias("site_longitude"))
    pings = late.select(F.col("id").alias("device_id"), "datetime", "latitude", "longitude")
    pairs = _by_day(within_radius(pings, sites, RADIUS_M, settings=settings).select("billboard_id", "billboard_name", utc_hour_start("datetime").alias("window_start"), "device_id"))
    days = {row.part for row in pairs.select("part").distinct().collect()}
    if days:
        names = {x: f"_{x}" for x in WINDOW_KEY}
        known = store.read("devices", days).withColumnsRenamed(names | {"device_id": "_device_id"})
        new = pairs.where(F.col("device_id").isNotNull()).distinct().join(known, _same_window(names) & (F.col("device_id") == F.col("_device_id")), "left_anti")
        added = store.write("devices", new)
        store.add(added)
        fresh = store.spark.read.schema(SCHEMAS["devices"]).parquet(*[x.path for x in added]) if added else store.spark.createDataFrame([], SCHEMAS["devices"])

        # Windows with late pings: what was published, and what is added to it.
        zero = F.lit(0).cast("long")
        changes = [pairs.select(*WINDOW_KEY, *[zero.alias(x) for x in COUNTS], F.lit(1).cast("long").alias("late_pairs")).withColumn("corrected_impressions", F.lit(1).cast("long")),
                   fresh.select(*WINDOW_KEY, *[zero.alias(x) for x in COUNTS], zero.alias("late_pairs")).withColumn("corrected_reach", F.lit(1).cast("long"))]
        hours = store.read("hourly", days).unionByName(changes[0]).unionByName(changes[1])
        corrected = hours.groupBy(*WINDOW_KEY).agg(*[F.sum(x).alias(x) for x in (*COUNTS, "late_pairs")])
        store.replace("hourly", days, store.write("hourly", _by_day(corrected)))
    deliveries = late.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    if days or not deliveries.isEmpty():
        store.publish(deliveries.select(F.lit("restated").alias("table"), F.col("batch_id").cast("string").alias("part"), F.lit("").alias("path"), "rows"))
    return store.read("hourly").where("late_pairs > 0").select(*WINDOW_KEY, *COUNTS)
