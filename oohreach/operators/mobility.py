"""Mobility aggregations over master pings: hours, OS split, grid cells and per-device counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oohreach.config import DEFAULT, Settings
from oohreach.functions.geo import grid_label
from oohreach.functions.ids import short_id
from oohreach.functions.stats import equal_width_histogram, exact_quantiles
from oohreach.functions.timecols import utc_hour


def hourly_activity(master: DataFrame) -> DataFrame:
    return master.groupBy(utc_hour("datetime").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("id").alias("unique_devices"),
    )


def hourly_activity_by_os(master: DataFrame) -> DataFrame:
    return master.groupBy(utc_hour("datetime").alias("hour_of_day"), "device_os").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("id").alias("unique_devices"),
    )


def hourly_os_pivot(by_os: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Record counts in wide form, one column per listed OS value; missing combinations are null.

    Every hour present for any OS gets a row, so the pivot runs over all rows
    and listed values only become columns.
    """
    values = list(settings.os_values)
    # Non-listed OS values pivot to a null column key, which keeps their hour as a row.
    keyed = by_os.withColumn("_os", F.when(F.col("device_os").isin(values), F.col("device_os")))
    wide = keyed.groupBy("hour_of_day").pivot("_os", values).agg(F.sum("total_records"))
    return wide.select("hour_of_day", *[F.col(v).cast("long").alias(v) for v in values])


def approx_hourly_unique_devices(master: DataFrame, rsd: float = 0.01) -> DataFrame:
    agg = master.groupBy(utc_hour("datetime").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.approx_count_distinct("id", rsd).alias("_est"),
    )
    return agg.select("hour_of_day", "total_records",
                      F.least("_est", "total_records").cast("long").alias("approx_unique_devices"))


def grid_density(master: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Pings and distinct devices per reporting cell (coordinates rounded half away from zero)."""
    d = settings.grid_decimals
    return master.groupBy(
        grid_label("latitude", d).alias("grid_lat"), grid_label("longitude", d).alias("grid_long")
    ).agg(F.count(F.lit(1)).alias("point_count"), F.count_distinct(short_id("id")).alias("unique_devices"))


def densest_cells(grid: DataFrame, k: int = 10) -> DataFrame:
    return grid.orderBy(F.col("point_count").desc(), F.col("grid_lat").asc_nulls_first(),
                        F.col("grid_long").asc_nulls_first()).limit(k)


def records_per_device(master: DataFrame) -> DataFrame:
    return master.groupBy("id").agg(F.count(F.lit(1)).alias("record_count"))


def record_count_distribution(per_device: DataFrame) -> DataFrame:
    return per_device.groupBy("record_count").agg(F.count(F.lit(1)).alias("num_devices")).orderBy(
        F.col("record_count").desc())


def record_count_quantiles(per_device: DataFrame) -> DataFrame:
    """Range, mean and exact discrete quantiles of pings per device."""
    basic = per_device.agg(
        F.min("record_count").alias("min_record"),
        F.max("record_count").alias("max_record"),
        F.avg("record_count").alias("avg_record"),
    )
    q = exact_quantiles(per_device, "record_count", [0.5, 0.95, 0.99], method="discrete")
    return basic.crossJoin(q).select(
        "min_record", "max_record", "avg_record",
        F.col("q0").alias("median_p50"), F.col("q1").alias("p95"), F.col("q2").alias("p99"))


def approx_record_count_quantiles(per_device: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact range and mean with mergeable-sketch quantiles (rank error about 1 / accuracy)."""
    return per_device.agg(
        F.min("record_count").alias("min_record"),
        F.max("record_count").alias("max_record"),
        F.avg("record_count").alias("avg_record"),
        F.percentile_approx("record_count", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    ).select("min_record", "max_record", "avg_record",
             F.col("_q")[0].cast("long").alias("median_p50"),
             F.col("_q")[1].cast("long").alias("p95"),
             F.col("_q")[2].cast("long").alias("p99"))


def record_count_describe(per_device: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, range and interpolated quantiles of pings per device."""
    basic = per_device.agg(
        F.count("record_count").alias("count"),
        F.avg("record_count").alias("mean"),
        F.stddev_samp("record_count").alias("std"),
        F.min("record_count").alias("min"),
        F.max("record_count").alias("max"),
    )
    q = exact_quantiles(per_device, "record_count", [0.25, 0.5, 0.75, 0.95, 0.99], method="linear")
    return basic.crossJoin(q).select(
        "count", "mean", "std", "min",
        F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"),
        "max", F.col("q3").alias("p95"), F.col("q4").alias("p99"))


def record_count_histogram(per_device: DataFrame, bins: int = 50) -> DataFrame:
    return equal_width_histogram(per_device, "record_count", bins)


def hourly_os_share(by_os: DataFrame) -> DataFrame:
    """Each OS's share of an hour's pings; the hour's total includes every OS value."""
    w = Window.partitionBy("hour_of_day")
    return by_os.select("hour_of_day", "device_os",
                        (F.col("total_records") / F.sum("total_records").over(w)).alias("share"))
