"""Delivery audits: per-file load checks, provider quality and lateness of fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oohreach.config import DEFAULT, Settings
from oohreach.functions.timecols import utc_hour_start, whole_hours_between, whole_seconds_between
from oohreach.operators.spatial import broadcast_checked

_HOUR_US = 3_600_000_000


def _manifest(batches: DataFrame, settings: Settings, cols: list[str]) -> DataFrame:
    # One row per delivery; the manifest grows slowly (about 120 deliveries per unit of scale).
    return broadcast_checked(batches.select(*cols), settings.max_broadcast_rows, what="delivery manifest")


def provider_quality_report(raw: DataFrame, batches: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per provider: volume, missing and zero positions, exact repeats, late and future fixes."""
    man = _manifest(batches, settings, ["batch_id", "provider", "delivered_at"])
    rows = raw.join(man, on="batch_id", how="inner")
    late = F.unix_micros("datetime") < F.unix_micros("delivered_at") - F.lit(settings.late_after_hours * _HOUR_US)
    per = rows.groupBy("provider").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("missing_coord_rows"),
        F.count_if((F.col("latitude") == 0) & (F.col("longitude") == 0)).alias("zero_coord_rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(F.col("datetime") > F.col("delivered_at")).alias("future_rows"),
    )
    distinct_rows = (rows.select("provider", "id", "datetime", "latitude", "longitude", "device_os").distinct()
                     .groupBy("provider").agg(F.count(F.lit(1)).alias("_distinct")))
    n_batches = batches.groupBy("provider").agg(F.count(F.lit(1)).alias("batches"))
    out = n_batches.join(per, on="provider", how="left").join(distinct_rows, on="provider", how="left")
    z = F.lit(0).cast("long")
    return out.select(
        "provider", "batches",
        F.coalesce("rows", z).alias("rows"),
        F.coalesce("missing_coord_rows", z).alias("missing_coord_rows"),
        F.coalesce("zero_coord_rows", z).alias("zero_coord_rows"),
        (F.coalesce("rows", z) - F.coalesce("_distinct", z)).alias("repeated_rows"),
        F.coalesce("late_rows", z).alias("late_rows"),
        F.coalesce("future_rows", z).alias("future_rows"),
    )


def delivery_lateness(raw: DataFrame, batches: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per delivery: its rows, the span of fix times, the largest lag and the late rows."""
    man = _manifest(batches, settings, ["batch_id", "delivered_at"])
    rows = raw.select("batch_id", "datetime").join(man, on="batch_id", how="inner")
    late = F.unix_micros("datetime") < F.unix_micros("delivered_at") - F.lit(settings.late_after_hours * _HOUR_US)
    per = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("datetime").alias("earliest_fix"),
        F.max("datetime").alias("latest_fix"),
        F.count_if(late).alias("late_rows"),
    )
    out = batches.select("batch_id", "delivered_at").join(per, on="batch_id", how="left")
    z = F.lit(0).cast("long")
    return out.select(
        "batch_id", "delivered_at",
        F.coalesce("n_rows", z).alias("n_rows"),
        "earliest_fix", "latest_fix",
        whole_seconds_between("earliest_fix", "delivered_at").alias("max_lag_seconds"),
        F.coalesce("late_rows", z).alias("late_rows"),
    )


def too_late_for_window(datetime_col, delivered_col, settings: Settings = DEFAULT):
    """True when the delivery lands more than the closing delay after the end of the fix's clock hour."""
    window_end = F.unix_micros(utc_hour_start(datetime_col)) + F.lit(_HOUR_US)
    return F.unix_micros(delivered_col) > window_end + F.lit(settings.window_close_hours * _HOUR_US)


def late_ping_quarantine(raw: DataFrame, batches: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Raw rows that arrive too late for their hourly exposure window, with their delivery."""
    man = _manifest(batches, settings, ["batch_id", "delivered_at"])
    rows = raw.where(F.col("datetime").isNotNull()).join(man, on="batch_id", how="inner")
    return rows.where(too_late_for_window(F.col("datetime"), F.col("delivered_at"), settings)).select(
        "id", "datetime", "latitude", "longitude", "device_os", "batch_id", "delivered_at",
        whole_hours_between("datetime", "delivered_at").alias("lag_hours"))
