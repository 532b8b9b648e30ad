"""Reconciliation of raw pings into the master table.

Order matters: exact copies are removed first, so that a copy adds no weight
to a mean; keys whose positions disagree by ``max_drift`` degrees or more are
dropped whole; the rest collapse to one averaged row per (id, datetime).

All rows of a key are brought together once, by id and time. The zeroed
advertising id, which many handsets share, is thus spread over its times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oohreach.config import DEFAULT, Settings
from oohreach.functions.ids import full_id, short_id
from oohreach.sources.tables import PING_COLUMNS

KEY = ["id", "datetime"]


def dedup_exact(raw: DataFrame) -> DataFrame:
    """One row per distinct (id, datetime, latitude, longitude, device_os); nulls equal."""
    return raw.select(*PING_COLUMNS).distinct()


def _spreads(df: DataFrame) -> DataFrame:
    return df.groupBy(*KEY).agg(
        (F.max("latitude") - F.min("latitude")).alias("lat_spread"),
        (F.max("longitude") - F.min("longitude")).alias("lon_spread"),
    )


def _is_large(lat_spread, lon_spread, max_drift: float):
    return F.coalesce(lat_spread >= max_drift, F.lit(False)) | F.coalesce(lon_spread >= max_drift, F.lit(False))


def large_drift_keys(deduped: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(id, datetime) keys whose distinct rows spread by ``max_drift`` or more on either axis."""
    s = _spreads(deduped)
    return s.where(_is_large(F.col("lat_spread"), F.col("lon_spread"), settings.max_drift_deg)).select(*KEY)


def drop_large_drift(deduped: DataFrame, flagged: DataFrame) -> DataFrame:
    """Remove rows whose key is flagged; rows with a null id or datetime never match."""
    f = flagged.select(F.col("id").alias("_fid"), F.col("datetime").alias("_fdt"))
    cond = (F.col("id") == F.col("_fid")) & (F.col("datetime") == F.col("_fdt"))
    return deduped.join(f, on=cond, how="left_anti")


def reconcile(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Master pings: exact copies removed, large-drift keys dropped, one averaged row per key.

    The rows are shuffled once, by key: copies have equal keys, so they meet
    there as well. Ids are short on the way. The drift test and the averaging share one aggregate over
    the deduplicated rows. A key with a null id or datetime is never dropped, matching the
    anti-join semantics, where such keys cannot match.
    """
    deduped = dedup_exact(raw.select(*PING_COLUMNS).withColumn("id", short_id("id")).repartition(*KEY))
    agg = deduped.groupBy(*KEY).agg(
        (F.max("latitude") - F.min("latitude")).alias("_lat_spread"),
        (F.max("longitude") - F.min("longitude")).alias("_lon_spread"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.min("device_os").alias("device_os"),
    )
    keep = (
        F.col("id").isNull()
        | F.col("datetime").isNull()
        | ~_is_large(F.col("_lat_spread"), F.col("_lon_spread"), settings.max_drift_deg)
    )
    return agg.where(keep).withColumn("id", full_id("id")).select(*PING_COLUMNS)
