"""Streaming jobs over the ping landing folder.

Deliveries land as Parquet files under one folder (partitioned by
``batch_id``, in the order they are delivered). Each job reads that folder as
a file stream, keeps its progress and state in a checkpoint folder, and writes
to an append-only Parquet table whose commit log makes every micro-batch
exactly-once: a run that stops half way restarts from the checkpoint and
neither repeats nor loses rows.

Two jobs:

* distinct pings: each distinct (id, datetime, latitude, longitude,
  device_os), nulls equal, is emitted once, at its first arrival, however
  late a copy arrives later. The state holds one key per distinct ping.
* site hourly exposure: impressions and reach per billboard and UTC clock
  hour. The arrival clock is the delivery's ``delivered_at``; a window closes
  once deliveries later than its end plus the closing delay have arrived, and
  is emitted exactly once then. Rows delivered after their window closed
  go to a quarantine table instead of being counted.

Both keep one small state entry per ping or device, in RocksDB, so state may
outgrow the memory of the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from oohreach.config import DEFAULT, Settings
from oohreach.functions.timecols import utc_hour_start, whole_hours_between
from oohreach.operators.delivery import too_late_for_window
from oohreach.operators.spatial import broadcast_checked, within_radius
from oohreach.sources.tables import PING_COLUMNS, PING_SCHEMA

_HOUR_MS = 3_600_000

WINDOW_KEY = ["billboard_id", "billboard_name", "window_start"]
WINDOW_SCHEMA = T.StructType([
    T.StructField("billboard_id", T.StringType(), True),
    T.StructField("billboard_name", T.StringType(), True),
    T.StructField("window_start", T.TimestampType(), True),
    T.StructField("impressions", T.LongType(), True),
    T.StructField("reach", T.LongType(), True),
])
QUARANTINE_COLUMNS = ["id", "datetime", "latitude", "longitude", "device_os", "batch_id", "delivered_at",
                      "lag_hours"]


def state_store_conf(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB so that large dedup state spills to local disk, not the heap.

    A trigger then stores its changes only; whole copies of the state follow now and then.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def read_ping_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw ping rows, typed with the declared schema."""
    reader = spark.readStream.schema(PING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir).select(*[F.col(f.name) for f in PING_SCHEMA.fields])


def _sink(df: DataFrame, out_dir: str, checkpoint_dir: str, name: str, mode: str = "append") -> StreamingQuery:
    return (df.writeStream.format("parquet").outputMode(mode).option("path", out_dir)
            .option("checkpointLocation", checkpoint_dir).queryName(name).trigger(availableNow=True).start())


# ---------------------------------------------------------------- distinct pings
def distinct_pings(stream: DataFrame) -> DataFrame:
    """Each distinct ping identity once, at its first arrival; ``batch_id`` is not part of it."""
    return stream.select(*PING_COLUMNS).dropDuplicates(PING_COLUMNS)


def run_distinct_pings(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str) -> None:
    """Process every file landed so far, resuming from ``checkpoint_dir``, then stop."""
    state_store_conf(spark)
    q = _sink(distinct_pings(read_ping_stream(spark, landing_dir)), out_dir, checkpoint_dir, "distinct_pings")
    q.awaitTermination()


# ---------------------------------------------------------------- site hourly exposure
def _with_delivery(stream: DataFrame, batches: DataFrame, settings: Settings) -> DataFrame:
    # The manifest has one row per delivery; its size is checked before it is broadcast.
    man = broadcast_checked(batches.select("batch_id", "delivered_at"), settings.max_broadcast_rows,
                            what="delivery manifest")
    return stream.join(man, on="batch_id", how="inner")


def late_rows(stream: DataFrame, batches: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rows delivered after their hourly window closed, with their delivery and lag in whole hours."""
    rows = _with_delivery(stream.where(F.col("datetime").isNotNull()), batches, settings)
    return rows.where(too_late_for_window(F.col("datetime"), F.col("delivered_at"), settings)).select(
        "id", "datetime", "latitude", "longitude", "device_os", "batch_id", "delivered_at",
        whole_hours_between("datetime", "delivered_at").alias("lag_hours"))


def _site_table(billboards: DataFrame) -> DataFrame:
    return billboards.select(
        F.col("uuid").alias("billboard_id"), F.col("name").alias("billboard_name"),
        F.col("latitude").alias("site_latitude"), F.col("longitude").alias("site_longitude"))


def counted_pairs(rows: DataFrame, batches: DataFrame, billboards: DataFrame, settings: Settings = DEFAULT,
                  radius_m: float = 100.0) -> DataFrame:
    """(site, ping) pairs within ``radius_m`` for rows delivered before their window closed.

    Works on a stream and on a static table alike, so the open windows of a
    stopped stream can be finished from the landed files with the same rule.
    """
    ok = rows.where(F.col("datetime").isNotNull() & F.col("latitude").isNotNull()
                    & F.col("longitude").isNotNull())
    ok = _with_delivery(ok, batches, settings).where(
        ~too_late_for_window(F.col("datetime"), F.col("delivered_at"), settings))
    pings = ok.select(F.col("id").alias("device_id"), "datetime", "latitude", "longitude", "delivered_at")
    pairs = within_radius(pings, _site_table(billboards), radius_m, settings=settings)
    start = utc_hour_start("datetime")
    return pairs.select("billboard_id", "billboard_name", start.alias("window_start"),
                        F.unix_millis(start).alias("window_start_ms"), "device_id", "delivered_at")


def site_hourly_windows(stream: DataFrame, batches: DataFrame, billboards: DataFrame,
                        settings: Settings = DEFAULT, radius_m: float = 100.0) -> DataFrame:
    """Closed (site, hour) windows with impressions and distinct devices, each emitted once.

    Each device of a window is a session on the arrival clock that lasts from
    its first delivery until the window closes. Its later deliveries fall into
    that session, so its state is one count. When the clock passes the close
    time, all sessions of the window end together and are added up.

    The watermark stays just behind ``delivered_at``, so the rows of a delivery
    that spans several triggers or runs are all counted; deliveries arrive in
    order. A session ends a millisecond after its window closes, so that a
    delivery at the very close time has one too.
    """
    close_ms = F.col("window_start_ms") + _HOUR_MS * (1 + settings.window_close_hours)
    open_us = (close_ms + 1) * 1000 - F.unix_micros("delivered_at")
    until_closed = F.make_interval(secs=(open_us / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))
    pairs = counted_pairs(stream, batches, billboards, settings, radius_m).withWatermark("delivered_at", "1 millisecond")
    devices = pairs.groupBy(*WINDOW_KEY, "device_id", F.session_window("delivered_at", until_closed)).agg(
        F.count(F.lit(1)).alias("impressions"))
    closed = devices.select(*WINDOW_KEY, "device_id", "impressions", F.window_time("session_window").alias("closed_at"))
    return closed.groupBy(*WINDOW_KEY, "closed_at").agg(
        F.sum("impressions").alias("impressions"), F.count("device_id").alias("reach")).select(*WINDOW_SCHEMA.names)


def run_site_hourly_exposure(spark: SparkSession, landing_dir: str, batches: DataFrame, billboards: DataFrame,
                             out_dir: str, quarantine_dir: str, checkpoint_dir: str,
                             settings: Settings = DEFAULT) -> None:
    """Process every file landed so far into closed windows and quarantined rows, then stop."""
    state_store_conf(spark)
    windows = site_hourly_windows(read_ping_stream(spark, landing_dir), batches, billboards, settings)
    late = late_rows(read_ping_stream(spark, landing_dir), batches, settings)
    q1 = _sink(windows, out_dir, f"{checkpoint_dir}/windows", "site_hourly_windows")
    q2 = _sink(late, quarantine_dir, f"{checkpoint_dir}/quarantine", "late_ping_quarantine")
    q1.awaitTermination()
    q2.awaitTermination()


def close_open_windows(spark: SparkSession, landing_dir: str, emitted: DataFrame, batches: DataFrame,
                       billboards: DataFrame, settings: Settings = DEFAULT, radius_m: float = 100.0) -> DataFrame:
    """At shutdown: the windows still open, finished from the landed files by the same counting rule.

    A window is open when the stream has not emitted it; its rows are all in
    the landing folder, so a batch aggregation over them gives the same
    counts the stream would emit once the window closes.
    """
    landed = spark.read.schema(PING_SCHEMA).parquet(landing_dir)
    pairs = counted_pairs(landed, batches, billboards, settings, radius_m)
    done = emitted.select(*[F.col(c).alias(f"_e_{c}") for c in WINDOW_KEY])
    cond = None
    for c in WINDOW_KEY:
        term = F.col(c).eqNullSafe(F.col(f"_e_{c}"))
        cond = term if cond is None else cond & term
    open_pairs = pairs.join(done, on=cond, how="left_anti")
    return open_pairs.groupBy(*WINDOW_KEY).agg(
        F.count(F.lit(1)).alias("impressions"), F.count_distinct("device_id").alias("reach"))
