"""Declared schemas and readers of the five input tables.

Every column is nullable, because the audits count nulls. Readers select the
declared columns by name so that Parquet column pruning applies downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PING_SCHEMA = T.StructType([
    T.StructField("id", T.StringType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
    T.StructField("datetime", T.TimestampType(), True),
    T.StructField("device_os", T.StringType(), True),
    T.StructField("batch_id", T.LongType(), True),
])

BATCH_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("provider", T.StringType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("delivered_at", T.TimestampType(), True),
    T.StructField("declared_rows", T.LongType(), True),
])

SITE_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
])

PANEL_SCHEMA = T.StructType([
    T.StructField("provider", T.StringType(), True),
    T.StructField("id", T.StringType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
    T.StructField("datetime", T.TimestampType(), True),
])

CITY_SCHEMA = T.StructType([
    T.StructField("city", T.StringType(), True),
    T.StructField("province", T.StringType(), True),
    T.StructField("lat_min", T.DoubleType(), True),
    T.StructField("lat_max", T.DoubleType(), True),
    T.StructField("lon_min", T.DoubleType(), True),
    T.StructField("lon_max", T.DoubleType(), True),
    T.StructField("area_km2", T.DoubleType(), True),
    T.StructField("radius_m", T.IntegerType(), True),
])

PING_COLUMNS = ["id", "datetime", "latitude", "longitude", "device_os"]


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored table: ``<dir>/<name>.parquet`` if present, else ``<dir>/<name>``."""
    base = data_dir.rstrip("/")
    file_path = f"{base}/{name}.parquet"
    if "://" in base or os.path.exists(file_path):
        return file_path
    return f"{base}/{name}"


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, table_path(data_dir, "pings"), PING_SCHEMA)


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, table_path(data_dir, "ping_batches"), BATCH_SCHEMA)


def read_billboards(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, table_path(data_dir, "billboards"), SITE_SCHEMA)


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, table_path(data_dir, "panel_pings"), PANEL_SCHEMA)


def read_city_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, table_path(data_dir, "city_bounds"), CITY_SCHEMA)


def site_catalog(billboards: DataFrame) -> DataFrame:
    """The site catalogue under the names the exposure jobs use; nothing is cleaned."""
    return billboards.select(
        F.col("uuid").alias("billboard_id"),
        F.col("name").alias("billboard_name"),
        "latitude",
        "longitude",
    )
