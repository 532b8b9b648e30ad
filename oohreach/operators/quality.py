"""Data-quality profiling of the raw inputs. These report problems and remove nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oohreach.config import DEFAULT, Settings
from oohreach.functions.timecols import utc_date

_SIMPLE_TYPES = {"string": "string", "double": "double", "timestamp": "timestamp", "bigint": "bigint",
                 "int": "int", "boolean": "boolean", "date": "date", "timestamp_ntz": "timestamp_ntz"}


def table_profile(tables: dict[str, DataFrame], required: dict[str, set[str]]) -> DataFrame:
    """One row per column of each table with its type, nullability and the table's row count.

    The schema rows are literals from the stored schema; only the row counts
    run as jobs. Spark reads every column as nullable, so ``required`` names
    those that the files declare otherwise.
    """
    out = None
    for name, df in tables.items():
        cols = F.array(*[
            F.struct(F.lit(f.name).alias("column_name"),
                     F.lit(_SIMPLE_TYPES.get(f.dataType.simpleString(), f.dataType.simpleString())).alias("data_type"),
                     F.lit("NO" if f.name in required[name] else "YES").alias("is_nullable"),
                     F.lit(i).alias("_pos"))
            for i, f in enumerate(df.schema.fields)
        ])
        part = df.agg(F.count(F.lit(1)).alias("total_rows")).select(
            F.lit(name).alias("table_name"), F.inline(cols), "total_rows")
        out = part if out is None else out.unionByName(part)
    return out.orderBy("table_name", "_pos").drop("_pos")


def site_missing_values(sites: DataFrame) -> DataFrame:
    # trim() removes ASCII spaces only, so a non-breaking space keeps a name non-blank.
    return sites.agg(
        F.count_if(F.col("uuid").isNull()).alias("missing_uuid"),
        F.count_if(F.col("name").isNull() | (F.regexp_replace("name", r"^[ \t\n\r\f\u000B]+|[ \t\n\r\f\u000B]+$", "")
                                             == "")).alias("missing_name"),
        F.count_if(F.col("latitude").isNull()).alias("missing_lat"),
        F.count_if(F.col("longitude").isNull()).alias("missing_long"),
        F.count_if(F.col("latitude").isNull() & F.col("longitude").isNull()).alias("missing_both_coord"),
    )


def ping_missing_values(raw: DataFrame) -> DataFrame:
    return raw.agg(
        F.count_if(F.col("id").isNull()).alias("missing_id"),
        F.count_if(F.col("latitude").isNull()).alias("missing_lat"),
        F.count_if(F.col("longitude").isNull()).alias("missing_long"),
        F.count_if(F.col("datetime").isNull()).alias("missing_datetime"),
        F.count_if(F.col("device_os").isNull()).alias("missing_device_os"),
    )


def site_exact_duplicates(sites: DataFrame) -> DataFrame:
    return (sites.groupBy("uuid", "name", "latitude", "longitude")
            .agg(F.count(F.lit(1)).alias("cnt_dup")).where(F.col("cnt_dup") > 1))


def ping_exact_duplicates(raw: DataFrame) -> DataFrame:
    return (raw.groupBy("id", "datetime", "latitude", "longitude")
            .agg(F.count(F.lit(1)).alias("cnt_duplicate")).where(F.col("cnt_duplicate") > 1)
            .orderBy("cnt_duplicate", "id", "datetime", "latitude", "longitude"))


def _distinct_positions():
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return F.count_distinct(F.when(both, F.struct("latitude", "longitude"))).alias("distinct_coord_count")


def site_key_duplicates(sites: DataFrame) -> DataFrame:
    return (sites.groupBy("uuid").agg(F.count(F.lit(1)).alias("row_count"), _distinct_positions())
            .where(F.col("row_count") > 1))


def ping_key_duplicates(raw: DataFrame) -> DataFrame:
    return (raw.groupBy("id", "datetime").agg(F.count(F.lit(1)).alias("row_count"), _distinct_positions())
            .where(F.col("row_count") > 1))


def duplicate_drift_classes(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    spreads = (raw.groupBy("id", "datetime").agg(
        F.count(F.lit(1)).alias("_n"),
        (F.max("latitude") - F.min("latitude")).alias("_dlat"),
        (F.max("longitude") - F.min("longitude")).alias("_dlon"),
    ).where(F.col("_n") > 1))
    small, large = settings.small_drift_deg, settings.max_drift_deg
    cat = (F.when((F.col("_dlat") < small) & (F.col("_dlon") < small), "small_diff")
           .when((F.col("_dlat") < large) & (F.col("_dlon") < large), "medium_diff")
           .otherwise("large_diff"))
    return (spreads.groupBy(cat.alias("diff_category")).agg(F.count(F.lit(1)).alias("total_groups"))
            .orderBy(F.col("total_groups").desc(), "diff_category"))


def coordinate_status(lat="latitude", lon="longitude", settings: Settings = DEFAULT):
    """First matching status, bounds inclusive: missing, zero, outside country, city, elsewhere."""
    la, lo = F.col(lat), F.col(lon)
    c, j = settings.country_box, settings.city_box
    return (F.when(la.isNull() | lo.isNull(), "missing")
            .when((la == 0) & (lo == 0), "zero_coordinate")
            .when(~la.between(c.lat_min, c.lat_max) | ~lo.between(c.lon_min, c.lon_max), "outside_indonesia")
            .when(la.between(j.lat_min, j.lat_max) & lo.between(j.lon_min, j.lon_max), "valid_jakarta")
            .otherwise("valid_but_outside_jakarta"))


def site_coordinate_status(sites: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return sites.groupBy(coordinate_status(settings=settings).alias("coordinate_status")).agg(
        F.count(F.lit(1)).alias("cnt"))


def ping_coordinate_status(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return (raw.groupBy(coordinate_status(settings=settings).alias("coordinate_status"))
            .agg(F.count(F.lit(1)).alias("total")).orderBy(F.col("total").desc(), "coordinate_status"))


def site_name_sample(sites: DataFrame, n: int = 30) -> DataFrame:
    return sites.where(F.col("name").isNotNull()).select("name").orderBy("name").limit(n)


def os_distribution(raw: DataFrame) -> DataFrame:
    return raw.groupBy("device_os").agg(F.count(F.lit(1)).alias("total_record")).orderBy(
        F.col("device_os").asc_nulls_first())


def distinct_timestamps(raw: DataFrame) -> DataFrame:
    return raw.select("datetime").distinct()


def date_range(raw: DataFrame) -> DataFrame:
    return raw.agg(F.min("datetime").alias("earliest"), F.max("datetime").alias("latest"),
                   F.count_distinct(utc_date("datetime")).alias("distinct_days"))


def site_name_location_check(sites: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Sites whose names mention a satellite town, with where they actually lie."""
    places = F.array(*[F.lit(p) for p in settings.place_names])
    return (sites.where(F.col("name").isNotNull())
            .select("*", F.explode(places).alias("place_name"))
            .where(F.lower("name").contains(F.lower("place_name")))
            .select("uuid", "name", "place_name", coordinate_status(settings=settings).alias("coordinate_status")))
