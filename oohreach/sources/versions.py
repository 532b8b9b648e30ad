"""Tables that are replaced whole: every write is a new version, and readers take the newest complete one.

A version is a folder of its own below the table's folder, with a name that
sorts by time. It counts once Spark has put its commit marker there, so a
reader never sees half a table and a stopped write leaves no trace in results.
Earlier versions stay until whoever owns the folder clears them.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS or object store)."""
    place, store = _file_system(spark, path)
    return store.exists(place)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    place, store = _file_system(spark, path)
    return sorted(s.getPath().getName() for s in store.listStatus(place) if s.isDirectory())


def required_columns(spark: SparkSession, path: str) -> set[str]:
    """Columns that the first Parquet file below ``path`` declares as never null."""
    place, store = _file_system(spark, path)
    files = store.listFiles(place, True)
    while files.hasNext():
        one = files.next().getPath()
        if not one.getName().endswith(".parquet"):
            continue
        parquet = spark.sparkContext._jvm.org.apache.parquet.hadoop
        reader = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromPath(one, spark.sparkContext._jsc.hadoopConfiguration()))
        fields = reader.getFileMetaData().getSchema().getFields()
        reader.close()
        return {field.getName() for field in fields if field.getRepetition().toString() == "REQUIRED"}
    return set()


def new_name() -> str:
    """A folder name that sorts after all earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def newest(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest complete version, or None."""
    for name in reversed(list_folders(spark, folder)):
        if path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            return f"{folder}/{name}"
    return None


def replace(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the newest version and return the stored rows.

    Zstandard packs the text of ids to half the size that Spark's usual codec leaves.
    """
    path = f"{folder}/{new_name()}"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def identity_of(spark: SparkSession, paths: list[str], *more: object) -> str:
    """Changes whenever a file below ``paths`` is added, removed or rewritten, or ``more`` differs."""
    seen = []
    for path in paths:
        place, store = _file_system(spark, path)
        files = store.listFiles(place, True)
        while files.hasNext():
            one = files.next()
            seen.append(f"{one.getPath()} {one.getLen()} {one.getModificationTime()}")
    return hashlib.sha1("\n".join([*sorted(seen), *map(repr, more)]).encode()).hexdigest()[:16]
