"""Reading ping deliveries from the CSV files that providers send.

Files are UTF-8, with a header line, quotes doubled inside quoted text, and
times with their offset. They may be compressed. An empty field is null and a
quoted empty field is an empty text. Each delivery has its own folder,
``batch_id=<number>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oohreach.session import materialize

FILE_SCHEMA = "id string, latitude double, longitude double, datetime timestamp, device_os string"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Stands for null while a line is parsed; no text of a file can equal it, as files hold no NUL characters.
_NULL = "\0null\0"


def read_csv_deliveries(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Pings of all deliveries whose lines all parse, and the deliveries (batch_id, bad_rows) that were rejected."""
    rows = materialize(
        spark.read.schema(f"{FILE_SCHEMA}, bad_line string, batch_id long")
        .options(header=True, enforceSchema=False, multiLine=True, lineSep="\n", encoding="UTF-8", quote='"', escape='"',
                 nullValue=_NULL, emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                 timestampFormat=TIME_FORMAT, mode="PERMISSIVE", columnNameOfCorruptRecord="bad_line")
        .csv(folder))
    rejected = rows.where("bad_line is not null").groupBy("batch_id").agg(F.count(F.lit(1)).alias("bad_rows"))
    return rows.join(rejected, "batch_id", "left_anti").select("id", "latitude", "longitude", "datetime", "device_os", "batch_id"), rejected
