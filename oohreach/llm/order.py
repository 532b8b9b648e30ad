"""Numbering the rows of groups in order, however many rows one group has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oohreach.llm.deal import shuffle_partitions


def number_rows(rows: DataFrame, group: str, order: list[str], folder: str) -> DataFrame:
    """``rows`` with ``place``: 0, 1, 2 ... within each value of ``group``, by ``order``, nulls first.

    The sorted rows are stored in ``folder``. They are cut into ranges of even
    size, so a large group spreads over many tasks; each of them numbers its own
    part, and only the sizes of the parts are added up.
    """
    placed = rows.repartitionByRange(shuffle_partitions(rows), group, *order).sortWithinPartitions(group, *order)
    placed.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    stored = rows.sparkSession.read.parquet(folder).withColumn("_part", F.shiftright("_row", 33))
    sizes = stored.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.min("_row").alias("_first"), F.count("*").alias("_size"))
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    joined = stored.join(parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
    return joined.select(*rows.columns, (F.col("_before") + F.col("_row") - F.col("_first")).alias("place"))
