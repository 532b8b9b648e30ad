"""Loading deliveries into the raw ping table.

A delivery is one file from a data provider, listed in the ``ping_batches``
manifest and tagged on every ping by ``batch_id``. The raw table is stored
partitioned by ``batch_id``, so checking a delivery reads one folder.

New deliveries are loaded exactly once over restarts. A run first stores the
list of deliveries that it takes, then writes all their rows in one job to a
folder of its own. Spark's commit marker in that folder makes the rows and
their list count together; without it both are ignored, and the next run takes
the same deliveries again. Loaded rows are never written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oohreach.sources.tables import PING_SCHEMA, read_batches, read_pings, table_path
from oohreach.sources.versions import list_folders, new_name, path_exists

RAW_COLUMNS = [f.name for f in PING_SCHEMA.fields]


def delivery_counts(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per manifest row: declared against loaded row counts.

    The per-batch count is a partial aggregation over the raw rows, so a
    delivery holding a third of all rows still costs one small shuffle.
    """
    loaded = raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_n"))
    n = F.coalesce(F.col("_n"), F.lit(0).cast("long"))
    return batches.join(loaded, on="batch_id", how="left").select(
        "batch_id", "provider", "file_name", "declared_rows",
        n.alias("loaded_rows"), (n == F.col("declared_rows")).alias("count_matches"))


def write_by_delivery(rows: DataFrame, path: str) -> None:
    """Write pings to one folder per delivery, in files of even size: small ones are joined, large ones cut."""
    rows.select(*RAW_COLUMNS).hint("rebalance", "batch_id").write.partitionBy("batch_id").parquet(path)


def ingest_all(spark: SparkSession, data_dir: str, raw_dir: str) -> DataFrame:
    """Write every delivered ping as the newest version of the raw table and report the count check.

    The declared schema is enforced by casting each column; values that do not
    convert make the write fail rather than load as nulls (ANSI casts).
    """
    pings = spark.read.parquet(table_path(data_dir, "pings"))
    path = f"{raw_dir}/{new_name()}"
    write_by_delivery(pings.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PING_SCHEMA.fields]), path)
    return delivery_counts(spark.read.schema(PING_SCHEMA).parquet(path), read_batches(spark, data_dir))


def _finished_runs(spark: SparkSession, raw_dir: str) -> list[str]:
    return [run for run in list_folders(spark, f"{raw_dir}/rows") if path_exists(spark, f"{raw_dir}/rows/{run}/_SUCCESS")]


def _of_runs(spark: SparkSession, folder: str, schema: str, runs: list[str]) -> DataFrame:
    """Rows of finished runs only; the others' folders are pruned."""
    if not runs:
        return spark.createDataFrame([], schema)
    names = [run.removeprefix("run=") for run in runs]
    return spark.read.schema(f"{schema}, run string").parquet(folder).where(F.col("run").isin(names)).drop("run")


def load_new_deliveries(spark: SparkSession, data_dir: str, raw_dir: str) -> None:
    """Append all deliveries not yet loaded, with one read of the pings and one write."""
    done = _of_runs(spark, f"{raw_dir}/deliveries", "batch_id long", _finished_runs(spark, raw_dir))
    run = f"run=r{new_name()}"
    read_batches(spark, data_dir).select("batch_id").join(done, "batch_id", "left_anti").write.parquet(f"{raw_dir}/deliveries/{run}")
    taken = spark.read.schema("batch_id long").parquet(f"{raw_dir}/deliveries/{run}")
    if not taken.isEmpty():
        write_by_delivery(read_pings(spark, data_dir).join(taken, "batch_id", "left_semi"), f"{raw_dir}/rows/{run}")


def raw_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All pings loaded so far."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PING_SCHEMA.fields)
    return _of_runs(spark, f"{raw_dir}/rows", schema, _finished_runs(spark, raw_dir)).select(*RAW_COLUMNS)
