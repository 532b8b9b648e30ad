"""The seven stored exposure tables: kept for reuse, replaced one by one, or rebuilt together.

``StoredTables`` keeps tables under a folder that is named for the exact input
files and settings. Jobs that need a table read its stored copy, and build it
only if this input has none, so a table is never made from older input.

``refresh`` rebuilds all seven in dependency order as one run and publishes
them together. A stopped run is resumed only if its input is unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oohreach import __version__
from oohreach.config import DEFAULT, Settings
from oohreach.operators import campaigns, cleaning, exposure, gaps, mobility, sequence
from oohreach.session import job_dir
from oohreach.sources import versions
from oohreach.sources.tables import read_billboards, read_pings, table_path

TABLE_ORDER = ["master", "final", "grid", "proximity", "summary_50m", "summary_100m", "gaps"]

# Pings that one task of a shuffle is given at most, on average, so that it can sort them in memory.
PINGS_PER_TASK = 500_000


def build_table(name: str, spark: SparkSession, data_dir: str, stored: Callable[[str], DataFrame], settings: Settings) -> DataFrame:
    """One of the seven tables, or the daily summaries, from the raw tables and those before it."""
    builders = {
        "master": lambda: cleaning.reconcile(read_pings(spark, data_dir), settings),
        "final": lambda: sequence.drop_speed_anomalies(stored("master"), settings),
        "grid": lambda: mobility.grid_density(stored("master"), settings),
        "proximity": lambda: exposure.proximity(stored("final"), read_billboards(spark, data_dir), settings),
        "summary_50m": lambda: exposure.summary(stored("proximity"), 50),
        "summary_100m": lambda: exposure.summary(stored("proximity"), 100),
        "site_days": lambda: campaigns.site_days(stored("proximity")),
        "gaps": lambda: gaps.opportunity_gap(stored("grid"), read_billboards(spark, data_dir), settings),
    }
    return builders[name]()


@contextmanager
def enough_tasks(spark: SparkSession, data_dir: str) -> Iterator[None]:
    """Shuffles with as many partitions as the pings need, if the session has fewer."""
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(max(int(usual), read_pings(spark, data_dir).count() // PINGS_PER_TASK)))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def input_identity(spark: SparkSession, data_dir: str, settings: Settings) -> str:
    return versions.identity_of(spark, [table_path(data_dir, x) for x in ("pings", "billboards")], settings, __version__)


class StoredTables:
    """The stored tables that belong to the present input of ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT):
        self.spark, self.data_dir, self.settings = spark, data_dir, settings
        self.folder = job_dir(spark, data_dir, f"tables-{input_identity(spark, data_dir, settings)}")

    def read(self, name: str) -> DataFrame:
        """The stored copy of a table; made first if there is none."""
        path = versions.newest(self.spark, f"{self.folder}/{name}")
        return self.spark.read.parquet(path) if path else self.replace(name)

    def replace(self, name: str) -> DataFrame:
        """Build a table anew and put it in place of its earlier copy."""
        with enough_tasks(self.spark, self.data_dir):
            return versions.replace(build_table(name, self.spark, self.data_dir, self.read, self.settings), f"{self.folder}/{name}")


def latest_published(spark: SparkSession, out_dir: str) -> str | None:
    """Name of the newest fully written run, or None."""
    done = [run for run in versions.list_folders(spark, f"{out_dir}/published") if versions.newest(spark, f"{out_dir}/published/{run}")]
    return done[-1] if done else None


def read_table(spark: SparkSession, out_dir: str, name: str, run_id: str | None = None) -> DataFrame:
    """A stored table of the newest published run (or of ``run_id``)."""
    run_id = run_id or latest_published(spark, out_dir)
    path = run_id and versions.newest(spark, f"{out_dir}/runs/{run_id}/{name}")
    if not path:
        raise FileNotFoundError(f"no published run under {out_dir}")
    return spark.read.parquet(path)


def refresh(spark: SparkSession, data_dir: str, out_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write all seven tables as one run and publish it; return (table_name, row_count).

    The newest unpublished run goes on if it was made from the same input.
    """
    identity, published = input_identity(spark, data_dir, settings), versions.list_folders(spark, f"{out_dir}/published")
    pending = [run for run in versions.list_folders(spark, f"{out_dir}/runs") if run not in published and run.endswith(identity)]
    run_id = pending[-1] if pending else f"{versions.new_name()}-{identity}"
    base = f"{out_dir}/runs/{run_id}"

    def stored(name: str) -> DataFrame:
        return spark.read.parquet(versions.newest(spark, f"{base}/{name}"))

    for name in TABLE_ORDER:
        if not versions.newest(spark, f"{base}/{name}"):
            with enough_tasks(spark, data_dir):
                versions.replace(build_table(name, spark, data_dir, stored, settings), f"{base}/{name}")
    out = None
    for name in TABLE_ORDER:
        count = stored(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = count if out is None else out.unionByName(count)
    return versions.replace(out, f"{out_dir}/published/{run_id}")
