"""Session helpers: building a local session and finding the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "oohreach",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A single-machine session configured like the cluster jobs expect.

    Cluster runs get their settings from the submitter; this is for local runs
    and tests. ``checkpoint_dir`` is applied only when the session has none.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that cut lineage need a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default_dir: str) -> str:
    """Use the session's checkpoint folder; set ``default_dir`` only when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.conf.set("spark.checkpoint.dir", default_dir)
        spark.sparkContext.setCheckpointDir(default_dir)
        root = default_dir
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and continue from the stored copy.

    Cuts lineage so that executor loss later in the job recomputes from the
    stored rows, and so that a result read twice is computed once.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def job_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """A folder for tables a job stores, under the shared checkpoint folder.

    The folder is keyed by the input folder, so reruns over the same input
    resume or replace their own tables and never mix with another input's.
    """
    import hashlib

    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/oohreach-tables/{key}/{name}"
