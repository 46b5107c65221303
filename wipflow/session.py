"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "wipflow") -> SparkSession:
    """A local session tuned for small inputs: AQE on, UI off, UTC clock."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    A cluster sets ``spark.checkpoint.dir`` to shared storage. Only a local-mode
    session without one gets a fresh folder of its own.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wipflow-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for stores a job writes."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/wipflow-{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """File-system path of a ``file:`` URI, for the few file operations done on the driver."""
    return path[len("file:"):] if path.startswith("file:") else path


def materialize(df, name: str = "stage"):
    """Write ``df`` once as Parquet under the shared checkpoint folder and continue from it.

    Used where one intermediate feeds several branches of a plan: later plans read
    the written table instead of re-deriving (and re-planning) its whole lineage,
    the table is computed exactly once, and a lost executor costs a re-read, not a
    recomputation. The folder is new for every call and goes when the process ends.
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    context = df.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return df.sparkSession.read.parquet(path)


def write_report(df, name: str) -> str:
    """Write what a job reports beside its result as JSON lines, log where, and return the folder."""
    path = work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").json(path)
    logging.getLogger("wipflow").info("report %s: %s", name, path)
    return path
