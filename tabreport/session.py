"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock timestamps, adaptive execution for
# runtime re-planning (partition coalescing, skew splitting, broadcast switching).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tabreport",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Return a SparkSession with the settings the jobs expect.

    On a cluster ``master`` is left to spark-submit; in tests pass ``local[N]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    settings.setdefault("spark.ui.enabled", "false")
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session-level SQL settings to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names a folder every executor can reach; it is read from the
    session. When nothing is set, a local session gets a fresh folder; on a
    cluster each machine would write to its own disk, so that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tabreport-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def output_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Where a job writes unless told otherwise: one folder for each job and input folder, so
    that a later run replaces its tables or goes on from them.

    ``spark.tabreport.output.dir`` names the root; by default it is the shared folder.
    """
    root = spark.conf.get("spark.tabreport.output.dir", None) or checkpoint_dir(spark)
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/tabreport/{name}/{source}"


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's outputs, under the shared folder."""
    base = checkpoint_dir(spark)
    return f"{base}/tabreport/{name}/{uuid.uuid4().hex}"
