"""Session helpers: a tuned local session for tests and a shared work folder.

Jobs that persist intermediate tables (lineage cuts, model files, streaming
progress) write below the folder named by ``spark.checkpoint.dir``.  On a
cluster that setting must point at shared storage; only a local session may
fall back to a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "seasonlens") -> SparkSession:
    """A local session with the settings the jobs are written for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job state.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the session is local, a new temporary folder is taken
    and registered; a cluster session without the setting is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    root = tempfile.mkdtemp(prefix="seasonlens-")
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def job_path(spark: SparkSession, name: str) -> str:
    """A stable folder below the checkpoint root, so reruns overwrite it."""
    return os.path.join(checkpoint_root(spark), name)


def materialize(df, spark: SparkSession | None = None):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    spark = spark or df.sparkSession
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def stored(df):
    """``df`` written to a new Parquet table in the shared folder and read from there.

    For wide or much-read tables: compressed, and readers take only the columns they need.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
