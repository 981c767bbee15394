"""Results of several files that are replaced in one step.

Each version is written to a folder of its own.  One more file in a small list makes it the
current one, so readers find either all of the old version or all of the new one, wherever
a job stops.  One job publishes to a folder at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

PUBLISHED = "number long, version string"


def _latest(spark: SparkSession, root: str) -> tuple[int, str] | None:
    try:
        row = spark.read.schema(PUBLISHED).parquet(f"{root}/published").agg(F.max(F.struct("number", "version")).alias("x")).first()["x"]
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return tuple(row) if row else None


def new_version(root: str) -> str:
    """A new folder below ``root`` for the files of one version; nobody reads it before ``publish``."""
    return f"{root}/versions/{uuid.uuid4().hex}"


def publish(spark: SparkSession, root: str, folder: str) -> None:
    """From now on ``current`` gives ``folder``."""
    latest = _latest(spark, root)
    row = (latest[0] + 1 if latest else 0, folder.rsplit("/", 1)[1])
    spark.createDataFrame([row], PUBLISHED).coalesce(1).write.mode("append").parquet(f"{root}/published")


def current(spark: SparkSession, root: str) -> str | None:
    """The folder published last, None before the first."""
    latest = _latest(spark, root)
    return f"{root}/versions/{latest[1]}" if latest else None
