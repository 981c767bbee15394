"""Writing tables: whole replacement or replacement of single seasons."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Seasons that a task writes side by side; with more of them it sorts the rest.
OPEN_SEASONS = 64


@contextmanager
def unsorted_seasons(spark: SparkSession) -> Iterator[None]:
    """Within it, tasks write seasons side by side instead of sorting all of their rows by season first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_SEASONS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def replace_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` as the complete content of the Parquet table at ``path``.

    A rerun replaces the previous content instead of appending to it.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    with unsorted_seasons(df.sparkSession):
        writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: str = "season") -> None:
    """Overwrite only the partitions present in ``df``; all other partitions stay as they are.

    Each partition is written to a staging folder and moved into place when the
    job commits.  A stop during that move can leave a partition missing until a
    rerun, which gives the same table; ``season_store`` has no such gap.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)


def write_season(df: DataFrame, root: str, name: str, season: int) -> str:
    """Store ``df`` as season ``season`` of table ``name`` below ``root``, replacing only that season."""
    from pyspark.sql import functions as F

    path = f"{root.rstrip('/')}/{name}"
    replace_partitions(df.drop("season").withColumn("season", F.lit(season).cast("int")), path)
    return path


def read_season(spark: SparkSession, root: str, name: str, season: int) -> DataFrame:
    """Read one stored season of table ``name``; partition pruning reads only that folder."""
    from pyspark.sql import functions as F

    return spark.read.parquet(f"{root.rstrip('/')}/{name}").filter(F.col("season") == season)
