"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in ``links`` (a, b); a component is named for its smallest id.

    Each pass hangs the neighbours of an id on the smallest id among them,
    first the larger neighbours, then the smaller ones, until every component
    is a star.  Links stay as many as they were or fewer; each pass is written
    to the checkpoint folder.  Links with a null end and self-links are ignored.
    """
    stars = materialize(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a is not null and b is not null and a != b").distinct()
    )
    state = _state(stars)
    while state[0]:
        lowest = (
            stars.select(F.col("v").alias("node"), F.col("v").alias("low"))
            .union(stars.select("u", "v"))
            .groupBy("node")
            .agg(F.min("low").alias("low"))
        )
        large = stars.join(lowest, stars["v"] == lowest["node"]).select("u", F.col("low").alias("v")).distinct()
        root = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (
            large.join(root, "u")
            .where("v != low")
            .select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(root.select("u", "low"))
            .distinct()
        )
        stars = materialize(small)
        del lowest, large, root, small
        release_shuffles(stars.sparkSession)
        before, state = state, _state(stars)
        if state == before:
            break
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(stars.select("v", "v").distinct())


def release_shuffles(spark: SparkSession) -> None:
    """Free the executors' disks of shuffle files that no table needs any more.

    Spark deletes them once the driver's JVM has collected the tables they
    belonged to, which in a loop of small passes may otherwise take half an hour.
    """
    spark.sparkContext._jvm.System.gc()


def _state(stars: DataFrame) -> tuple:
    """Row count and checksum of the links; equal states mean nothing moved."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
