"""A table stored by season, in which whole seasons are replaced in one step.

Lines are written to a folder of their own for each delivery and are never
changed afterwards.  A small list says which delivery holds each season; adding
to it is one file appearing, so a reader sees a season either wholly as before or
wholly as delivered, also if the job stops at any point.  Files of other seasons
aren't touched.  One job writes to a store at a time.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seasonlens.sources.sinks import unsorted_seasons

DELIVERIES = "season int, delivery string"


def _deliveries(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(DELIVERIES).parquet(f"{store}/deliveries")


def is_stored(spark: SparkSession, store: str) -> bool:
    """Whether a first delivery to ``store`` was completed."""
    try:
        _deliveries(spark, store)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def deliver(lines: DataFrame, store: str) -> list[int | None]:
    """Make ``lines`` the whole content of every season they have; returns those seasons."""
    spark = lines.sparkSession
    number = 0
    if is_stored(spark, store):
        last = _deliveries(spark, store).agg(F.max("delivery")).first()[0]
        number = int(last.split("-")[0]) + 1 if last else 1
    # A run that stopped may have left lines under its own name; they are never listed.
    delivery = f"{number:09d}-{uuid.uuid4().hex[:12]}"
    seasons = write_lines(lines, f"{store}/lines/delivery={delivery}")
    list_seasons(spark, store, seasons, delivery)
    return seasons


def write_lines(lines: DataFrame, folder: str) -> list[int | None]:
    """Write ``lines`` to a new folder by season; returns the seasons found there."""
    with unsorted_seasons(lines.sparkSession):
        lines.write.partitionBy("season").parquet(folder)
    written = lines.sparkSession.read.schema(lines.schema).parquet(folder)
    return sorted((row["season"] for row in written.select("season").distinct().collect()), key=lambda s: (s is None, s))


def list_seasons(spark: SparkSession, store: str, seasons: list[int | None], delivery: str) -> None:
    """From now on readers take ``seasons`` from ``delivery``."""
    rows = spark.createDataFrame([(season, delivery) for season in seasons], DELIVERIES)
    rows.coalesce(1).write.mode("append").parquet(f"{store}/deliveries")


def read_stored(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """The stored lines, each season from its latest delivery; only those folders are read."""
    latest = _deliveries(spark, store).groupBy("season").agg(F.max("delivery").alias("delivery")).collect()
    current = [(F.col("delivery") == row["delivery"]) & F.col("season").eqNullSafe(F.lit(row["season"]).cast("int")) for row in latest]
    lines = spark.read.schema(StructType([*schema.fields]).add("delivery", "string")).parquet(f"{store}/lines")
    return lines.filter(reduce(lambda a, b: a | b, current, F.lit(False))).select(*schema.fieldNames())
