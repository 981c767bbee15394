"""Reading the stored tables.

A table folder holds one Parquet dataset per table name (``<root>/<name>.parquet``).
Every read states its schema, so a drifted file fails loudly instead of being
silently re-typed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seasonlens.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` with its fixed schema."""
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_lines")


def contacts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "contacts")


def market_size(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_size")


def order_redelivery(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_redelivery")


def stream_table(spark: SparkSession, root: str, name: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Read table ``name`` as a file stream; new files arriving in its folder become new batches.

    A table stored as a folder is streamed as such; a table stored as a single
    file is streamed from the table folder, filtered to that file name.  Spark's own
    file listing tells which it is, so any storage that Spark reads will do.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLES[name]).option("maxBytesPerTrigger", bytes_per_batch)
    files = spark.read.schema(TABLES[name]).parquet(path).inputFiles()
    if not any(file.endswith(f"/{os.path.basename(path)}") for file in files):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(root)
