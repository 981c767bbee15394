"""Incremental totals kept up to date while new files of a table arrive.

A streaming aggregation keeps the running totals in Spark's state store,
keyed and partitioned like the batch aggregation.  Every micro-batch emits the
keys it changed (update mode) and ``foreachBatch`` writes them to the batch's
own folder of an updates table, replacing that folder if the batch is replayed
after a failure; the checkpoint records which input files and state versions
are done.  The current totals are the latest update of each key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_update_stream(aggregated: DataFrame, updates_path: str, checkpoint: str, once: bool = True):
    """Run ``aggregated`` (a streaming aggregation) writing per-batch updates below ``updates_path``.

    With ``once`` the query processes what is available and stops; otherwise
    it keeps running and the handle is returned.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_path}/batch_id={batch_id}")

    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def latest_values(spark: SparkSession, updates_path: str, keys: list[str], values: list[str]) -> DataFrame:
    """The most recent update of every key across all written batches."""
    updates = spark.read.parquet(updates_path)
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return updates.groupBy(*keys).agg(latest.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def keep_totals(
    source: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    keys: list[str],
    values: dict,
    updates_path: str,
    checkpoint: str,
) -> DataFrame:
    """Aggregate a stream by ``keys`` and return the current totals as a batch DataFrame."""
    aggregated = prepare(source).groupBy(*keys).agg(*[expr.alias(name) for name, expr in values.items()])
    run_update_stream(aggregated, updates_path, checkpoint)
    return latest_values(source.sparkSession, updates_path, keys, list(values))
