"""Vectors in Arrow batches: which are usable, their unit length form, and runs of rows with one key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors with a direction: neither null nor zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(frame: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, size, vector) of the rows with an id and a usable vector."""
    rows = frame.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    return rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).select("id", F.size("vector").alias("size"), "vector")


def unit_rows(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of ``size`` components as rows of length 1, in double precision."""
    rows = pa.ListArray.flatten(column).to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Each run of rows with equal values in the first ``keys`` columns, from batches sorted by them."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)], axis=1)
        edges = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
        if waiting and [waiting[0].column(i)[0].as_py() for i in range(keys)] != values[0].tolist():
            yield pa.Table.from_batches(waiting)
            waiting = []
        for first, last in zip(edges[:-1], edges[1:], strict=True):
            if first:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(first, last - first))
    if waiting:
        yield pa.Table.from_batches(waiting)


def column(table: pa.Table, name: str) -> pa.Array:
    """A column of a table as one array."""
    found = table.column(name).combine_chunks()
    return found.combine_chunks() if isinstance(found, pa.ChunkedArray) else found
