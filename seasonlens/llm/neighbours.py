"""Nearest vectors by cross-polytope hashing, with exact scores.

Each table turns the unit vectors by a fast pseudo-rotation, random signs and a
Hadamard transform three times over, and files a vector under the signed axis
nearest to it.  A query looks under its several nearest axes.  The vectors found
there are scored exactly, in blocks of bounded size, so that an axis shared by
many equal vectors is worked on by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonlens.llm.vectors import column, runs, unit_rows, usable_vectors
from seasonlens.llm.workers import ship_package
from seasonlens.session import materialize

BLOCK_ROWS = 4096
# Scores nearer to each other than this are compared again, term by term.
CLOSE = 1e-9


def pseudo_rotation(rows: np.ndarray, table: int) -> np.ndarray:
    """Rows turned by three rounds of random signs and a Hadamard transform, padded to a power of two."""
    width = 1 << max(0, rows.shape[1] - 1).bit_length()
    turned = np.zeros((len(rows), width))
    turned[:, : rows.shape[1]] = rows
    for signs in np.random.default_rng([table, width]).choice([-1.0, 1.0], (3, width)):
        turned *= signs
        half = 1
        while half < width:
            pairs = turned.reshape(len(rows), -1, 2, half)
            turned = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(rows), width)
            half *= 2
    return turned


def nearest_axes(rows: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` signed axes nearest to each row, nearest first."""
    turned = pseudo_rotation(rows, table)
    return np.argsort(-np.hstack((turned, -turned)), axis=1, kind="stable")[:, :probes]


def _hasher(tables: int, probes: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                rows = unit_rows(part.column(2), int(size))
                keys = np.hstack([nearest_axes(rows, t, probes) + t * 4 * int(size) for t in range(tables)]).astype(np.int32)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1)), keys.shape[1]).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], ["id", "size", "vector", "keys"])

    return hashed


def _with_keys(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    kind = vectors.schema["vector"].dataType.simpleString()
    return materialize(vectors.mapInArrow(_hasher(tables, probes), f"id long, size int, vector {kind}, keys array<int>"))


def _searcher(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, 4):
            rows, ids = unit_rows(column(group, "vector"), group.column("size")[0].as_py()), column(group, "id").to_numpy()
            asks = column(group, "asks").to_numpy(zero_copy_only=False)
            known, known_ids, found = rows[~asks], ids[~asks], []
            if not len(known):
                continue
            for query, query_id, scores in zip(rows[asks], ids[asks], rows[asks] @ known.T, strict=True):
                scores[known_ids == query_id] = -np.inf
                least = np.partition(scores, -k)[-k] - CLOSE if len(scores) > k else -2.0
                near = np.flatnonzero(scores >= max(least, -2.0))
                exact = (known[near] * query).sum(axis=1)
                best = np.lexsort((known_ids[near], -exact))[:k]
                found.append((np.full(len(best), query_id), known_ids[near][best], exact[best]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["query_id", "id", "score"])

    return search


def _blocks(keyed: DataFrame, name: str) -> DataFrame:
    """Number of blocks of each filled key; there are at most as many keys as signed axes in all tables."""
    return keyed.groupBy("size", "key").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))


def _each(count: str) -> Column:
    """A row for each block, from 0."""
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _searched(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The k nearest of each query in each block that it shares a key with."""
    asked, known = (f.select("id", "size", "vector", F.explode("keys").alias("key")) for f in (queries, vectors))
    grid = F.broadcast(materialize(_blocks(asked, "query_blocks").join(_blocks(known, "blocks"), ["size", "key"])))
    own = F.xxhash64("id")
    asked = asked.join(grid, ["size", "key"]).withColumn("query_block", F.pmod(own, "query_blocks").cast("int")).withColumn("block", _each("blocks"))
    known = known.join(grid, ["size", "key"]).withColumn("block", F.pmod(own, "blocks").cast("int")).withColumn("query_block", _each("query_blocks"))
    place = ["size", "key", "block", "query_block"]
    both = asked.select(*place, "id", "vector", F.lit(True).alias("asks")).union(known.select(*place, "id", "vector", F.lit(False)))
    found = both.repartition(*place).sortWithinPartitions(*place).mapInArrow(_searcher(k), "query_id long, id long, score double")
    nth = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", nth).where(F.col("rank") <= k)


def nearest_vectors(
    queries: DataFrame, vectors: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", tables: int = 6, probes: int = 12
) -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` vectors with the largest cosine to each query.

    A query's own id is no candidate; equal cosines go to the smaller id.
    Vectors that are null, zero or hold null or non-finite components take no
    part, and only vectors of the same size are compared.  A query that finds
    fewer than ``k`` under its axes is compared with all vectors instead.
    """
    ship_package(vectors.sparkSession)
    known = _with_keys(usable_vectors(vectors, id_col, vector_col), tables, 1)
    asked = _with_keys(usable_vectors(queries, id_col, vector_col), tables, probes)
    found = materialize(_searched(asked, known, k))
    complete = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = materialize(asked.join(complete, "id", "left_anti"))
    if not short.isEmpty():
        one_key = F.array(F.lit(0)).alias("keys")
        whole = _searched(short.select("id", "size", "vector", one_key), known.select("id", "size", "vector", one_key), k)
        found = found.join(complete.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(whole)
    return found.select("query_id", "rank", "id", "score")
