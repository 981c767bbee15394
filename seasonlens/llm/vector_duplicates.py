"""Near-duplicate vectors by learned binary codes, multi-index tables and exact cosines.

Iterative quantisation turns the vectors so that the signs of their components
split them evenly.  The signs are cut into short keys, one for each table; where a
vector has too few components for all tables, further rotations fill them.  A vector
is also filled in under the keys that differ in its least certain signs, those
with the smallest components, so that near vectors share a key in some table.
Vectors that share a key are compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonlens.llm.components import connected_components
from seasonlens.llm.vectors import column, runs, unit_rows, usable_vectors
from seasonlens.llm.workers import ship_package
from seasonlens.session import materialize

BLOCK_ROWS = 2048


def learned_rotation(rows: np.ndarray, rounds: int = 30, seed: int = 3) -> np.ndarray:
    """Rotation after which the signs of unit vectors lose least.

    It turns about the origin, so angles between vectors, and with them the
    chance to share a key, stay as they are.
    """
    _, axes = np.linalg.eigh(rows.T @ rows)
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=axes.shape))[0]
    projected = rows @ axes
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
        turn = (left @ right).T
    return axes @ turn


def table_axes(rows: np.ndarray, bits: int, tables: int, rounds: int = 30) -> np.ndarray:
    """Axes for the signs of all tables: the first rotation's as far as they go, then a rotation for each further table."""
    size = rows.shape[1]
    bits = min(bits, size)
    filled = min(tables, size // bits)
    further = [learned_rotation(rows, rounds, 3 + n)[:, :bits] for n in range(1, tables - filled + 1)]
    return np.hstack([learned_rotation(rows, rounds)[:, : filled * bits], *further])


def table_keys(turned: np.ndarray, bits: int, tables: int, unsure: int) -> np.ndarray:
    """Keys of each row: its signs in each table, and those with any of the ``unsure`` smallest components turned over."""
    bits = min(bits, turned.shape[1] // tables)
    keys = []
    for table in range(tables):
        part = turned[:, table * bits : (table + 1) * bits]
        key = (part > 0) @ (1 << np.arange(bits)) + (table << bits)
        weak = 1 << np.argsort(np.abs(part), axis=1, kind="stable")[:, :unsure]
        for n in range(weak.shape[1] + 1):
            keys += [key ^ weak[:, list(chosen)].sum(axis=1) for chosen in combinations(range(weak.shape[1]), n)]
    return np.stack(keys, axis=1).astype(np.int32)


def _coder(rotations: dict[int, np.ndarray], bits: int, tables: int, unsure: int):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                axes = rotations[size] if size in rotations else table_axes(np.eye(size), bits, tables, 0)
                keys = table_keys(unit_rows(part.column(2), size) @ axes, bits, tables, unsure)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1)), keys.shape[1]).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], ["id", "size", "vector", "copies", "keys"])

    return code


def _comparer(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, 4):
            size, key, first, second = (group.column(i)[0].as_py() for i in range(4))
            ids, copies, blocks = (column(group, c).to_numpy() for c in ("id", "copies", "block"))
            if len(ids) < 2:
                continue
            rows = unit_rows(column(group, "vector"), size)
            a, b = (np.flatnonzero(blocks == x) for x in (first, second))
            near = np.zeros((len(ids), len(ids)), bool)
            for some in _parts(a, 256):
                near[np.ix_(some, b)] = _near(rows[some], rows[b], threshold)
            if first != second:
                near |= near.T
            np.fill_diagonal(near, False)
            if not near.any():
                continue
            # A pair that shares several keys counts where it shares the first of them.
            keys = pa.ListArray.flatten(column(group, "keys")).to_numpy().reshape(len(ids), -1)
            counts = np.zeros(len(ids), np.int64)
            everyone = np.arange(len(ids))
            for some in _parts(everyone, max(1, (1 << 16) // len(ids))):
                i, j = np.nonzero(near[some])
                np.add.at(counts, some[i], copies[j] * (_first_shared(keys[some[i]], keys[j]) == key))
            root = everyone
            while True:
                lower = np.concatenate([np.where(near[some], root, len(ids)).min(axis=1) for some in _parts(everyone, 256)])
                lower = np.minimum(lower, root)
                lower = lower[lower]
                if (lower == root).all():
                    break
                root = lower
            linked = np.flatnonzero(near.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]]), pa.array(counts[linked])], ["id", "linked_to", "links"])

    return compare


def _parts(places: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (places[at : at + size] for at in range(0, len(places), size))


def _near(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether each row of ``a`` has a cosine of ``threshold`` or more with each of ``b``; close cases are summed up in a fixed order."""
    cosines = a @ b.T
    near = cosines >= threshold
    i, j = np.nonzero(np.abs(cosines - threshold) < 1e-9)
    for at in _parts(np.arange(len(i)), 1 << 14):
        near[i[at], j[at]] = (a[i[at]] * b[j[at]]).sum(axis=1) >= threshold
    return near


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest key that two rows of keys have in common."""
    least = np.full(len(a), np.iinfo(np.int32).max, np.int32)
    for k in range(a.shape[1]):
        shared = (b == a[:, k : k + 1]).any(axis=1)
        least = np.where(shared, np.minimum(least, a[:, k]), least)
    return least


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding", bits: int = 12, tables: int = 5, unsure: int = 2, learn_from: int = 4000
) -> DataFrame:
    """(id, n_links, component_id) of every different id.

    Vectors with a cosine of at least ``threshold`` are linked; ``n_links``
    counts a vector's direct links and ``component_id`` is the smallest id that
    links lead to.  Equal vectors are merged before the comparison and counted
    after it.  Vectors that are null, zero or hold null or non-finite components
    link with nothing.  The rotation is learned from at most ``learn_from`` vectors.
    """
    ship_package(vectors.sparkSession)
    good = usable_vectors(vectors, id_col, vector_col)
    rotations = _rotations(good.select("size", "vector").orderBy(F.xxhash64("id"), "id").limit(learn_from), bits, tables)
    merged = good.groupBy("size", "vector").agg(F.min("id").alias("id"), F.countDistinct("id").alias("copies")).select("id", "size", "vector", "copies")
    kind = good.schema["vector"].dataType.simpleString()
    coded = materialize(merged.mapInArrow(_coder(rotations, bits, tables, unsure), f"id long, size int, vector {kind}, copies long, keys array<int>"))
    keyed = coded.select("*", F.explode("keys").alias("key"))
    # At most one row for each possible key: its size is bounded by the settings, not by the data.
    blocks = keyed.groupBy("size", "key").agg(F.count("*").alias("n")).where("n > 1").select("size", "key", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = keyed.join(F.broadcast(blocks), ["size", "key"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    place = ["size", "key", "first", "second"]
    paired = paired.select("size", "key", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "id", "copies", "block", "vector", "keys")
    found = materialize(paired.repartition(*place).sortWithinPartitions(*place).mapInArrow(_comparer(threshold), "id long, linked_to long, links long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("linked_to").alias("b")))
    alike = materialize(coded.select("id", "size", "vector", "copies").join(links, "id", "left").join(classes, "id", "left"))
    every = good.join(alike.withColumnRenamed("id", "first"), ["size", "vector"]).select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first").alias("component_id")
    )
    ids = vectors.select(F.col(id_col).cast("long").alias("id")).where("id is not null").distinct()
    return ids.join(every.dropDuplicates(["id"]), "id", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def _rotations(sample: DataFrame, bits: int, tables: int) -> dict[int, np.ndarray]:
    table = sample.toArrow()
    sizes = table.column("size").to_numpy()
    return {size: table_axes(unit_rows(column(table.filter(pa.array(sizes == size)), "vector"), size), bits, tables) for size in np.unique(sizes).tolist()}
