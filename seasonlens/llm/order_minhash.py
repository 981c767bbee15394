"""Near-duplicate documents by Order MinHash with aligned verification.

Every text becomes its sequence of labelled word shingles.  A table keeps the
few shingles with the smallest hashes and joins them in text order, so two
texts meet in a table if they share those shingles in the same order.  Texts
that meet are aligned: their similarity is the number of shingles that match in
order, divided by the number of different shingles of both.

Exact copies are merged first.  Texts that meet are then compared with one
centre for each group, the text met most often, and those still apart with a
second one.  So the comparisons of a group of near copies grow with its texts,
not with their square.

Texts that share much but are no near copies of a centre, such as pages of one
template, may still hold near copies of each other.  They are split by their
rarest shingles: a pair can only reach the threshold if enough shingles follow
the rarest one that both have.  Every pair that can is compared.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonlens.llm.batches import slices
from seasonlens.llm.components import connected_components, release_shuffles
from seasonlens.llm.shingles import hashed_words, mix, word_shingles
from seasonlens.llm.workers import ship_package
from seasonlens.session import materialize

# The low bits of a table's hash hold the place of the shingle in its text.
PLACE_BITS = np.uint64((1 << 24) - 1)
# Texts of a group that all others are compared with, before those still apart are split by what they share.
CENTRES = 2
NO_SHINGLE = np.uint64((1 << 64) - 1)


def order_keys(shingles: np.ndarray, bounds: np.ndarray, tables: int, minima: int) -> np.ndarray:
    """One key for each table and text with shingles: its smallest shingles, in text order."""
    counts = np.diff(bounds)
    counts = counts[counts > 0]
    starts = np.concatenate(([0], np.cumsum(counts)[:-1])).astype(np.int64)
    place = (np.arange(len(shingles)) - np.repeat(starts, counts)).astype(np.uint64) & PLACE_BITS
    factors = np.random.default_rng(5).integers(0, 1 << 63, tables, np.uint64) * np.uint64(2) + np.uint64(1)
    keys = np.empty((tables, len(counts)), np.uint64)
    for table, factor in enumerate(factors):
        hashes = (shingles * factor) & ~PLACE_BITS | place
        chosen = np.empty((minima, len(counts)), np.uint64)
        for k in range(minima):
            chosen[k] = np.minimum.reduceat(hashes, starts)
            if k + 1 < minima:
                hashes[hashes == np.repeat(chosen[k], counts)] = NO_SHINGLE
        order = np.argsort(np.where(chosen == NO_SHINGLE, NO_SHINGLE, chosen & PLACE_BITS), axis=0, kind="stable")
        key = np.full(len(counts), table + 1, np.uint64)
        for row in np.take_along_axis(chosen, order, axis=0):
            key = mix(key * np.uint64(31) + (row & ~PLACE_BITS))
        keys[table] = key
    return keys


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Shingles that match in order, over all different shingles; 0 as soon as it must be below ``threshold``.

    At the threshold so many shingles match that a match cannot lie further
    from the diagonal than the unmatched rest, which bounds the band.
    """
    total = len(a) + len(b)
    needed = threshold * total / (1 + threshold) - 1e-9
    if min(len(a), len(b)) < needed:
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    inside = np.abs(i - j) <= max(len(a), len(b)) - needed
    j = j[inside][np.argsort(i[inside])]
    if len(j) < needed:
        return 0.0
    matches = len(j) if (np.diff(j) > 0).all() else _longest_rise(j.tolist())
    return matches / (total - matches)


def _longest_rise(places: list[int]) -> int:
    ends: list[int] = []
    for p in places:
        at = bisect_left(ends, p)
        ends[at : at + 1] = [p]
    return len(ends)


def _sketcher(shingle_words: int, tables: int, minima: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch.column(1)):
                words, bounds = hashed_words(data, offsets)
                counts = np.diff(bounds)
                filled = counts > 0
                ids = batch.column(0).slice(first, last - first).filter(pa.array(filled))
                if not len(ids):
                    continue
                place = (np.arange(len(words)) - np.repeat(bounds[:-1], counts)).astype(np.uint64)
                starts = bounds[:-1][filled]
                prints = [np.add.reduceat(mix(words ^ mix(place + np.uint64(seed << 40))), starts) for seed in (1, 2)]
                keys = order_keys(*word_shingles(words, bounds, shingle_words), tables, minima)
                flat = pa.array(np.ascontiguousarray(keys.T).reshape(-1).view(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, tables, dtype=np.int32)), flat)
                lengths = pa.array(np.maximum(counts[filled] - shingle_words + 1, 1))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(p.view(np.int64)) for p in prints), lengths, lists], ["id", "print_a", "print_b", "length", "keys"])

    return sketch


def _sequencer(shingle_words: int):
    def sequence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch.column(1)):
                shingles, bounds = word_shingles(*hashed_words(data, offsets), shingle_words)
                shingles = (shingles >> np.uint64(32)).astype(np.uint32)
                found = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(found, pa.binary())], ["id", "shingles"])

    return sequence


def _shingler(shingle_words: int):
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch.column(1)):
                shingles, bounds = word_shingles(*hashed_words(data, offsets), shingle_words)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), lists], ["id", "shingles"])

    return shingle


def _aligner(threshold: float):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(2), batch.column(3), strict=True)
            alike = [aligned_similarity(np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32), threshold) >= threshold for a, b in pairs]
            yield batch.select([0, 1]).filter(pa.array(alike, pa.bool_()))

    return align


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, shingle_words: int = 5, tables: int = 12, minima: int = 3
) -> DataFrame:
    """(id, component_id) for every different id: its class of near copies, named for its smallest id.

    Texts count as lower case.  Null, empty and blank texts are copies of
    nothing; rows without an id take no part; rows that repeat an id are one
    document.  An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.lower(F.col(text_col)).alias("text")).where("id is not null")
    sketches = materialize(texts.mapInArrow(_sketcher(shingle_words, tables, minima), "id long, print_a long, print_b long, length long, keys array<long>"))
    copies = materialize(sketches.groupBy("print_a", "print_b").agg(F.min("id").alias("first"), F.first("length").alias("length"), F.first("keys").alias("keys")))
    classes = _text_classes(copies, texts, threshold, shingle_words).withColumnRenamed("id", "first")
    named = copies.select("print_a", "print_b", "first").join(classes, "first", "left").select("print_a", "print_b", F.coalesce("component_id", "first").alias("component_id"))
    found = sketches.select("id", "print_a", "print_b").join(named, ["print_a", "print_b"]).groupBy("id").agg(F.min("component_id").alias("component_id"))
    return texts.select("id").distinct().join(found, "id", "left").select("id", F.coalesce("component_id", "id").alias("component_id"))


def _text_classes(copies: DataFrame, texts: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    """(id, component_id) of the different texts that are linked with others."""
    keyed = copies.select(F.col("first").alias("id"), "length", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    met = materialize(keyed.join(shared, "key"))
    rank = met.groupBy("id").agg(F.sum("size").alias("meetings"))
    groups = materialize(met.join(rank, "id").select("key", "id", "length", "meetings", F.col("id").alias("class")))
    sequences = materialize(texts.join(rank.select("id"), "id", "left_semi").dropDuplicates(["id"]).mapInArrow(_sequencer(shingle_words), "id long, shingles binary"))
    left, right = (sequences.select(F.col("id").alias(c), F.col("shingles").alias(f"{c}_shingles")) for c in "ab")

    def alike_pairs(pairs: DataFrame) -> DataFrame:
        compared = pairs.join(left, "a").join(right, "b").select("a", "b", "a_shingles", "b_shingles")
        return materialize(compared.mapInArrow(_aligner(threshold), "a long, b long"))

    # Stars of the classes found so far, to which new links are added.
    links = texts.sparkSession.createDataFrame([], "a long, b long")
    for _ in range(CENTRES):
        top = F.max(F.struct("meetings", (-F.col("id")).alias("back"), "length", "class")).alias("top")
        centres = groups.groupBy("key").agg(top, F.min("class").alias("low"), F.max("class").alias("high")).where("low != high").select("key", "top")
        waiting = materialize(groups.join(centres, "key").withColumn("centre", -F.col("top.back")).where("id != centre"))
        alike = F.least("length", "top.length") >= threshold * F.greatest("length", "top.length")
        pairs = waiting.where(alike & (F.col("class") != F.col("top.class"))).select(F.least("centre", "id").alias("a"), F.greatest("centre", "id").alias("b")).distinct()
        classes = connected_components(links.union(alike_pairs(pairs)))
        links = classes.select(F.col("id").alias("a"), F.col("component_id").alias("b"))
        groups = materialize(waiting.select("key", "id", "length", "meetings").join(classes, "id", "left").select("key", "id", "length", "meetings", F.coalesce("component_id", "id").alias("class")))
        del centres, pairs, waiting
        release_shuffles(texts.sparkSession)
    mixed = groups.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    unsettled = materialize(groups.join(mixed, "key", "left_semi").select("id", "length", "class").distinct())
    del groups, mixed
    if unsettled.isEmpty():
        return classes
    possible = materialize(_possible_pairs(unsettled, texts, threshold, shingle_words))
    # A comparison carries both texts' shingles, so at most about one for each text is on the disks at a time.
    shares = -(-possible.count() // sequences.count())
    for share in range(shares):
        links = links.union(alike_pairs(possible.where(F.pmod(F.xxhash64("a", "b"), F.lit(shares)) == share)))
        release_shuffles(texts.sparkSession)
    return connected_components(links)


def _possible_pairs(unsettled: DataFrame, texts: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    """(a, b) of all texts in different classes that can reach the threshold by the rarest shingle they share.

    Shingles are ordered from rare to common, those of a single class first.
    ``rest`` counts a text's shingles from one on; a pair shares at most the
    smaller ``rest`` at its rarest shared shingle.
    """
    listed = texts.join(unsettled.select("id"), "id", "left_semi").dropDuplicates(["id"]).mapInArrow(_shingler(shingle_words), "id long, shingles array<long>")
    each = materialize(listed.join(unsettled, "id")).select("id", "length", "class", F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    shared = materialize(shared.select("shingle", "texts"))
    release_shuffles(texts.sparkSession)
    rest = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("texts"), "shingle"))
    ranked = each.select("id", "shingle").join(shared, "shingle").withColumn("rest", rest).join(unsettled, "id")
    longer = materialize(ranked.where(F.col("rest") >= threshold * F.col("length") - 1e-9).select("shingle", "class", "id", "length", "rest"))
    release_shuffles(texts.sparkSession)
    # The shorter text of a pair must share more of its shingles, so what a whole family has in common brings no pairs.
    part = threshold / (1 + threshold)
    shorter = longer.where(F.col("rest") >= 2 * part * F.col("length") - 1e-9).select("shingle", *(F.col(c).alias(f"short_{c}") for c in ("class", "id", "length", "rest")))

    def reach(short_rest: str, short_length: str, rest: str, length: str):
        return F.least(short_rest, rest) >= part * (F.col(short_length) + F.greatest(short_length, length)) - 1e-9

    # Classes are paired before their texts, by the best that any of their texts can reach, so that texts of one class never meet.
    short_classes = shorter.groupBy("shingle", "short_class").agg(F.max("short_rest").alias("short_most"), F.min("short_length").alias("short_least"))
    classes = longer.groupBy("shingle", "class").agg(F.max("rest").alias("most"), F.min("length").alias("least"), F.max("length").alias("longest"))
    paired = short_classes.join(classes, "shingle").where((F.col("short_class") != F.col("class")) & (F.col("short_least") <= F.col("longest")) & reach("short_most", "short_least", "most", "least"))
    met = paired.join(shorter, ["shingle", "short_class"]).where((F.col("short_length") <= F.col("longest")) & reach("short_rest", "short_length", "most", "least"))
    met = met.join(longer, ["shingle", "class"]).where((F.col("short_length") <= F.col("length")) & reach("short_rest", "short_length", "rest", "length"))
    return met.select(F.least("short_id", "id").alias("a"), F.greatest("short_id", "id").alias("b")).distinct()


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without near copies: of each class the document with the smallest id stays.

    Rows without an id stay; of rows that repeat an id, one stays.
    """
    classes = near_duplicates(docs, id_col, text_col, **options)
    extra = materialize(classes.where("id != component_id").select(F.col("id").alias(id_col)))
    kept = docs.join(extra, id_col, "left_anti").select(*docs.columns)
    repeated = materialize(docs.groupBy(id_col).count().where(f"`{id_col}` is not null and count > 1").select(id_col))
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, id_col, "left_anti").select(*docs.columns).union(kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col]).select(*docs.columns))
