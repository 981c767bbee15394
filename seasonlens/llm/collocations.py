"""Phrases whose words stand together more often than chance would have it.

Every shard of text becomes an automaton of its phrases and their counts, built from
the sorted phrases and cut by ranges of their first two words' marks, so that one very
common word doesn't fill a range.  The automata of a range are united and their counts
added up.  Phrases grow from frequent ones alone: first words are counted, then the marks of
pairs of frequent words, then phrases all of whose pairs are frequent.  A filter of a
fixed size tells what is frequent; where it errs, something rare is counted and dropped
later.

To judge a phrase, the parts on both sides of each cut are looked up in the automata of
their ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonlens.llm.batches import slices
from seasonlens.llm.count_automata import SCHEMA, CountAutomaton, composed, name_marks, next_marks
from seasonlens.llm.workers import ship_package
from seasonlens.session import materialize

# What ends a piece of text, no phrase reaching beyond it, and what parts its words.
_PIECE_END = np.zeros(256, bool)
_PIECE_END[[*b".,;:!?\n\x0b\x0c\r"]] = True
_BETWEEN = _PIECE_END.copy()
_BETWEEN[[*b" \t"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

SHARD_BYTES = 16 << 20
# Bits of the filter that tells frequent phrases; it is sent to every worker.
FILTER_BITS = 26
_AUTOMATA = ["names", "sizes", "parents", "labels", "counts"]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words in lower case, the text of each, and whether it goes on a piece that the word before belongs to."""
    inside = ~_BETWEEN[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | cut[1:-1]
    last[:-1] &= ~inside[1:] | cut[1:-1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    places = np.concatenate(([0], np.cumsum(end - begin))).astype(np.int32)
    words = pa.StringArray.from_buffers(len(begin), pa.py_buffer(places), pa.py_buffer(_LOWER[data[inside]]))
    text = np.searchsorted(offsets, begin, side="right") - 1
    ends = np.cumsum(_PIECE_END[data])[begin]
    goes_on = np.zeros(len(begin), bool)
    goes_on[1:] = (text[1:] == text[:-1]) & (ends[1:] == ends[:-1])
    return words.dictionary_encode(), text, goes_on


def _are_frequent(frequent: np.ndarray, marks: np.ndarray) -> np.ndarray:
    slots = marks >> np.uint64(64 - FILTER_BITS)
    return frequent[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 == 1


def _ranges(marks: np.ndarray, ranges: int) -> np.ndarray:
    return ((marks & np.uint64(0xFFFFFFFF)) % np.uint64(ranges)).astype(np.int32)


@dataclass
class _Shard:
    """Texts as symbols, which stand for names; ``marks`` are those of each word with its language."""

    names: pa.Array
    name_marks: np.ndarray
    language: np.ndarray
    symbols: np.ndarray
    marks: np.ndarray
    goes_on: np.ndarray

    @classmethod
    def of(cls, languages: pa.Array, data: np.ndarray, offsets: np.ndarray) -> _Shard:
        words, text, goes_on = _words(data, offsets)
        coded = languages.dictionary_encode()
        names = pa.concat_arrays([coded.dictionary, words.dictionary])
        marks = name_marks(names.to_pylist())
        language = coded.indices.to_numpy()[text]
        symbols = words.indices.to_numpy() + len(coded.dictionary)
        return cls(names, marks, language, symbols, next_marks(marks[language], marks[symbols]), goes_on)

    def pairs(self) -> np.ndarray:
        """Marks of each word but the last with the one after it."""
        return next_marks(self.marks[:-1], self.name_marks[self.symbols[1:]])


def _by_range(place: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each range and where it stands in ``place``."""
    order = np.argsort(place, kind="stable")
    edges = np.flatnonzero(np.diff(place[order])) + 1
    for part in np.split(order, edges) if len(order) else ():
        yield int(place[part[0]]), part


def _counted_words(shard: _Shard, frequent: None, ranges: int) -> Iterator[tuple]:
    for place, part in _by_range(_ranges(shard.marks, ranges)):
        yield place, *CountAutomaton.of_occurrences(shard.names, shard.symbols, shard.language[part], part, np.ones(len(part), np.int64)).row()


def _counted_pairs(shard: _Shard, frequent: np.ndarray, ranges: int) -> Iterator[tuple]:
    """How often the marks of pairs of frequent words occur: a few bytes for each, without the words."""
    known = _are_frequent(frequent, shard.marks)
    marks, counts = np.unique(shard.pairs()[shard.goes_on[1:] & known[1:] & known[:-1]], return_counts=True)
    for place, part in _by_range(_ranges(marks, ranges)):
        yield place, (marks[part] >> np.uint64(32)).astype(np.uint32).view(np.int32), counts[part].astype(np.int32)


def _counted_phrases(longest: int):
    def count(shard: _Shard, frequent: np.ndarray, ranges: int) -> Iterator[tuple]:
        """Automata of phrases all of whose pairs are frequent."""
        pairs = shard.pairs()
        ends = np.append(np.flatnonzero(~(shard.goes_on[1:] & _are_frequent(frequent, pairs))), len(pairs))
        here = np.arange(len(pairs) + 1)
        lengths = np.minimum(ends[np.searchsorted(ends, here)] - here + 1, longest)
        starts = np.flatnonzero(lengths > 1)
        for place, part in _by_range(_ranges(pairs[starts], ranges)):
            begin = starts[part]
            yield place, *CountAutomaton.of_occurrences(shard.names, shard.symbols, shard.language[begin], begin, lengths[begin]).row()

    return count


def _counter(count: Callable[[_Shard, np.ndarray | None, int], Iterator[tuple]], names: list[str], frequent: np.ndarray | None, ranges: int):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch.column(1), SHARD_BYTES):
                shard = _Shard.of(batch.column(0).slice(first, last - first), data, offsets)
                rows = list(count(shard, frequent, ranges)) if len(shard.symbols) else []
                if rows:
                    yield _rows(rows, ["range", *names])

    return counted


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"range": pa.int32(), "names": pa.list_(pa.string()), "counts": pa.list_(pa.int64()), "slots": pa.list_(pa.int64()), "languages": pa.list_(pa.string()), "totals": pa.list_(pa.int64())}
    return pa.RecordBatch.from_arrays([pa.array(column, kinds.get(name, pa.list_(pa.int32()))) for name, column in zip(names, zip(*rows, strict=True), strict=True)], names)


def _read(batch: pa.RecordBatch | pa.Table) -> Iterator[CountAutomaton]:
    for row in range(batch.num_rows):
        names, *numbers = (batch.column(name)[row].values for name in _AUTOMATA)
        yield CountAutomaton.read(names, *(n.to_numpy() for n in numbers))


def _uniter(least: int, words: int):
    """Unite the automata of each range, a few at a time, and keep what is frequent."""

    def finished(place: int, automata: list[CountAutomaton]) -> pa.RecordBatch:
        whole = CountAutomaton.union(automata)
        languages, totals = whole.names.take(pa.array(whole.depths[0].labels)), whole.depths[0].counts
        kept = whole.frequent(least, words)
        slots = (kept.marks(words) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        return _rows([(place, *kept.row(), slots, languages, totals)], ["range", *_AUTOMATA, "slots", "languages", "totals"])

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting = None, []
        for batch in batches:
            for place, automaton in zip(batch.column(0).to_pylist(), _read(batch), strict=True):
                if place != current:
                    if waiting:
                        yield finished(current, waiting)
                    current, waiting = place, []
                waiting.append(automaton)
                if len(waiting) == 64:
                    waiting = [CountAutomaton.union(waiting)]
        if waiting:
            yield finished(current, waiting)

    return unite


def _pair_uniter(least: int):
    """The filter's slots of all pairs in a range that are frequent."""

    def summed(waiting: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        marks, at = np.unique(np.concatenate([m for m, _ in waiting]), return_inverse=True)
        counts = np.zeros(len(marks), np.int64)
        np.add.at(counts, at, np.concatenate([c for _, c in waiting]))
        return marks, counts

    def finished(waiting: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        marks, counts = summed(waiting)
        return _rows([((marks[counts >= least].view(np.uint32) >> np.uint32(32 - FILTER_BITS)).astype(np.int64),)], ["slots"])

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting = None, []
        for batch in batches:
            for row, place in enumerate(batch.column(0).to_pylist()):
                if place != current and waiting:
                    yield finished(waiting)
                    waiting = []
                current = place
                waiting.append((batch.column(1)[row].values.to_numpy(), batch.column(2)[row].values.to_numpy()))
                if len(waiting) == 64:
                    waiting = [summed(waiting)]
        if waiting:
            yield finished(waiting)

    return unite


def _frequent_marks(automata: DataFrame) -> np.ndarray:
    """The filter of all frequent phrases in ``automata``: one bit for each value that the first bits of a mark can have."""
    slot = automata.select(F.explode("slots").alias("slot"))
    bits = slot.groupBy(F.shiftright("slot", 5).alias("place")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("bits")).toArrow()
    whole = np.zeros(1 << FILTER_BITS - 5, np.uint32)
    whole[bits.column("place").to_numpy()] = bits.column("bits").to_numpy().astype(np.uint32)
    return whole.view(np.uint8)


def phrase_automata(docs: DataFrame, least: int = 100, longest: int = 5, lang_col: str = "lang", text_col: str = "text", ranges: int | None = None) -> DataFrame:
    """Automata of all phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    (words, range, names, sizes, parents, labels, counts, slots, languages, totals): ``words``
    is 1 for the automata of single words and 2 for those of longer phrases.  ``totals`` are
    the occurrences of all phrases in the range, rare ones included.
    """
    ship_package(docs.sparkSession)
    ranges = ranges or _default_ranges(docs)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text is not null")

    def by_range(count: Callable, names: list[str], schema: str, frequent: np.ndarray | None) -> DataFrame:
        return texts.mapInArrow(_counter(count, names, frequent, ranges), f"range int, {schema}").repartition("range").sortWithinPartitions("range")

    def united(shards: DataFrame, words: int) -> DataFrame:
        whole = shards.mapInArrow(_uniter(least, words), f"range int, {SCHEMA}, slots array<long>, languages array<string>, totals array<long>")
        return materialize(whole.select(F.lit(words).alias("words"), "*"))

    words = united(by_range(_counted_words, _AUTOMATA, SCHEMA, None), 1)
    pairs = by_range(_counted_pairs, ["marks", "found"], "marks array<int>, found array<int>", _frequent_marks(words))
    frequent = _frequent_marks(pairs.mapInArrow(_pair_uniter(least), "slots array<long>"))
    return words.union(united(by_range(_counted_phrases(longest), _AUTOMATA, SCHEMA, frequent), 2))


def _default_ranges(docs: DataFrame) -> int:
    return 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _cutter(ranges: int):
    """Both parts of every cut of every phrase, with the range where to look them up."""
    columns = ["lang", "phrase", "a", "cut", "first", "part", "words", "range"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for automaton in _read(batch):
                rows = [
                    (name[0], " ".join(name[1:]), count, at, first, [name[0], *(name[1 : at + 1] if first else name[at + 1 :])])
                    for name, count in automaton.phrases(2)
                    for at in range(1, len(name) - 1)
                    for first in (True, False)
                ]
                if not rows:
                    continue
                parts = [row[-1] for row in rows]
                marks = next_marks(name_marks(p[0] for p in parts), name_marks(p[1] for p in parts))
                pairs = next_marks(marks, name_marks(p[2] if len(p) > 2 else "" for p in parts))
                places = _ranges(np.where([len(p) > 2 for p in parts], pairs, marks), ranges)
                kinds = [pa.string(), pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.list_(pa.string())]
                arrays = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array([min(len(p) - 1, 2) for p in parts], pa.int32()), pa.array(places)], columns)

    return cut


def _look_up(automata: pa.Table, parts: pa.Table) -> pa.Table:
    arcs = [automaton.arcs() for automaton in _read(automata)]
    counts = [max((composed(a, part) for a in arcs), default=0) for part in parts.column("part").to_pylist()]
    return parts.select(["lang", "phrase", "a", "cut", "first", "part"]).append_column("count", pa.array(counts, pa.int64()))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, lang_col: str = "lang", text_col: str = "text", copies: int = 8) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of every phrase of 2 to ``longest`` words that occurs ``least`` times or more.

    ``a`` counts the phrase and ``n`` all words of its language.  Of all cuts the one counts
    that makes the phrase least surprising: ``l`` and ``r`` count its parts, and ``score`` is
    1000 times how much more often they meet than chance would have it, rounded down.
    Phrases that never occur but within the same longer one are left out.

    Only A to Z are lowered.  Null texts have no words, and texts without a language are
    of language ``und``.  Repeated rows count as often as they occur.
    """
    ranges = _default_ranges(docs)
    automata = phrase_automata(docs, least, longest, lang_col, text_col, ranges)
    totals = automata.where("words = 1").select(F.explode(F.arrays_zip("languages", "totals")).alias("x")).groupBy(F.col("x.languages").alias("lang")).agg(F.sum("x.totals").alias("n"))
    parts = automata.where("words > 1").select(*_AUTOMATA).mapInArrow(_cutter(ranges), "lang string, phrase string, a long, cut int, first boolean, part array<string>, words int, range int")
    # A common word is part of very many phrases, so each range's automaton is held by several tasks.
    place = ["words", "range", "copy"]
    held = automata.select("words", "range", *_AUTOMATA, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
    asked = parts.withColumn("copy", F.pmod(F.xxhash64("phrase"), F.lit(copies)).cast("int"))
    looked_up = materialize(
        held.groupBy(*place).cogroup(asked.groupBy(*place)).applyInArrow(_look_up, "lang string, phrase string, a long, cut int, first boolean, part array<string>, count long")
    )
    within = looked_up.where("count = a and size(part) > 2").select("lang", F.array_join(F.slice("part", 2, longest), " ").alias("phrase")).distinct()
    cuts = looked_up.groupBy("lang", "phrase", "a", "cut").agg(F.max(F.when(F.col("first"), F.col("count"))).alias("l"), F.max(F.when(~F.col("first"), F.col("count"))).alias("r"))
    score = F.expr("(1000BD * cast(a as decimal(14, 0)) * cast(n as decimal(18, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = cuts.join(F.broadcast(totals), "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("x"))
    return lowest.join(within, ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "x.l", "x.r", "n", "x.score")


def top_collocations(found: DataFrame, places: int = 2000, parts: int = 64) -> DataFrame:
    """The first ``places`` of each language by score, count and phrase, with their rank from 1."""
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # One language may have most phrases: its parts are ranked first, and what can't be among the first goes.
    part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    best = found.withColumn("_rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("_rank") <= places)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return best.select("lang", rank.alias("rank"), "phrase", "a", "l", "r", "n", "score").where(F.col("rank") <= places)
