"""Pack tokenised documents into training sequences of a fixed capacity.

How to fill sequences depends only on how many pieces there are of each length.
Those counts, at most one for each length up to the capacity, are planned in one
place; every piece then finds its own sequence by its length and its number
among the pieces of that length.  The plan's size is bounded by the capacity,
whatever the number of documents.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seasonlens.llm.workers import only_model, ship_package
from seasonlens.session import materialize

# Words and parts of words whose ids a worker remembers before it forgets the older half.
REMEMBERED_WORDS, REMEMBERED_PARTS = 400_000, 800_000
# Parts that are encoded as one text, which saves most of the cost of a call.
PARTS_AT_ONCE = 1000
# Control characters that Python counts as white space and the tokenizer doesn't, and
# letters whose lower case depends on what stands next to them or is longer.
_UNSURE = {"\x1c", "\x1d", "\x1e", "\x1f", "\u03a3", "\u0130"}
# The tokenizer's own rule for parts of a lower-case word, which it encodes separately.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordTokenizer:
    """Ids of whole texts from a tokenizer that encodes the parts of words separately."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids, without special tokens."""
        if not _UNSURE.isdisjoint(text) or not is_normalized("NFC", text):
            return self._encode([text])[0]
        words = text.lower().split()
        _forget(self.words, REMEMBERED_WORDS)
        _forget(self.parts, REMEMBERED_PARTS)
        cut = {word: (word,) if word.isalpha() else _PARTS.findall(word) for word in set(words).difference(self.words)}
        new = list({part for parts in cut.values() for part in parts}.difference(self.parts))
        if new:
            self.parts.update(zip(new, self._encode_parts(new), strict=True))
        for word, parts in cut.items():
            self.words[word] = self.parts[parts[0]] if len(parts) == 1 else b"".join(map(self.parts.__getitem__, parts))
        return b"".join(map(self.words.__getitem__, words))

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Ids of each part, from texts of many parts; the tokenizer numbers the words that ids belong to."""
        found = []
        for first in range(0, len(parts), PARTS_AT_ONCE):
            some = parts[first : first + PARTS_AT_ONCE]
            encoding = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            numbers = encoding.word_ids
            if numbers and numbers[-1] != len(some) - 1 or len(set(numbers)) != len(some):
                found += self._encode(some)
                continue
            ids = array("I", encoding.ids).tobytes()
            ends = (4 * np.searchsorted(numbers, np.arange(len(some) + 1))).tolist()
            found += [ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return found

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _forget(memory: dict[str, bytes], limit: int) -> None:
    """Drop the older half of a full memory."""
    if len(memory) > limit:
        for key in list(islice(memory, limit // 2)):
            del memory[key]


def _tokenizer(definition: str) -> WordTokenizer:
    # A task has one core; threads of the tokenizer's own would take those of other tasks.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids) of every document's whole text.

    ``definition`` is the tokenizer's JSON.  Each document ends with ``end_id``;
    null text counts as empty.  Documents of more than ``capacity`` ids are cut
    into pieces of that size, the last one shorter.  ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    ship_package(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = only_model(_tokenizer, definition)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows, starts, ids = [], [], []
                for row in range(first, min(first + 256, batch.num_rows)):
                    text = tokenizer.ids(batch.column(1)[row].as_py() or "") + end
                    for start in range(0, len(text), 4 * capacity):
                        rows.append(row)
                        starts.append(start // 4)
                        ids.append(text[start : start + 4 * capacity])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array([s // capacity for s in starts], pa.int32()), pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    [id_col, "piece", "start", "length", "ids"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(cut, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, Counter]]:
    """(how often, pieces by length) for sequences that hold ``counts`` pieces of each length.

    A sequence takes the longest piece left and then always the longest that
    still fits.  If room is left, its smallest piece makes way for the two
    pieces left that together fill the room best.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    plan = []
    while left:
        lengths = sorted(left)
        filled: Counter = Counter()
        room = capacity
        while (found := _longest(lengths, left, filled, room)) is not None:
            filled[found] += 1
            room -= found
        if room:
            smallest = min(filled)
            filled[smallest] -= 1
            pair = _best_two(lengths, left, filled, room + smallest)
            filled.update(pair if pair and sum(pair) > smallest else (smallest,))
            filled = +filled
        times = min(left[length] // n for length, n in filled.items())
        plan.append((times, filled))
        for length, n in filled.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return plan


def _longest(lengths: list[int], left: dict[int, int], used: Counter, room: int) -> int | None:
    """The greatest length up to ``room`` of which a piece is unused."""
    at = bisect_right(lengths, room) - 1
    while at >= 0 and left[lengths[at]] <= used[lengths[at]]:
        at -= 1
    return lengths[at] if at >= 0 else None


def _best_two(lengths: list[int], left: dict[int, int], used: Counter, room: int) -> tuple[int, int] | None:
    """Two unused pieces whose lengths add up to the most that fits ``room``."""
    free = np.array([length for length in lengths if length < room and left[length] > used[length]])
    if not len(free):
        return None
    single = np.array([left[length] - used[length] == 1 for length in free.tolist()])
    partner = np.searchsorted(free, np.minimum(free, room - free), side="right") - 1
    partner = np.where((partner == np.arange(len(free))) & single, partner - 1, partner)
    total = np.where(partner >= 0, free + free[partner], -1)
    best = int(total.argmax())
    return (int(free[best]), int(free[partner[best]])) if total[best] > 0 else None


def packed(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the sequence_id of each and its offset there; sequences have no gaps.

    ``pieces`` has a ``length`` from 1 to ``capacity``; any other columns stay.
    """
    ship_package(pieces.sparkSession)
    columns = pieces.columns
    stored = materialize(pieces).withColumn("_part", F.spark_partition_id())
    by_part = materialize(stored.groupBy("length", "_part").agg(F.count("*").alias("_n")))
    counts = {row["length"]: row["n"] for row in by_part.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begun = by_part.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    order = [F.col(f"`{c}`") for c in columns if pieces.schema[c].dataType.typeName() in ("long", "integer", "string")]
    nth = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order)) - 1
    numbered = stored.withColumn("_nth", nth).join(begun, ["length", "_part"])
    place = _placer(*_runs(plan_sequences(counts, capacity)))(F.col("length"), F.col("_before") + F.col("_nth"))
    return numbered.withColumn("_place", place).select(*(f"`{c}`" for c in columns), "_place.sequence_id", "_place.offset")


def _runs(plan: list[tuple[int, Counter]]) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal pieces goes: sorted (length, first number) and (copies, first sequence, offset)."""
    numbers: Counter = Counter()
    keys, values, sequence = [], [], 0
    for times, filled in plan:
        offset = 0
        for length, copies in sorted(filled.items(), reverse=True):
            keys.append((length, numbers[length]))
            values.append((copies, sequence, offset))
            numbers[length] += copies * times
            offset += copies * length
        sequence += times
    order = sorted(range(len(keys)), key=keys.__getitem__)
    return np.array([keys[i] for i in order], np.int64).reshape(-1, 2), np.array([values[i] for i in order], np.int64).reshape(-1, 3)


def _placer(keys: np.ndarray, values: np.ndarray):
    firsts = (keys[:, 0] << 48) + keys[:, 1]

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(zero_copy_only=False).astype(np.int64), number.to_numpy(zero_copy_only=False).astype(np.int64)
        run = np.searchsorted(firsts, (length << 48) + number, side="right") - 1
        copies, sequence, offset = values[run].T
        within = number - keys[run, 1]
        return pa.StructArray.from_arrays([pa.array(sequence + within // copies), pa.array(offset + within % copies * length)], ["sequence_id", "offset"])

    return place
