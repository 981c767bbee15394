"""Language identification by cross-parsing against labelled text.

A suffix automaton of a language's sample text knows every passage that occurs
in it.  A text is cut greedily into phrases, each the longest match that
begins where the last one ended.  The closer a text is to the sample, the longer
its phrases and the fewer it needs; naming a phrase costs about log2(sample
length) bits, which makes the counts of different samples comparable.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonlens.llm.batches import code_points, slices
from seasonlens.llm.workers import only_model, ship_package

UNDETERMINED = "und"

# Symbols of a parsed text: white space and signs, then letters, then letters the samples lack, then padding.
SEPARATOR, OTHER_LETTER, PADDING, SYMBOLS = 0, 62, 63, 64
# Texts are parsed in stretches of this many letters at once; a stretch begins a new phrase.
STRETCH = 256
NEW_PHRASE = 1 << 30


@dataclass(frozen=True)
class LanguageSamples:
    """Sample text by language, in sorted order: all that a prediction needs."""

    texts: tuple[tuple[str, str], ...]


def sample_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", passages: int = 300, passage_chars: int = 150) -> LanguageSamples:
    """Samples of at most ``passages`` passages for each language, drawn by hash from all labelled texts.

    Rows whose id, text or language is null take no part.
    """
    place = 1 + F.pmod(F.xxhash64(id_col), F.greatest(F.length(text_col) - passage_chars, F.lit(1)))
    drawn = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.xxhash64(id_col, F.lit("draw")).alias("draw"), F.substring(F.col(text_col), place, F.lit(passage_chars)).alias("passage")
    )
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "passage"))
    rows = drawn.withColumn("nth", nth).where(F.col("nth") <= passages).drop("nth").collect()
    texts: dict[str, list[str]] = {}
    for row in sorted(rows):
        texts.setdefault(row["lang"], []).append(row["passage"])
    return LanguageSamples(tuple((lang, " ".join(found)) for lang, found in texts.items() if any(c.isalpha() for p in found for c in p)))


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every passage of ``symbols``; state 0 is the start."""
    follow: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for symbol in symbols:
        new, state = len(follow), last
        follow.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        while state >= 0 and symbol not in follow[state]:
            follow[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = follow[state][symbol]
            if longest[target] != longest[state] + 1:
                copy = len(follow)
                follow.append(dict(follow[target]))
                longest.append(longest[state] + 1)
                link.append(link[target])
                while state >= 0 and follow[state].get(symbol) == target:
                    follow[state][symbol] = copy
                    state = link[state]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    return follow


@dataclass
class _Parser:
    symbols: np.ndarray  # by code point
    table: np.ndarray  # next state by state and symbol, with NEW_PHRASE where a phrase ends
    starts: np.ndarray  # start state of each language
    bits: np.ndarray  # cost of naming a phrase


def _parser(samples: LanguageSamples) -> _Parser:
    letters = Counter(c for _, text in samples.texts for c in text.lower() if c.isalpha())
    symbols = np.full(0x110000, SEPARATOR, np.uint8)
    symbols[[i for i in range(0x110000) if chr(i).isalpha()]] = OTHER_LETTER
    for code, (letter, _) in enumerate(letters.most_common(OTHER_LETTER - 1), 1):
        symbols[[ord(c) for c in (letter, letter.upper()) if len(c) == 1]] = code
    tables, starts, bits, states = [], [], [], 0
    for _, text in samples.texts:
        coded = _without_runs(symbols[np.frombuffer(text.encode("utf-32-le"), np.uint32)])[0]
        follow = suffix_automaton(coded.tolist())
        start = states * SYMBOLS
        first = np.full(SYMBOLS, start | NEW_PHRASE, np.int32)
        for symbol, state in follow[0].items():
            first[symbol] = (states + state) * SYMBOLS | NEW_PHRASE
        table = np.tile(first, (len(follow), 1))
        places = [(i, symbol, state) for i, row in enumerate(follow) for symbol, state in row.items()]
        at, symbol, state = np.array(places, np.int64).T
        table[at, symbol] = (states + state) * SYMBOLS
        table[:, PADDING] = start
        tables.append(table.reshape(-1))
        starts.append(start)
        bits.append(np.log2(len(coded) + 1))
        states += len(follow)
    return _Parser(symbols, np.concatenate(tables), np.array(starts, np.int32), np.array(bits))


def _without_runs(coded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols with each run of separators made one, and which were kept."""
    kept = coded != SEPARATOR
    kept[1:] |= coded[:-1] != SEPARATOR
    return coded[kept], kept


def phrase_bits(parser: _Parser, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits that each language (rows) needs for each text (columns), and each text's number of letters."""
    points, bounds = code_points(data, offsets)
    coded, kept = _without_runs(parser.symbols[points])
    bounds = np.concatenate(([0], np.cumsum(kept)))[bounds]
    lengths = np.diff(bounds)
    letters = np.diff(np.concatenate(([0], np.cumsum(coded != SEPARATOR)))[bounds])
    stretches = np.maximum(-(-lengths // STRETCH), 1)
    first = np.concatenate(([0], np.cumsum(stretches)))
    grid = np.full(first[-1] * STRETCH, PADDING, np.int32)
    grid[np.arange(len(coded)) + np.repeat(first[:-1] * STRETCH - bounds[:-1], lengths)] = coded
    columns = np.ascontiguousarray(grid.reshape(-1, STRETCH).T)
    state = np.repeat(parser.starts[:, None], first[-1], axis=1)
    phrases = np.zeros(state.shape, np.int32)
    for column in columns:
        state = parser.table[state + column]
        phrases += state >> 30
        state &= NEW_PHRASE - 1
    return np.add.reduceat(phrases, first[:-1], axis=1) * parser.bits[:, None], letters


def identified_language(text: Column, samples: LanguageSamples) -> Column:
    """Struct of lang, score and letter_bits for a text column.

    ``score`` is the language's share of the likelihood that the phrase costs
    imply; ``letter_bits`` is the cost by letter, which is high for text unlike
    every sample.  Equal costs go to the language first in sorted order.  Text
    that is null or has no letter is ``und`` with score 0, as is all text if
    nothing could be learned.
    """

    @F.arrow_udf("struct<lang:string,score:double,letter_bits:double>")
    def identify(column: pa.Array) -> pa.Array:
        langs, scores, costs = [], [], []
        if not samples.texts:
            return _result([UNDETERMINED] * len(column), [0.0] * len(column), [None] * len(column))
        parser = only_model(_parser, samples)
        names = np.array([lang for lang, _ in samples.texts], object)
        for _, _, data, offsets in slices(column):
            bits, letters = phrase_bits(parser, data, offsets)
            best = bits.argmin(axis=0)
            least = bits.min(axis=0)
            known = letters > 0
            langs += np.where(known, names[best], UNDETERMINED).tolist()
            scores += np.where(known, 1 / np.exp2(np.maximum(least - bits, -1000)).sum(axis=0), 0.0).tolist()
            costs += [float(c) if k else None for c, k in zip(least / np.maximum(letters, 1), known, strict=True)]
        return _result(langs, scores, costs)

    return identify(text)


def _result(langs: list, scores: list, costs: list) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(costs, pa.float64())], ["lang", "score", "letter_bits"])


def predicted_languages(docs: DataFrame, samples: LanguageSamples, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, letter_bits) of every row, read from its whole text."""
    ship_package(docs.sparkSession)
    found = docs.select(F.col(id_col), identified_language(F.col(text_col), samples).alias("found"))
    return found.select(id_col, F.col("found.lang").alias("lang_pred"), "found.score", "found.letter_bits")


def keep_known_languages(docs: DataFrame, samples: LanguageSamples, text_col: str = "text", most_letter_bits: float = 8.0) -> DataFrame:
    """The rows whose text is in a learned language.

    Text without a letter goes, and so does text that needs more than
    ``most_letter_bits`` for a letter in every language, such as random characters.
    """
    ship_package(docs.sparkSession)
    found = identified_language(F.col(text_col), samples)
    marked = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), found.alias("found"))
    return marked.where((F.col("found.lang") != UNDETERMINED) & (F.col("found.letter_bits") <= most_letter_bits)).select("row.*")
