"""License notices in texts, by ordered signatures, in DataFrame functions only.

Texts without any telling stem are passed over.  In the others every word that begins a
signature is a place to try: the words from there on are matched with the signatures
that begin so.  A match within the words of a surer one, or of a longer one as sure, says
nothing new and is dropped.  Each text is worked on by itself, so nothing is
shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlens.llm.license_signatures import COUNTED, STEMS, signatures

# A word is a run of ASCII letters and digits and of any characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# The most words that a signature is matched with.
LONGEST = 48
CONFIDENCE = {1: 0.5, 2: 0.8, 3: 1.0}
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

SPAN = "struct<label:string, kind:int, counted:boolean, first_word:int, last_word:int>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _by_first_word(rules: Sequence[dict], counted: Sequence[tuple[str, str]]) -> Column:
    """All signatures as a constant map from their first words; counted phrases have kind 0."""
    found: dict[str, list[dict]] = {}
    for label, phrase in counted:
        found.setdefault(phrase.split()[0], []).append({"rank": -1, "kind": 0, "label": label, "pattern": f"^{phrase}(?= |$)"})
    for rule in rules:
        found.setdefault(rule["pattern"].split()[0], []).append(rule | {"pattern": f"^(?:{rule['pattern']})(?= |$)"})
    return F.from_json(F.lit(json.dumps(found)), "map<string, array<struct<rank:int, kind:int, label:string, pattern:string>>>")


def license_spans(text: Column, rules: Sequence[dict] | None = None, counted: Sequence[tuple[str, str]] = COUNTED, stems: Sequence[str] = STEMS) -> Column:
    """Array of (label, kind, counted, first_word, last_word): where ``text`` speaks of a license, in order.

    Words count from 0.  ``counted`` phrases are given wherever they stand, each as a span of
    its own; spans by ``rules`` give way to surer ones around them.  Null and empty texts have none.
    """
    rules = signatures() if rules is None else rules
    table = _by_first_word(rules, counted)
    firsts = sorted({rule["pattern"].split()[0] for rule in rules} | {phrase.split()[0] for _, phrase in counted})

    def tried(words: Column, at: Column) -> Column:
        """Matches of the words from ``at`` on."""

        def matched(following: Column) -> Column:
            every = F.transform(F.try_element_at(table, words[at]), lambda rule: F.struct(rule.alias("rule"), F.call_function("regexp_extract", following, rule["pattern"], F.lit(0)).alias("match")))
            return F.transform(
                F.filter(every, lambda x: x["match"] != ""),
                lambda x: F.struct(
                    x["rule"]["label"].alias("label"), x["rule"]["kind"].alias("kind"), at.alias("first"), (at + F.size(F.split(x["match"], " ")) - 1).alias("last"), x["rule"]["rank"].alias("rank")
                ),
            )

        return _bound(F.array_join(F.slice(words, at + 1, LONGEST), " "), matched)

    def found(words: Column) -> Column:
        places = F.filter(F.transform(words, lambda word, at: F.when(word.isin(firsts), at)), lambda at: at.isNotNull())
        return _bound(F.filter(F.transform(places, lambda at: tried(words, at)), lambda x: F.size(x) > 0), standing)

    def standing(matches: Column) -> Column:
        """Matches by place without those inside others; only the last ``LONGEST`` places can reach as far as one."""

        def kept(here: Column, at: Column) -> Column:
            around = F.flatten(F.slice(matches, F.greatest(at - LONGEST + 2, F.lit(1)), LONGEST))
            return _bound(around, lambda near: F.filter(here, lambda x: (x["kind"] == 0) | ~F.exists(near, lambda y: _covers(y, x))))

        return F.transform(F.flatten(F.transform(matches, kept)), lambda x: F.struct(x["label"].alias("label"), x["kind"].alias("kind"), (x["kind"] == 0).alias("counted"), x["first"].alias("first_word"), x["last"].alias("last_word")))

    told = reduce(or_, (F.lower(text).contains(stem) for stem in stems))
    words = F.regexp_extract_all(F.translate(text, _CAPITALS, _CAPITALS.lower()), F.lit(WORD), F.lit(0))
    return F.coalesce(F.when(told, _bound(words, found)), F.array().cast(f"array<{SPAN}>"))


def _covers(outer: Column, inner: Column) -> Column:
    """Whether ``outer`` holds all words of ``inner`` and is surer, or as sure and longer, or as long and earlier in the list."""
    around = (outer["first"] <= inner["first"]) & (outer["last"] >= inner["last"]) & (outer["kind"] > 0)
    surer = F.struct(outer["kind"], outer["last"] - outer["first"], -outer["rank"]) > F.struct(inner["kind"], inner["last"] - inner["first"], -inner["rank"])
    return around & surer


def scanned_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """(id, n_words, spans) of every row of ``docs``; see ``license_spans``.

    Rows that repeat an id, or have none, are scanned each by itself; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"), license_spans(text, **options).alias("spans"))


def license_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row for each row of ``docs``: how often and where the counted phrases stand, all labels, and how sure the surest is.

    (id, n_words, n_base, first_word, last_word, base_labels, labels, score): the
    numbers of the first and last counted phrase's first word are null without one.
    """
    counted, every = F.filter("spans", lambda s: s["counted"]), F.col("spans")

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    sure = F.array_max(F.transform("spans", lambda s: F.greatest(s["kind"], F.lit(1))))
    score = reduce(lambda other, kind: F.when(sure == kind, F.lit(CONFIDENCE[kind])).otherwise(other), CONFIDENCE, F.lit(0.0))
    starts = F.transform(counted, lambda s: s["first_word"].cast("long"))
    return scanned_texts(docs, id_col, text_col, **options).select(
        id_col, "n_words", F.size(counted).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(counted).alias("base_labels"), labels(every).alias("labels"), score.alias("score"),
    )
