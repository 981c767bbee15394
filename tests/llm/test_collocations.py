"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from seasonlens.llm.collocations import collocations, top_collocations
from seasonlens.llm.count_automata import CountAutomaton, composed
from seasonlens.llm.queries import document_collocations
from seasonlens.llm.reference_sql import DOCUMENT_COLLOCATIONS


def by_hand(rows, least, longest=5):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    found = {}
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    for (lang, *words), a in frequent.items():
        inside = any(
            other[0] == lang and len(other) > len(words) + 1 and b >= a and any(list(other[i : i + len(words)]) == words for i in range(1, len(other) - len(words) + 1))
            for other, b in frequent.items()
        )
        if not inside:
            cuts = [(1000 * a * totals[lang] // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found[lang, " ".join(words)] = (a, counts[(lang, *words[:k])], counts[(lang, *words[k:])], totals[lang], score)
    return found


def _docs(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, range int, phrase string")


def test_collocations_match_a_plain_count(spark):
    # Made-up texts of few words, some of which always come together.
    rng = random.Random(4)
    words = ["a", "B", "c", "ä", "Ä", "New York", "ice cream cone", "x\ty", "of the", "d.", "e,f", "g\nh", " "]
    rows = [(rng.choice(["en", "de", None, "und"]), " ".join(rng.choices(words, k=rng.randint(0, 60)))) for _ in range(300)]
    rows += [("en", None), (None, ""), ("fr", " . "), ("en", "New York " * 20_000), rows[0], rows[0]]
    rows_found = collocations(_docs(spark, rows), least=15).collect()
    found = {(r["lang"], r["phrase"]): (r["a"], r["l"], r["r"], r["n"], r["score"]) for r in rows_found}
    assert len(found) == len(rows_found)
    assert found == by_hand(rows, 15)
    assert len(found) > 100


def test_no_collocations(spark):
    assert collocations(_docs(spark, [("en", "one two"), ("en", None)])).count() == 0
    assert collocations(_docs(spark, [("en", "x")]).limit(0)).count() == 0


def test_first_collocations_by_language(spark):
    rows = [("en", f"w{i}", 10 + i % 3, 1, 1, 100, 1000 + i // 4) for i in range(200)] + [("de", "ä", 5, 1, 1, 9, 7), ("de", "z", 5, 1, 1, 9, 7)]
    found = top_collocations(spark.createDataFrame(rows, "lang string, phrase string, a long, l long, r long, n long, score long"), places=50, parts=4).collect()
    for lang in ("en", "de"):
        best = sorted((r for r in rows if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))[:50]
        assert [(r["rank"], r["phrase"]) for r in found if r["lang"] == lang] == [(i + 1, r[1]) for i, r in enumerate(best)]


def test_automata_count_united_phrases():
    rng = np.random.default_rng(1)
    names = pa.array(["en", "a", "b", "c"])
    automata, plain = [], Counter()
    for _ in range(5):
        symbols = rng.integers(1, 4, 200).astype(np.int32)
        starts = np.arange(196)
        automata.append(CountAutomaton.of_occurrences(names, symbols, np.zeros(196, np.int32), starts, np.full(196, 4)))
        for size in range(1, 5):
            plain.update(("en", *(names[int(s)].as_py() for s in symbols[i : i + size])) for i in starts)
    whole = CountAutomaton.union([CountAutomaton.union(automata[:2]), *automata[2:]])
    assert {tuple(p): n for p, n in whole.phrases(1)} == plain
    kept = whole.frequent(20, 3)
    assert {tuple(p): n for p, n in kept.phrases(3)} == {p: n for p, n in plain.items() if len(p) > 3 and n >= 20}
    assert composed(whole.arcs(), ["en", "a", "b"]) == plain["en", "a", "b"]
    assert composed(whole.arcs(), ["en", "a", "z"]) == composed(whole.arcs(), ["en", *"abcabc"]) == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{root}/documents.parquet'")
    assert sorted(map(tuple, document_collocations(spark, root).collect())) == sorted(con.execute(DOCUMENT_COLLOCATIONS).fetchall())
