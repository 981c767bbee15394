"""License scans against plain Python versions, with odd texts."""

from __future__ import annotations

import re

import pytest

from seasonlens.llm.license_scan import CONFIDENCE, LONGEST, license_summary, scanned_texts
from seasonlens.llm.license_signatures import COUNTED, STEMS, signatures

# Texts made up for the test.
TEXTS = [
    None,
    "",
    " .,! ",
    "Nothing to see here.",
    "Released under the MIT License.",
    "MIT--license, mit LICENSE; summit license, mit licenses",
    "Licensed under the Apache License, Version 2.0 (the 'License')",
    "the GNU General\nPublic License, version 3 or the GNU Lesser General Public License 2.1",
    "SPDX-License-Identifier: BSD-3-Clause",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "Lizenz: Ärzte MIT License für émit license",
    "mit license " * 3000,
    "word " * 100_000 + "Apache License",
]


def by_hand(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for label, phrase in COUNTED for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def matches_by_hand(text):
    """Labels of all signatures at all words, without those inside others."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    found = []
    for at in range(len(words)):
        for rule in signatures():
            if match := re.match(f"(?:{rule['pattern']})(?= |$)", " ".join(words[at : at + LONGEST])):
                size = len(match[0].split(" "))
                found.append((at, at + size, (rule["kind"], size, -rule["rank"]), rule["label"]))
    return {x[3] for x in found if not any(y[0] <= x[0] and y[1] >= x[1] and y[2] > x[2] for y in found)}


@pytest.fixture(scope="module")
def summary(spark):
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string, n_words int")
    return {r["doc_id"]: r for r in license_summary(docs).collect()}


def test_counted_phrases_match_a_plain_count(summary):
    for i, text in enumerate(TEXTS):
        row = summary[i]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == by_hand(text)


def test_labels_match_a_plain_search(summary):
    for i, text in enumerate(TEXTS[:-2]):
        assert set(filter(None, summary[i]["labels"].split(","))) == matches_by_hand(text) | set(filter(None, summary[i]["base_labels"].split(",")))
    assert summary[6]["labels"] == "apache,apache-2.0"
    assert summary[7]["labels"] == "gpl,gpl-3.0,lgpl-2.1"
    assert [summary[i]["score"] for i in (3, 5, 6, 8)] == [0.0, CONFIDENCE[1], CONFIDENCE[3], CONFIDENCE[3]]


def test_scans_need_no_shuffle_and_no_python(spark):
    docs = spark.createDataFrame([(1, "MIT License"), (1, "MIT License"), (None, "GPL license")], "doc_id long, text string")
    scanned = scanned_texts(docs)
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
    assert sorted(len(r["spans"]) for r in scanned.collect()) == [1, 2, 2]
    assert scanned_texts(docs.limit(0)).count() == 0


def test_every_signature_can_be_found():
    rules = signatures()
    assert len(rules) > 250
    for rule in rules:
        assert re.fullmatch(r"[a-z0-9]+", rule["pattern"].split()[0])
        assert any(stem in rule["pattern"].replace("licen[sc]e", "license").replace("licen[sc]ed", "licensed") for stem in STEMS), rule
