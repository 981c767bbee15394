"""Operators on documents against plain versions, exact round trips and planted cases, with odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from seasonlens.llm import byte_bpe, language, order_minhash, packing, queries, toxicity
from seasonlens.llm.workers import ship_package


def _words(seed: int, n: int, letters: str = "abcdefghijklmnop") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n)]


def _docs(spark, texts):
    return spark.createDataFrame([(i, text, "extra") for i, text in texts], "doc_id long, text string, length string")


def test_near_copies_share_a_class(spark):
    base = _words(1, 300)
    edited = [*base[:100], "changed", *base[101:]]
    shuffled = [w for at in range(0, 300, 10) for w in reversed(base[at : at + 10])]
    texts = [(5, " ".join(base)), (3, " ".join(edited)), (4, " ".join(base).upper()), (6, " ".join(shuffled)), (7, None), (8, ""), (9, " "), (10, "one two"), (11, "One  two"), (12, "one three"), (None, "one two"), (5, " ".join(base))]
    found = {r["id"]: r["component_id"] for r in order_minhash.near_duplicates(_docs(spark, texts)).collect()}
    assert found == {3: 3, 4: 3, 5: 3, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10, 11: 10, 12: 12}
    kept = order_minhash.keep_one_of_each(_docs(spark, texts))
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, 3, 6, 7, 8, 9, 10, 12]
    assert order_minhash.near_duplicates(_docs(spark, [])).count() == 0


def test_copies_unlike_each_other_are_linked_by_what_they_share(spark):
    base = _words(2, 400)
    texts = [(0, " ".join(base))]
    for i in range(1, 30):
        own = base.copy()
        for at in random.Random(i).sample(range(400), 6):
            own[at] = f"own{i}x{at}"
        texts.append((i, " ".join(own)))
    found = order_minhash.near_duplicates(_docs(spark, texts)).select("component_id").distinct().collect()
    assert [r[0] for r in found] == [0]


def test_near_copies_within_a_template_are_linked(spark):
    template = _words(7, 340)
    texts = []
    for pair in range(40):
        shared = _words(1000 + pair, 30)
        texts += [(i, " ".join(template + shared + _words(2000 + i, 30))) for i in (2 * pair, 2 * pair + 1)]
    found = {r["id"]: r["component_id"] for r in order_minhash.near_duplicates(_docs(spark, texts)).collect()}
    assert found == {i: i - i % 2 for i in range(80)}


def test_alignment_counts_shingles_in_order():
    a = np.arange(100, dtype=np.uint32)
    assert order_minhash.aligned_similarity(a, a, 0.8) == 1
    assert order_minhash.aligned_similarity(a, np.delete(a, [3, 50]), 0.8) == 0.98
    assert order_minhash.aligned_similarity(a, a[::-1].copy(), 0.8) < 0.8
    assert order_minhash.aligned_similarity(a, a[:50], 0.8) == 0


def test_token_ids_are_those_of_the_plain_library(spark):
    ranks = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ship_package(spark)
    texts = ["", None, "It's  fine\n\n 123 äöü 🙂<|endoftext|>", " ".join(_words(3, 30_000)), "a" * 150_000, " " * 500 + "x"]
    both = _docs(spark, list(enumerate(texts))).select("doc_id", byte_bpe.encoded(F.col("text"), ranks).alias("ids")).withColumn("back", byte_bpe.decoded(F.col("ids"), ranks))
    plain = byte_bpe._encoding(ranks)
    assert isinstance(plain, tiktoken.Encoding)
    for row in both.collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == plain.encode_ordinary(text)
        assert row["back"].decode() == text


def test_languages_are_told_apart(spark):
    alphabets = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnop"}
    rows = [(n * 10 + i, " ".join(_words(n * 10 + i, 60, letters)), lang) for n, (lang, letters) in enumerate(alphabets.items()) for i in range(10)]
    learned = spark.createDataFrame([*rows, (90, None, "aa"), (91, "word", None)], "doc_id long, text string, lang string")
    samples = language.sample_languages(learned)
    new = [(n, " ".join(_words(100 + n, 40, letters))) for n, letters in enumerate(alphabets.values())]
    found = language.predicted_languages(_docs(spark, [*new, (7, None), (8, ""), (9, "12 !?"), (10, new[0][1] * 50)]), samples)
    assert {r["doc_id"]: r["lang_pred"] for r in found.collect()} == {0: "aa", 1: "bb", 2: "cc", 7: "und", 8: "und", 9: "und", 10: "aa"}
    assert all(0 <= r["score"] <= 1 for r in found.collect())
    assert language.keep_known_languages(_docs(spark, [*new, (7, None), (9, "12")]), samples).count() == 3
    nothing = language.sample_languages(learned.where("false"))
    assert language.predicted_languages(_docs(spark, new), nothing).where("lang_pred = 'und'").count() == 3


def test_an_automaton_knows_exactly_the_passages_of_its_text():
    text = [random.Random(4).randrange(3) for _ in range(60)]
    follow = language.suffix_automaton(text)
    inside = {tuple(text[i:j]) for i in range(60) for j in range(i + 1, 61)}
    for passage in {*inside, *((*p[:5], x) for p in list(inside)[:300] for x in range(3))}:
        state = 0
        for symbol in passage:
            state = follow[state].get(symbol) if state is not None else None
        assert (state is not None) == (passage in inside)


def test_toxic_words_are_learned_from_positive_labels(spark):
    # Texts and the toxic words in them are made up for the test.
    rows = [(i, " ".join(_words(i, 40) + (["zzloser", "zzscum"] if i % 5 == 0 else []))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 300)] + [(5000, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(_docs(spark, rows), labels)
    scored = _docs(spark, [*rows, (900, None), (901, "")]).select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("score")).collect()
    held_out = [r for r in scored if r["doc_id"] >= 300]
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 5 == 0 and r["doc_id"] < 900) for r in held_out)
    never = toxicity.learn_toxicity(_docs(spark, rows), labels.where("toxic = 0"))
    assert _docs(spark, rows).where(toxicity.toxicity_score(F.col("text"), never) > 0.01).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_sequences_hold_every_piece_once(spark, seed):
    rng = random.Random(seed)
    lengths = [min(64, int(rng.expovariate(1 / 20)) + 1) for _ in range(500)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long").repartition(3)
    rows = packing.packed(pieces, 64).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(500))
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 64
    assert len(ends) <= -(-sum(lengths) // 64) + 1


def test_pieces_join_to_the_whole_text_ids(spark):
    definition = queries.tokenizer_file("word_bpe_49k.json").decode()
    texts = [None, "", "Ünder it's 42!\x1cab", " ".join(_words(6, 4000))]
    found = packing.token_pieces(_docs(spark, list(enumerate(texts))), definition, 100).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        own = [r for r in found if r["doc_id"] == i]
        plain = packing.WordTokenizer(definition).tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == [*plain, 0]
        assert all(r["length"] == 100 for r in own[:-1]) and [r["start"] for r in own] == [100 * r["piece"] for r in own]


def test_empty_folder_variable_is_not_needed(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    monkeypatch.delenv("TOKENIZER_DIR")
    assert queries.tokenizer_file("word_bpe_49k.json", folder)
