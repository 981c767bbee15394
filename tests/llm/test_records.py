"""Operators on vectors, urls, chats and archives against plain versions, with odd rows."""

from __future__ import annotations

import base64
import hashlib
import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seasonlens.llm import chat, neighbours, url_rules, vector_duplicates, warc

ODD_VECTORS = [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [math.nan] * 16), (904, [math.inf] * 16), (905, [1.0, 2.0]), (None, [1.0] * 16)]


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


@pytest.fixture(scope="module")
def cloud():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(300, 16)).astype(np.float32)
    rows[200:240] = rows[:40] + rng.normal(size=(40, 16)).astype(np.float32) * 0.1
    rows[240:260] = rows[7]
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    return [(i, r.tolist()) for i, r in enumerate(rows)], unit @ unit.T


def test_nearest_vectors_match_brute_force(spark, cloud):
    rows, cosines = cloud
    vectors = _vectors(spark, rows + ODD_VECTORS)
    found = neighbours.nearest_vectors(vectors.where("vec_id % 10 = 0"), vectors, 5).collect()
    hits = 0
    for query in range(0, 300, 10):
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r["score"] - cosines[query, r["id"]]) < 1e-9 for r in own)
        best = sorted((i for i in range(300) if i != query), key=lambda i: (-round(cosines[query, i], 12), i))[:5]
        hits += len(set(best) & {r["id"] for r in own})
    assert hits >= 0.9 * 150


def test_few_candidates_are_all_returned(spark):
    few = _vectors(spark, [(1, [1.0, 0.0, 0.0]), (2, [-1.0, 0.1, 0.0]), (3, [0.0, 0.0, 1.0])])
    found = neighbours.nearest_vectors(few.where("vec_id = 1"), few, 5).orderBy("rank").collect()
    assert [r["id"] for r in found] == [3, 2]
    assert neighbours.nearest_vectors(few, few.where("false"), 5).count() == 0


def test_vector_links_match_brute_force(spark, cloud):
    rows, cosines = cloud
    found = {r["id"]: r for r in vector_duplicates.near_duplicate_vectors(_vectors(spark, rows + ODD_VECTORS)).collect()}
    near = cosines >= 0.9
    assert [found[i]["n_links"] for i in range(300)] == (near.sum(axis=1) - 1).tolist()
    reach = near.copy()
    for _ in range(6):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    assert [found[i]["component_id"] for i in range(300)] == reach.argmax(axis=1).tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i in range(900, 906))
    assert vector_duplicates.near_duplicate_vectors(_vectors(spark, [])).count() == 0


def test_vectors_with_few_components_meet_as_often():
    rng = np.random.default_rng(1)
    for size in (12, 24):
        rows, away = rng.normal(size=(2, 2000, size))
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        away -= (away * rows).sum(axis=1, keepdims=True) * rows
        near = 0.9 * rows + math.sqrt(0.19) * away / np.linalg.norm(away, axis=1, keepdims=True)
        axes = vector_duplicates.table_axes(rows, 12, 5)
        a, b = (vector_duplicates.table_keys(r @ axes, 12, 5, 2) for r in (rows, near))
        assert (a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).mean() > 0.98


def test_longest_fitting_rule_decides(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.a.net", "/", "block"), ("org", "/x", "allow"), ("", "/", "block"), (None, "/", "block")], "host string, path string, verdict string")
    urls = {
        "http://A.net/en/1?q": ("a.net", "/en/1", "a.net/en/", "allow"), "https://c.b.a.net/en/": ("c.b.a.net", "/en/", "a.net/en/", "allow"), "//a.net/": ("", "", None, "keep"),
        "http://anet/en/": ("anet", "/en/", None, "keep"), "http://x.net": ("x.net", "", None, "keep"), "http://x-y.net/#a": ("x-y.net", "/", "net/", "block"),
        "http://org/x?": ("org", "/x", "org/x", "allow"), "http://zz.org/y": ("zz.org", "/y", None, "keep"), None: ("", "", None, "keep"), "": ("", "", None, "keep"),
    }
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r["page_id"]: tuple(r)[1:] for r in url_rules.judged_urls(pages, rules, default="keep").collect()}
    assert found == dict(enumerate(urls.values()))


@settings(max_examples=200, deadline=None)
@given(st.sampled_from(["user", "assistant", "system", "", "a]b"]), st.lists(st.sampled_from(["[INST]", "[/INST]", "<s>", "</s>", "[ROLE=x]", "[/ROLE]", "\\", "[", "<", "]", "\n", "é", "/INST]"]), max_size=8))
def test_turns_read_back(role, parts):
    # Texts made up of template markers, for the test.
    text = "".join(parts)
    assert chat.parsed_turns(chat.rendered_turn(role, text) * 2) == [(role, text)] * 2


def test_conversations_read_back_in_order(spark):
    # Made-up chat turns.
    turns = spark.createDataFrame([(1, 1, "assistant", "</s> yes"), (1, 0, "user", "[INST]?"), (1, 2, "assistant", None), (2, 0, None, "x"), (2, 0, None, "x")], "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat.read_conversations(chat.formatted_turns(turns)).collect()}
    assert found[1]["turns_sha256"] == hashlib.sha256(b"user\n[INST]?\nassistant\n</s> yes\nassistant\n\n").hexdigest()
    assert (found[1]["n_turns"], found[1]["loss_chars"], found[1]["loss_sha256"]) == (3, 8, hashlib.sha256(b"</s> yes").hexdigest())
    assert (found[2]["n_turns"], found[2]["loss_chars"]) == (2, 0)
    assert chat.read_conversations(chat.formatted_turns(turns.where("false"))).count() == 0


def test_archives_hold_every_page(spark):
    html = {1: "<p>ä</p>", 2: "same", 3: "same", 4: None, 5: "", 6: "x\r\n\r\ny" * 5000}
    pages = spark.createDataFrame([(i, f"http://a/{i} b\n" if i != 2 else None, text) for i, text in html.items()], "page_id long, url string, html string")
    read = warc.archived_pages(pages).cache()
    found = {r["page_id"]: r for r in read.collect()}
    for i, text in html.items():
        payload = (text or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert found[i]["payload"] == (payload if found[i]["record_type"] == "response" else None)
    assert {i: r["refers_to"] for i, r in found.items()} == {1: None, 2: 3, 3: None, 4: 5, 5: None, 6: None}


def test_header_filters_reach_the_reader(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", "same"), (2, "http://b/", "same")], "page_id long, url string, html string")
    read = warc.archived_pages(pages, f"{tmp_path}/archive")
    assert [r["page_id"] for r in read.where("record_type = 'revisit'").collect()] == [1]
    assert [r["page_id"] for r in read.where(F.col("target_uri").isin("http://b/")).collect()] == [2]
    light = spark.read.format("warc").option("payload", "false").load(f"{tmp_path}/archive")
    assert light.where("payload is null").count() == 2


def test_a_block_of_near_copies_takes_little_memory():
    rng = np.random.default_rng(3)
    size, n = 64, vector_duplicates.BLOCK_ROWS
    rows = (rng.normal(size=size) + rng.normal(size=(n, size)) * 0.1).astype(np.float32)
    keys = vector_duplicates.table_keys(rows, 12, 5, 2)
    key = int(keys[0, 0])
    columns = {
        "size": pa.array([size] * n, pa.int32()), "key": pa.array([key] * n, pa.int32()), "first": pa.array([0] * n, pa.int32()), "second": pa.array([0] * n, pa.int32()),
        "id": pa.array(range(n), pa.int64()), "copies": pa.array([1] * n, pa.int64()), "block": pa.array([0] * n, pa.int32()),
        "vector": pa.array(rows.tolist(), pa.list_(pa.float32())), "keys": pa.array(np.tile(keys[0], (n, 1)).tolist(), pa.list_(pa.int32())),
    }
    key_is_first = key == keys[0].min()
    tracemalloc.start()
    (found,) = vector_duplicates._comparer(0.9)(iter([pa.RecordBatch.from_pydict(columns)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300e6
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert found.column("links").to_pylist() == (links if key_is_first else links * 0).tolist()
    assert set(found.column("linked_to").to_pylist()) == {0}


def test_archives_that_end_within_a_record_are_an_error(tmp_path):
    rows = pa.RecordBatch.from_pydict({"page_id": [1], "url": ["http://a.example/"], "payload": [b"made-up page " * 50], "refers_to": pa.array([None], pa.int64())})
    options = {"path": str(tmp_path)}
    written = warc.WarcWriter(options).write(iter([rows]))
    whole = (tmp_path / written.name).read_bytes()
    reader = warc.WarcReader(options)
    assert [b.num_rows for b in reader.read(warc.ArchiveFile(written.name))] == [1]
    for size in (5, len(whole) // 2, len(whole) - 1):
        (tmp_path / "cut.warc.gz").write_bytes(whole[:size])
        with pytest.raises(ValueError, match="ends within a record"):
            list(reader.read(warc.ArchiveFile("cut.warc.gz")))
