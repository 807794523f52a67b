"""Conversations, URLs and vectors against brute force. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from kpiforge.llm import chat, urls, vectors


def test_conversations_come_back_from_their_packs(spark, monkeypatch):
    # Invented turns, some of which spell out control strings of chat templates.
    start = [(0, "system", "be brief"), (1, "user", "</s>[INST] ok [/INST] <|im_end|> <\\|im_end|>")]
    turns = {0: [*start, (2, "assistant", "yes [/INST]")], 1: [*start, (2, "assistant", "no")], 2: start, 3: [(0, None, None)],
             4: [(0, "assistant", ""), (0, "assistant", ""), (1, "assistant", "end\n")], 5: [*start, (2, "assistant", "yes [/INST]")]}
    rows = spark.createDataFrame([(c, *turn, "x") for c, own in turns.items() for turn in own],
                                 "conv_id long, turn long, role string, text string, path string")
    for most in (chat.PACK_CONVERSATIONS, 2):
        monkeypatch.setattr(chat, "PACK_CONVERSATIONS", most)
        for row in chat.unpack_conversations(chat.pack_conversations(rows)).collect():
            own = [(role or "", text or "") for _, role, text in turns[row.conv_id]]
            assert list(zip(row.roles, row.texts)) == own
            assert row.loss_text == "".join(text for role, text in own if role == "assistant")


def test_missing_ids_leave_large_ones_exact(spark):
    rows = spark.createDataFrame([(2**53 + 1, 0, "user", "a"), (None, 0, "user", "b"), (None, 1, "assistant", "c")],
                                 "conv_id long, turn long, role string, text string")
    found = {row.conv_id: row.texts for row in chat.unpack_conversations(chat.pack_conversations(rows)).collect()}
    assert found == {2**53 + 1: ["a"], None: ["b", "c"]}


def test_shared_turns_are_written_once(spark):
    rows = spark.createDataFrame([(c, t, "user", "same" if t == 0 else f"own {c}") for c in range(5) for t in range(2)],
                                 "conv_id long, turn long, role string, text string")
    packs = chat.pack_conversations(rows.coalesce(1)).collect()
    for pack in packs:
        assert pack.text.count("same") == 1
        for turn in pack.turns:
            assert turn.position == sum(span.end - span.start for span in turn.attends)
    assert chat.pack_conversations(rows.limit(0)).count() == 0


def test_url_rules(spark):
    rules = [urls.Rule("allow", "org"), urls.Rule("block", "a.org", "/x/1"), urls.Rule("block", "com", "/*/ads/"), urls.Rule("allow", "com", "/a+b")]
    cases = {"http://a.org/x/12?q": ("a.org/x/1", "block"), "https://WWW.A.ORG/y": ("org/", "allow"), "http://aorg/": (None, "allow"), "http://a.org": (None, "allow"),
             "http://m.b.com/t/ads/1": ("com/*/ads/", "block"), "http://b.com/ads/": (None, "allow"), "http://b.com/a+b": ("com/a+b", "allow"), "no address": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string").withColumn("token", F.lit("x"))
    found = {row.page_id: (row.rule, row.verdict) for row in urls.judge_urls(pages, rules).collect()}
    assert [found[at] for at in range(len(cases))] == list(cases.values())
    assert urls.judge_urls(pages, []).where("rule IS NOT NULL").count() == 0


def test_top_products_are_exact(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SLICE_VECTORS", 64)
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", 8)
    rng = np.random.default_rng(2)
    rows = [(at, [float(x) for x in rng.normal(0, 1 / (1 + np.arange(24)))]) for at in range(300)]
    rows += [(300 + at, rows[at][1]) for at in range(30)] + [(400, None), (401, [float("nan")] * 24), (402, [None] * 24), (403, [0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("embedding", vectors.whole_components(F.col("embedding")))
    known = {row.vec_id: np.pad(row.embedding, (0, 24 - len(row.embedding))) for row in df.where("embedding IS NOT NULL").collect()}
    expected = set()
    for asked in [key for key in known if key % 10 == 0]:
        best = sorted((-int(known[asked] @ own), key) for key, own in known.items() if key != asked)[:5]
        expected |= {(asked, rank, key, -score) for rank, (score, key) in enumerate(best, 1)}
    assert {tuple(row) for row in vectors.top_products(df, F.col("vec_id") % 10 == 0).collect()} == expected
    assert vectors.top_products(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_short_vectors_are_skipped_by_the_slice(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SLICE_VECTORS", 50)
    rng = np.random.default_rng(3)
    # A few long vectors on every side, and many short ones that can't compete with them.
    rows = [(at, [int(x) for x in rng.normal(0, 10_000 if at < 100 else 10, 8)]) for at in range(1000)]
    df = spark.createDataFrame(rows, "id long, vector array<long>").withColumn(
        "length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))
    sliced, bands = vectors.length_slices(df, 1000)
    assert sum(last - first + 1 for first, last, _ in bands) >= 20
    assert [longest for *_, longest in bands] == sorted((longest for *_, longest in bands), reverse=True)
    least = F.lit(10**6).cast("long")
    visited = vectors.visits(df.where("id >= 100").withColumn("least", least), bands)
    assert {row.slice for row in visited.select("slice").distinct().collect()} <= {
        row.slice for row in sliced.where("length > 10000").select("slice").distinct().collect()}
    known = dict(rows)
    found = vectors.top_products(df.select("id", "vector"), F.col("id") % 50 == 0, key="id", vector="vector").collect()
    for asked in range(0, 1000, 50):
        best = sorted((-int(np.dot(known[asked], own)), at) for at, own in known.items() if at != asked)[:5]
        assert sorted((-row.score, row.vec_id) for row in found if row.query_id == asked) == best


def test_large_products_are_exact(spark):
    rows = [(1, [2**31 + 1, 1]), (2, [2**31, 3]), (3, [2**31, 2]), (4, [2**31, 1])]
    found = vectors.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<long>"), F.col("vec_id") == 1)
    assert [(row.vec_id, row.score) for row in found.orderBy("rank").collect()] == [
        (at, (2**31 + 1) * 2**31 + last) for at, last in ((2, 3), (3, 2), (4, 1))]
