"""Ranked lexical search against brute force. All texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from kpiforge.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def ranked(docs, queries, k):
    """Rows of ``query, rank, doc, score`` from the definition, document by document."""
    counted = [(key, Counter(terms(text))) for key, text in docs if terms(text)]
    total = sum(own.total() for _, own in counted)
    holding = Counter(term for _, own in counted for term in own)
    asked: dict = {}
    for name, text in queries:
        asked.setdefault(name, set()).update(terms(text))
    rows = []
    for name, own in asked.items():
        scores = []
        for key, counts in counted:
            length = 50 + 50 * counts.total() * len(counted) // total
            score = sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding[term] + 1)))
                        * (10**9 * counts[term] // (1000 * counts[term] + 20 * length)) for term in own if counts[term])
            if score > 0:
                scores.append((-score, key is None, key or 0, key))
        rows += [(name, rank, key, -score) for rank, (score, _, _, key) in enumerate(sorted(scores, key=lambda s: s[:3])[:k], 1)]
    return Counter(rows)


def test_ranks_are_those_of_the_definition(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{at}" for at in range(60)] + ["Été", "É", "日本", "K", "x_y", "w1w2", "don't"]
    draw = lambda n: " ".join(np.array(vocabulary)[np.minimum(rng.geometric(0.06, n), len(vocabulary)) - 1])
    docs = [(at, draw(int(rng.integers(1, 60)))) for at in range(300)]
    docs += [(300 + at, docs[at][1]) for at in range(40)] + [(7, "w1 w1"), (7, "w1 w1"), (None, "w3,W3"), (None, "w50"), (400, None), (401, ""), (402, "?! -"), (403, "w2 " * 40_000)]
    queries = [(f"q{at}", draw(12)) for at in range(20)] + [("q1", "w5 other"), (None, "w3 w50"), ("none", None), ("odd", "never seen")]
    frame = spark.createDataFrame([(*row, "x", 1) for row in docs], "doc_id long, text string, id string, score int").repartition(7)
    asked = spark.createDataFrame(queries, "item_id string, text string")
    expected = ranked(docs, queries, 10)
    for most in (search.BLOCK_TERMS, 120):
        monkeypatch.setattr(search, "BLOCK_TERMS", most)
        assert Counter(map(tuple, search.rank_documents(frame, asked, k=10).collect())) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.rank_documents(docs.limit(0), asked).count() == 0
    assert search.rank_documents(docs, asked.limit(0)).count() == 0
    assert search.rank_documents(docs, asked).schema["item_id"].dataType == asked.schema["item_id"].dataType
