"""Periodic runs against brute force. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from kpiforge.llm import runs


def brute_runs(words):
    """All maximal stretches of at least 24 words and three periods, each with its smallest period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= max(24, 3 * period):
                    found.setdefault((start, at - start), period)
                start = at - period + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def brute_collapse(words, found):
    dropped = {at for start, length, period in found for at in range(start + period, start + length)}
    return " ".join(word for at, word in enumerate(words) if at not in dropped)


def periodic(rng):
    """Random words with repeated stretches, repeated stretches within those, and near misses."""
    words = []
    while len(words) < rng.integers(1, 300):
        stretch = rng.integers(0, 3, rng.integers(1, 12)).tolist()
        times = rng.integers(1, 9)
        words += stretch * times + stretch[:rng.integers(0, len(stretch) + 1)]
        words += rng.integers(0, 200, rng.integers(0, 9)).tolist()
    return [f"w{word}" for word in words * int(rng.integers(1, 5))]


def test_lyndon_lengths():
    rng = np.random.default_rng(1)
    for _ in range(400):
        letters = rng.integers(0, rng.integers(1, 5) + 1, rng.integers(1, 40)).tolist()
        # The longest Lyndon word at a place ends where the next smaller suffix starts.
        expected = [next((other for other in range(at + 1, len(letters)) if letters[other:] < letters[at:]), len(letters)) - at for at in range(len(letters))]
        assert runs.lyndon_lengths(letters) == expected


def test_runs_are_those_of_brute_force():
    rng = np.random.default_rng(2)
    several = 0
    for _ in range(500):
        words = periodic(rng)
        found, left = runs.collapse("\t".join(words).encode())
        assert found == brute_runs(words)
        assert left.decode() == brute_collapse(words, found)
        several += len(found) > 1
    assert several > 50


@pytest.mark.parametrize("text, expected", [
    ("a " * 23, []), ("a " * 24, [(0, 24, 1)]), ("a b c d e f g h " * 3, [(0, 24, 8)]), ("a b c d e f g h i " * 3, [(0, 27, 9)]),
    ("a b c d e f g h i " * 2 + "a b c d e f g h", []), ("x " + "é b\n" * 30, [(1, 30, 1)]), ("a b " * 50_000, [(0, 100_000, 2)])])
def test_shortest_and_longest_runs(text, expected):
    assert runs.collapse(text.encode())[0] == expected


def test_rows_keep_their_columns(spark):
    rows = [(1, "a " * 30 + "b", 5), (1, "a " * 30 + "b", 5), (None, None, 6), (2, "", None), (3, " one  two\n", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = runs.collapse_runs(df, runs="own runs")
    assert found.columns == ["doc_id", "text", "runs", "own runs", "collapsed"]
    assert [(row.doc_id, row.runs, [tuple(run) for run in row["own runs"]], row.collapsed) for row in found.collect()] == [
        (1, 5, [(0, 30, 1)], "a b"), (1, 5, [(0, 30, 1)], "a b"), (None, 6, [], ""), (2, None, [], ""), (3, 7, [], "one two")]
    assert runs.collapse_runs(df.limit(0)).count() == 0
