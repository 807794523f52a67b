"""Periodic runs of words: stretches in which the same few words follow each other three times or more.

Every run consists of copies of a Lyndon word, smaller than all its rotations,
under one of two opposite orders of the words. The first phase of Baier's
suffix sorter groups the places of a text by the longest Lyndon word that starts
there, which gives the roots of all runs. A root is extended to both sides as
far as words one period apart are equal.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest words of a run, and how often its period fits into it at least.
LEAST_WORDS = 24
LEAST_PERIODS = 3

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def lyndon_lengths(letters: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    Places are grouped by a prefix that is known to be Lyndon, at first their
    letter, and groups are taken from the largest prefix down. A group's places
    are final then. Each is the continuation of the closest place before it
    that is not final yet; that one moves to a group with the longer prefix.
    """
    places: dict[int, list[int]] = {}
    for at, letter in enumerate(letters):
        places.setdefault(letter, []).append(at)
    members = [places[letter] for letter in sorted(places)]
    size, left = [1] * len(members), [len(own) for own in members]
    below, above = list(range(-1, len(members) - 1)), [*range(1, len(members)), -1]
    group = [0] * len(letters)
    for number, own in enumerate(members):
        for at in own:
            group[at] = number
    length, before = [0] * len(letters), [-2] * len(letters)

    top = len(members) - 1
    while top >= 0:
        continued: dict[int, int] = {}
        for at in members[top]:
            if group[at] == top:
                length[at] = size[top]
                start = at - 1
                while start >= 0 and before[start] != -2:
                    start = before[start]
                before[at] = start
                if start >= 0:
                    continued[start] = continued.get(start, 0) + 1
        # Of two equal prefixes, the one continued more often is the larger.
        moving: dict[tuple[int, int], list[int]] = {}
        for start, times in continued.items():
            moving.setdefault((group[start], times), []).append(start)
        for (old, times), own in sorted(moving.items(), key=lambda move: move[0], reverse=True) if len(moving) > 1 else moving.items():
            longer = size[old] + times * size[top]
            if len(own) == left[old]:
                size[old] = longer
                continue
            left[old] -= len(own)
            new = len(members)
            members.append(own)
            size.append(longer)
            left.append(len(own))
            below.append(old)
            above.append(above[old])
            if above[old] >= 0:
                below[above[old]] = new
            above[old] = new
            for at in own:
                group[at] = new
        top = below[top]
    return length


def repeated_zones(hashes: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of words that lie in repeated sequences of a third of the shortest run's length.

    All words of a run do, so no run is missed, and none crosses an end.
    """
    width = LEAST_WORDS // LEAST_PERIODS
    if len(hashes) < LEAST_WORDS:
        return []
    sequences = np.zeros(len(hashes) - width + 1, np.uint64)
    for at in range(width):
        sequences = sequences * FACTOR + hashes[at:at + len(sequences)]
    ordered = np.sort(sequences)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return []
    starts = np.flatnonzero(np.isin(sequences, twice))
    breaks = np.flatnonzero(np.diff(starts) > width)
    return [(int(a), int(b) + width) for a, b in zip(starts[np.r_[0, breaks + 1]], starts[np.r_[breaks, -1]]) if b + width - a >= LEAST_WORDS]


def runs_within(letters: np.ndarray) -> set[tuple[int, int, int]]:
    """``start, length, period`` of all runs of a sequence of whole numbers."""
    found = set()
    for order in (letters, -letters):
        root = np.array(lyndon_lengths(order.tolist()))
        # A run of three periods has two whole roots in a row.
        at = np.flatnonzero(np.arange(len(root)) + root < len(root))
        at = at[(root[at] == root[at + root[at]]) & (letters[at] == letters[at + root[at]])]
        for period in np.unique(root[at]).tolist():
            ends = np.r_[-1, np.flatnonzero(letters[period:] != letters[:-period]), len(letters) - period]
            place = np.unique(np.searchsorted(ends, at[root[at] == period]))
            start, length = ends[place - 1] + 1, ends[place] + period - ends[place - 1] - 1
            long = length >= max(LEAST_WORDS, LEAST_PERIODS * period)
            found.update((a, n, period) for a, n in zip(start[long].tolist(), length[long].tolist()))
    return found


def collapse(text: bytes | None) -> tuple[list[tuple[int, int, int]], bytes]:
    """The runs of a text, by start and then period, and its words with each run cut to its first period."""
    words = (text or b"").split()
    found = []
    for start, end in repeated_zones(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)):
        numbers: dict[bytes, int] = {}
        letters = np.array([numbers.setdefault(word, len(numbers)) for word in words[start:end]])
        found += [(start + at, length, period) for at, length, period in runs_within(letters)]
    if found:
        kept = np.ones(len(words), bool)
        for start, length, period in found:
            kept[start + period:start + length] = False
        words = [words[at] for at in np.flatnonzero(kept)]
    return sorted(found, key=lambda run: (run[0], run[2])), b" ".join(words)


def collapse_runs(df: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``df`` with the periodic runs of each text and the text without their repetitions.

    ``runs`` is an array of ``start, length, period``, all counted in words from
    0, by start and then period. A run is a stretch of at least 24 words and
    three periods that no neighbouring word extends; its period is the smallest.
    ``collapsed`` joins the words that are left by single spaces: each run keeps
    its first period, unless another run covers that. Words are split at ASCII
    white space. NULL and empty texts have no runs and collapse to empty text.
    """
    @F.pandas_udf("starts array<long>, lengths array<long>, periods array<long>, text binary")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for own in texts:
            found, left = collapse(own)
            rows.append((*([run[part] for run in found] for part in range(3)), left))
        return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "text"])

    found = F.arrays_zip(F.col("_found.starts").alias("start"), F.col("_found.lengths").alias("length"), F.col("_found.periods").alias("period"))
    names = [name for name in df.columns if name not in (runs, collapsed)]
    searched = df.select(F.struct("*").alias("_row"), search(F.col(text).cast("binary")).alias("_found"))
    return searched.select(*(F.col("_row")[name].alias(name) for name in names), found.cast("array<struct<start:long,length:long,period:long>>").alias(runs),
                           F.col("_found.text").cast("string").alias(collapsed))
