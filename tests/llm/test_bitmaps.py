"""Bitmaps of shingle sets may let dissimilar sets through, but never part similar ones."""

from __future__ import annotations

import numpy as np
import pytest

from kpiforge.llm.similar import Bitmaps, parity


@pytest.mark.parametrize("size", [1, 7, 1_300, 1_366, 2_731, 6_000])
def test_similar_sets_stay_near_and_unrelated_ones_do_not(size):
    random = np.random.default_rng(size)
    first = np.unique(random.integers(0, 2**63, size, dtype=np.uint64))
    # Exactly as many left out, or added, as a similarity of 0.75 allows.
    smaller = first[: -(-3 * size // 4)]
    larger = np.concatenate([first, random.integers(0, 2**63, size // 3, dtype=np.uint64)])
    unrelated = random.integers(0, 2**63, size, dtype=np.uint64)
    sets = [first, smaller, larger, first, unrelated]
    known = Bitmaps([parity(own) for own in sets], np.array([len(own) for own in sets]))
    assert known.near(0, np.arange(1, 5)).tolist() == [1, 2, 3]
    assert known.near(2, np.array([0, 3])).tolist() == [0, 3]
