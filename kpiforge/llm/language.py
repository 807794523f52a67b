"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a language or document in
order. A document gets the language whose profile its own n-grams are least out
of place in: each n-gram adds the distance between its two ranks, or the length
of the profile where the language lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"

#: How many n-grams of one to three letters a profile holds.
PROFILE_SIZE = 400

#: Distinct texts of each language that its profile is learned from; more texts move the ranks no further.
FIT_TEXTS = 5_000

#: Stands for the start and the end of a word.
EDGE = ord("_")

#: An n-gram is one number, its characters in 21 bits each, so that numbers sort as texts do.
BITS = 21


@cache
def letters() -> np.ndarray:
    """Whether each character is part of a word."""
    return np.fromiter((c.isalpha() for c in map(chr, range(0x110000))), bool, 0x110000)


def packed(gram: str) -> int:
    return sum(ord(c) << BITS * (2 - at) for at, c in enumerate(gram))


def unpacked(gram: int) -> str:
    return "".join(chr(c) for at in (2, 1, 0) if (c := gram >> BITS * at & (1 << BITS) - 1))


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams within the words of a text, in order, and how often each occurs."""
    marks = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), np.uint32)
    marks = np.where(letters()[marks], marks, EDGE).astype(np.int64)
    marks = marks[np.append(True, (marks[1:] != EDGE) | (marks[:-1] != EDGE))]
    inner = marks != EDGE
    pairs = (marks[:-1] << 2 * BITS) + (marks[1:] << BITS)
    return np.unique(np.concatenate([marks[inner] << 2 * BITS, pairs, (pairs[:-1] + marks[2:])[inner[1:-1]]]), return_counts=True)


def summed(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of several texts, and how often each occurs in all of them."""
    found, at = np.unique(np.concatenate([own for own, _ in counts]), return_inverse=True)
    return found, np.bincount(at, np.concatenate([n for _, n in counts]), len(found)).astype(np.int64)


def fit_profiles(df: DataFrame, text: str = "text", label: str = "lang", fit_texts: int = FIT_TEXTS) -> dict[str, list[str]]:
    """Profiles of all languages that label rows of ``df``.

    Each comes from about ``fit_texts`` distinct texts of its language, picked
    by their hash; from all of them where there are no more. Rows without text
    or label are left out, and an empty table gives no profiles.
    """
    labelled = df.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(
        F.col(text).alias("text"), F.col(label).alias("label"), F.xxhash64(F.col(text)).alias("name"))
    texts = {row.label: row.n for row in labelled.groupBy("label").agg(F.approx_count_distinct("name", 0.02).alias("n")).collect()}
    # The counts are estimates: up to a tenth more than the number asked for, all texts are taken.
    large = {own: fit_texts / n for own, n in texts.items() if n > 1.1 * fit_texts}
    if large:
        shares = df.sparkSession.createDataFrame(list(large.items()), "label string, share double")
        labelled = (labelled.join(F.broadcast(shares), "label", "left")
                    .where(F.col("share").isNull() | (F.pmod("name", F.lit(1 << 40)) < F.col("share") * (1 << 40))))
    labelled = labelled.groupBy("label", "name").agg(F.first("text").alias("text")).select("text", "label")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_label: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for lang, texts in batch.groupby("label").text:
                by_label[lang] = summed([*map(gram_counts, texts), *([by_label[lang]] if lang in by_label else [])])
        for lang, (found, n) in by_label.items():
            yield pd.DataFrame({"label": lang, "gram": [unpacked(gram) for gram in found.tolist()], "n": n})

    counted = labelled.mapInPandas(count, "label string, gram string, n long").groupBy("label", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[str]] = {}
    for row in counted.withColumn("place", place).where(F.col("place") <= PROFILE_SIZE).orderBy("label", "place").collect():
        profiles.setdefault(row.label, []).append(row.gram)
    return profiles


class Places:
    """The places of n-grams in the profiles of all languages."""

    def __init__(self, profiles: dict[str, list[str]]):
        self.languages = sorted(profiles)
        self.grams = np.unique(np.array([packed(gram) for profile in profiles.values() for gram in profile], np.int64))
        # The last row stands for n-grams that no language has.
        self.places = np.full((len(self.grams) + 1, len(profiles)), -1)
        for at, lang in enumerate(self.languages):
            self.places[np.searchsorted(self.grams, [packed(gram) for gram in profiles[lang]]), at] = np.arange(len(profiles[lang]))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language of the least out-of-place distance, and how near it is, from 0 to 1."""
        found, n = gram_counts(text)
        own = found[np.argsort(-n, kind="stable")[:PROFILE_SIZE]]
        if not len(own) or not len(self.grams):
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        known = self.places[at]
        distance = np.where(known < 0, PROFILE_SIZE, np.abs(known - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], 1 - float(distance[best]) / (PROFILE_SIZE * len(own))


def identify(df: DataFrame, profiles: dict[str, list[str]], text: str = "text",
             language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the language of the whole ``text`` and a score from 0 to 1.

    NULL or text without letters is ``und`` with score 0. Equal distances go to
    the language that comes first in the alphabet. Each task judges its own
    rows, so nothing is shuffled.
    """
    places = Places(profiles)

    @F.pandas_udf("language string, score double")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([places.nearest(text) for text in batch], columns=["language", "score"])

    found = "_".join(["judged", *df.columns])
    return (df.withColumn(found, judged(F.col(text)))
            .withColumns({language: F.col(f"`{found}`.language"), score: F.col(f"`{found}`.score")}).drop(found))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in four, by the checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2
