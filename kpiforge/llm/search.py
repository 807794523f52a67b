"""Ranked lexical search that scans whole texts and keeps no document index.

All terms of a block of queries make up one Aho-Corasick automaton, with a word
boundary at both ends of each. Every task runs it over its documents once and
so counts the terms straight from the text. What the automaton puts out are
term numbers; they map to the queries that hold the term. A task keeps only the
best documents of each query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.expressions import ascii_lower
from kpiforge.session import stored

#: Bytes that separate terms: all of ASCII but digits and letters.
SEPARATORS = bytes(at for at in range(128) if not chr(at).isalnum())
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Separators become spaces and A to Z small letters; all other bytes stay.
PLAIN = bytes(32 if at in SEPARATORS else at for at in range(256)).lower()

#: Query terms in one automaton, which bounds what every task holds. More queries are searched in several blocks.
BLOCK_TERMS = 200_000

#: Scores that a task computes at a time, and parts in which the best documents of one query are merged first.
STEP_SCORES = 4_000_000
MERGED_PARTS = 64


def terms_of(text: Column) -> Column:
    """The distinct terms of a text with A to Z in lower case; none for NULL."""
    return F.array_distinct(F.filter(F.split(F.coalesce(ascii_lower(text), F.lit("")), SEPARATOR), lambda term: term != ""))


def term_counts(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``id, missing, n_terms, terms, counts`` of every document with terms; ``terms`` are places in the given list."""
    # An automaton over single bytes finds terms of any script; text of one byte a character takes the least memory.
    patterns = docs.sparkSession.sparkContext.broadcast([f" {term} ".encode().decode("latin-1") for term in terms])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for number, pattern in enumerate(patterns.value):
            automaton.add_word(pattern, number)
        automaton.make_automaton()
        for batch in batches:
            rows = []
            for key, missing, text in zip(batch.id, batch.missing, batch.text):
                plain = b" %b " % text.translate(PLAIN)
                n_terms = len(plain.split())
                if n_terms:
                    found = Counter(number for _, number in automaton.iter(plain.decode("latin-1")))
                    rows.append((key, missing, n_terms, list(found), list(found.values())))
            yield pd.DataFrame(rows, columns=["id", "missing", "n_terms", "terms", "counts"])

    return docs.mapInPandas(scan, "id long, missing boolean, n_terms long, terms array<int>, counts array<long>")


class Best:
    """The best documents of each query so far; ``least`` is the score that a document needs to enter."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.ones(queries, np.int64)
        self.rows = pd.DataFrame({"query": [], "score": [], "id": [], "missing": []}).astype(
            {"query": "int64", "score": "int64", "id": "int64", "missing": "bool"})
        self.waiting: list[pd.DataFrame] = []

    def add(self, rows: pd.DataFrame) -> None:
        self.waiting.append(rows)
        if sum(map(len, self.waiting)) > len(self.rows) + 100_000:
            self.settle()

    def settle(self) -> None:
        rows = pd.concat([self.rows, *self.waiting]).sort_values(["query", "score", "missing", "id"], ascending=[True, False, True, True])
        place = rows.groupby("query").cumcount()
        self.rows, self.waiting = rows[place < self.k], []
        last = rows[place == self.k - 1]
        self.least[last["query"]] = last.score


def block_ranks(docs: DataFrame, pairs: list[tuple[int, str]], k: int) -> DataFrame:
    """``query, id, missing, score``: candidates for the best documents of every query, from pairs of query and term."""
    terms = sorted({term for _, term in pairs})
    number = {term: at for at, term in enumerate(terms)}
    # Queries of each term, one term after the other.
    holders = sorted((number[term], query) for query, term in pairs)
    queries = np.array([query for _, query in holders], np.int64)
    starts = np.searchsorted([term for term, _ in holders], np.arange(len(terms) + 1))

    counts = stored(term_counts(docs, terms), "term-counts")
    n_docs, n_all = counts.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weight = np.zeros(len(terms), np.int64)
    for term, holding in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[term] = math.floor(1000 * math.log((2.0 * n_docs + 2) / (2.0 * holding + 1)))
    shared = docs.sparkSession.sparkContext.broadcast((queries, starts, weight))

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, starts, weight = shared.value
        n_queries = int(queries.max()) + 1
        best, step = Best(n_queries, k), max(1, STEP_SCORES // len(queries))
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.iloc[at:at + step]
                row = np.repeat(np.arange(len(part)), part.terms.map(len))
                term, tf = (np.concatenate([*part[name], []]).astype(np.int64) for name in ("terms", "counts"))
                # Python's whole numbers don't overflow for long documents of a very large corpus.
                length = np.array([50 + 50 * n * n_docs // n_all for n in part.n_terms.tolist()], np.int64)
                gain = weight[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length[row]))
                width = starts[term + 1] - starts[term]
                holder = np.arange(width.sum()) + np.repeat(starts[term] - np.cumsum(width) + width, width)
                score = np.zeros((len(part), n_queries), np.int64)
                np.add.at(score, (np.repeat(row, width), queries[holder]), np.repeat(gain, width))
                doc, query = np.nonzero(score >= best.least)
                best.add(pd.DataFrame({"query": query, "score": score[doc, query], "id": part.id.to_numpy()[doc],
                                       "missing": part.missing.to_numpy()[doc]}))
        best.settle()
        yield best.rows

    return counts.mapInPandas(rank, "query long, score long, id long, missing boolean")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, doc_id: str = "doc_id", query_id: str = "item_id",
                   text: str = "text") -> DataFrame:
    """``query_id, rank, doc_id, score``: for every query, the ``k`` documents of highest score, if above 0.

    A term counts once for a query, however often it stands there; it weighs
    the more, the fewer documents have it, and its occurrences in a document
    count the less, the longer that is. Equal scores go to the smaller
    ``doc_id``, a whole number, and NULL comes last. Each row of ``docs`` is a
    document of its own. Rows of one ``query_id``, NULL included, are one query.
    NULL texts and those without terms take no part.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(text).isNotNull()).select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(0)).alias("id"), F.col(doc_id).isNull().alias("missing"), F.col(text).cast("binary").alias("text"))
    pairs = stored(queries.select(F.col(query_id).alias("own"), F.explode(terms_of(F.col(text))).alias("term")).distinct(), "query-terms")
    blocks = -(-pairs.count() // BLOCK_TERMS)
    found = [spark.createDataFrame([], pairs.select("own").schema).selectExpr("own", "0L score", "0L id", "true missing")]
    for block in range(blocks):
        # About BLOCK_TERMS rows: whole queries, dealt by their hash.
        rows = pairs.where(F.pmod(F.xxhash64("own"), F.lit(blocks)) == block).collect()
        if rows:
            names = {own: at for at, own in enumerate(dict.fromkeys(row.own for row in rows))}
            table = spark.createDataFrame([(own, at) for own, at in names.items()], pairs.select("own", F.lit(0).cast("long").alias("query")).schema)
            ranks = block_ranks(texts, [(names[row.own], row.term) for row in rows], k)
            found.append(ranks.join(F.broadcast(table), "query").select("own", "score", "id", "missing"))
    # A query has up to k rows from every task; they are merged in parts before they meet.
    best = reduce(DataFrame.union, found).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(MERGED_PARTS)))
    for keys in (["own", "part"], ["own"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "missing", "id"))
        best = best.withColumn("rank", place).where(F.col("rank") <= k)
    return best.select(F.col("own").alias(query_id), "rank", F.when(~F.col("missing"), F.col("id")).alias(doc_id), "score")
