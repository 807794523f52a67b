"""Exact search of the highest inner products.

Vectors are processed by descending length. The longest are searched first;
of the others, a query visits only slices whose longest vector can still reach
its best scores. Inside a slice, a rotation puts most of the vectors' length
into the first components, so a partial sum over those, with the
Cauchy-Schwarz bound on the rest, rules out most vectors before their full
product is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.expressions import let
from kpiforge.session import stored

#: Bands of similar length that vectors are sorted into; large bands have several slices.
LENGTH_BANDS = 64

#: Vectors and queries that meet in one cell of the search grid, which bounds a task's memory.
SLICE_VECTORS = 1_024
BLOCK_QUERIES = 4_096

#: Vectors compared between two updates of the best scores, and the rotated components summed first.
STEP = 128
HEAD = 16


def whole_components(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; NULL for a vector that is NULL or holds NULL or non-finite values."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    if all(len(v) == width for v in vectors):
        return np.array(vectors.to_list(), dtype=np.float64).reshape(len(vectors), width)
    return np.array([np.pad(v, (0, width - len(v))) for v in vectors], dtype=np.float64).reshape(len(vectors), width)


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all rows, largest first, from their summed outer products."""
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = matrix(batch.vector, width)
            total += rows.T @ rows
        yield pd.DataFrame({"at": np.arange(width * width), "value": total.ravel()})

    total = np.zeros(width * width)
    for at, value in vectors.select("vector").mapInPandas(products, "at int, value double").groupBy("at").sum("value").collect():
        total[at] = value
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def whole_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """As :func:`matrix`, in whole numbers of 64 bits."""
    return np.array([np.pad(np.asarray(v, np.int64), (0, width - len(v))) for v in vectors], dtype=np.int64).reshape(len(vectors), width)


def search_cell(queries: pd.DataFrame, vectors: pd.DataFrame, turn: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of a cell for each of its queries, ties to the smaller id; none below the query's ``least`` score."""
    width = len(turn)
    q, v = matrix(queries.vector, width), matrix(vectors.vector, width)
    length = np.linalg.norm(v, axis=1)
    order = np.lexsort((vectors.id, -length))
    v, ids, length = v[order], vectors.id.to_numpy()[order], length[order]
    own, q_length = queries.id.to_numpy(), np.linalg.norm(q, axis=1)
    q_turned, v_turned = q @ turn, v @ turn
    q_rest, v_rest = np.linalg.norm(q_turned[:, HEAD:], axis=1), np.linalg.norm(v_turned[:, HEAD:], axis=1)
    slack = 1e-9 * q_length * length[:1] + 1e-6 if len(v) else q_length
    # Sums of floating-point products are exact below 2 ** 53; larger ones are taken in whole numbers.
    if len(v) and len(q) and q_length.max() * length[0] >= 2**52:
        q, v = whole_matrix(queries.vector, width), whole_matrix(vectors.vector, width)[order]
    none = np.iinfo(np.int64).min
    least = queries.least.fillna(none).to_numpy(np.int64)
    score = np.full((len(q), k), none)
    best = np.full((len(q), k), np.iinfo(np.int64).max)
    for at in range(0, len(v), STEP):
        part = slice(at, at + STEP)
        able = np.maximum(score[:, -1], least)
        left = np.flatnonzero(q_length * length[at] + slack >= able)
        if not len(left):
            break
        bound = q_turned[left, :HEAD] @ v_turned[part, :HEAD].T + np.outer(q_rest[left], v_rest[part])
        columns = np.flatnonzero((bound + slack[left, None] >= able[left, None]).any(axis=0))
        if not len(columns):
            continue
        found = (q[left] @ v[part][columns].T).astype(np.int64)
        found[own[left][:, None] == ids[part][columns]] = none
        scores = np.hstack([score[left], found])
        names = np.hstack([best[left], np.broadcast_to(ids[part][columns], found.shape)])
        # Bitwise complement: descending order without overflow.
        first = np.lexsort((names, ~scores))[:, :k]
        score[left] = np.take_along_axis(scores, first, axis=1)
        best[left] = np.take_along_axis(names, first, axis=1)
    real = (score > none) & (score >= least[:, None])
    return pd.DataFrame({"query_id": np.repeat(own, real.sum(axis=1)), "vec_id": best[real], "score": score[real]})


def length_slices(rows: DataFrame, count: int) -> tuple[DataFrame, list[tuple[int, int, float]]]:
    """``rows`` with ``band`` and ``slice``, and for each band, longest first: its first slice, its last one, and its greatest length."""
    bands = min(LENGTH_BANDS, -(-count // SLICE_VECTORS)) or 1
    at = F.array(*[F.lit(1 - n / bands) for n in range(1, bands)]).cast("array<double>")
    edges = (rows.agg(F.percentile_approx("length", at)).first()[0] or []) if bands > 1 else []
    # A length takes a pass over its vector: it is computed once for all edges.
    edges = F.array(*map(F.lit, edges)).cast("array<double>")
    banded = rows.withColumn("band", let(F.col("length"), lambda length: F.size(F.filter(edges, lambda edge: length < edge))))
    known = {row.band: row for row in banded.groupBy("band").agg(F.count("*").alias("n"), F.max("length").alias("longest")).collect()}
    found, first = [], 0
    for band in range(bands):
        # Equal lengths can leave a band empty: it has no slice, and no query visits it.
        parts = -(-known[band].n // SLICE_VECTORS) if band in known else 0
        found.append((first, first + parts - 1, known[band].longest if parts else -1.0))
        first += parts
    parts = F.array(*[F.struct(F.lit(start).alias("start"), F.lit(end - start + 1).alias("n")) for start, end, _ in found])
    return banded.withColumn("slice", let(F.get(parts, F.col("band")), lambda part: (part["start"] + F.pmod(F.xxhash64("id"), part["n"])).cast("int"))), found


def visits(queries: DataFrame, bands: list[tuple[int, int, float]]) -> DataFrame:
    """``queries`` once for every ``slice`` of the bands whose longest vector can reach their ``least`` score; NULL is reached by all."""
    listed = F.array(*[F.struct(F.lit(first).alias("first"), F.lit(last).alias("last"), F.lit(longest).alias("longest"))
                       for first, last, longest in bands if last >= first]).cast("array<struct<first:int,last:int,longest:double>>")
    reach = lambda band: F.col("least").isNull() | (F.col("length") * band["longest"] * (1 + 1e-9) + 1e-6 >= F.col("least"))
    return queries.withColumn("slice", F.explode(F.flatten(F.transform(F.filter(listed, reach), lambda band: F.sequence(band["first"], band["last"])))))


def top_products(df: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for every query row, the ``k`` other rows of highest inner product.

    ``vector`` holds whole numbers. Rows where it is NULL take no part; shorter
    vectors count as ending in zeros. Equal scores go to the smaller id. A
    query meets the longest vectors first. The lowest of the scores it finds
    there decides which other slices it visits. Queries and vectors meet in
    cells of bounded size.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    rows = (df.select(F.col(key).alias("id"), F.col(vector).alias("vector"), is_query.alias("asks")).where("vector IS NOT NULL")
            .withColumn("length", length))
    count, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    turn = rotation(rows, width or 1)
    sliced, bands = length_slices(rows, count)
    blocks = -(-asking // BLOCK_QUERIES) or 1
    queries = rows.where("asks").select("id", "vector", "length", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))

    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        return search_cell(queries, vectors, turn, k)

    def best(asked: DataFrame, vectors: DataFrame) -> DataFrame:
        # New columns, as both sides come from the same table.
        copies = vectors.select(F.col("id").alias("id"), F.col("vector").alias("vector"), F.col("slice").alias("slice"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        return (asked.select("id", "vector", "least", "slice", "block").groupBy("slice", "block").cogroup(copies.groupBy("slice", "block"))
                .applyInPandas(search, "query_id long, vec_id long, score long"))

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    head, rest = bands[:1], [band for band in bands[1:] if band[1] >= band[0]]
    longest = ranked(best(visits(queries.withColumn("least", F.lit(None).cast("long")), head), sliced.where("band = 0")))
    if not rest:
        return longest
    longest = stored(longest, "longest-vectors")
    least = longest.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    others = best(visits(queries.join(least, "id", "left"), rest), sliced.where("band > 0"))
    return ranked(longest.drop("rank").unionByName(others))
