"""Exact near-duplicate detection: all documents whose word shingles have a Jaccard similarity of 0.75 or more.

The shingles of a document are ordered from rare to common, the same way
everywhere. Two similar documents then share a shingle among the first quarter
of each, its prefix. Documents of one size and prefix form a group, and a
shingle links every group that has it to the first of them. The members of
linked groups are expanded in one place, where parity bitmaps rule out those
that surely differ too much. What may be similar gathers in clusters, whose
members are verified on their full sets. Members that links connect already are
not compared again, so a large family of copies gives a link for each member,
not for each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.components import connected_components
from kpiforge.llm.expressions import small_or_shuffled
from kpiforge.session import stored

SHINGLE_WORDS = 5

#: Most shingles that count as common, the most frequent ones: a bound on what is sent to every task. The rest are rare.
COMMON_SHINGLES = 200_000

#: Members compared in one task; larger families are compared block by block.
BLOCK_MEMBERS = 2_048

#: Fewest bits of a parity bitmap; longer documents have more, so that theirs tell them apart as well.
BITMAP_BITS = 1_024
FACTOR, SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles; of the whole text where it has fewer words."""
    words = (text or "").encode().lower().split()
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for at in range(width):
        mixed = (mixed ^ hashed[at:at + len(mixed)]) * FACTOR
        mixed ^= mixed >> SHIFT
    return np.unique(mixed)


def common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of all documents, sorted, and their counts.

    A task reports what it has met twice, so rare shingles, nearly all, are
    never shuffled. The choice only orders shingles; any choice finds all links.
    """
    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []
        for batch in batches:
            held += [shingles(text) for text in batch.text]
            if sum(map(len, held)) > 4_000_000:
                yield counted(held)
                held = []
        yield counted(held)

    def counted(held: list[np.ndarray]) -> pd.DataFrame:
        values, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *held]), return_counts=True)
        return pd.DataFrame({"shingle": values[counts > 1].view(np.int64), "n": counts[counts > 1]})

    counts = stored(docs.select("text").mapInPandas(repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
                    .withColumn("level", F.floor(8 * F.log2("n"))), "repeated-shingles")
    # Whole levels of frequency, from the highest down, as long as they keep to the bound.
    levels = counts.groupBy("level").count().orderBy(F.desc("level")).collect()
    within = [row.level for row, total in zip(levels, accumulate(row["count"] for row in levels)) if total <= COMMON_SHINGLES]
    rows = counts.where(F.col("level") >= within[-1] if within else F.lit(False)).select("shingle", "n").toPandas()
    values = rows.shingle.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], rows.n.to_numpy(np.int64)[order]


def profiles(docs: DataFrame) -> DataFrame:
    """``id, size, digest, family, prefix, bitmap`` of every document.

    Equal sets have equal digests. ``family`` stands for size and prefix; where
    different ones clash, their members are compared as well.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values, counts = common.value
        for batch in batches:
            rows = []
            for row in batch.itertuples():
                own = shingles(row.text)
                size = len(own)
                prefix = own
                if size and len(values):
                    at = np.minimum(np.searchsorted(values, own), len(values) - 1)
                    prefix = own[np.lexsort((own, np.where(values[at] == own, counts[at], 0)))]
                prefix = prefix[:size - -(-3 * size // 4) + 1] >> np.uint64(16)
                family = xxhash.xxh32_intdigest(prefix.tobytes(), seed=size)
                rows.append((row.id, size, xxhash.xxh3_128_digest(own.tobytes()), family, prefix.astype(np.int64),
                             parity(own)))
            yield pd.DataFrame(rows, columns=["id", "size", "digest", "family", "prefix", "bitmap"])

    return docs.select("id", "text").mapInPandas(
        profile, "id long, size long, digest binary, family long, prefix array<long>, bitmap binary")


class Bitmaps:
    """Parity bitmaps of the members of a cell, compared by the narrower width of each two."""

    def __init__(self, bitmaps: Sequence[bytes], size: np.ndarray):
        self.size = size
        self.width = np.fromiter(map(len, bitmaps), np.int64, len(bitmaps))
        self.tables: dict[int, np.ndarray] = {}
        for width in np.unique(self.width).tolist():
            table = self.tables[width] = np.zeros((len(bitmaps), width // 8), np.uint64)
            own, wider = (np.flatnonzero(self.width == w) for w in (width, 2 * width))
            table[own] = joined(bitmaps, own, width)
            # Slots are hashes modulo the width, so the halves of a bitmap add up to the one of half the width.
            table[wider] = np.bitwise_xor(*np.hsplit(joined(bitmaps, wider, 2 * width), 2))

    def near(self, one: int, others: np.ndarray) -> np.ndarray:
        """Those of the others that may have the similarity: sets differ in at least as many shingles as bitmaps in bits."""
        total = self.size[others] + self.size[one]
        alike = 7 * np.abs(self.size[others] - self.size[one]) <= total
        others, total = others[alike], total[alike]
        width = np.minimum(self.width[others], self.width[one])
        differing = np.zeros(len(others), np.int64)
        # Sets of similar sizes have bitmaps of one width, or of a width and its double.
        for common in (self.width[one] // 2, self.width[one]):
            at = np.flatnonzero(width == common)
            if len(at):
                table = self.tables[int(common)]
                differing[at] = np.bitwise_count(table[others[at]] ^ table[one]).sum(axis=1, dtype=np.int64)
        return others[7 * differing <= total]


def joined(bitmaps: Sequence[bytes], members: np.ndarray, width: int) -> np.ndarray:
    """The bitmaps of some members, all of one width, as rows of words."""
    return np.frombuffer(b"".join(bitmaps[m] for m in members), np.uint64).reshape(-1, width // 8)


def whole_cells(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[tuple[int, int]]]]:
    """Rows sorted by ``hub, cell``, cut where a cell ends, with the bounds of the cells that have several members."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        ends = 1 + np.flatnonzero((np.diff(rows.hub) != 0) | (np.diff(rows.cell) != 0))
        if len(ends):
            yield rows.iloc[:ends[-1]], [(a, b) for a, b in zip([0, *ends[:-1]], ends) if b - a > 1]
            rows = rows.iloc[ends[-1]:].reset_index(drop=True)
        held = rows
    if held is not None:
        yield held, [(0, len(held))]


def parity(own: np.ndarray) -> bytes:
    """A bitmap of which hash slots hold an odd number of shingles, with 3 to 6 slots for 4 shingles of a long document."""
    slots = max(BITMAP_BITS, 1 << (3 * len(own) // 4).bit_length())
    odd = np.bincount((own % np.uint64(slots)).astype(np.int64), minlength=slots) % 2
    return np.packbits(odd.astype(np.uint8)).tobytes()


def links_within(rows: pd.DataFrame, cells: list[tuple[int, int]], bitmaps: Sequence[bytes], size: np.ndarray,
                 similar: Callable[[int, int], bool]) -> pd.DataFrame:
    """Links between similar members of each cell, as many as connect all that are."""
    node, links = rows.node.to_numpy(), []
    for start, end in cells:
        group, known = np.arange(end - start), Bitmaps(bitmaps[start:end], size[start:end])
        for one in range(1, end - start):
            for other in known.near(one, np.flatnonzero(group[:one] != group[one])):
                if group[other] != group[one] and similar(start + one, start + other):
                    group[group == group[other]] = group[one]
                    links.append((node[start + one], node[start + other]))
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def possible_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between members that their bitmaps don't keep apart."""
    for rows, cells in whole_cells(batches):
        yield links_within(rows, cells, rows.bitmap.to_list(), rows["size"].to_numpy(), lambda one, other: True)


def verified_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between members whose sets have the similarity."""
    for rows, cells in whole_cells(batches):
        sets = [np.frombuffer(own, np.uint64) for own in rows.shingles]
        size = np.array([len(own) for own in sets], dtype=np.int64)

        def similar(one: int, other: int) -> bool:
            shared = len(np.intersect1d(sets[one], sets[other], assume_unique=True))
            return 4 * shared >= 3 * (size[one] + size[other] - shared)

        yield links_within(rows, cells, list(map(parity, sets)), size, similar)


def in_cells(members: DataFrame) -> DataFrame:
    """Deal the members of each hub into cells: every pair of its blocks meets in one."""
    blocks = members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cell = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    return members.join(blocks, "hub").withColumn("cell", F.explode(cell)).drop("blocks")


def by_cell(members: DataFrame) -> DataFrame:
    return members.repartition("hub", "cell").sortWithinPartitions("hub", "cell")


def similar_documents(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id`` for every document.

    ``component_id`` is the smallest ``key`` that a chain of similar documents
    reaches, the document itself included. ``key`` is a unique whole number.
    Words are split at ASCII white space, with A to Z in lower case. Documents
    without words, or with NULL text, have no shingles and no links.
    """
    docs = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    known = stored(profiles(docs), "shingle-profiles")
    nodes = stored(known.where("size > 0").groupBy("digest").agg(
        F.min("id").alias("node"), F.min("size").alias("size"), F.min("family").alias("family"), F.min("bitmap").alias("bitmap")), "distinct-sets")

    postings = known.select("family", F.explode("prefix").alias("shingle"))
    first = F.min("family").over(Window.partitionBy("shingle").orderBy("family"))
    linked = postings.select("family", first.alias("hub")).where("family != hub").distinct()
    several = nodes.groupBy("family").count().where("count > 1").select("family", F.col("family").alias("hub"))
    linked = stored(linked, "linked-families")
    families = linked.union(linked.select("hub", "hub")).union(several).distinct()

    members = in_cells(families.join(nodes, "family").select("hub", "node", "size", "bitmap"))
    possible = connected_components(by_cell(members).mapInPandas(possible_links, "a long, b long"))
    clusters = stored(in_cells(possible.select("node", F.col("component").alias("hub"))), "clusters")

    @F.pandas_udf("binary")
    def shingle_set(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(text).tobytes() for text in texts], dtype=object)

    sets = (docs.join(small_or_shuffled(clusters), F.col("id") == F.col("node"))
            .select("hub", "cell", "node", shingle_set("text").alias("shingles")))
    links = by_cell(sets).mapInPandas(verified_links, "a long, b long")
    component = connected_components(links)
    return (known.join(nodes.select("digest", "node"), "digest", "left").join(component, "node", "left")
            .select(F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "node", "id").alias("component_id")))
