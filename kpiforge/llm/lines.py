"""Line deduplication by content-defined chunks.

A rolling hash over two neighbouring lines chooses where chunks end: at its
local minima. Boundaries thus follow the content, and a passage that moves
within a text is cut the same way again. Chunks are looked up in the whole
corpus, and equal ones are compared byte by byte. Each copy is then extended
line by line: the lines around it, and passages too short to hold a chunk, are
looked up in pairs of neighbours. A passage stays in the first document that
has it and leaves all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.expressions import let, small_or_shuffled, unused_name
from kpiforge.session import stored

#: White space that doesn't tell lines apart where they end with it.
SPACE = " \t\n\x0b\f\r"


def chunks(text: Column) -> Column:
    """The text in lines, each with its break and the blank lines after it: joined, they give the text again."""
    return F.split(text, r"(?<=\n)(?=[^\S\n]*+\S)")


def compared_lines(text: Column) -> Column:
    """The lines of a text as they are compared, without the white space that ends them."""
    return F.transform(chunks(text), lambda line: F.rtrim(line, F.lit(SPACE)))


def first_compared(lines: Column) -> Column:
    """The place of the first line that has text. Only the first line can be blank; with it, a pair would be a single line."""
    return F.when(F.get(lines, F.lit(0)) == "", 1).otherwise(0)


def piece(lines: Column, start: Column, size: Column) -> Column:
    return F.struct(start.alias("at"), size.alias("size"), F.array_join(F.slice(lines, start + 1, size), "\n").alias("piece"))


def content_chunks(lines: Column) -> Column:
    """``at, size, piece`` for each chunk of two lines or more: its first line, its number of lines and its text."""
    def cut(hashes: Column) -> Column:
        last = F.size(lines) - 1
        # Neighbouring minima are two lines apart or more, so only the edges of a text can be single lines.
        ends = F.filter(F.sequence(F.lit(0), last), lambda at: (at == last) | (
            (F.get(hashes, at) < F.get(hashes, at - 1)) & (F.get(hashes, at) < F.get(hashes, at + 1))))
        spans = let(ends, lambda ends: F.transform(ends, lambda end, at: F.struct(
            F.coalesce(F.get(ends, at - 1) + 1, first_compared(lines)).alias("start"), end.alias("end"))))
        return F.transform(F.filter(spans, lambda span: span["start"] < span["end"]),
                           lambda span: piece(lines, span["start"], span["end"] - span["start"] + 1))

    return let(F.transform(lines, lambda line, at: F.when(at < F.size(lines) - 1, F.xxhash64(line, F.get(lines, at + 1)))), cut)


def line_pairs(lines: Column, known: Column) -> Column:
    """``at, size, piece`` for each two neighbouring lines, but for those at ``known`` places."""
    start = first_compared(lines)
    places = F.when(F.size(lines) - start > 1, F.sequence(start, F.size(lines) - 2)).otherwise(F.array().cast("array<int>"))
    return F.transform(F.array_except(places, known), lambda at: piece(lines, at, F.lit(2)))


def fingerprint(piece: Column) -> Column:
    return F.xxhash64(piece)


def later_copies(pieces: DataFrame, name: str) -> DataFrame:
    """``id, own, at`` for each two neighbouring lines of the pieces that occur earlier in the corpus."""
    named = pieces.withColumn("name", fingerprint(F.col("piece")))
    repeated = stored(named.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name"), f"repeated-{name}")
    # Only pieces whose fingerprint repeats are kept with their text, by which they are compared.
    alike = stored(named.join(small_or_shuffled(repeated), "name").drop("name"), f"alike-{name}")
    first = stored(alike.groupBy("piece").agg(F.min(F.struct("id", "own", "at")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), f"first-{name}")
    # Two equal pairs that share a line, as in a run of three equal lines, are not a repeated passage.
    later = (F.struct("id", "own") != F.struct("first.id", "first.own")) | (F.col("at") > F.col("first.at") + 1)
    return alike.join(first, "piece").where(later).select("id", "own", F.explode(F.sequence("at", F.col("at") + F.col("size") - 2)).alias("at"))


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines at some places."""
    return let(chunks(text), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed), lambda at: F.get(lines, at)), ""))


def remove_repeated_chunks(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with a new ``text``, and ``removed_chunks``, the number of passages that it lost.

    A passage is two lines or more, and each line that leaves lies in one that
    a single earlier document has; neighbouring passages can come from
    different documents. Of equal ones, the one in the document of
    the smallest ``key`` stays, NULL before all others, the earliest there.
    Lines are equal where all their bytes are, but for white space and blank
    lines at the end. Lines that repeat without a neighbour stay. NULL and
    empty texts lose nothing; a text whose passages all occur earlier becomes
    empty. Rows of one ``key`` and text count as one document.
    """
    # Rows of one key can differ in their text, so both name a document.
    own = F.xxhash64(F.col(text))
    key_of, text_of, lost = (unused_name(df, name) for name in ("key", "own", "removed"))

    def with_places(rows: DataFrame, places: DataFrame, name: str) -> DataFrame:
        """``rows`` with the places of their document, NULL for none."""
        found = places.groupBy("id", "own").agg(F.collect_set("at").alias(lost)).withColumnsRenamed({"id": key_of, "own": text_of})
        return rows.join(small_or_shuffled(stored(found, name)), F.col(key).eqNullSafe(F.col(key_of)) & (own == F.col(text_of)), "left")

    def pieces(rows: DataFrame, cut) -> DataFrame:
        return rows.select(F.col(key).alias("id"), own.alias("own"), F.inline(let(compared_lines(F.col(text)), cut)))

    several = df.where(F.col(text).contains("\n"))
    in_chunks = stored(later_copies(pieces(several, content_chunks), "chunks"), "lines-in-chunks")
    # Lines inside a copied chunk are known; the document that keeps the chunk still has its pairs looked up.
    known = F.coalesce(F.col(lost), F.array().cast("array<int>"))
    in_pairs = later_copies(pieces(with_places(several, in_chunks, "known-lines"), lambda lines: line_pairs(lines, known)), "pairs")
    left = with_places(df, in_chunks.unionByName(in_pairs), "removed-lines")
    gone = F.array_union(lost, F.transform(lost, lambda at: at + 1))
    passages = let(gone, lambda at: F.size(F.array_except(at, F.transform(at, lambda one: one + 1))))
    return (left.withColumn("removed_chunks", F.when(F.col(lost).isNull(), 0).otherwise(passages))
            .withColumn(text, F.when(F.col(lost).isNull(), F.col(text)).otherwise(without_lines(F.col(text), gone)))
            .drop(key_of, text_of, lost))
