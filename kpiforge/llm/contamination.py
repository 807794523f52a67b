"""Benchmark decontamination with a distributed positional inverted index.

The index stores where the rarest benchmark terms stand in the documents. Each
window of a benchmark text is looked up by its two rarest terms: their posting
lists, shifted by the terms' places in the text, meet where a document may hold
the window. Those alignments are proximity matches; comparing all words there
gives the exact phrase matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.expressions import ascii_lower, let, numbered, small_or_shuffled
from kpiforge.session import stored

WINDOW_WORDS = 10

#: Everything but digits, letters a to z and characters beyond ASCII separates words.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text with A to Z in lower case; none for NULL."""
    return F.filter(F.split(F.coalesce(ascii_lower(text), F.lit("")), SEPARATOR), lambda word: word != "")


def anchors(items: DataFrame, frequency: DataFrame) -> DataFrame:
    """``item, term, place``: for every window of every item, its two rarest terms and where they stand in the item."""
    width = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    windows = (items.select("item", "words", F.explode(F.sequence(F.lit(0), F.size("words") - width)).alias("window"))
               .select("item", "window", F.posexplode(F.slice("words", F.col("window") + 1, width)).alias("offset", "term")))
    # Ties go by the term and then the place, so that overlapping windows share their anchors.
    rarity = Window.partitionBy("item", "window").orderBy(F.coalesce("n", F.lit(0)), "term", F.col("window") + F.col("offset"))
    return (windows.join(frequency, "term", "left").withColumn("rarity", F.row_number().over(rarity)).where("rarity <= 2")
            .select("item", "term", (F.col("window") + F.col("offset")).alias("place")).distinct())


def phrase_places(words: Column, phrase: Column, start: Column) -> Column:
    """Places of the document's words inside whole windows of ``phrase``, when that is laid from word ``start`` on."""
    width = F.least(F.size(phrase), F.lit(WINDOW_WORDS))
    same = F.array_join(F.transform(phrase, lambda word, at: F.when(F.get(words, start + at) == word, "1").otherwise("0")), "")
    return let(same, lambda marks: F.flatten(F.transform(
        F.filter(F.sequence(F.lit(0), F.size(phrase) - width), lambda at: F.substring(marks, at + 1, width) == F.repeat(F.lit("1"), width)),
        lambda at: F.sequence(start + at, start + at + width - 1))))


def contaminated_words(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near_items`` for every row of ``docs``.

    A window is ten consecutive words of a benchmark text, or the whole of a
    shorter one. ``n_hit`` counts the document's words inside any occurrence of
    a window, ``n_items`` the benchmark texts that such windows come from, and
    ``items_sha256`` digests their ids, sorted as strings and joined by commas.
    ``n_near_items`` counts texts whose two rarest terms of some window stand at
    their distance, exact or not. NULL and texts without words hit nothing.
    Each row is a document of its own, also where ``doc_id`` is NULL or repeated.
    """
    return contaminated_rows(numbered(docs.select("doc_id", "text"), "row"), benchmark).drop("row")


def contaminated_rows(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What ``contaminated_words`` finds for documents with a unique whole number ``row``; other columns but ``text`` stay."""
    items = stored(benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
                   .where("size(words) > 0").distinct().withColumn("phrase", F.monotonically_increasing_id()), "benchmark-words")
    terms = stored(items.select(F.explode("words").alias("term")).distinct(), "benchmark-terms")
    # The distinct words of a document are few; how often a term stands in it doesn't matter for its rarity.
    frequency = (docs.select(F.explode(F.array_distinct(words_of(F.col("text")))).alias("term"))
                 .join(small_or_shuffled(terms), "term").groupBy("term").agg(F.count("*").alias("n")))
    marks = stored(anchors(items.select(F.col("phrase").alias("item"), "words"), frequency), "benchmark-anchors")

    rare = small_or_shuffled(stored(marks.select("term").distinct(), "anchor-terms"))
    postings = stored(docs.select("row", F.posexplode(words_of(F.col("text"))).alias("at", "term")).join(rare, "term"), "postings")
    aligned = (postings.join(small_or_shuffled(marks), "term")
               .groupBy("row", F.col("item").alias("phrase"), (F.col("at") - F.col("place")).alias("start")).count())
    # A window of one word has one anchor, every other window two.
    alignments = (aligned.join(items, "phrase").where((F.col("count") > 1) | (F.size("words") == 1))
                  .select("row", "item", "start", F.col("words").alias("phrase")))
    near = stored(alignments, "alignments")
    # Few documents have alignments; only their texts are moved.
    searched = docs.select("row", "text").join(small_or_shuffled(stored(near.select("row").distinct(), "aligned-documents")), "row")

    checked = (searched.join(near.groupBy("row").agg(F.collect_set(F.struct("item", "start", "phrase")).alias("alignments")), "row")
               .select("row", "alignments", let(words_of(F.col("text")), lambda words: F.transform("alignments", lambda a: F.struct(
                   a.item.alias("item"), phrase_places(words, a.phrase, a.start).alias("places")))).alias("found")))
    exact = F.filter("found", lambda match: F.size(match.places) > 0)
    hits = (checked.select("row", F.size(F.array_distinct(F.col("alignments.item"))).cast("long").alias("n_near_items"), exact.alias("exact"))
            .select("row", "n_near_items", F.size(F.array_distinct(F.flatten("exact.places"))).cast("long").alias("n_hit"),
                    F.array_sort(F.array_distinct("exact.item")).alias("items")))
    kept = [name for name in docs.columns if name != "text"]
    return (docs.select(*kept, F.size(words_of(F.col("text"))).cast("long").alias("n_words")).join(small_or_shuffled(stored(hits, "contaminated-documents")), "row", "left")
            .select(*kept, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
                    F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
                    F.coalesce("n_near_items", F.lit(0)).alias("n_near_items")))
