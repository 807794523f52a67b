"""Corpus jobs over the tables of a data folder: one function of ``(spark, data_dir)`` for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.llm import bpe, contamination, language, licenses, lines, mixing, private, runs, search, similar, urls, vectors

#: Vocabulary file of the encoding job, in the folder that ``TOKENIZER_DIR`` names.
WORD_VOCABULARY = "word_bpe_49k.json"

URL_RULES = [
    urls.Rule("allow", "org"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
]


#: Key of the pseudonyms where a job names none; a key that must stay secret is passed as an argument.
PSEUDONYM_KEY = "kpiforge"

#: Rows in a batch between Spark and Python. Texts are long: a worker's memory holds a few batches at a time.
TEXT_BATCH_ROWS = 256


def use_text_batches(spark: SparkSession) -> None:
    """Limit this session's Arrow batches to a number of rows that suits whole texts."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXT_BATCH_ROWS:
        spark.conf.set(setting, TEXT_BATCH_ROWS)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_vocabulary(folder: str | None = None) -> str:
    """Content of the word vocabulary file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents: of their token ids, and of the text decoded from them."""
    use_text_batches(spark)
    vocabulary = word_vocabulary()
    docs = bpe.encode(table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return bpe.decode(docs, vocabulary).select(
        "doc_id", bpe.token_count(F.col("token_ids")).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return urls.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by profiles of the labelled documents that are not held out."""
    use_text_batches(spark)
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    profiles = language.fit_profiles(docs.where(~language.held_out(F.col("doc_id"))))
    return language.identify(docs.select("doc_id", "text"), profiles).select(
        "doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth vector, on components scaled to whole numbers."""
    embeddings = table(spark, data_dir, "embeddings").select(
        "vec_id", vectors.whole_components(F.col("embedding")).alias("embedding"))
    return vectors.top_products(embeddings, F.col("vec_id") % 50 == 0)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: all that a chain of similarities of 0.75 or more connects."""
    use_text_batches(spark)
    return similar.similar_documents(table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the multi-line passages that an earlier document has."""
    return lines.remove_repeated_chunks(table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that each document is, and the licence notices among its lines."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str = PSEUDONYM_KEY) -> DataFrame:
    """All documents with personal data replaced by keyed pseudonyms of the same format."""
    return private.pseudonymise(table(spark, data_dir, "documents"), key)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in windows of the benchmark texts."""
    return contamination.contaminated_words(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark text best, by the terms they share."""
    use_text_batches(spark)
    return search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number and digest of the periodic runs of every document, its run of most periods, and the digest of its collapsed text.

    Of runs with equally many periods, the first counts, then the one of the
    shortest period. Documents without runs have none, hence NULL columns.
    """
    use_text_batches(docs.sparkSession)
    found = runs.collapse_runs(docs.select("doc_id", "text"))
    # Compared as fractions, without division.
    fuller = lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a)
    best = F.aggregate("runs", F.get("runs", F.lit(0)), fuller)
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


def cycled_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """``source, weight``: 1, 2, 3 and again from 1, for the sources in the order of their names, NULL last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return docs.select("source").distinct().select("source", (F.pmod(place - 1, F.lit(cycle)) + 1).alias("weight"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    docs = table(spark, data_dir, "documents")
    mix = mixing.mix_sources(docs, cycled_weights(docs))
    return (mix.groupBy("doc_id", "own", "copy", "source", "size", "source_size", "target").agg(F.sum("n_words").alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken"))
