"""Stages of the corpus pipeline: each takes ``(spark, docs, data_dir)`` and returns the documents that go on.

A stage decides first which rows to change or drop and stores only that
decision; the tables written on the way are deleted. The rows themselves are
read once more, and whole texts are not shuffled to drop a few of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm import bpe, contamination, jobs, language, lines, similar
from kpiforge.llm.expressions import numbered, small_or_shuffled, unused_name
from kpiforge.session import stored_alone


def without(docs: DataFrame, found: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """``docs`` without the rows whose ``row`` number is in what ``found`` returns for all ``row`` numbers and texts."""
    row = unused_name(docs, "row")
    rows = numbered(docs, row)
    dropped = stored_alone(lambda: found(rows.select(F.col(row).alias("row"), "text")).select(F.col("row").alias(row)), name)
    return rows.join(small_or_shuffled(dropped), row, "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in one of the languages that labelled documents teach; without labels, all that have letters.

    Documents of NULL text, and those of no letters, go.
    """
    jobs.use_text_batches(spark)
    profiles = language.fit_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found, score = unused_name(docs, "language"), unused_name(docs, "score")
    judged = language.identify(docs, profiles, language=found, score=score)
    return judged.where(F.col(found) != language.UNDETERMINED).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of several lines that an earlier one has; those of nothing else go.

    Documents of NULL or empty text have no lines to lose and stay as they are.
    """
    left = lines.remove_repeated_chunks(docs)
    changed = F.col("removed_chunks") > 0
    return (left.where(~changed | (F.trim("text") != ""))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every group of near duplicates, whatever its ``doc_id``: the first in the files. Documents without words are in no group and stay."""
    jobs.use_text_batches(spark)
    return without(docs, lambda rows: similar.similar_documents(rows, key="row").where("row != component_id"), "repeated-documents")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no window of a benchmark text, among them those of NULL or empty text."""
    benchmark = jobs.table(spark, data_dir, "benchmark")
    return without(docs, lambda rows: contamination.contaminated_rows(rows, benchmark).where("contaminated"), "contaminated-documents")


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the packed token ids of their text and their number; NULL and empty texts have none."""
    jobs.use_text_batches(spark)
    encoded = bpe.encode(docs, jobs.word_vocabulary())
    return encoded.withColumn("n_tokens", bpe.token_count(F.col("token_ids")))
