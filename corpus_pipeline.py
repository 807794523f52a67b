"""The corpus pipeline: raw documents in, cleaned and encoded documents out."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kpiforge.llm import jobs, stages
from kpiforge.session import stored_alone

STAGES = [
    ("language identification", stages.keep_known_languages),
    ("line deduplication", stages.remove_repeated_lines),
    ("near duplicates", stages.keep_one_of_similar),
    ("benchmark decontamination", stages.drop_benchmark_texts),
    ("encoding", stages.encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each reads what the one before has written, and nothing else is left."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored_alone(partial(stage, spark, docs, data_dir), name.replace(" ", "-"))
    return docs
