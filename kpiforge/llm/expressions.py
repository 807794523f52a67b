"""Small building blocks for column expressions over whole texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rows of a key table that are sent to every task; larger ones are joined by a shuffle.
MOST_BROADCAST_ROWS = 1_000_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """The text with A to Z in lower case and all else as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def small_or_shuffled(keys: DataFrame) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast where its row count allows."""
    return F.broadcast(keys) if keys.count() <= MOST_BROADCAST_ROWS else keys


def unused_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` doesn't have."""
    return "_".join([name, *df.columns])


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a unique number for each row in the new column ``name``, the same whenever the rows are read.

    It comes from the row's place among the sorted files, so nothing is copied.
    Only rows that aren't read from files are stored first.
    """
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        df = stored(df, "rows-to-number")
    file, own = unused_name(df, "file"), unused_name(df, "file_number")
    # A file has fewer than 2 ** 40 rows, and there are fewer than 2 ** 23 files.
    files = stored(df.select(F.col("_metadata.file_path").alias(file)).distinct().coalesce(1)
                   .sortWithinPartitions(file).withColumn(own, F.monotonically_increasing_id()), "files")
    rows = df.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(name))
    return rows.join(small_or_shuffled(files), file).withColumn(name, F.shiftleft(own, 40) + F.col(name)).drop(file, own)
