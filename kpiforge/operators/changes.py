"""Order-level changes applied consistently to orders and their lines.

Deletions and id renames are small change sets next to the line table. Both
are applied with joins on the normalised order id: an anti join drops the
deleted orders and a left join maps renamed ids. Change sets are stored, so that
Spark knows their size: it broadcasts a small one and otherwise shuffles it; adaptive execution splits a hot
order id on the line side either way.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators.quality import DataContractError
from kpiforge.operators.retail_cleaning import order_key
from kpiforge.session import stored


def deletion_set(spark: SparkSession, deleted: DataFrame | Iterable[str] | None) -> DataFrame:
    """Deleted order ids as a one-column DataFrame ``order_id``, normalised."""
    if deleted is None:
        deleted = []
    if not isinstance(deleted, DataFrame):
        deleted = spark.createDataFrame([(d,) for d in deleted], "order_id string")
    return deleted.select(order_key(deleted.columns[0]).alias("order_id")).where(F.col("order_id").isNotNull()) \
        .distinct()


def rename_map(spark: SparkSession, renamed: DataFrame | Mapping[str, str] | None) -> DataFrame:
    """Renamed ids as ``old_id``, ``new_id``, both normalised."""
    if renamed is None:
        renamed = {}
    if not isinstance(renamed, DataFrame):
        renamed = spark.createDataFrame(list(renamed.items()), "old_id string, new_id string")
    old, new = renamed.columns[:2]
    return renamed.select(order_key(old).alias("old_id"), order_key(new).alias("new_id")) \
        .where(F.col("old_id").isNotNull()).distinct()


def _effective_renames(orders: DataFrame, deleted: DataFrame, renames: DataFrame) -> DataFrame:
    """Renames of ids that are not deleted; fails when an old id maps to two
    new ids, two old ids map to one new id or a new id already names an order."""
    live = renames.join(deleted.withColumnRenamed("order_id", "old_id"), "old_id", "left_anti")
    twice = live.groupBy("old_id").agg(F.count_distinct("new_id").alias("_n")).where("_n > 1").limit(1).collect()
    if twice:
        raise DataContractError(f"order id renamed to more than one new id: {twice[0]['old_id']!r}")
    shared = live.groupBy("new_id").agg(F.count_distinct("old_id").alias("_n")).where("_n > 1").limit(1).collect()
    if shared:
        raise DataContractError(f"several order ids renamed to one new id: {shared[0]['new_id']!r}")
    taken = (live.join(orders.select(F.col("order_id").alias("new_id")), "new_id", "left_semi")
             .limit(1).collect())
    if taken:
        raise DataContractError(f"new order id already present: {taken[0]['new_id']!r}")
    return live


def cascade_changes(orders: DataFrame, details: DataFrame, deleted: DataFrame,
                    renames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New (orders, lines) snapshots: deleted orders and their lines dropped,
    renamed ids replaced in both tables; deletion wins over a rename."""
    deleted = stored(deleted, "deleted-orders")
    live = stored(_effective_renames(orders, deleted, renames), "renamed-orders")

    def apply(df: DataFrame) -> DataFrame:
        kept = df.join(deleted, "order_id", "left_anti")
        mapped = kept.join(live.withColumnRenamed("old_id", "order_id"), "order_id", "left")
        return mapped.select(*[F.coalesce("new_id", "order_id").alias("order_id") if c == "order_id" else F.col(c)
                               for c in df.columns])

    return apply(orders), apply(details)
