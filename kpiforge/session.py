"""Where jobs write, resolved from the session that runs them."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.kpiforge.output.dir"

#: Folders that ``stored`` has written for the result that ``stored_alone`` is computing, if any.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def output_root(spark: SparkSession, root: str | None = None) -> str:
    """Root folder for written tables, CSV files and manifests.

    An explicit ``root`` wins; then the ``spark.kpiforge.output.dir`` setting;
    then a ``kpiforge`` folder inside the session's warehouse directory, which
    on a cluster is shared storage.
    """
    if root:
        return root.rstrip("/")
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/kpiforge"


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def streaming_checkpoint(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Checkpoint location for a named streaming query, on shared storage."""
    base = checkpoint_root(spark)
    if base:
        return base.rstrip("/") + f"/kpiforge-streams/{name}"
    return output_root(spark, root) + f"/_checkpoints/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once and return a DataFrame over the stored rows.

    Later steps that read the result several times then share one
    computation and a short plan. The rows are written as Parquet to a new
    folder in the shared checkpoint folder the session names
    (``spark.checkpoint.dir``), or under the output root when there is none,
    and read back; the written table survives a lost executor. Writing the
    table computes ``df`` once, where an eager ``checkpoint()`` of an
    uncached DataFrame would compute it twice.
    """
    spark = df.sparkSession
    base = checkpoint_root(spark) or output_root(spark)
    path = f"{base.rstrip('/')}/kpiforge-stored/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if (steps := _steps.get()) is not None:
        steps.append(path)
    return spark.read.parquet(path)


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store the DataFrame that ``make`` returns, then delete all tables that ``make`` stored on the way.

    The result must not be read together with DataFrames that ``make`` left
    elsewhere, as their tables are gone.
    """
    outer = _steps.get()
    steps: list[str] = []
    token = _steps.set(steps)
    try:
        df = make()
        _steps.set(outer)
        return stored(df, name)
    finally:
        _steps.reset(token)
        for path in steps:
            remove_own(path)


def remove_own(path: str) -> None:
    """Delete a folder that this run has written, on whatever file system it is."""
    spark = SparkSession.active()
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
