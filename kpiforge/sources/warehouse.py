"""Typed, documented tables in a warehouse folder, published in the session catalog.

A table is written as Parquet under ``<root>/<database>/<name>`` and
registered as ``<database>.<name>``. Writing a table again replaces it (a full
refresh), and the returned DataFrame reads the stored copy, so downstream work
starts from the written files instead of recomputing the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiforge.session import output_root


def quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Tables, views and files of one job family under a shared root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, database: str = "kpiforge"):
        self.spark = spark
        self.root = output_root(spark, root)
        self.database = database

    def path(self, name: str) -> str:
        return f"{self.root}/{self.database}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def ensure_database(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    def save(self, df: DataFrame, name: str, comment: str | None = None,
             column_comments: dict[str, str] | None = None, partition_by: list[str] | None = None,
             bucket_by: tuple[int, list[str]] | None = None, sort_by: list[str] | None = None) -> DataFrame:
        """Replace table ``name`` with ``df``; return a DataFrame over the stored table."""
        self.ensure_database()
        writer = df.write.mode("overwrite").format("parquet").option("path", self.path(name))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            n, cols = bucket_by
            writer = writer.bucketBy(n, *cols)
            if sort_by:
                writer = writer.sortBy(*sort_by)
        elif sort_by:
            df = df.sortWithinPartitions(*sort_by)
            writer = df.write.mode("overwrite").format("parquet").option("path", self.path(name))
            if partition_by:
                writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(f"{self.database}.{name}")
        if comment:
            self.spark.sql(f"COMMENT ON TABLE {self.qualified(name)} IS {quoted(comment)}")
        for col, text in (column_comments or {}).items():
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} ALTER COLUMN `{col}` COMMENT {quoted(text)}")
        return self.spark.table(f"{self.database}.{name}")

    def append(self, df: DataFrame, name: str, comment: str = "") -> DataFrame:
        """Add rows to table ``name``, which keeps all that earlier sessions wrote; return a DataFrame over the stored table."""
        self.ensure_database()
        df.write.mode("append").parquet(self.path(name))
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} USING parquet LOCATION {quoted(self.path(name))} COMMENT {quoted(comment)}")
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.read.parquet(self.path(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def publish_view(self, name: str, df: DataFrame) -> None:
        """Publish ``df`` under ``name`` for SQL and BI clients of this session."""
        df.createOrReplaceTempView(name)

    def write_csv(self, df: DataFrame, name: str) -> str:
        """Replace ``<root>/<database>/files/<name>`` with a headed CSV folder."""
        path = f"{self.root}/{self.database}/files/{name}"
        write_csv(df, path)
        return path

    def write_json(self, df: DataFrame, name: str) -> str:
        path = f"{self.root}/{self.database}/files/{name}"
        df.coalesce(1).write.mode("overwrite").json(path)
        return path


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV text: a header, no index, doubled-quote
    escaping, and leading and trailing spaces kept."""
    (df.write.mode("overwrite")
     .option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
