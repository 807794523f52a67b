"""Structured Streaming jobs over raw order lines arriving as export files.

Raw line files land in a folder over time, oldest deliveries first. A file
stream reads them; exact copies are dropped across the whole stream with
``dropDuplicates`` on a line fingerprint (the state keeps one 64-character
digest per distinct raw line, in the state store, which survives restarts
with the checkpoint). There is no watermark: a copy can arrive years later
and must still be dropped, and a late line must still count. The digests are
kept in RocksDB on the executors' disks, since all of them can outgrow the memory,
unless the session names another state store. A micro-batch saves the digests that
it adds; whole copies of the state are made in the background.

Each micro-batch is written by ``foreachBatch`` to its own ``batch_id=<n>``
folder with overwrite, so a micro-batch replayed after a failure replaces its
own output instead of adding to it. Together with the checkpoint this gives
exactly-once tables.

A valid line whose order isn't there yet is kept waiting in a folder of its
own. At the end of a run, those whose order has come by then join the line
table in a folder below ``batch_id=0``, unless an earlier run has moved them.
The others replace the orphans in the quarantine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kpiforge.operators import features, retail_cleaning as rc, retail_reports as rr
from kpiforge.sources.tables import ORDER_LINE_TEXT

RAW_LINE_SCHEMA = T.StructType([*[T.StructField(c, T.StringType()) for c in ORDER_LINE_TEXT],
                                T.StructField("loaded_date", T.DateType())])
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
LINE_COLUMNS = ["detail_id", "order_id", "amount", "profit", "quantity", "category", "sub_category",
                "payment_mode", "etl_loaded_at"]


def raw_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order line files landing in ``landing_dir`` (Parquet), oldest first."""
    reader = spark.readStream.schema(RAW_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def distinct_lines(stream: DataFrame) -> DataFrame:
    """The stream without exact copies of earlier raw lines (all seven texts
    equal, NULL equal to NULL), remembered across micro-batches."""
    return stream.withColumn("line_fingerprint", rc.line_fingerprint()).dropDuplicates(["line_fingerprint"])


def _start(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    # A query keeps the settings that it starts with; the session gets its own back.
    conf = rows.sparkSession.conf
    own = [(name, value) for name, value in ((STATE_STORE_CONF, ROCKSDB), (CHANGELOG_CONF, "true")) if conf.get(name, None) is None]
    for name, value in own:
        conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, _ in own:
            conf.unset(name)


def _typed(rows: DataFrame) -> DataFrame:
    """Valid raw rows with a ``detail_id`` as rows of the cleaned line table."""
    return rc.validate_lines(rows, carry=["detail_id", "loaded_date"]).select(
        *LINE_COLUMNS[:-1], F.col("loaded_date").cast("timestamp_ntz").alias("etl_loaded_at"))


def _by_order(rows: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    """The raw rows whose order is (``left_semi``) or isn't (``left_anti``) among the cleaned orders."""
    return rows.join(orders.select(F.col("order_id").alias("_order_key")), rc.order_key() == F.col("_order_key"), how)


def ingest_lines(stream: DataFrame, orders: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the cleaning stream. Each micro-batch writes a folder of its own below
    ``<out_dir>/lines`` (cleaned lines), ``<out_dir>/waiting`` (valid lines
    without an order) and ``<out_dir>/rejected`` (other rows, with the reason).

    With ``available_now`` the query reads what has landed and stops;
    otherwise it keeps running as files arrive.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        read = lambda name: batch.sparkSession.read.schema("detail_id long, batch_id int").parquet(f"{out_dir}/{name}").where(F.col("batch_id") < batch_id).select("detail_id")
        earlier = read("lines").union(read("waiting")) if batch_id else None
        has_order = orders.select(F.col("order_id").alias("_order_key"), F.lit(True).alias("_has_order"))
        # Rows are judged, placed and numbered once for all three folders.
        marked = batch.withColumn("reason", rc.line_rejection_reason()).join(has_order, rc.order_key() == F.col("_order_key"), "left")
        placed = rc.next_detail_ids(marked, earlier, ["line_fingerprint"]).persist()
        valid = placed.where("reason IS NULL").select("detail_id", *ORDER_LINE_TEXT, "loaded_date", "_has_order")
        rejected = placed.where("reason IS NOT NULL").select(*ORDER_LINE_TEXT, "loaded_date", "reason")
        for name, rows in (("lines", _typed(valid.where("_has_order"))), ("waiting", valid.where("_has_order IS NULL").drop("_has_order")), ("rejected", rejected)):
            rows.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")
        placed.unpersist()

    return _start(distinct_lines(stream), write, checkpoint, available_now)


def settle_waiting_lines(spark: SparkSession, out_dir: str, orders: DataFrame) -> None:
    """Move waiting lines whose order is there by now into the line table, and the others into the quarantine."""
    waiting = spark.read.parquet(f"{out_dir}/waiting").drop("batch_id")
    orphans = _by_order(waiting, orders, "left_anti").select(*ORDER_LINE_TEXT, "loaded_date", F.lit("orphan").alias("reason"))
    landed = spark.read.parquet(f"{out_dir}/lines").where("batch_id < 0").select("detail_id", "batch_id")
    late = _typed(_by_order(waiting, orders, "left_semi").join(landed, "detail_id", "left_anti"))
    if not late.isEmpty():
        earliest = landed.agg(F.coalesce(F.min("batch_id"), F.lit(0))).first()[0]
        late.write.mode("overwrite").parquet(f"{out_dir}/lines/batch_id={earliest - 1}")
    orphans.write.mode("overwrite").parquet(f"{out_dir}/rejected/batch_id=-1")


def ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cleaned line table that the stream has written."""
    return spark.read.parquet(f"{out_dir}/lines").select(*LINE_COLUMNS)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


# ------------------------------------------------------------------ monthly KPIs

def monthly_kpi_updates(stream: DataFrame, orders: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream behind the monthly KPI table: ``<out_dir>/order_sums``
    gets the line sums of each order, one folder per micro-batch, and
    ``<out_dir>/monthly_kpi`` the table over all micro-batches so far.

    A late line adds one small row, whatever month its order belongs to, and
    no earlier result is read or rewritten.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = rc.validate_lines(batch.where(rc.line_rejection_reason().isNull()))
        rr.order_sums(lines).write.mode("overwrite").parquet(f"{out_dir}/order_sums/batch_id={batch_id}")
        current_monthly_kpi(batch.sparkSession, out_dir, orders).write.mode("overwrite").parquet(f"{out_dir}/monthly_kpi")

    return _start(distinct_lines(stream), write, checkpoint, available_now)


def current_monthly_kpi(spark: SparkSession, out_dir: str, orders: DataFrame) -> DataFrame:
    """The monthly KPI table over all lines so far and all orders that are there by now."""
    sums = spark.read.parquet(f"{out_dir}/order_sums").drop("batch_id")
    return rr.monthly_kpi(features.order_lines(orders, sums))
