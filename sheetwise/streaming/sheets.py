"""Structured Streaming jobs over sheets as they land.

Two kinds of input arrive in a landing area (see :func:`land_sheets`):

* sheet notices, one record per received workbook (BatchId, SourceFile, Channel,
  ReceivedAt), appended as files in arrival order; a notice is written after the
  sheet's rows, so a sheet is complete when its notice is seen;
* staging rows, appended as Parquet files in a folder for each day of arrival.

Jobs that treat a sheet as a unit (the gate, the load) stream the notices and read
each notified sheet's rows whole inside ``foreachBatch``, from the folders of its day
only; a sheet is never split across micro-batches because its notice is a single
record. Jobs that only aggregate rows stream the rows themselves and keep their state
in RocksDB, outside the heap. Their results are read from that state, so no log of
updates has to be kept or gone through.

Every sink is exactly-once across restarts: a micro-batch writes to a folder named by
its epoch, replacing what an interrupted attempt of the same epoch left, and the file
source replays an epoch with the same files. Readers take the union of the epochs.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sheetwise.functions.dates import parse_payment_date
from sheetwise.functions.windows import with_progress
from sheetwise.operators.quality import Rule, evaluate_rules, gate_verdicts
from sheetwise.session import materialize
from sheetwise.sources.tables import SHEETS_SCHEMA, STAGING_SCHEMA
from sheetwise.sources.warehouse import Warehouse

LANDED_SCHEMA = T.StructType([*STAGING_SCHEMA.fields, SHEETS_SCHEMA["ReceivedAt"]])
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
VERDICT_COLUMNS = ["BatchId", "received_at", "passed", "failed_rules", "failed_checks"]


def _day(received: str = "ReceivedAt") -> Column:
    """The UTC day of arrival, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(received, F.current_timezone()))


def land_sheets(rows: DataFrame, sheets: DataFrame, rows_folder: str, notices_folder: str) -> None:
    """Hand received sheets to the streams: their rows by day of arrival, then their notices.

    ``rows`` may hold rows of other sheets too; they stay out.
    """
    own = rows.join(sheets.select("BatchId", "ReceivedAt"), "BatchId").withColumn("received", _day())
    # Rebalanced, so that a day becomes few files, and a very large sheet several.
    (own.select(*LANDED_SCHEMA.names, "received").hint("rebalance", "received")
     .write.mode("append").partitionBy("received").parquet(rows_folder))
    sheets.select(*SHEETS_SCHEMA.names).coalesce(1).write.mode("append").parquet(notices_folder)


def sheet_notices(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream of sheet notices from ``folder``, oldest files first."""
    return (spark.readStream.schema(SHEETS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def staged_rows(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream of staging rows from ``folder``, oldest files first."""
    return (spark.readStream.schema(LANDED_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder).select(*LANDED_SCHEMA.names))


def _epoch_path(root: str, epoch_id: int) -> str:
    return os.path.join(root, f"epoch={epoch_id:012d}")


def _write_epoch(df: DataFrame, root: str, epoch_id: int) -> None:
    df.write.mode("overwrite").parquet(_epoch_path(root, epoch_id))


def _run_with_state(updates: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Write each epoch's ``updates`` and keep their state in RocksDB, unless the user chose a store."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(batch, sink, epoch_id)

    conf = updates.sparkSession.conf
    chosen = STATE_STORE in conf.getAll
    if not chosen:
        conf.set(STATE_STORE, ROCKSDB)
    try:  # a query takes its own copy of the settings when it starts
        return _run(updates.writeStream.outputMode("update").foreachBatch(handle), checkpoint, available_now)
    finally:
        if not chosen:
            conf.unset(STATE_STORE)


def _state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The groups of a streaming aggregate after its last epoch: ``key`` and ``value``."""
    return spark.read.format("statestore").load(checkpoint)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ------------------------------------------------------------------ ingest

def landed(spark: SparkSession, folder: str, sheets: DataFrame) -> DataFrame:
    """The staging rows of ``sheets`` (BatchId, ReceivedAt) in ``folder``.

    Only the folders of the days they arrived on are listed and read. Called in every
    micro-batch: a DataFrame made before the stream started would lack the sheets that
    arrived since.
    """
    days = sorted(str(r.day) for r in sheets.select(_day().alias("day")).distinct().collect())
    try:
        rows = spark.read.schema(LANDED_SCHEMA).parquet(os.path.join(folder, f"received={{{','.join(days)}}}"))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":  # sheets without rows leave no folder
            raise
        return spark.createDataFrame([], STAGING_SCHEMA)
    return rows.select(*STAGING_SCHEMA.names).join(F.broadcast(sheets.select("BatchId")), "BatchId", "left_semi")


def start_ingest(notices: DataFrame, rows_folder: str, rules: list[Rule],
                 warehouse: Warehouse, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Load each micro-batch of notified sheets into the star, one committed run each.

    ``rows_folder`` is where staging rows land. Each micro-batch gates its
    sheets one by one, quarantines the rejected ones and loads the accepted ones in
    arrival order (see :func:`sheetwise.plans.loading.load_run`). Sheets already in
    the warehouse's run log are skipped, so a micro-batch replayed after a crash loads
    nothing twice, and the star's own commit record makes each run all-or-nothing. A
    micro-batch may exceed memory, so each step reads the columns it needs from the landed files.
    The warehouse must already hold its starting star.
    """
    from sheetwise.plans.loading import load_run

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        sheets = materialize(batch.select("BatchId", "ReceivedAt").dropDuplicates(["BatchId"])
                             .join(warehouse.handled_sheets(), "BatchId", "left_anti"))
        load_run(spark, landed(spark, rows_folder, sheets), warehouse, sheets, rules,
                 cache_rows=False)

    return _run(notices.writeStream.foreachBatch(handle), checkpoint, available_now)


# ------------------------------------------------------------------ quality monitor

def sheet_verdicts(sheets: DataFrame, rows: DataFrame, rules: list[Rule]) -> DataFrame:
    """Gate verdict of each sheet with the distinct names of its failed checks."""
    report = evaluate_rules(sheets.select("BatchId"), rows, rules)
    failed = (report.filter((F.col("severity") == "error") & ~F.col("passed"))
              .groupBy("BatchId")
              .agg(F.array_sort(F.collect_set("check_name")).alias("failed_checks")))
    return (gate_verdicts(report)
            .join(failed, "BatchId", "left")
            .join(sheets.select("BatchId", F.col("ReceivedAt").alias("received_at")),
                  "BatchId")
            .select("BatchId", "received_at", "passed", "failed_rules",
                    F.coalesce("failed_checks", F.array().cast("array<string>"))
                    .alias("failed_checks")))


def start_quality_monitor(notices: DataFrame, rows_folder: str, rules: list[Rule],
                          sink: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Emit the verdict of every arriving sheet once, into ``sink`` (one folder per epoch)."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        sheets = batch.select("BatchId", "ReceivedAt").dropDuplicates(["BatchId"])
        own = landed(batch.sparkSession, rows_folder, sheets)
        _write_epoch(sheet_verdicts(sheets, own, rules), sink, epoch_id)

    return _run(notices.writeStream.foreachBatch(handle), checkpoint, available_now)


# ------------------------------------------------------------------ daily totals

def daily_order_totals(rows: DataFrame) -> DataFrame:
    """Running totals per (payment day, currency, order), the state of the daily report.

    Rows whose PaymentDate does not parse carry no event time and are left out. No
    watermark is set, so a late sheet still updates past days; the state holds one
    entry per day, currency and order number, which is what an exact count of
    distinct orders needs.
    """
    dated = (rows.withColumn("payment_date", parse_payment_date("PaymentDate"))
             .filter(F.col("payment_date").isNotNull()))
    return (dated.groupBy("payment_date", "Currency", "OrderNumber")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("TotalPrice").alias("value")))


def start_daily_totals(rows_stream: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep :func:`daily_order_totals` as state; write each epoch's updates for followers."""
    return _run_with_state(daily_order_totals(rows_stream), sink, checkpoint, available_now)


def read_daily_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The daily report as of the last epoch, from the state of :func:`start_daily_totals`."""
    orders = _state(spark, checkpoint).select(
        "key.*", F.col("value.count").alias("rows"),
        F.when(~F.col("value.isEmpty"), F.col("value.sum")).alias("value"))
    return (orders.groupBy("payment_date", "Currency")
            .agg(F.sum("rows").cast("bigint").alias("rows"),
                 F.sum("value").cast("decimal(28,2)").alias("value"),
                 F.count("OrderNumber").cast("bigint").alias("orders")))


# ------------------------------------------------------------------ order de-duplication

FIRST_ARRIVAL = ["OrderNumber", "BatchId", "SheetRow", "TotalPrice", "ProductQuantity", "Currency"]


def first_arrivals(rows: DataFrame) -> DataFrame:
    """The first arrival of every non-null order number, as far as this micro-batch changes it.

    ``seen`` is the time of the micro-batch that brought the row. It comes last in the
    comparison, so a repeated row keeps its first time, and an order number whose first
    arrival stays is held in the state but not handed on.
    """
    first = F.min(F.struct("ReceivedAt", *FIRST_ARRIVAL[1:], "seen")).alias("first")
    known = (rows.filter(F.col("OrderNumber").isNotNull()).withColumn("seen", F.current_timestamp())
             .groupBy("OrderNumber").agg(first))
    return known.filter(F.col("first.seen") == F.current_timestamp()).select(
        "OrderNumber", *[f"first.{c}" for c in FIRST_ARRIVAL[1:]])


def start_dedup_orders(rows_stream: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the first arrival of every order number as state; write those that change.

    An order is written when it first arrives, and again only if a sheet received
    earlier lands later.
    """
    return _run_with_state(first_arrivals(rows_stream), sink, checkpoint, available_now)


def read_first_arrivals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """One row per order number, its first arrival, from the state of :func:`start_dedup_orders`."""
    return _state(spark, checkpoint).select(
        "key.OrderNumber", *[F.col(f"value.min.{c}").alias(c) for c in FIRST_ARRIVAL[1:]])


# ------------------------------------------------------------------ late sheet alerts

def _carried_mark(spark: SparkSession, root: str, epoch_id: int) -> dt.date | None:
    """The watermark that the epoch before left behind."""
    if epoch_id == 0:
        return None
    return spark.read.schema("watermark date").parquet(_epoch_path(root, epoch_id - 1)).first()[0]


def start_late_sheet_alerts(notices: DataFrame, rows_folder: str, state: str, sink: str,
                            checkpoint: str, tolerance_days: int = 7,
                            available_now: bool = True) -> StreamingQuery:
    """Alert on sheets whose newest payment date lags the stream's payment-date progress.

    A sheet's content date is the largest PaymentDate among its rows that parse; the
    watermark of a sheet is the largest content date of all sheets that arrived
    before it. Each micro-batch takes over the one watermark that the epoch before it left
    in ``state``, orders its own sheets by arrival, and writes an alert for every sheet more
    than ``tolerance_days`` behind. State and alerts are written per epoch, so a replayed
    epoch starts from the same watermark and replaces its own earlier attempt.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        sheets = batch.select("BatchId", "ReceivedAt").dropDuplicates(["BatchId"])
        content = materialize(
            landed(spark, rows_folder, sheets).groupBy("BatchId")
            .agg(F.max(parse_payment_date("PaymentDate")).alias("content_date"))
            .filter(F.col("content_date").isNotNull()).join(sheets, "BatchId"))
        mark = _carried_mark(spark, state, epoch_id)
        lag = F.datediff("watermark_date", "content_date")
        alerts = (with_progress(content, mark)
                  .filter(F.col("watermark_date").isNotNull() & (lag > tolerance_days))
                  .select("BatchId", "content_date", "watermark_date",
                          lag.cast("int").alias("lag_days")))
        _write_epoch(alerts, sink, epoch_id)
        latest = F.greatest(F.max("content_date"), F.lit(mark).cast("date"))
        _write_epoch(content.agg(latest.alias("watermark")), state, epoch_id)

    return _run(notices.writeStream.foreachBatch(handle), checkpoint, available_now)
