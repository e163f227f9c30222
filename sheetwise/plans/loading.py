"""Load jobs: single-sheet dimension and fact loads, incremental runs and backfills.

Each job takes a SparkSession and the folder holding the input tables. Jobs that load
one sheet take ``batch_id``; when it is omitted they load the earliest received
non-empty sheet that passes the gate (see :func:`choose_sheet`).
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwise.functions.dates import parse_payment_date
from sheetwise.functions.ids import assign_consecutive_ids
from sheetwise.functions.keys import nk
from sheetwise.operators.loads import (expire_deliveries, load_delivery, load_facts, load_payment,
                                       load_product, load_star, named_identities, new_deliveries,
                                       price_change_events, product_sheet_prices, row_versions,
                                       stage_rows, stored_before)
from sheetwise.operators.quality import GateError, evaluate_rules, gate_verdicts, require_pass
from sheetwise.plans.common import (CHOSEN_SHEET_SQL, GATE_SQL, accepted_staged, choose_sheet,
                                     one_sheet, rules_of, sql_nk, sql_parse_date, sql_utc_date,
                                     verdicts)
from sheetwise.session import materialize, scratch_path
from sheetwise.sources.tables import (DELIVERY_COLUMNS, FACT_COLUMNS, PAYMENT_COLUMNS,
                                      PRODUCT_COLUMNS, Tables)
from sheetwise.sources.warehouse import LOG_COUNTS, Warehouse, staged_batch

log = logging.getLogger(__name__)

SHEETS_PER_RUN = 5_000
REPLAY_COLUMNS = ["OrderNumber", "BatchId", "TotalPrice", "Currency", "ProductQuantity"]


def _sheet(t: Tables, batch_id: int | None) -> int | None:
    return choose_sheet(t) if batch_id is None else int(batch_id)


# ------------------------------------------------------------ type 2 delivery

def scd2_expire(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Current delivery rows that one sheet expires by a rename or a move."""
    t = Tables(spark, data_dir)
    staged = one_sheet(t, _sheet(t, batch_id))
    d = expire_deliveries(stored_before(t.prior_delivery, staged), named_identities(staged))
    return d.filter(F.col("_exp").isNotNull()).select("DeliveryId", "ValidTo", "MostRecent",
                                                      "reason")


def scd2_insert(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """New current delivery rows for identities one sheet brings."""
    t = Tables(spark, data_dir)
    d = new_deliveries(t.prior_delivery, named_identities(one_sheet(t, _sheet(t, batch_id))))
    return d.select(*DELIVERY_COLUMNS)


def load_delivery_dimension(spark: SparkSession, data_dir: str, batch_id: int | None = None,
                            out_path: str | None = None) -> DataFrame:
    """Next snapshot of the delivery dimension after one sheet, written as a new folder."""
    t = Tables(spark, data_dir)
    d = load_delivery(t.prior_delivery, one_sheet(t, _sheet(t, batch_id))).select(
        *DELIVERY_COLUMNS)
    path = out_path or scratch_path(spark, "dim_delivery_details")
    d.write.parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------ type 1 product

def scd1_update(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Stored products whose price one sheet overwrites, with old and new price."""
    t = Tables(spark, data_dir)
    prices = product_sheet_prices(one_sheet(t, _sheet(t, batch_id))).select("kname", "price")
    prior = t.prior_product.withColumn("kname", nk("ProductName"))
    change = (F.when(F.col("price") > F.col("UnitPrice"), F.lit("raised"))
              .when(F.col("price") < F.col("UnitPrice"), F.lit("lowered"))
              .otherwise(F.lit("same")))
    return prior.join(prices, "kname").select(
        "ProductId", "ProductName", F.col("UnitPrice").alias("old_price"),
        F.col("price").alias("UnitPrice"), change.alias("change"))


def scd1_insert(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """New products one sheet brings, at their highest price in the sheet."""
    t = Tables(spark, data_dir)
    p = load_product(t.prior_product, one_sheet(t, _sheet(t, batch_id)))
    return p.filter(F.col("_ins").isNotNull()).select(*PRODUCT_COLUMNS)


def load_product_dimension(spark: SparkSession, data_dir: str, batch_id: int | None = None,
                           out_path: str | None = None) -> DataFrame:
    """Next snapshot of the product dimension after one sheet, written as a new folder."""
    t = Tables(spark, data_dir)
    p = load_product(t.prior_product, one_sheet(t, _sheet(t, batch_id))).select(
        *PRODUCT_COLUMNS)
    path = out_path or scratch_path(spark, "dim_product_details")
    p.write.parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------ type 0 payment

def scd0_insert(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Payment rows for billing codes one sheet brings that are not stored yet."""
    t = Tables(spark, data_dir)
    y = load_payment(t.prior_payment, one_sheet(t, _sheet(t, batch_id)))
    return y.filter(F.col("_ins").isNotNull()).select(*PAYMENT_COLUMNS)


# ------------------------------------------------------------ fact and runs

def fact_load(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Fact rows one accepted sheet appends (existing orders are never changed)."""
    t = Tables(spark, data_dir)
    star = load_star(t.prior_delivery, t.prior_product, t.prior_payment, t.prior_fact,
                     one_sheet(t, _sheet(t, batch_id)), only_met=True)
    return star.new_facts.select(*FACT_COLUMNS)


def seed_tables(t: Tables) -> dict[str, DataFrame]:
    """The star as it stood before the received sheets."""
    return {"dim_delivery_details": t.prior_delivery, "dim_product_details": t.prior_product,
            "dim_payment_details": t.prior_payment, "fact_orders": t.prior_fact}


def run_log_records(handled: DataFrame, versions: dict[str, DataFrame]) -> DataFrame:
    """One run-log record per handled sheet: its verdict and what each star table gained."""
    counted = {("dim_delivery_details", "update"): "expired",
               ("dim_delivery_details", "insert"): "new_deliveries",
               ("dim_product_details", "insert"): "new_products",
               ("dim_product_details", "update"): "price_changes",
               ("dim_payment_details", "insert"): "new_payments",
               ("fact_orders", "insert"): "new_orders"}
    out = handled
    for name, df in versions.items():
        columns = {change: c for (table, change), c in counted.items() if table == name}
        out = out.join(df.groupBy("BatchId").agg(
            *[F.count_if(F.col("change") == change).alias(c) for change, c in columns.items()]),
            "BatchId", "left")
    return out.select(*handled.columns, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
                                          for n in LOG_COUNTS])


def write_loaded(warehouse: Warehouse, run_id: str, stored: dict[str, DataFrame],
                 rows: DataFrame, handled: DataFrame) -> None:
    """Load the accepted sheets of ``handled`` into ``stored``; write row versions and the run log.

    ``handled`` has BatchId, ReceivedAt, load_seq, passed and withdrawn of each sheet. Only stored
    rows that a small batch can meet take part (see
    :func:`sheetwise.operators.loads.met_by`).
    """
    accepted = handled.filter("passed")
    staged = stage_rows(rows, accepted)
    # Each loaded table is read by the writes, the fact lookup and the run log; it is kept
    # for the run instead of being recomputed for each of them.
    kept: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return kept[-1]

    try:
        star = load_star(stored["dim_delivery_details"], stored["dim_product_details"],
                         stored["dim_payment_details"], stored["fact_orders"], staged,
                         only_met=True, keep=keep)
        versions = row_versions(star)
        order = F.broadcast(handled.select("BatchId", "load_seq"))
        for name, df in versions.items():
            warehouse.write_versions(run_id, name, df.join(order, "BatchId"))
        warehouse.write_log(run_id, run_log_records(handled, versions))
    finally:
        for df in kept:
            df.unpersist()


def load_run(spark: SparkSession, all_rows: DataFrame, warehouse: Warehouse, sheets: DataFrame,
             rules: list, single_sheet: int | None = None,
             stop_before_commit: bool = False, cache_rows: bool = True) -> str | None:
    """One run: gate ``sheets``, quarantine the rejected ones, load the rest, commit.

    ``all_rows`` holds staging rows of any sheets; the run takes those of ``sheets``
    (BatchId and ReceivedAt of each). The sheets' rows are staged once (PaymentDate
    parsed into ``payment_date``) as a
    temp view dropped on exit, also after an error. All rules are evaluated before
    anything is loaded. With ``single_sheet`` a failing sheet raises ``ValueError``
    after its failure report is logged, and nothing is written. Accepted sheets are
    loaded set-wise in arrival order against the last committed star. Every row that
    one of them adds or changes is written as it left it, so the commit record, written
    last, publishes the star after each of them, or nothing at all.
    ``stop_before_commit`` leaves the run written but invisible, as a crash would.
    ``cache_rows`` is for :func:`sheetwise.sources.warehouse.staged_batch`.
    Returns the run id, or None when there was nothing to do.
    """
    run_seq = warehouse.last_run() + 1
    run_id = warehouse.new_run_id(run_seq)
    sheets = sheets.select("BatchId", "ReceivedAt")
    rows = all_rows.join(F.broadcast(sheets.select("BatchId")), "BatchId", "left_semi")
    if single_sheet is not None:
        rows = all_rows.filter(F.col("BatchId") == single_sheet)
    staged_rows = rows.withColumn("payment_date", parse_payment_date("PaymentDate"))
    with staged_batch(staged_rows, cached=cache_rows) as batch:
        report = evaluate_rules(sheets, batch.drop("payment_date"), rules)
        if single_sheet is not None:
            require_pass(report, single_sheet)
        before = warehouse.last_sheet()
        gate = sheets.join(gate_verdicts(report).select("BatchId", "passed"), "BatchId").withColumn(
            "withdrawn", F.lit(False))
        handled = materialize(assign_consecutive_ids(
            gate, [F.col("ReceivedAt").asc(), F.col("BatchId").asc()], "load_seq", before))
        n_sheets = handled.count()
        if n_sheets == 0:
            return None
        rejected = handled.filter(~F.col("passed")).select("BatchId", F.col("ReceivedAt").alias("received_at"))
        warehouse.write_quarantine(run_id, batch.drop("payment_date").join(F.broadcast(rejected), "BatchId"))
        write_loaded(warehouse, run_id, warehouse.read(), batch, handled)
    if stop_before_commit:
        return run_id
    warehouse.commit(run_id, run_seq, n_sheets, before + 1, before + n_sheets)
    warehouse.merge_if_many()
    return run_id


def ingest_sheet(spark: SparkSession, t: Tables, batch_id: int, warehouse: Warehouse) -> str:
    """One incremental run: gate one sheet and, if it passes, publish the loaded star.

    The warehouse is created from the prior tables when absent. A failing sheet raises
    ``ValueError`` before anything is written, leaving the star unchanged.
    """
    warehouse.create_if_absent(seed_tables(t))
    sheet = t.sheets.filter(F.col("BatchId") == batch_id)
    if sheet.isEmpty():
        raise LookupError(f"no sheet {batch_id} has been received")
    load_run(spark, t.rows, warehouse, sheet, rules_of(t), single_sheet=batch_id)
    return batch_id


def run_ingest(spark: SparkSession, data_dir: str, batch_id: int | None = None,
               warehouse_root: str | None = None) -> DataFrame:
    """Validate and load one sheet into the star, then return the fact table.

    A sheet that fails the gate fails the run; the star, and so the returned fact
    table, is then unchanged.
    """
    t = Tables(spark, data_dir)
    b = _sheet(t, batch_id)
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "star"))
    try:
        if b is not None:
            ingest_sheet(spark, t, b, wh)
    except GateError as err:
        log.error("run for sheet %s failed: %s", b, err)
    wh.create_if_absent(seed_tables(t))
    return wh.read()["fact_orders"]


def laid_out_by_run(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Staging rows written anew with a folder for each ``run``, so that a run reads its own only.

    ``runs`` gives the run of each BatchId; rows of other sheets are left out. It is sent to
    where the rows are read, and each task writes what it has of every run, so rows don't move.
    """
    path = scratch_path(rows.sparkSession, "rows-by-run")
    rows.join(F.broadcast(runs), "BatchId").write.partitionBy("run").parquet(path)
    run = T.StructField("run", T.LongType())
    return rows.sparkSession.read.schema(T.StructType([*rows.schema.fields, run])).parquet(path)


def backfill(spark: SparkSession, t: Tables, warehouse: Warehouse,
             sheets_per_run: int = SHEETS_PER_RUN, max_runs: int | None = None,
             stop_before_commit: bool = False) -> int:
    """Load every received sheet not yet handled, in arrival order; returns runs committed.

    Sheets already in the run log of a committed run are skipped, so after a stop at
    any point, even mid-write, calling this again continues after the last committed
    sheet and ends in the same star as an uninterrupted backfill. Sheets go in runs of
    ``sheets_per_run``, which bounds what a run caches; each run gates,
    quarantines, loads and commits as :func:`load_run` describes. ``max_runs`` stops
    after that many runs, and ``stop_before_commit`` leaves the last of them
    uncommitted, which is how a stop is rehearsed.
    """
    warehouse.create_if_absent(seed_tables(t))
    rules = rules_of(t)
    pending = t.sheets.select("BatchId", "ReceivedAt").join(
        warehouse.handled_sheets(), "BatchId", "left_anti")
    seq = materialize(assign_consecutive_ids(
        pending, [F.col("ReceivedAt").asc(), F.col("BatchId").asc()], "pos", 0))
    n = seq.count()
    if n == 0:
        return 0
    size = max(1, int(sheets_per_run))
    runs = (n + size - 1) // size
    if max_runs is not None:
        runs = min(runs, max_runs)
    run = F.floor((F.col("pos") - 1) / size)
    rows = t.rows if size >= n else laid_out_by_run(
        t.rows, seq.filter(run < runs).select("BatchId", run.alias("run")))
    for i in range(runs):
        last = i == runs - 1
        own = rows if size >= n else rows.filter(F.col("run") == i).drop("run")
        load_run(spark, own, warehouse, seq.filter(run == i), rules,
                 stop_before_commit=stop_before_commit and last, cache_rows=False)
    return runs - (1 if stop_before_commit else 0)


def replay(t: Tables):
    """The whole backfill, set-wise and unpublished: every accepted sheet in arrival order."""
    gate = materialize(verdicts(t))  # every branch of the load reads it
    staged = accepted_staged(t, gate)
    return gate, load_star(t.prior_delivery, t.prior_product, t.prior_payment, t.prior_fact,
                           staged)


def replay_all_batches(spark: SparkSession, data_dir: str,
                       warehouse_root: str | None = None) -> DataFrame:
    """Backfill every sheet into a new star; report which sheet first loaded each order.

    Rejected sheets are quarantined, the star is committed after the run and every
    sheet's outcome is in the run log (see :func:`backfill`).
    """
    t = Tables(spark, data_dir)
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "star"))
    backfill(spark, t, wh)
    return wh.fact_lineage().select(*REPLAY_COLUMNS)


def resume_after_stop(spark: SparkSession, data_dir: str, runs_before_stop: int = 2,
                      sheets_per_run: int | None = None,
                      warehouse_root: str | None = None) -> DataFrame:
    """A backfill stopped twice, once between runs and once mid-write, then resumed.

    The sheets go in runs of ``sheets_per_run`` (a quarter of them when None). The
    first attempt stops after ``runs_before_stop`` committed runs; the second writes a
    run and stops before committing it; the third finishes. The result is the final
    fact table with the sheet that loaded each order, as an uninterrupted replay gives.
    """
    t = Tables(spark, data_dir)
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "star"))
    if sheets_per_run is None:
        sheets_per_run = max(1, (t.sheets.count() + 3) // 4)
    backfill(spark, t, wh, sheets_per_run, max_runs=runs_before_stop)
    backfill(spark, t, wh, sheets_per_run, max_runs=1, stop_before_commit=True)
    backfill(spark, t, wh, sheets_per_run)
    return wh.fact_lineage().select(*REPLAY_COLUMNS)


def replay_delivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery dimension after every accepted sheet, in arrival order."""
    t = Tables(spark, data_dir)
    gate = materialize(verdicts(t))  # every branch of the load reads it
    return load_delivery(t.prior_delivery, accepted_staged(t, gate)).select(*DELIVERY_COLUMNS)


def replay_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension after every accepted sheet, in arrival order."""
    t = Tables(spark, data_dir)
    gate = materialize(verdicts(t))  # every branch of the load reads it
    return load_product(t.prior_product, accepted_staged(t, gate)).select(*PRODUCT_COLUMNS)


def replay_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment dimension after every accepted sheet, in arrival order."""
    t = Tables(spark, data_dir)
    gate = materialize(verdicts(t))  # every branch of the load reads it
    return load_payment(t.prior_payment, accepted_staged(t, gate)).select(*PAYMENT_COLUMNS)


def load_summary_per_sheet(spark: SparkSession, data_dir: str,
                           warehouse_root: str | None = None) -> DataFrame:
    """Run log of a backfill: per sheet, its verdict and what each star table gained.

    The backfill writes one run-log record per sheet with the run that handles it; the report
    is that log read back.
    """
    t = Tables(spark, data_dir)
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "star"))
    backfill(spark, t, wh)
    return wh.run_log().select("BatchId", "load_seq", "passed", *LOG_COUNTS)


def price_changes(t: Tables, gate: DataFrame | None = None) -> DataFrame:
    """Price history of every product over the accepted sheets, in arrival order."""
    gate = gate if gate is not None else verdicts(t)
    return price_change_events(t.prior_product, accepted_staged(t, gate))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price change that the type 1 product dimension overwrites."""
    return price_changes(Tables(spark, data_dir))


def product_price_as_of(spark: SparkSession, data_dir: str, on: str = "2024-12-31") -> DataFrame:
    """The price of every product as the product dimension held it at the end of a day.

    The type 1 dimension keeps only the latest price; with the price history the price
    in force after all accepted sheets received up to ``on`` (UTC day) is recovered,
    with the sheet that set it (null BatchId and valid_from for a stored price that no
    sheet changed). Products first priced after ``on`` are absent.
    """
    t = Tables(spark, data_dir)
    received = t.sheets.select("BatchId", "ReceivedAt")
    day = F.to_date(F.lit(on))
    changes = (price_changes(t).join(received, "BatchId")
               .filter(F.col("valid_from") <= day)
               .select("product_key", "BatchId", "ReceivedAt", "valid_from", "unit_price"))
    stored = (t.prior_product.withColumn("product_key", nk("ProductName"))
              .groupBy("product_key").agg(F.min_by("UnitPrice", "ProductId").alias("unit_price"))
              .select("product_key", F.lit(None).cast("bigint").alias("BatchId"),
                      F.lit(None).cast("timestamp").alias("ReceivedAt"),
                      F.lit(None).cast("date").alias("valid_from"), "unit_price"))
    latest = F.max(F.struct(F.col("ReceivedAt").alias("at"), "BatchId", "valid_from",
                            "unit_price"))
    return (changes.unionByName(stored).groupBy("product_key").agg(latest.alias("p"))
            .select("product_key", F.col("p.unit_price").alias("unit_price"),
                    F.col("p.BatchId").alias("BatchId"), F.col("p.valid_from").alias("valid_from")))


# ---------------------------------------------------------------- SQL of the results (DuckDB)
# Single-sheet loads use the sheet ``b`` that a job picks when none is named: the
# earliest received non-empty sheet that passes the gate.

_B_IDS = f"""
ids AS (SELECT {sql_nk("DeliveryAddress")} AS ka, {sql_nk("DeliveryPostcode")} AS kp,
               {sql_nk("ClientName")} AS kn, * FROM b
        WHERE ClientName IS NOT NULL AND DeliveryAddress IS NOT NULL
          AND DeliveryPostcode IS NOT NULL),
prior_ids AS (SELECT {sql_nk("DeliveryAddress")} AS ka, {sql_nk("DeliveryPostcode")} AS kp,
                     {sql_nk("ClientName")} AS kn, * FROM prior_delivery),
expiry AS (
  SELECT d.DeliveryId,
         EXISTS (SELECT 1 FROM ids s WHERE s.ka = d.ka AND s.kp = d.kp AND s.kn <> d.kn) AS ren,
         EXISTS (SELECT 1 FROM ids s WHERE s.kn = d.kn AND s.ka <> d.ka AND s.kp <> d.kp) AS mov
  FROM prior_ids d WHERE d.MostRecent = 1),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY ka, kp, kn ORDER BY OrderNumber, SheetRow, ClientName,
              DeliveryAddress, DeliveryPostcode, DeliveryCity, DeliveryCountry,
              DeliveryContactNumber) AS k FROM ids),
inserted AS (
  SELECT (SELECT COALESCE(max(DeliveryId), 0) FROM prior_delivery)
           + row_number() OVER (ORDER BY ka, kp, kn) AS DeliveryId,
         ClientName, DeliveryAddress, DeliveryPostcode, DeliveryCity, DeliveryCountry,
         DeliveryContactNumber, (SELECT as_of FROM chosen) AS ValidFrom,
         CAST(NULL AS DATE) AS ValidTo, 1 AS MostRecent, ka, kp, kn
  FROM firsts f WHERE k = 1 AND NOT EXISTS (
    SELECT 1 FROM prior_ids p WHERE p.ka = f.ka AND p.kp = f.kp AND p.kn = f.kn)),
delivery_after AS (
  SELECT d.DeliveryId, d.ClientName, d.DeliveryAddress, d.DeliveryPostcode, d.DeliveryCity,
         d.DeliveryCountry, d.DeliveryContactNumber, d.ValidFrom,
         CASE WHEN e.ren OR e.mov THEN (SELECT as_of FROM chosen) ELSE d.ValidTo END AS ValidTo,
         CASE WHEN e.ren OR e.mov THEN 0 ELSE d.MostRecent END AS MostRecent, d.ka, d.kp, d.kn
  FROM prior_ids d LEFT JOIN expiry e USING (DeliveryId)
  UNION ALL SELECT * FROM inserted)"""

_DELIVERY_OUT = """CAST(DeliveryId AS BIGINT) AS DeliveryId, ClientName, DeliveryAddress,
       DeliveryPostcode, DeliveryCity, DeliveryCountry, DeliveryContactNumber, ValidFrom,
       ValidTo, CAST(MostRecent AS INTEGER) AS MostRecent"""

# Current delivery rows that sheet b expires by a rename or a move.
SCD2_EXPIRE_SQL = f"""
WITH {CHOSEN_SHEET_SQL.strip()}, {_B_IDS.strip()}
SELECT CAST(DeliveryId AS BIGINT) AS DeliveryId, (SELECT as_of FROM chosen) AS ValidTo,
       0 AS MostRecent,
       CASE WHEN ren AND mov THEN 'both' WHEN ren THEN 'rename' ELSE 'move' END AS reason
FROM expiry WHERE ren OR mov"""

# New current delivery rows for the identities sheet b brings.
SCD2_INSERT_SQL = f"""
WITH {CHOSEN_SHEET_SQL.strip()}, {_B_IDS.strip()}
SELECT {_DELIVERY_OUT} FROM inserted"""

# The delivery dimension after loading sheet b.
LOAD_DELIVERY_DIMENSION_SQL = f"""
WITH {CHOSEN_SHEET_SQL.strip()}, {_B_IDS.strip()}
SELECT {_DELIVERY_OUT} FROM delivery_after"""

_B_PRODUCTS = f"""
bp AS (SELECT {sql_nk("ProductName")} AS kname, * FROM b
       WHERE ProductName IS NOT NULL AND UnitPrice IS NOT NULL),
prices AS (SELECT kname, max(UnitPrice) AS price FROM bp GROUP BY kname),
prior_p AS (SELECT {sql_nk("ProductName")} AS kname, * FROM prior_product),
new_p AS (
  SELECT (SELECT COALESCE(max(ProductId), 0) FROM prior_product)
           + row_number() OVER (ORDER BY kname) AS ProductId,
         ProductName, ProductType, UnitPrice, kname
  FROM (SELECT *, row_number() OVER (PARTITION BY kname ORDER BY UnitPrice DESC, OrderNumber,
                    ProductName, ProductType) AS k FROM bp) x
  WHERE k = 1 AND kname NOT IN (SELECT kname FROM prior_p)),
product_after AS (
  SELECT p.ProductId, p.ProductName, p.ProductType, COALESCE(n.price, p.UnitPrice) AS UnitPrice,
         p.kname
  FROM prior_p p LEFT JOIN prices n USING (kname)
  UNION ALL SELECT * FROM new_p)"""

# Stored products whose price sheet b overwrites, with the old and the new price.
SCD1_UPDATE_SQL = f"""
WITH {CHOSEN_SHEET_SQL.strip()}, {_B_PRODUCTS.strip()}
SELECT CAST(p.ProductId AS BIGINT) AS ProductId, p.ProductName, p.UnitPrice AS old_price,
       n.price AS UnitPrice,
       CASE WHEN n.price > p.UnitPrice THEN 'raised' WHEN n.price < p.UnitPrice THEN 'lowered'
            ELSE 'same' END AS change
FROM prior_p p JOIN prices n USING (kname)"""

# New products sheet b brings, at their highest price in the sheet.
SCD1_INSERT_SQL = f"""
WITH {CHOSEN_SHEET_SQL.strip()}, {_B_PRODUCTS.strip()}
SELECT CAST(ProductId AS BIGINT) AS ProductId, ProductName, ProductType, UnitPrice FROM new_p"""

# The product dimension after loading sheet b.
LOAD_PRODUCT_DIMENSION_SQL = f"""
WITH {CHOSEN_SHEET_SQL.strip()}, {_B_PRODUCTS.strip()}
SELECT CAST(ProductId AS BIGINT) AS ProductId, ProductName, ProductType, UnitPrice
FROM product_after"""

_B_PAYMENTS = f"""
groups AS (
  SELECT kc, kt, pdate, PaymentBillingCode AS raw_code, PaymentType AS raw_type
  FROM (SELECT *, row_number() OVER (PARTITION BY kc, kt, pdate
                    ORDER BY OrderNumber, PaymentBillingCode, PaymentType) AS g
        FROM (SELECT *, {sql_nk("PaymentBillingCode")} AS kc, {sql_nk("PaymentType")} AS kt,
                     {sql_parse_date("PaymentDate")} AS pdate FROM b
              WHERE PaymentBillingCode IS NOT NULL) x) y
  WHERE g = 1),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY raw_code ORDER BY kc, kt, pdate) AS k FROM groups
  WHERE raw_code NOT IN (SELECT PaymentBillingCode FROM prior_payment)),
new_y AS (
  SELECT (SELECT COALESCE(max(PaymentId), 0) FROM prior_payment)
           + row_number() OVER (ORDER BY kc, kt, pdate) AS PaymentId,
         raw_code AS PaymentBillingCode, raw_type AS PaymentType, pdate AS PaymentDate, kc
  FROM kept WHERE k = 1),
payment_after AS (
  SELECT PaymentId, PaymentBillingCode, PaymentType, PaymentDate,
         {sql_nk("PaymentBillingCode")} AS kc FROM prior_payment
  UNION ALL SELECT * FROM new_y)"""

# Payment rows for billing codes sheet b brings that are not stored yet.
SCD0_INSERT_SQL = f"""
WITH {CHOSEN_SHEET_SQL.strip()}, {_B_PAYMENTS.strip()}
SELECT CAST(PaymentId AS BIGINT) AS PaymentId, PaymentBillingCode, PaymentType, PaymentDate
FROM new_y"""

_B_FACTS = f"""
{_B_IDS.strip()}, {_B_PRODUCTS.strip()}, {_B_PAYMENTS.strip()},
loadable AS (
  SELECT s.OrderNumber, d.DeliveryId, p.ProductId, y.PaymentId, s.TotalPrice, s.Currency,
         s.ProductQuantity, s.SheetRow
  FROM ids s
  JOIN (SELECT ka, kp, kn, min(DeliveryId) AS DeliveryId FROM delivery_after
        GROUP BY ka, kp, kn) d ON d.ka = s.ka AND d.kp = s.kp AND d.kn = s.kn
  JOIN (SELECT kname, min(ProductId) AS ProductId FROM product_after GROUP BY kname) p
    ON p.kname = {sql_nk("s.ProductName")}
  JOIN (SELECT kc, min(PaymentId) AS PaymentId FROM payment_after GROUP BY kc) y
    ON y.kc = {sql_nk("s.PaymentBillingCode")}
  WHERE s.OrderNumber IS NOT NULL
    AND s.OrderNumber NOT IN (SELECT OrderNumber FROM prior_fact)),
new_facts AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY OrderNumber ORDER BY SheetRow) AS k
    FROM loadable) x WHERE k = 1)"""

_FACT_OUT = """OrderNumber, CAST(DeliveryId AS BIGINT) AS DeliveryId,
       CAST(ProductId AS BIGINT) AS ProductId, CAST(PaymentId AS BIGINT) AS PaymentId,
       TotalPrice, Currency, CAST(ProductQuantity AS BIGINT) AS ProductQuantity"""

# Fact rows sheet b appends.
FACT_LOAD_SQL = f"""
WITH {CHOSEN_SHEET_SQL.strip()}, {_B_FACTS.strip()}
SELECT {_FACT_OUT} FROM new_facts"""

# The fact table after one incremental run of sheet b (unchanged when b fails the gate).
RUN_INGEST_SQL = f"""
WITH {CHOSEN_SHEET_SQL.strip()}, {_B_FACTS.strip()}
SELECT {_FACT_OUT} FROM new_facts WHERE (SELECT passed FROM chosen)
UNION ALL SELECT {_FACT_OUT} FROM prior_fact"""

# Price of every product in force at the end of 2024-12-31, with the sheet that set it.
PRODUCT_PRICE_AS_OF_SQL = f"""
WITH {GATE_SQL.strip()},
sp AS (SELECT {sql_nk("r.ProductName")} AS k, r.BatchId, g.ReceivedAt, max(r.UnitPrice) AS price
       FROM order_rows r JOIN gate g USING (BatchId)
       WHERE g.passed AND r.ProductName IS NOT NULL AND r.UnitPrice IS NOT NULL
       GROUP BY 1, 2, 3),
start AS (SELECT {sql_nk("ProductName")} AS k, arg_min(UnitPrice, ProductId) AS price
          FROM prior_product GROUP BY 1),
seq AS (SELECT k, BatchId, ReceivedAt, price FROM sp
        UNION ALL SELECT k, NULL, NULL, price FROM start),
lagged AS (SELECT *, lag(price) OVER (PARTITION BY k ORDER BY ReceivedAt NULLS FIRST,
                                      BatchId NULLS FIRST) AS prev FROM seq),
changes AS (SELECT * FROM lagged WHERE ReceivedAt IS NULL OR prev IS NULL OR price <> prev),
in_force AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY ReceivedAt DESC NULLS LAST,
                                          BatchId DESC NULLS LAST) AS n
             FROM changes
             WHERE ReceivedAt IS NULL OR {sql_utc_date("ReceivedAt")} <= DATE '2024-12-31')
SELECT k AS product_key, price AS unit_price, CAST(BatchId AS BIGINT) AS BatchId,
       {sql_utc_date("ReceivedAt")} AS valid_from
FROM in_force WHERE n = 1"""
