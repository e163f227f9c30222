"""Quality jobs: rule verdicts, the gate, failure reports, quarantine and row pointers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.functions.dates import date_status, parse_payment_date, utc_date
from sheetwise.operators import quality as Q
from sheetwise.plans.common import (GATE_SQL, quality, rules_of, sql_parse_date, sql_utc_date,
                                     verdicts)
from sheetwise.session import scratch_path
from sheetwise.sources.tables import Tables


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quality rule's verdict and violation count on every received sheet."""
    return quality(Tables(spark, data_dir)).select(
        "BatchId", "RuleId", "check_name", "column_name", "passed", "violations")


def gate_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each received sheet may be loaded: all its error-severity rules pass.

    The failure report of every failing sheet is logged on the way (see
    :func:`sheetwise.operators.quality.log_failures`).
    """
    report = quality(Tables(spark, data_dir))
    Q.log_failures(report)
    return Q.gate_verdicts(report)


def failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rejected sheet and failing check: which columns failed and which passed."""
    t = Tables(spark, data_dir)
    report = quality(t)
    return Q.failure_report(report, Q.gate_verdicts(report))


def rejected_rows(t: Tables) -> DataFrame:
    """Every row of each failing sheet, with the time it was received.

    The failing sheets, two values each, are sent to where the rows are read, so rows don't move.
    """
    failing = verdicts(t).filter(~F.col("passed")).select("BatchId")
    received = t.sheets.select("BatchId", F.col("ReceivedAt").alias("received_at"))
    return t.rows.join(F.broadcast(received.join(failing, "BatchId", "left_semi")), "BatchId")


def reject_failed_sheets(spark: SparkSession, data_dir: str,
                         quarantine_root: str | None = None) -> DataFrame:
    """Quarantine every row of each failing sheet, one folder per sheet, copies kept.

    The rows are written partitioned by BatchId under ``quarantine_root`` (a new
    folder under the checkpoint folder when not given) and read back.
    """
    t = Tables(spark, data_dir)
    rows = rejected_rows(t)
    root = quarantine_root or scratch_path(spark, "quarantine")
    rows.write.partitionBy("BatchId").parquet(root)
    back = spark.read.schema(rows.schema).parquet(root)
    return back.select("BatchId", *[c for c in t.rows.columns if c != "BatchId"], "received_at")


def row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged rows that break row-level rules, for senders to fix."""
    t = Tables(spark, data_dir)
    return Q.row_violations(t.rows, rules_of(t))


def duplicate_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order numbers repeated within a sheet, with the sheet rows that carry them."""
    rows = Tables(spark, data_dir).rows.filter(F.col("OrderNumber").isNotNull())
    return (rows.groupBy("BatchId", "OrderNumber")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.array_sort(F.collect_set("SheetRow")).alias("sheet_rows"))
            .filter(F.col("occurrences") > 1))


def price_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows whose total is not unit price times quantity, with the difference."""
    rows = Tables(spark, data_dir).rows
    product = F.col("UnitPrice") * F.col("ProductQuantity").cast("decimal(20,0)")
    return rows.filter(Q.price_mismatch()).dropDuplicates(["BatchId", "SheetRow"]).select(
        "BatchId", "SheetRow", "OrderNumber", "UnitPrice", "ProductQuantity", "TotalPrice",
        (F.col("TotalPrice") - product).cast("decimal(38,2)").alias("difference"))


def parse_payment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged row's PaymentDate as a date, with status blank, ok or bad."""
    rows = Tables(spark, data_dir).rows.dropDuplicates(["BatchId", "SheetRow"])
    return rows.select("BatchId", "SheetRow", "PaymentDate",
                       parse_payment_date("PaymentDate").alias("payment_date"),
                       date_status("PaymentDate").alias("status"))


def unloaded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders found only in rejected sheets, never in the star, for follow-up."""
    t = Tables(spark, data_dir)
    gate = verdicts(t)
    rows = (t.rows.filter(F.col("OrderNumber").isNotNull()).select("BatchId", "OrderNumber")
            .join(gate.select("BatchId", "passed"), "BatchId"))
    per_order = (rows.groupBy("OrderNumber", "BatchId").agg(F.first("passed").alias("passed"))
                 .join(t.sheets.select("BatchId", "ReceivedAt"), "BatchId"))
    agg = per_order.groupBy("OrderNumber").agg(
        F.count_if(F.col("passed")).alias("_ok"),
        F.array_sort(F.collect_list("BatchId")).alias("rejected_sheets"),
        F.min("ReceivedAt").alias("first_received"))
    return (agg.filter(F.col("_ok") == 0)
            .join(t.prior_fact.select("OrderNumber"), "OrderNumber", "left_anti")
            .select("OrderNumber", "rejected_sheets", "first_received"))


def rejection_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of arrival: sheets received and rejected, and the checks behind it."""
    t = Tables(spark, data_dir)
    report = quality(t)
    gate = Q.gate_verdicts(report)
    sheets = (t.sheets.select("BatchId", F.trunc(utc_date("ReceivedAt"), "month").alias("month"))
              .join(gate, "BatchId", "left"))
    sizes = t.rows.groupBy("BatchId").agg(F.count(F.lit(1)).alias("_rows"))
    base = (sheets.join(sizes, "BatchId", "left")
            .groupBy("month").agg(
                F.count(F.lit(1)).alias("sheets"),
                F.count_if(~F.col("passed")).cast("bigint").alias("rejected"),
                F.coalesce(F.sum(F.when(~F.col("passed"), F.col("_rows"))), F.lit(0))
                .cast("bigint").alias("rejected_rows")))
    failed_checks = (report.filter(~F.col("passed"))
                     .join(gate.filter(~F.col("passed")).select("BatchId"), "BatchId", "left_semi")
                     .select("BatchId", "check_name").distinct()
                     .join(sheets.select("BatchId", "month"), "BatchId")
                     .groupBy("month", "check_name").agg(F.count(F.lit(1)).alias("n"))
                     .groupBy("month").agg(F.map_from_entries(F.array_sort(F.collect_list(
                         F.struct("check_name", "n")))).alias("failures_by_check")))
    return (base.join(failed_checks, "month", "left")
            .select("month", "sheets", "rejected", "rejected_rows",
                    F.coalesce("failures_by_check",
                               F.create_map().cast("map<string,bigint>"))
                    .alias("failures_by_check")))


def quarantine_folder(root: str, batch_id: int) -> str:
    """Folder holding the quarantined rows of one sheet."""
    return os.path.join(root, f"BatchId={batch_id}")


# ---------------------------------------------------------------- SQL of the results (DuckDB)

_STAGED = ["OrderNumber", "ClientName", "ProductName", "ProductType", "UnitPrice",
           "ProductQuantity", "TotalPrice", "Currency", "DeliveryAddress", "DeliveryCity",
           "DeliveryPostcode", "DeliveryCountry", "DeliveryContactNumber", "PaymentType",
           "PaymentBillingCode", "PaymentDate"]
_TEXT = [c for c in _STAGED if c not in ("UnitPrice", "ProductQuantity", "TotalPrice")]


def _by_column(prefix: str) -> str:
    return "CASE q.ColumnName " + " ".join(
        f"WHEN '{c}' THEN c.{prefix}_{c}" for c in _STAGED) + " ELSE NULL END"


_RULE_COUNTS_SQL = f"""
counts AS (
  SELECT BatchId,
         {", ".join(f"COUNT(*) FILTER (WHERE {c} IS NULL) AS n_{c}" for c in _STAGED)},
         {", ".join(f"COUNT({c}) - COUNT(DISTINCT {c}) AS u_{c}" for c in _STAGED)},
         COUNT(*) FILTER (WHERE PaymentDate IS NOT NULL
                          AND ({sql_parse_date("PaymentDate")}) IS NULL) AS bad_date,
         COUNT(*) FILTER (WHERE UnitPrice * ProductQuantity <> TotalPrice) AS bad_price
  FROM order_rows GROUP BY BatchId),
report AS (
  SELECT s.BatchId, q.RuleId, q.CheckName AS check_name, q.ColumnName AS column_name,
         q.Severity AS severity,
         CAST(COALESCE(CASE q.CheckName
           WHEN 'all_values_unique' THEN {_by_column("u")}
           WHEN 'all_values_nonnull' THEN {_by_column("n")}
           WHEN 'column_is_correct_type' THEN
             CASE WHEN upper(q.ExpectedType) = 'DATE' THEN
                    CASE WHEN q.ColumnName = 'PaymentDate' THEN c.bad_date ELSE 1 END
                  WHEN q.ColumnName IN ({", ".join(f"'{c}'" for c in _TEXT)}) THEN 0
                  ELSE 1 END
           WHEN 'column_is_multiplied_correctly' THEN c.bad_price END, 0) AS BIGINT)
           AS violations
  FROM order_sheets s CROSS JOIN quality_rules q LEFT JOIN counts c USING (BatchId))"""

# Verdict and violation count of every rule on every received sheet.
QUALITY_REPORT_SQL = f"""
WITH {_RULE_COUNTS_SQL.strip()}
SELECT CAST(BatchId AS BIGINT) AS BatchId, CAST(RuleId AS BIGINT) AS RuleId, check_name,
       column_name, violations = 0 AS passed, violations
FROM report"""

# Gate verdict per sheet: failed error-severity rules.
GATE_VERDICTS_SQL = f"""
WITH {_RULE_COUNTS_SQL.strip()}
SELECT CAST(BatchId AS BIGINT) AS BatchId,
       COUNT(*) FILTER (WHERE severity = 'error' AND violations > 0) = 0 AS passed,
       CAST(COUNT(*) FILTER (WHERE severity = 'error' AND violations > 0) AS BIGINT)
         AS failed_rules
FROM report GROUP BY BatchId"""

# Per rejected sheet and failing check: failed and passed columns, summed violations.
FAILURE_REPORT_SQL = f"""
WITH {_RULE_COUNTS_SQL.strip()},
rejected AS (SELECT BatchId FROM report GROUP BY BatchId
             HAVING COUNT(*) FILTER (WHERE severity = 'error' AND violations > 0) > 0)
SELECT CAST(BatchId AS BIGINT) AS BatchId, check_name,
       list_sort(list_distinct(list(column_name) FILTER (WHERE violations > 0)))
         AS failed_columns,
       COALESCE(list_sort(list_distinct(list(column_name) FILTER (WHERE violations = 0))),
                []::VARCHAR[]) AS passed_columns,
       CAST(SUM(violations) FILTER (WHERE violations > 0) AS BIGINT) AS violations
FROM report WHERE BatchId IN (SELECT BatchId FROM rejected)
GROUP BY BatchId, check_name
HAVING COUNT(*) FILTER (WHERE violations > 0) > 0"""

# Every row of every rejected sheet, copies kept, with its sheet's arrival time.
REJECT_FAILED_SHEETS_SQL = f"""
WITH {GATE_SQL.strip()}
SELECT r.*, s.ReceivedAt AS received_at
FROM order_rows r JOIN order_sheets s USING (BatchId)
WHERE r.BatchId IN (SELECT BatchId FROM gate WHERE NOT passed)"""

_ROW_RULES = f"""
rows AS (SELECT DISTINCT * FROM order_rows),
repeated AS (SELECT BatchId, OrderNumber FROM order_rows WHERE OrderNumber IS NOT NULL
             GROUP BY BatchId, OrderNumber HAVING COUNT(*) > 1)"""

# The staged rows breaking row-level rules, one row per (sheet, row, rule).
ROW_VIOLATIONS_SQL = f"""
WITH {_ROW_RULES.strip()}
SELECT DISTINCT CAST(r.BatchId AS BIGINT) AS BatchId, CAST(r.SheetRow AS BIGINT) AS SheetRow,
       CAST(q.RuleId AS BIGINT) AS RuleId, q.CheckName AS check_name,
       q.ColumnName AS column_name, r.OrderNumber
FROM rows r CROSS JOIN quality_rules q
WHERE (q.CheckName = 'all_values_nonnull' AND CASE q.ColumnName
         {" ".join(f"WHEN '{c}' THEN r.{c} IS NULL" for c in _STAGED)} ELSE FALSE END)
   OR (q.CheckName = 'all_values_unique' AND q.ColumnName = 'OrderNumber'
       AND (r.BatchId, r.OrderNumber) IN (SELECT (BatchId, OrderNumber) FROM repeated))
   OR (q.CheckName = 'column_is_correct_type' AND q.ColumnName = 'PaymentDate'
       AND upper(q.ExpectedType) = 'DATE' AND r.PaymentDate IS NOT NULL
       AND ({sql_parse_date("r.PaymentDate")}) IS NULL)
   OR (q.CheckName = 'column_is_multiplied_correctly'
       AND r.UnitPrice * r.ProductQuantity <> r.TotalPrice)"""

# Order numbers repeated within a sheet, with the sheet rows carrying them.
DUPLICATE_ORDER_NUMBERS_SQL = """
SELECT CAST(BatchId AS BIGINT) AS BatchId, OrderNumber, CAST(COUNT(*) AS BIGINT) AS occurrences,
       list_sort(list_distinct(list(CAST(SheetRow AS BIGINT)))) AS sheet_rows
FROM order_rows WHERE OrderNumber IS NOT NULL
GROUP BY BatchId, OrderNumber HAVING COUNT(*) > 1"""

# Rows whose total differs from unit price times quantity, with the exact difference.
PRICE_MISMATCHES_SQL = """
SELECT DISTINCT CAST(BatchId AS BIGINT) AS BatchId, CAST(SheetRow AS BIGINT) AS SheetRow,
       OrderNumber, UnitPrice, ProductQuantity, TotalPrice,
       CAST(TotalPrice - UnitPrice * ProductQuantity AS DECIMAL(38, 2)) AS difference
FROM order_rows WHERE UnitPrice * ProductQuantity <> TotalPrice"""

# PaymentDate of every distinct staged row, parsed, with its status.
PARSE_PAYMENT_DATES_SQL = f"""
SELECT DISTINCT CAST(BatchId AS BIGINT) AS BatchId, CAST(SheetRow AS BIGINT) AS SheetRow,
       PaymentDate, {sql_parse_date("PaymentDate")} AS payment_date,
       CASE WHEN PaymentDate IS NULL THEN 'blank'
            WHEN ({sql_parse_date("PaymentDate")}) IS NOT NULL THEN 'ok' ELSE 'bad' END AS status
FROM order_rows"""

# Orders found only in rejected sheets and not in the stored fact table.
UNLOADED_ORDERS_SQL = f"""
WITH {GATE_SQL.strip()},
occ AS (SELECT DISTINCT r.OrderNumber, r.BatchId, g.passed, g.ReceivedAt
        FROM order_rows r JOIN gate g USING (BatchId) WHERE r.OrderNumber IS NOT NULL)
SELECT OrderNumber, list_sort(list(CAST(BatchId AS BIGINT))) AS rejected_sheets,
       min(ReceivedAt) AS first_received
FROM occ GROUP BY OrderNumber
HAVING bool_and(NOT passed) AND OrderNumber NOT IN (SELECT OrderNumber FROM prior_fact)"""

# Sheets received and rejected per month of arrival, with the failing checks.
REJECTION_RATE_BY_MONTH_SQL = f"""
WITH {_RULE_COUNTS_SQL.strip()},
verdict AS (SELECT BatchId, bool_and(NOT (severity = 'error' AND violations > 0)) AS passed
            FROM report GROUP BY BatchId),
sheet AS (SELECT s.BatchId, date_trunc('month', {sql_utc_date("s.ReceivedAt")}) AS month,
                 v.passed, (SELECT COUNT(*) FROM order_rows r WHERE r.BatchId = s.BatchId) AS n
          FROM order_sheets s JOIN verdict v USING (BatchId)),
checks AS (SELECT month, check_name, COUNT(DISTINCT BatchId) AS k
           FROM report JOIN sheet USING (BatchId)
           WHERE NOT passed AND severity = 'error' AND violations > 0
           GROUP BY month, check_name)
SELECT CAST(s.month AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS sheets,
       CAST(COUNT(*) FILTER (WHERE NOT passed) AS BIGINT) AS rejected,
       CAST(COALESCE(SUM(n) FILTER (WHERE NOT passed), 0) AS BIGINT) AS rejected_rows,
       COALESCE((SELECT map(list(check_name ORDER BY check_name),
                            list(CAST(k AS BIGINT) ORDER BY check_name))
                 FROM checks c WHERE c.month = s.month), MAP()) AS failures_by_check
FROM sheet s GROUP BY s.month"""
