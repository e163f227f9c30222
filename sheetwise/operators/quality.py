"""Declarative data-quality rules, evaluated per sheet in one scan, and the load gate.

A rule names a check and a column. Checks:

* ``all_values_unique`` -- non-null values minus distinct non-null values (nulls never repeat);
* ``all_values_nonnull`` -- null cells;
* ``column_is_correct_type`` -- 0 for a column of the expected type; for an expected
  ``DATE`` held as text, the non-null values that do not parse; 1 when the column is
  missing or declared with another type;
* ``column_is_multiplied_correctly`` -- rows whose UnitPrice x ProductQuantity differs from
  TotalPrice, compared exactly as decimals, rows with a null operand excluded.

All counters except uniqueness come from one grouped aggregate with map-side partial
aggregation, so a huge sheet never has to sit in one task. Uniqueness needs a per-value
count, done as a two-level aggregate keyed on (sheet, value) first.
"""

from __future__ import annotations

import logging
import sys
from dataclasses import dataclass
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwise.functions.dates import parse_payment_date

log = logging.getLogger(__name__)

UNIQUE = "all_values_unique"
NONNULL = "all_values_nonnull"
TYPE = "column_is_correct_type"
MULTIPLIED = "column_is_multiplied_correctly"
KNOWN_CHECKS = (UNIQUE, NONNULL, TYPE, MULTIPLIED)

GATE_ERROR = "Data quality check failed!"

# Column types that an expected type other than DATE allows.
COLUMN_TYPES = {
    "TEXT": T.StringType,
    "INTEGER": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    "DECIMAL": T.DecimalType,
    "REAL": (T.FloatType, T.DoubleType),
    "BOOLEAN": T.BooleanType,
}


class GateError(ValueError):
    """A sheet failed its quality rules."""

# Failure reports are logged on the executors, which then need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Rule:
    rule_id: int
    check_name: str
    column_name: str
    expected_type: str | None
    severity: str


def collect_rules(rules: DataFrame) -> list[Rule]:
    """Bring the rule table, which is configuration, to the driver."""
    rows = rules.collect()
    out = []
    for r in sorted(rows, key=lambda r: r["RuleId"]):
        if r["CheckName"] not in KNOWN_CHECKS:
            raise ValueError(f"unknown quality check {r['CheckName']!r}")
        out.append(Rule(int(r["RuleId"]), r["CheckName"], r["ColumnName"],
                        r["ExpectedType"], r["Severity"]))
    return out


def _metric(rule: Rule) -> str:
    return f"_m{rule.rule_id}"


def _type_violation(rule: Rule, schema: T.StructType) -> Column | int:
    fields = {f.name: f.dataType for f in schema.fields}
    dtype = fields.get(rule.column_name)
    expected = (rule.expected_type or "TEXT").upper()
    if dtype is None:
        return 1
    if expected == "DATE":
        if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            return 0
        if isinstance(dtype, T.StringType):
            c = F.col(rule.column_name)
            return F.count_if(c.isNotNull() & parse_payment_date(c).isNull())
        return 1
    kind = expected.split("(")[0].strip()
    if kind not in COLUMN_TYPES:
        raise ValueError(f"unknown expected type {rule.expected_type!r}")
    return 0 if isinstance(dtype, COLUMN_TYPES[kind]) else 1


def price_mismatch(unit: str = "UnitPrice", qty: str = "ProductQuantity",
                   total: str = "TotalPrice") -> Column:
    """True when all three operands are present and unit x quantity != total, exactly."""
    u, q, t = F.col(unit), F.col(qty), F.col(total)
    product = u * q.cast(T.DecimalType(20, 0))
    return u.isNotNull() & q.isNotNull() & t.isNotNull() & (product != t)


def sheet_metrics(rows: DataFrame, rules: list[Rule], sheet_col: str = "BatchId") -> DataFrame:
    """One row per sheet present in ``rows`` with one violation counter per rule."""
    schema = rows.schema
    present = set(rows.columns)
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    literal: dict[str, int] = {}
    unique_cols: dict[str, list[Rule]] = {}
    for rule in rules:
        name = _metric(rule)
        if rule.check_name == NONNULL:
            if rule.column_name in present:
                aggs.append(F.count_if(F.col(rule.column_name).isNull()).alias(name))
            else:
                aggs.append(F.count(F.lit(1)).alias(name))
        elif rule.check_name == TYPE:
            v = _type_violation(rule, schema)
            if isinstance(v, int):
                literal[name] = v
            else:
                aggs.append(v.alias(name))
        elif rule.check_name == MULTIPLIED:
            if {"UnitPrice", "ProductQuantity", "TotalPrice"} <= present:
                aggs.append(F.count_if(price_mismatch()).alias(name))
            else:
                literal[name] = 1
        elif rule.check_name == UNIQUE:
            if rule.column_name in present:
                unique_cols.setdefault(rule.column_name, []).append(rule)
            else:
                literal[name] = 1
    metrics = rows.groupBy(sheet_col).agg(*aggs)
    for column, col_rules in unique_cols.items():
        per_value = (rows.filter(F.col(column).isNotNull())
                     .groupBy(sheet_col, column).agg(F.count(F.lit(1)).alias("_c")))
        repeats = per_value.groupBy(sheet_col).agg(F.sum(F.col("_c") - 1).alias("_rep"))
        metrics = metrics.join(repeats, sheet_col, "left")
        for rule in col_rules:
            metrics = metrics.withColumn(_metric(rule), F.coalesce(F.col("_rep"), F.lit(0)))
        metrics = metrics.drop("_rep")
    for name, value in literal.items():
        metrics = metrics.withColumn(name, F.lit(value).cast("bigint"))
    return metrics


def evaluate_rules(sheets: DataFrame, rows: DataFrame, rules: list[Rule],
                   sheet_col: str = "BatchId") -> DataFrame:
    """Verdict of every rule on every sheet of ``sheets``, empty sheets included.

    Columns: BatchId, RuleId, check_name, column_name, severity, passed, violations.
    The sheet x rule rows come from exploding a per-sheet array built from the rule
    list, not from a cross join.
    """
    if not rules:
        return sheets.select(sheet_col).limit(0).selectExpr(
            sheet_col, "0L RuleId", "'' check_name", "'' column_name", "'' severity", "true passed",
            "0L violations")
    metrics = sheet_metrics(rows, rules, sheet_col)
    joined = sheets.select(sheet_col).join(metrics, sheet_col, "left")
    empty_literal = {}
    for rule in rules:
        # An empty sheet still fails a rule that is violated by its schema alone.
        if rule.check_name == TYPE:
            v = _type_violation(rule, rows.schema)
            empty_literal[_metric(rule)] = v if isinstance(v, int) else 0
        elif rule.check_name in (UNIQUE, MULTIPLIED):
            present = set(rows.columns)
            needed = ({rule.column_name} if rule.check_name == UNIQUE
                      else {"UnitPrice", "ProductQuantity", "TotalPrice"})
            empty_literal[_metric(rule)] = 0 if needed <= present else 1
        else:
            empty_literal[_metric(rule)] = 0
    entries = [
        F.struct(
            F.lit(rule.rule_id).cast("bigint").alias("RuleId"),
            F.lit(rule.check_name).alias("check_name"),
            F.lit(rule.column_name).alias("column_name"),
            F.lit(rule.severity).alias("severity"),
            F.coalesce(F.col(_metric(rule)), F.lit(empty_literal[_metric(rule)]))
            .cast("bigint").alias("violations"),
        )
        for rule in rules
    ]
    return (
        joined.select(sheet_col, F.inline(F.array(*entries)))
        .withColumn("passed", F.col("violations") == 0)
        .select(sheet_col, "RuleId", "check_name", "column_name", "severity", "passed",
                "violations")
    )


def gate_verdicts(report: DataFrame, sheet_col: str = "BatchId") -> DataFrame:
    """Per sheet: the number of failed error-severity rules, and whether it may load."""
    failed = F.count_if((F.col("severity") == "error") & ~F.col("passed"))
    return (
        report.groupBy(sheet_col).agg(failed.cast("bigint").alias("failed_rules"))
        .select(sheet_col, (F.col("failed_rules") == 0).alias("passed"), "failed_rules")
    )


def _sorted_set(c: Column) -> Column:
    return F.array_sort(F.array_distinct(F.collect_list(c)))


def failure_report(report: DataFrame, verdicts: DataFrame,
                   sheet_col: str = "BatchId") -> DataFrame:
    """Per failing sheet and check with a failed rule: failed and passed columns."""
    failing = verdicts.filter(~F.col("passed")).select(sheet_col)
    return (
        report.join(failing, sheet_col, "left_semi")
        .groupBy(sheet_col, "check_name")
        .agg(
            _sorted_set(F.when(~F.col("passed"), F.col("column_name"))).alias("failed_columns"),
            _sorted_set(F.when(F.col("passed"), F.col("column_name"))).alias("passed_columns"),
            F.sum(F.when(~F.col("passed"), F.col("violations"))).cast("bigint")
            .alias("violations"),
        )
        .filter(F.size("failed_columns") > 0)
    )


def render_failure_report(report_rows: list) -> str:
    """Text form of the failure report rows of one sheet, for the log."""
    lines = []
    for r in sorted(report_rows, key=lambda r: r["check_name"]):
        lines.append(f"{r['check_name']}: failed {list(r['failed_columns'])}, "
                     f"passed {list(r['passed_columns'])}")
    return "\n".join(lines)


def _log_failure_partition(rows) -> None:
    by_sheet: dict = {}
    for r in rows:
        by_sheet.setdefault(r[0], []).append(r)
    for sheet, sheet_rows in by_sheet.items():
        logging.getLogger(__name__).error("sheet %s failed its quality rules:\n%s", sheet,
                                          render_failure_report(sheet_rows))


def log_failures(report: DataFrame, sheet_col: str = "BatchId") -> None:
    """Log the failure report of every failing sheet where it is computed.

    The report rows are grouped by sheet on the executors and each sheet's report is
    logged there, so the number of failing sheets never matters to the driver.
    """
    failures = failure_report(report, gate_verdicts(report, sheet_col), sheet_col)
    (failures.repartition(sheet_col).sortWithinPartitions(sheet_col, "check_name")
     .foreachPartition(_log_failure_partition))


def require_pass(report: DataFrame, batch_id: int, sheet_col: str = "BatchId") -> None:
    """Raise :class:`GateError` when the sheet fails the gate, after logging its failures."""
    one = report.filter(F.col(sheet_col) == batch_id)
    verdict = gate_verdicts(one, sheet_col).first()
    if verdict is not None and not verdict["passed"]:
        details = failure_report(one, gate_verdicts(one, sheet_col), sheet_col).collect()
        log.error("sheet %s failed its quality rules:\n%s", batch_id,
                  render_failure_report(details))
        raise GateError(GATE_ERROR)


def row_violations(rows: DataFrame, rules: list[Rule], sheet_col: str = "BatchId",
                   row_col: str = "SheetRow") -> DataFrame:
    """The staged rows that break row-level rules, one row per (sheet, row, rule).

    One pass over the rows: each row gets the array of rules it breaks, which is
    exploded. Uniqueness needs the per-sheet count of each value (an aggregate keyed on
    (sheet, value), so a hot sheet is still spread by value). Its rows are found apart, so
    that only their keys and the value move, not whole rows.
    """
    present = set(rows.columns)
    out = [sheet_col, row_col, "RuleId", "check_name", "column_name", "OrderNumber"]
    found: list[DataFrame] = []
    hits: list[Column] = []

    def hit(rule: Rule, cond: Column) -> Column:
        return F.when(cond, F.struct(
            F.lit(rule.rule_id).cast("bigint").alias("RuleId"),
            F.lit(rule.check_name).alias("check_name"),
            F.lit(rule.column_name).alias("column_name")))

    for rule in rules:
        if rule.check_name == NONNULL and rule.column_name in present:
            hits.append(hit(rule, F.col(rule.column_name).isNull()))
        elif (rule.check_name == TYPE and (rule.expected_type or "").upper() == "DATE"
              and rule.column_name in present
              and isinstance(rows.schema[rule.column_name].dataType, T.StringType)):
            c = F.col(rule.column_name)
            hits.append(hit(rule, c.isNotNull() & parse_payment_date(c).isNull()))
        elif rule.check_name == MULTIPLIED and {"UnitPrice", "ProductQuantity",
                                                  "TotalPrice"} <= present:
            hits.append(hit(rule, price_mismatch()))
        elif rule.check_name == UNIQUE and rule.column_name in present:
            values = rows.select(sheet_col, row_col, "OrderNumber", F.col(rule.column_name).alias("_v")).filter(
                F.col("_v").isNotNull())
            repeated = values.groupBy(sheet_col, "_v").agg(F.count(F.lit(1)).alias("_c")).filter("_c > 1")
            found.append(values.join(repeated, [sheet_col, "_v"], "left_semi")
                         .withColumns({"RuleId": F.lit(rule.rule_id).cast("bigint"),
                                       "check_name": F.lit(rule.check_name),
                                       "column_name": F.lit(rule.column_name)}).select(*out))
    if not hits and not found:
        return (rows.limit(0).select(sheet_col, row_col)
                .withColumn("RuleId", F.lit(None).cast("bigint")))
    if hits:
        broken = F.filter(F.array(*hits), lambda x: x.isNotNull())
        found.append(rows.select(sheet_col, row_col, "OrderNumber", F.explode(broken).alias("v"))
                     .select(sheet_col, row_col, "v.RuleId", "v.check_name", "v.column_name", "OrderNumber"))
    return reduce(DataFrame.unionByName, found).dropDuplicates([sheet_col, row_col, "RuleId"])
