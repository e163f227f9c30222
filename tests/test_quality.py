"""Quality rules, the gate and the row-level reports on small made-up sheets."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwise.functions.dates import parse_payment_date
from sheetwise.operators import quality as Q
from sheetwise.plans import checks
from sheetwise.sources.tables import Tables
from tests.builders import BASE, order_row, sheet, standard_rules, write_tables

D = Decimal


def _rules(severity="error"):
    return [Q.Rule(*r) for r in standard_rules(severity)]


def _report(spark, folder, rules=None):
    t = Tables(spark, folder)
    return Q.evaluate_rules(t.sheets, t.rows, rules or _rules())


def test_clean_sheet_passes_every_rule(spark, workdir):
    folder = write_tables(spark, workdir, [sheet(1, "2024-01-01", BASE)])
    rep = _report(spark, folder)
    assert rep.count() == 27 and rep.filter(~F.col("passed")).count() == 0
    (v,) = Q.gate_verdicts(rep).collect()
    assert v.passed and v.failed_rules == 0


def test_unique_counts_repeats_not_nulls(spark, workdir):
    rows = [order_row("A-1", "X", "1 Road", "P", "Harp", 1, 1, "C"),
            order_row("A-1", "X", "1 Road", "P", "Harp", 1, 1, "C"),
            order_row(None, "X", "1 Road", "P", "Harp", 1, 1, "C"),
            order_row(None, "X", "1 Road", "P", "Harp", 1, 1, "C")]
    folder = write_tables(spark, workdir, [sheet(1, "2024-01-01", rows)])
    rep = {r.column_name + r.check_name: r for r in _report(spark, folder).collect()}
    assert rep["OrderNumberall_values_unique"].violations == 1
    assert rep["OrderNumberall_values_nonnull"].violations == 2
    dup = checks.duplicate_order_numbers(spark, folder).collect()
    assert [(r.OrderNumber, r.occurrences, list(r.sheet_rows)) for r in dup] == [("A-1", 2, [1, 2])]


def test_price_rule_is_exact_decimal(spark, workdir):
    rows = [order_row("A-1", "X", "1 Road", "P", "Pick", D("0.10"), 3, "C", total=D("0.30")),
            order_row("A-2", "X", "1 Road", "P", "Pick", D("0.10"), 3, "C", total=D("0.31")),
            order_row("A-3", "X", "1 Road", "P", "Pick", D("5.00"), 0, "C", total=D("0.00")),
            order_row("A-4", "X", "1 Road", "P", "Pick", None, 3, "C", total=D("1.00"))]
    folder = write_tables(spark, workdir, [sheet(1, "2024-01-01", rows)])
    out = checks.price_mismatches(spark, folder).collect()
    assert [(r.OrderNumber, r.difference) for r in out] == [("A-2", D("0.01"))]


def test_warn_rules_never_fail_the_gate(spark, workdir):
    rows = [dict(BASE[0], TotalPrice=D("1.00"))] + BASE[1:]
    folder = write_tables(spark, workdir, [sheet(1, "2024-01-01", rows)])
    strict = Q.gate_verdicts(_report(spark, folder)).first()
    lenient = Q.gate_verdicts(_report(spark, folder, _rules("warn"))).first()
    assert not strict.passed and strict.failed_rules == 1
    assert lenient.passed


def test_missing_column_and_wrong_type_fail_without_crash(spark):
    schema = T.StructType([T.StructField("BatchId", T.LongType()),
                           T.StructField("OrderNumber", T.StringType()),
                           T.StructField("DeliveryPostcode", T.LongType())])
    rows = spark.createDataFrame([(1, "A-1", 12345)], schema)
    sheets = spark.createDataFrame([(1,)], "BatchId bigint")
    rules = [Q.Rule(1, Q.TYPE, "DeliveryPostcode", "TEXT", "error"),
             Q.Rule(2, Q.TYPE, "ClientName", "TEXT", "error"),
             Q.Rule(3, Q.NONNULL, "ClientName", None, "error"),
             Q.Rule(4, Q.TYPE, "OrderNumber", "TEXT", "error")]
    rep = {r.RuleId: r for r in Q.evaluate_rules(sheets, rows, rules).collect()}
    assert [rep[i].passed for i in (1, 2, 3, 4)] == [False, False, False, True]


def test_empty_sheet_passes(spark, workdir):
    folder = write_tables(spark, workdir, [sheet(1, "2024-01-01", BASE),
                                           sheet(2, "2024-01-02", [])])
    verdicts = {r.BatchId: r.passed for r in checks.gate_verdicts(spark, folder).collect()}
    assert verdicts == {1: True, 2: True}


def test_dates_parse_day_first_and_reject_bad_text(spark):
    df = spark.createDataFrame([("03/08/2022",), ("2022-08-03",), ("not a date",),
                                ("31/02/2024",), ("2024-13-01",), (" 2024-01-01",), (None,)],
                               "d string")
    got = [r[0] for r in df.select(parse_payment_date("d")).collect()]
    import datetime as dt
    assert got == [dt.date(2022, 8, 3), dt.date(2022, 8, 3), None, None, None, None, None]


def test_bad_date_fails_gate_and_failure_report_lists_columns(spark, workdir):
    rows = [dict(BASE[0], PaymentDate="TBC"), dict(BASE[1], Currency=None)] + BASE[2:]
    folder = write_tables(spark, workdir, [sheet(1, "2024-01-01", rows),
                                           sheet(2, "2024-01-02", BASE)])
    rep = {r.check_name: r for r in checks.failure_report(spark, folder).collect()}
    assert set(rep) == {"all_values_nonnull", "column_is_correct_type"}
    assert list(rep["all_values_nonnull"].failed_columns) == ["Currency"]
    assert list(rep["column_is_correct_type"].failed_columns) == ["PaymentDate"]
    assert "ClientName" in rep["column_is_correct_type"].passed_columns
    viol = checks.row_violations(spark, folder).collect()
    assert sorted((r.SheetRow, r.column_name) for r in viol) == [(1, "PaymentDate"),
                                                                 (2, "Currency")]
    quarantined = checks.reject_failed_sheets(spark, folder, workdir + "/q")
    assert quarantined.count() == 4
    assert dict(quarantined.dtypes)["BatchId"] == "bigint"


def test_gate_raises_for_single_failing_sheet(spark, workdir):
    rows = [dict(BASE[0], ClientName=None)] + BASE[1:]
    folder = write_tables(spark, workdir, [sheet(1, "2024-01-01", rows)])
    with pytest.raises(ValueError, match="Data quality check failed!"):
        Q.require_pass(_report(spark, folder), 1)


def test_columns_must_have_their_expected_type(spark, workdir):
    folder = write_tables(spark, workdir, [sheet(1, "2024-01-01", BASE)])
    wanted = [("ClientName", "TEXT", True), ("ProductQuantity", "TEXT", False),
              ("ProductQuantity", "INTEGER", True), ("ClientName", "INTEGER", False),
              ("UnitPrice", "DECIMAL(18,2)", True), ("ProductQuantity", "DECIMAL", False),
              ("PaymentDate", "DATE", True), ("UnitPrice", "DATE", False)]
    rules = [Q.Rule(i, Q.TYPE, c, kind, "error") for i, (c, kind, _) in enumerate(wanted)]
    got = {r.RuleId: r.passed for r in _report(spark, folder, rules).collect()}
    assert got == {i: passed for i, (_, _, passed) in enumerate(wanted)}


def test_no_rules_give_an_empty_report(spark, workdir):
    t = Tables(spark, write_tables(spark, workdir, [sheet(1, "2024-01-01", BASE)]))
    report = Q.evaluate_rules(t.sheets, t.rows, [])
    assert report.count() == 0
    Q.require_pass(report, 1)
