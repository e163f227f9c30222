"""Streaming jobs over a small landing area, stopped and restarted between arrivals."""

import os

from pyspark.sql import functions as F
from sheetwise.plans.common import rules_of
from sheetwise.sources.tables import Tables
from sheetwise.streaming import sheets as S
from tests.builders import BASE, EXTRA, order_row, sheet, write_tables


def _arrive(t, landing, batch_ids):
    """Land the given sheets (one arrival)."""
    S.land_sheets(t.rows, t.sheets.filter(F.col("BatchId").isin(batch_ids)), landing + "/rows",
                  landing + "/sheets")


def _sheets():
    bad = [dict(BASE[0], Currency=None)] + BASE[1:]
    return [sheet(1, "2024-01-01", BASE), sheet(2, "2024-01-02", bad),
            sheet(3, "2024-01-03", BASE + EXTRA), sheet(4, "2024-01-04", [])]


def test_quality_monitor_emits_each_verdict_once(spark, workdir):
    folder = write_tables(spark, workdir + "/in", _sheets())
    t = Tables(spark, folder)
    landing, ckpt, sink = workdir + "/landing", workdir + "/ckpt", workdir + "/verdicts"

    def run():
        q = S.start_quality_monitor(S.sheet_notices(spark, os.path.join(landing, "sheets")),
                                    landing + "/rows", rules_of(t), sink, ckpt)
        q.awaitTermination()

    _arrive(t, landing, [1, 2])
    run()
    _arrive(t, landing, [3])
    run()
    run()
    _arrive(t, landing, [4])
    run()
    out = spark.read.parquet(sink).collect()
    assert sorted(r.BatchId for r in out) == [1, 2, 3, 4]
    by_id = {r.BatchId: r for r in out}
    assert not by_id[2].passed and list(by_id[2].failed_checks) == ["all_values_nonnull"]
    assert by_id[4].passed and list(by_id[4].failed_checks) == []


def test_daily_totals_and_dedup_survive_restarts(spark, workdir):
    late = [order_row("A-1", "Alder Ltd", "1 Mill Lane", "AA1", "Cello", 900, 2, "B1",
                      total=1801)]
    folder = write_tables(spark, workdir + "/in", _sheets() + [sheet(5, "2024-01-05", late)])
    t = Tables(spark, folder)
    landing = workdir + "/landing"
    totals, dedup = workdir + "/totals", workdir + "/dedup"

    def run():
        rows = S.staged_rows(spark, os.path.join(landing, "rows"))
        S.start_daily_totals(rows, totals, workdir + "/c1").awaitTermination()
        rows = S.staged_rows(spark, os.path.join(landing, "rows"))
        S.start_dedup_orders(rows, dedup, workdir + "/c2").awaitTermination()

    for ids in ([1], [2, 3], [4, 5]):
        _arrive(t, landing, ids)
        run()
    run()
    daily = {(r.payment_date.isoformat(), r.Currency): (r.rows, r.orders)
             for r in S.read_daily_totals(spark, workdir + "/c1").collect()}
    # Sheet 2 lacks one currency; every other base row is counted three times.
    assert daily[("2024-01-01", "GBP")] == (4 + 3 + 4 + 1, 3 + 1)
    first = {r.OrderNumber: (r.BatchId, r.SheetRow, r.TotalPrice)
             for r in S.read_first_arrivals(spark, workdir + "/c2").collect()}
    assert first["A-1"][:2] == (1, 1) and first["B-3"][:2] == (3, 6)
    assert len(first) == 7
    written = [r.OrderNumber for r in spark.read.parquet(dedup).collect()]
    assert sorted(written) == sorted(first)  # repeats change nothing, so nothing is written for them
    with open(workdir + "/c2/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()


def test_a_sheet_landing_late_takes_its_orders_back(spark, workdir):
    none = [dict(r, TotalPrice=None) for r in BASE[:1]]
    t = Tables(spark, write_tables(spark, workdir + "/in", [
        sheet(1, "2024-01-01", none), sheet(2, "2024-01-02", BASE)]))
    for ids in ([2], [1]):
        _arrive(t, workdir, ids)
        rows = S.staged_rows(spark, workdir + "/rows")
        S.start_dedup_orders(rows, workdir + "/dedup", workdir + "/c1").awaitTermination()
    first = {r.OrderNumber: r.BatchId for r in S.read_first_arrivals(spark, workdir + "/c1").collect()}
    assert first == {"A-1": 1, "A-2": 2, "B-1": 2, "C-1": 2}
    log = spark.read.parquet(workdir + "/dedup").filter("epoch = 1").collect()
    assert [(r.OrderNumber, r.BatchId, r.TotalPrice) for r in log] == [("A-1", 1, None)]
    only = S.staged_rows(spark, workdir + "/rows").filter("BatchId = 1")
    S.start_daily_totals(only, workdir + "/totals", workdir + "/c2").awaitTermination()
    assert [(r.rows, r.value, r.orders) for r in S.read_daily_totals(spark, workdir + "/c2").collect()] == [(1, None, 1)]


def test_a_micro_batch_reads_only_the_days_of_its_sheets(spark, workdir):
    t = Tables(spark, write_tables(spark, workdir + "/in", _sheets()))
    _arrive(t, workdir, [1, 2, 3, 4])
    own = S.landed(spark, workdir + "/rows", t.sheets.filter("BatchId in (3, 4)"))
    assert {f.split("received=")[1][:10] for f in own.inputFiles() if "received=" in f} == {"2024-01-03"}
    assert own.count() == len(BASE + EXTRA)
    assert S.landed(spark, workdir + "/rows", t.sheets.filter("BatchId = 4")).count() == 0


def test_late_sheet_alerts_across_restarts(spark, workdir):
    early = [dict(r, PaymentDate="2024-01-01") for r in BASE]
    late = [dict(r, PaymentDate="2023-11-01") for r in BASE]
    folder = write_tables(spark, workdir + "/in", [
        sheet(1, "2024-01-02", early), sheet(2, "2024-01-03", late),
        sheet(3, "2024-01-04", early), sheet(4, "2024-01-05", [])])
    t = Tables(spark, folder)
    landing = workdir + "/landing"

    def run():
        S.start_late_sheet_alerts(S.sheet_notices(spark, os.path.join(landing, "sheets")),
                                  landing + "/rows", workdir + "/state", workdir + "/alerts",
                                  workdir + "/ckpt").awaitTermination()

    _arrive(t, landing, [1])
    run()
    _arrive(t, landing, [2, 3])
    run()
    _arrive(t, landing, [4])
    run()
    out = spark.read.parquet(workdir + "/alerts").collect()
    assert [(r.BatchId, r.lag_days) for r in out] == [(2, 61)]
