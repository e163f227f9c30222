"""The hand-written batch loaded twice, run by run, and the rules the loads follow."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sheetwise.operators.loads import (identity_key, load_delivery, load_product, load_star,
                                       named_identities, stage_rows)
from sheetwise.plans import loading
from sheetwise.sources.tables import Tables
from tests.builders import BASE, EXTRA, order_row, sheet, write_tables

D = Decimal


def _by_id(df, key):
    return sorted(df.collect(), key=lambda r: r[key])


def _staged(spark, folder):
    t = Tables(spark, folder)
    return t, stage_rows(t.rows, t.sheets)


def test_keys_ignore_case_and_spaces_but_not_tabs(spark, workdir):
    rows = [order_row("X-1", "Alder Ltd", "1 Mill Lane", "AA1", " ORGAN ", 10, 1, "C1"),
            order_row("X-2", "Alder Ltd", "1 Mill Lane", "AA1", "organ", 12, 1, "C1"),
            order_row("X-3", "Alder Ltd", "1 Mill Lane", "AA1", "Organ\t", 11, 1, "C1"),
            order_row("X-4", "Élan", "1 Mill Lane", "AA1", "Viola", 5, 1, "C2"),
            order_row("X-5", "élan", "1 Mill Lane", "AA1", "Viola", 5, 1, "C2")]
    t, staged = _staged(spark, write_tables(spark, workdir, [sheet(1, "2024-01-01", rows)]))
    p = load_product(t.prior_product, staged).collect()
    assert sorted((r.ProductName, r.UnitPrice) for r in p) == [
        ("Organ\t", D("11.00")), ("Viola", D("5.00")), ("organ", D("12.00"))]
    d = load_delivery(t.prior_delivery, staged).collect()
    assert len(d) == 2  # 'Alder Ltd' and one 'élan' identity


def test_new_product_takes_type_of_dearest_row(spark, workdir):
    rows = [order_row("X-1", "A", "1 Road", "P1", "Harp", 100, 1, "C1", ptype="Strings"),
            order_row("X-2", "A", "1 Road", "P1", "harp", 120, 1, "C1", ptype="strings "),
            order_row("X-3", "A", "1 Road", "P1", "Harp", 90, 1, "C1", ptype="Keyboards")]
    t, staged = _staged(spark, write_tables(spark, workdir, [sheet(1, "2024-01-01", rows)]))
    (p,) = load_product(t.prior_product, staged).collect()
    assert (p.ProductName, p.ProductType, p.UnitPrice) == ("harp", "strings ", D("120.00"))


def test_address_only_and_phone_only_changes(spark, workdir):
    s1 = sheet(1, "2024-01-01", [order_row("X-1", "Alder", "1 Road", "P1", "Harp", 1, 1, "C1")])
    s2 = sheet(2, "2024-01-02", [
        order_row("X-2", "Alder", "2 Road", "P1", "Harp", 1, 1, "C2"),
        order_row("X-3", "Alder", "1 Road", "P1", "Harp", 1, 1, "C3", phone="0999")])
    t, staged = _staged(spark, write_tables(spark, workdir, [s1, s2]))
    d = sorted(load_delivery(t.prior_delivery, staged).collect(), key=lambda r: r.DeliveryId)
    assert [(r.DeliveryAddress, r.MostRecent) for r in d] == [("1 Road", 1), ("2 Road", 1)]


def test_rename_within_sheet_expires_on_reload(spark, workdir):
    rows = [order_row("X-1", "Alder", "1 Road", "P1", "Harp", 1, 1, "C1"),
            order_row("X-2", "Birch", "1 Road", "P1", "Harp", 1, 1, "C1")]
    folder = write_tables(spark, workdir, [sheet(1, "2024-01-01", rows),
                                           sheet(2, "2024-01-02", rows)])
    t, staged = _staged(spark, folder)
    d = load_delivery(t.prior_delivery, staged).collect()
    assert sorted((r.ClientName, r.MostRecent) for r in d) == [("Alder", 0), ("Birch", 0)]
    first = load_delivery(t.prior_delivery, staged.filter("BatchId = 1")).collect()
    assert sorted((r.ClientName, r.MostRecent) for r in first) == [("Alder", 1), ("Birch", 1)]


def test_expired_identity_never_reopens(spark, workdir):
    a = [order_row("X-1", "Alder", "1 Road", "P1", "Harp", 1, 1, "C1")]
    b = [order_row("X-2", "Birch", "1 Road", "P1", "Harp", 1, 1, "C1")]
    folder = write_tables(spark, workdir, [sheet(1, "2024-01-01", a), sheet(2, "2024-01-02", b),
                                           sheet(3, "2024-01-03", a)])
    t, staged = _staged(spark, folder)
    d = load_delivery(t.prior_delivery, staged).collect()
    assert sorted((r.ClientName, r.MostRecent) for r in d) == [("Alder", 0), ("Birch", 0)]


def test_later_sheet_lowers_price_and_resent_order_keeps_first_total(spark, workdir):
    s1 = sheet(1, "2024-01-01", [order_row("X-1", "Alder", "1 Road", "P1", "Harp", 100, 1, "C1")])
    s2 = sheet(2, "2024-01-02", [order_row("X-1", "Alder", "1 Road", "P1", "Harp", 80, 2, "C1")])
    folder = write_tables(spark, workdir + "/in", [s1, s2])
    out = loading.replay_all_batches(spark, folder, workdir + "/star").collect()
    assert [(r.OrderNumber, r.BatchId, r.TotalPrice) for r in out] == [("X-1", 1, D("100.00"))]
    (p,) = loading.replay_product_prices(spark, folder).collect()
    assert p.UnitPrice == D("80.00")


def test_ids_do_not_depend_on_partitioning(spark, workdir):
    rows = [order_row(f"X-{i}", f"Client {i % 7}", f"{i % 5} Road", f"P{i % 3}", f"Item {i % 11}",
                      i % 13 + 1, 1, f"C{i % 17}") for i in range(200)]
    t, staged = _staged(spark, write_tables(spark, workdir, [sheet(1, "2024-01-01", rows)]))
    a = load_delivery(t.prior_delivery, staged).select("DeliveryId", "ClientName",
                                                       "DeliveryAddress", "DeliveryPostcode")
    b = load_delivery(t.prior_delivery, staged.repartition(7).orderBy(F.rand(3))).select(
        "DeliveryId", "ClientName", "DeliveryAddress", "DeliveryPostcode")
    assert sorted(a.collect()) == sorted(b.collect())
    ids = sorted(r.DeliveryId for r in a.collect())
    assert ids == list(range(1, len(ids) + 1))


def test_ids_are_consecutive_whatever_the_layout(spark):
    from sheetwise.functions import ids

    df = spark.range(0, 3000).select((F.col("id") * 7919 % 3001).alias("k"))
    one = ids.assign_consecutive_ids(df, [F.col("k").asc()], "n", 10)
    other = ids.assign_consecutive_ids(df.repartition(5), [F.col("k").asc()], "n", 10)
    assert sorted(one.collect()) == sorted(other.collect())
    assert [r.n for r in sorted(other.collect())] == list(range(11, 3011))


def test_only_a_failed_gate_leaves_the_star_as_it_is(spark, workdir):
    from sheetwise.plans import loading

    good = write_tables(spark, workdir + "/a", [sheet(1, "2024-01-01", BASE)])
    assert loading.run_ingest(spark, good, 1).count() == 4
    with pytest.raises(LookupError):
        loading.run_ingest(spark, good, 99)
    bad = write_tables(spark, workdir + "/b", [sheet(1, "2024-01-01", [dict(BASE[0], Currency=None)])])
    assert loading.run_ingest(spark, bad, 1).count() == 0
    odd = write_tables(spark, workdir + "/c", [sheet(1, "2024-01-01", BASE)],
                       rules=[(1, "no_such_check", "OrderNumber", None, "error")])
    with pytest.raises(ValueError, match="no_such_check"):
        loading.run_ingest(spark, odd, 1)


def test_foreign_key_audit_counts_orphans_per_key(spark, workdir):
    import datetime as dt

    from sheetwise.plans.profiles import foreign_key_audit
    from sheetwise.plans.reports import star_sql

    facts = [("A-1", 1, 1, 1, D(5), "GBP", 1), ("A-2", 9, 8, 1, D(5), "GBP", 1), ("A-3", 9, 1, 7, D(5), "GBP", 1)]
    folder = write_tables(
        spark, workdir, [], prior_fact=facts, prior_product=[(1, "Harp", "Strings", D(5))],
        prior_payment=[(1, "C1", "Debit", dt.date(2024, 1, 1))],
        prior_delivery=[(1, "Alder", "1 Road", "P1", None, None, None, dt.date(2024, 1, 1), None, 1)])
    got = {r.key_column: (r.dimension, r.orphans, r.passed) for r in foreign_key_audit(spark, folder).collect()}
    assert got == {"DeliveryId": ("prior_delivery", 2, False), "ProductId": ("prior_product", 1, False),
                   "PaymentId": ("prior_payment", 1, False)}
    assert star_sql(spark, folder, "SELECT count(*) AS n FROM fact_orders").first().n == 3


def test_order_without_product_row_is_dropped(spark, workdir):
    rows = [order_row("X-1", "Alder", "1 Road", "P1", "Harp", 10, 1, "C1"),
            order_row("X-2", "Alder", "1 Road", "P1", "Lute", None, 1, "C1", total=5)]
    t, staged = _staged(spark, write_tables(spark, workdir, [sheet(1, "2024-01-01", rows)]))
    from sheetwise.operators.loads import load_star
    star = load_star(t.prior_delivery, t.prior_product, t.prior_payment, t.prior_fact, staged)
    assert [r.OrderNumber for r in star.new_facts.collect()] == ["X-1"]
    assert [r.ProductName for r in star.product.collect()] == ["Harp"]


def test_ascii_only_key_keeps_accented_capitals(spark):
    from sheetwise.functions.keys import nk, nk_ascii

    df = spark.createDataFrame([(" ORGAN ",), ("Élan",), ("Cello\t",)], "v string")
    assert [r[0] for r in df.select(nk("v")).collect()] == ["organ", "élan", "cello\t"]
    assert [r[0] for r in df.select(nk_ascii("v")).collect()] == ["organ", "Élan", "cello\t"]


def test_identity_comes_once_with_all_its_sheets(spark, workdir):
    row = [order_row("X-1", "Alder", "1 Road", "P1", "Harp", 1, 1, "C1")] * 2
    folder = write_tables(spark, workdir, [sheet(n, f"2024-01-0{n}", row) for n in (1, 2, 3)])
    _, staged = _staged(spark, folder)
    (named,) = named_identities(staged).collect()
    assert sorted(s.batch for s in named.sheets) == [1, 2, 3] and named.f.o.batch == 1


def test_identity_keys_differ_wherever_the_parts_do(spark):
    parts = spark.createDataFrame([("1:a", "b", "c"), ("1", ":ab", "c"), ("1:a", "bc", ""), ("1", None, "c")],
                                  "ka string, kp string, kn string")
    keys = [r.k for r in parts.select(identity_key().alias("k")).collect()]
    assert len(set(keys)) == 4 and keys[3] is None


def test_order_rows_move_once_to_their_payment(spark, workdir):
    again = [dict(BASE[0], TotalPrice=BASE[0]["TotalPrice"] + 1), EXTRA[0]]
    folder = write_tables(spark, workdir + "/in", [sheet(1, "2024-01-01", BASE), sheet(2, "2024-02-01", again)])
    t = Tables(spark, folder)
    staged = stage_rows(t.rows, t.sheets)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        facts = load_star(t.prior_delivery, t.prior_product, t.prior_payment, t.prior_fact, staged).new_facts
        plan = facts._jdf.queryExecution().executedPlan().toString()
        moved = {line.split("hashpartitioning(")[1].split("#")[0] for line in plan.splitlines()
                 if "hashpartitioning(" in line}
        assert "kc" in moved and not moved & {"identity", "kname"}
        got = {r.OrderNumber: (r.BatchId, r.TotalPrice) for r in facts.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert got == {r["OrderNumber"]: (1, r["TotalPrice"]) for r in BASE} | {EXTRA[0]["OrderNumber"]: (2, EXTRA[0]["TotalPrice"])}
