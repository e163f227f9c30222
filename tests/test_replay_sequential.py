"""The set-wise backfill against a sheet-by-sheet replay done in DuckDB.

The replay applies the single-sheet SQL statements to one sheet at a time, in arrival
order, each time against the star the previous sheets left: the plain definition of
a backfill. The Spark jobs compute all sheets at once, so this checks that their
set-wise formulation gives the same star.
"""

import os

import pytest

from sheetwise.plans import loading, reports
from sheetwise.plans.common import GATE_SQL
from tests.oracle import TABLES, duck, norm

STAR = {"prior_delivery": "DeliveryId", "prior_product": "ProductId",
        "prior_payment": "PaymentId", "prior_fact": "OrderNumber"}


def sequential_replay(data_dir: str, sheets: int | None = None, without: int | None = None):
    """The star after the first ``sheets`` sheets (default all), as if ``without`` never came."""
    con = duck(data_dir)
    for t in TABLES:
        con.execute(f"CREATE TABLE src_{t} AS SELECT * FROM {t}")
        con.execute(f"DROP VIEW {t}")
    for t in STAR:
        con.execute(f"CREATE TABLE cur_{t} AS SELECT * FROM src_{t}")
    con.execute("ALTER TABLE cur_prior_fact ADD COLUMN BatchId BIGINT")
    con.execute("CREATE VIEW quality_rules AS SELECT * FROM src_quality_rules")
    order = con.execute("SELECT BatchId FROM src_order_sheets ORDER BY ReceivedAt, BatchId").fetchall()
    log = {}
    for (batch,) in order[:sheets]:
        if batch == without:
            continue
        con.execute(f"CREATE OR REPLACE VIEW order_sheets AS SELECT * FROM src_order_sheets "
                    f"WHERE BatchId = {batch}")
        con.execute(f"CREATE OR REPLACE VIEW order_rows AS SELECT * FROM src_order_rows "
                    f"WHERE BatchId = {batch}")
        for t in STAR:
            cols = "* EXCLUDE (BatchId)" if t == "prior_fact" else "*"
            con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT {cols} FROM cur_{t}")
        (passed,) = con.execute(f"WITH {GATE_SQL.strip()} SELECT passed FROM gate").fetchone()
        counts = dict(expired=0, new_deliveries=0, new_products=0, price_changes=0,
                      new_payments=0, new_orders=0)
        if passed:
            def count(sql):
                return con.execute(f"SELECT COUNT(*) FROM ({sql})").fetchone()[0]
            counts = dict(
                expired=count(loading.SCD2_EXPIRE_SQL),
                new_deliveries=count(loading.SCD2_INSERT_SQL),
                new_products=count(loading.SCD1_INSERT_SQL),
                price_changes=count(f"SELECT * FROM ({loading.SCD1_UPDATE_SQL}) "
                                    f"WHERE change <> 'same'"),
                new_payments=count(loading.SCD0_INSERT_SQL),
                new_orders=count(loading.FACT_LOAD_SQL))
            con.execute(f"CREATE TABLE next_d AS {loading.LOAD_DELIVERY_DIMENSION_SQL}")
            con.execute(f"CREATE TABLE next_p AS {loading.LOAD_PRODUCT_DIMENSION_SQL}")
            con.execute(f"CREATE TABLE next_y AS SELECT * FROM prior_payment "
                        f"UNION ALL SELECT * FROM ({loading.SCD0_INSERT_SQL})")
            con.execute(f"CREATE TABLE next_f AS SELECT *, {batch} AS BatchId FROM "
                        f"({loading.FACT_LOAD_SQL})")
            for t, nxt in (("prior_delivery", "next_d"), ("prior_product", "next_p"),
                           ("prior_payment", "next_y")):
                con.execute(f"DROP VIEW {t}")
                con.execute(f"CREATE OR REPLACE TABLE cur_{t} AS SELECT * FROM {nxt}")
                con.execute(f"DROP TABLE {nxt}")
            con.execute("INSERT INTO cur_prior_fact SELECT * FROM next_f")
            con.execute("DROP TABLE next_f")
        log[batch] = (passed, counts)
    return con, log


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backfill_matches_sheet_by_sheet_replay(spark, data_root, scale, tmp_path):
    folder = os.path.join(data_root, scale)
    con, log = sequential_replay(folder)

    def rows(sql):
        return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)

    def spark_rows(df):
        return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)

    assert spark_rows(loading.replay_delivery_history(spark, folder)) == rows(
        "SELECT * FROM cur_prior_delivery")
    assert spark_rows(loading.replay_product_prices(spark, folder)) == rows(
        "SELECT * FROM cur_prior_product")
    assert spark_rows(loading.replay_payments(spark, folder)) == rows(
        "SELECT * FROM cur_prior_payment")
    assert spark_rows(loading.replay_all_batches(spark, folder, str(tmp_path / "a"))) == rows(
        "SELECT OrderNumber, BatchId, TotalPrice, Currency, ProductQuantity FROM cur_prior_fact")
    summary = {r.BatchId: r for r in
               loading.load_summary_per_sheet(spark, folder, str(tmp_path / "b")).collect()}
    for batch, (passed, counts) in log.items():
        got = summary[batch]
        assert got.passed == passed
        assert {k: got[k] for k in counts} == counts, batch
    after = reports.revenue_by_delivery_after_replay(spark, folder)
    expected = rows("""SELECT d.*, (SELECT SUM(f.TotalPrice) FROM cur_prior_fact f
                       WHERE f.DeliveryId = d.DeliveryId) FROM cur_prior_delivery d""")
    assert spark_rows(after) == expected
