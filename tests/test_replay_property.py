"""Random small histories: the set-wise backfill equals the sheet-by-sheet replay.

All names, addresses and codes are made up; the pools are tiny on purpose so that
renames, moves, re-sends, case variants, price changes and gate failures collide.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sheetwise.plans import loading
from tests.builders import order_row, sheet, write_tables
from tests.oracle import norm
from tests.test_replay_sequential import sequential_replay

CLIENTS = ["Alder", "alder ", "Birch", "Cedar"]
PLACES = [("1 Road", "P1"), ("1 road", "P1 "), ("2 Road", "P2"), ("2 Road", "P1")]
PRODUCTS = ["Harp", "harp ", "Lute"]
CODES = ["C1", "c1", "C2"]

row = st.builds(
    lambda o, c, p, prod, price, qty, code, day, bad: order_row(
        f"O{o}", CLIENTS[c], PLACES[p][0], PLACES[p][1], PRODUCTS[prod], price, qty,
        CODES[code], date=f"2024-01-0{day}", currency=None if bad else "GBP"),
    st.integers(1, 6), st.integers(0, 3), st.integers(0, 3), st.integers(0, 2),
    st.integers(1, 3), st.integers(1, 2), st.integers(0, 2), st.integers(1, 3),
    st.sampled_from([False, False, False, True]))
history = st.lists(st.tuples(st.integers(1, 3), st.lists(row, max_size=4)),
                   min_size=1, max_size=4)


def _prior():
    delivery = [(1, "Alder", "1 Road", "P1", "Leeds", "UK", None, dt.date(2023, 1, 1), None, 1)]
    product = [(1, "Harp", "Strings", Decimal("2.00"))]
    payment = [(1, "C1", "Debit", dt.date(2023, 1, 1))]
    fact = [("O1", 1, 1, 1, Decimal("2.00"), "GBP", 1)]
    return delivery, product, payment, fact


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(history)
def test_random_histories(spark, history):
    folder = tempfile.mkdtemp(prefix="history-", dir="/tmp")
    sheets = [sheet(1000 + i, f"2024-02-0{day}", rows) for i, (day, rows) in enumerate(history)]
    d, p, y, f = _prior()
    write_tables(spark, folder, sheets, d, p, y, f)
    con, _ = sequential_replay(folder)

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
    assert spark_rows(loading.replay_all_batches(spark, folder, os.path.join(folder, "s"))) == \
        rows("SELECT OrderNumber, BatchId, TotalPrice, Currency, ProductQuantity "
             "FROM cur_prior_fact")
