"""Products bought together, against SQL and with a basket that must be dealt out."""

import os

import pytest

from sheetwise.plans import baskets
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pairs_equal_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same(baskets.products_bought_together(spark, folder), folder, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_large_baskets_are_dealt_out(spark):
    lines = [("big", p) for p in range(300)] * 2 + [("small", 1), ("small", 2), ("single", 7), ("none", None)]
    df = spark.createDataFrame(lines, "o string, p int")
    got = {(r.product_a, r.product_b): r for r in baskets.bought_together(df, "o", "p", at_once=40).collect()}
    assert len(got) == 300 * 299 // 2
    assert (got[1, 2].orders_together, got[1, 2].orders_a, got[1, 2].lift) == (2, 2, 2.0)
    assert got[7, 299].orders_a == 2 and got[7, 299].lift == 2.0


def test_basket_of_ten_thousand_lines(spark):
    df = spark.range(10_000).selectExpr("'o' AS o", "id % 2000 AS p")
    assert baskets.bought_together(df, "o", "p").count() == 2000 * 1999 // 2


def test_order_of_a_line(spark):
    df = spark.createDataFrame([("PO1-2",), ("A-B-3",), ("C",), ("D-",)], "OrderNumber string")
    assert [r[0] for r in df.select(baskets.order_of_line()).collect()] == ["PO1", "A-B", "C", "D"]
