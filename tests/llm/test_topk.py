"""Highest inner products against brute force, on made-up sparse rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetwise.llm import topk


@pytest.mark.parametrize("rows, scale", [(1, 1), (15, 1), (700, 1), (300, 1 << 20)])
def test_products_equal_brute_force(spark, monkeypatch, rows, scale):
    monkeypatch.setattr(topk, "ROW_BLOCK", 90)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 7)
    draw = np.random.default_rng(rows)
    x = draw.integers(-3, 4, (rows, 12)) * (draw.random((rows, 12)) < .5) * scale
    x[rows // 2:] = x[0]  # many ties
    data = [(i, v.tolist() + [0] * (i % 3), 5) for i, v in enumerate(x)]
    data += [(5000, None, 1), (5001, [1, None], 1), (None, [1], 1)]
    table = spark.createDataFrame(data, "vec_id long, weights array<long>, score int")
    got = sorted(topk.highest_products(table, F.col("vec_id") % 20 == 0).collect())
    wanted = []
    for q in range(0, rows, 20):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(rows), -scores)) if i != q][:20]
        wanted += [(q, n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert [tuple(r) for r in got] == wanted


def test_empty_rows(spark):
    none = spark.createDataFrame([], "vec_id long, weights array<long>")
    assert topk.highest_products(none, F.lit(True)).count() == 0
    zeros = spark.createDataFrame([(1, []), (2, [0]), (2, [0]), (3, [1])], "vec_id long, weights array<long>")
    assert [tuple(r) for r in topk.highest_products(zeros, F.col("vec_id") == 1).collect()] == [(1, 1, 2, 0), (1, 2, 3, 0)]
