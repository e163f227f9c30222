"""Nearest neighbours against brute force, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetwise.llm.nearest import nearest


def test_recall_and_odd_vectors(spark):
    x = np.random.default_rng(5).normal(size=(800, 16)).round(4)
    x[700:] = x[0]  # many equal vectors
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0] * 3), (904, [None] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd + [(3, x[3].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(vectors, F.col("vec_id") % 100 == 0).collect()
    hits = []
    for q in range(0, 800, 100):
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        wanted = [i for i in np.lexsort((np.arange(800), far)) if i != q][:10]
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        hits.append(len({r.vec_id for r in own} & set(wanted)) / 10)
    assert np.mean(hits) >= 0.9
    assert {r.query_id for r in got} == set(range(0, 800, 100))
    assert nearest(vectors.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("rows, copies", [(1, 1), (11, 1), (50, 1), (200, 4), (60, 60)])
def test_small_tables_and_copies_give_all_neighbours(spark, rows, copies):
    x = np.repeat(np.random.default_rng(rows).normal(size=(rows // copies, 8)), copies, 0)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest(vectors, F.col("vec_id") % 10 == 0).groupBy("query_id").count().collect()
    wanted = min(10, rows - 1)
    assert {r.query_id: r["count"] for r in got} == ({q: wanted for q in range(0, rows, 10)} if wanted else {})
