"""Exact search for the highest inner products, term by term.

A sparse row is a set of weighted terms. Rows are indexed by term: each term has a posting
list of the rows that hold it, with their weights. A query scatters its own weight times
the postings of each of its terms into one dense array with a score for every row, so no
row is skipped. A partition of that array gives the best few, which are merged over blocks.

Rows and queries are dealt out in blocks, and every pair of blocks is one small task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sheetwise.llm.tables import stored

BEST = 20
ROW_BLOCK = 16_000
QUERY_BLOCK = 4_000
STEPS = 64  # embeddings are counted in steps of 1/64
_EXACT = 1 << 24  # single precision holds whole numbers up to this one exactly


class Postings:
    """For each term, the places of the rows that hold it and their weights."""

    def __init__(self, row: np.ndarray, term: np.ndarray, weight: np.ndarray, rows: int):
        self.rows = rows
        self.largest = int(np.abs(weight).max(initial=0))
        order = np.argsort(term, kind="stable")
        terms, first = np.unique(term[order], return_index=True)
        self.lists = {}
        for t, at in zip(terms.tolist(), np.split(order, first[1:])):
            places, weights = row[at], weight[at]
            if 2 * len(at) > rows:  # a list of most rows is shorter without their places
                full = np.zeros(rows, np.int64)
                full[places] = weights
                places, weights = slice(None), full
            self.lists[t] = places, weights, weights.astype(np.float32)

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The inner product of one query with every row."""
        small = self.largest * int(np.abs(weights).sum()) < _EXACT
        out = np.zeros(self.rows, np.float32 if small else np.int64)
        for term, weight in zip(terms.tolist(), weights.tolist()):
            if term in self.lists:
                places, whole, single = self.lists[term]
                out[places] += (single if small else whole) * out.dtype.type(weight)
        return out


def best_places(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first; of equal ones the first places."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        places = np.sort(np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]]))
    else:
        places = np.arange(len(scores))
    return places[np.argsort(-scores[places].astype(np.int64), kind="stable")]


def _terms(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and weight of everything but zeros in a column of lists."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    term = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    held = values != 0
    return row[held], term[held], values[held]


def highest_products(rows: DataFrame, queries: Column, key: str = "vec_id", weights: str = "weights",
                     k: int = BEST) -> DataFrame:
    """The ``k`` other rows with the highest inner product, for every row ``queries`` picks.

    ``weights`` is an array of whole numbers, by term; terms beyond its end weigh nothing,
    so lengths may differ. Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``, ties
    going to the smaller id. All rows are scored, also those that share no term with the
    query. Rows without id or weights, or with a null among them, take no part; of rows that
    share an id, one does. Scores must fit a 64-bit number.
    """
    kind = rows.schema[key].dataType.simpleString()
    held = (rows.select(F.col(key).alias("id"), F.col(weights).cast("array<bigint>").alias("terms"),
                        F.coalesce(queries, F.lit(False)).alias("asks"))
            .filter(F.col("id").isNotNull() & F.col("terms").isNotNull() & ~F.exists("terms", F.isnull))
            .groupBy("id").agg(F.min(F.struct("terms", "asks")).alias("r")).select("id", "r.terms", "r.asks"))
    held = stored(held, "weights")
    total, asked = held.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks = math.ceil(max(total, 1) / ROW_BLOCK)
    parts = math.ceil(max(asked, 1) / QUERY_BLOCK)

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    searched = held.select("id", "terms", dealt(blocks).alias("block"), every(parts).alias("part"))
    asking = held.filter("asks").select("id", "terms", every(blocks).alias("block"), dealt(parts).alias("part"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: tuple[list, list, list] = ([], [], [])
        if len(left) and len(right):
            left = left.sort_by("id")
            ids, asks = left["id"].to_numpy(), right["id"].to_numpy()
            postings = Postings(*_terms(left["terms"]), len(ids))
            row, term, weight = _terms(right["terms"])
            bounds = np.searchsorted(row, np.arange(len(asks) + 1))
            for q, (first, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                scores = postings.scores(term[first:end], weight[first:end])
                places = best_places(scores, k + 1)  # one more, as the query may be among them
                places = places[ids[places] != asks[q]][:k]
                out[0].append(np.full(len(places), asks[q]))
                out[1].append(ids[places])
                out[2].append(scores[places].astype(np.int64))
        columns = [np.concatenate(c) if c else [] for c in out]
        own = (left if len(left) else right)["id"].type
        return pa.table([pa.array(columns[0], own), pa.array(columns[1], own), pa.array(columns[2], pa.int64())],
                        ["query_id", "id", "score"])

    found = (searched.groupBy("block", "part").cogroup(asking.groupBy("block", "part"))
             .applyInArrow(search, f"query_id {kind}, id {kind}, score bigint"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", place).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def highest_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings with the highest inner product with every twentieth, in whole steps."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(F.lit(STEPS) * x.cast("double")))
    return highest_products(vectors.filter(~odd).withColumn("weights", steps), F.col("vec_id") % 20 == 0)
