"""Approximate nearest neighbours with a forest of hash prefixes.

In each tree a vector has a long string of bits, one per random direction, and near vectors
share long prefixes. The strings of a tree are kept sorted, so that all vectors with some
prefix lie side by side. A query descends to the vectors that share its longest prefix;
then all trees ascend together, one bit at a time, until enough candidates share a prefix
with it somewhere. Dense regions thus use long prefixes and sparse ones short ones.
Candidates are compared by exact distance.

Vectors are dealt out in blocks with a forest each, and queries in blocks as well; every
pair of blocks is one small task, and only the nearest few of each leave it.
"""

from __future__ import annotations

import math
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sheetwise.llm.tables import stored

NEIGHBOURS = 10
TREES = 64
DEPTH = 16
SHARE = 0.6
VECTOR_BLOCK = 20_000
QUERY_BLOCK = 40_000
QUERIES_AT_ONCE = 2_000


def _usable(vector: str) -> Column:
    """Neither null nor zero, and all components present and finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


class PrefixForest:
    """Sorted hash strings of a block of vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int, depth: int):
        self.vectors, self.trees, self.depth = vectors, trees, depth
        self.ways = np.random.default_rng(11).normal(size=(vectors.shape[1], trees * depth))
        self.middle = vectors.mean(0)
        strings = self.strings(vectors)
        self.order = np.argsort(strings, 0, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, 0)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        bits = ((vectors - self.middle) @ self.ways > 0).reshape(len(vectors), self.trees, self.depth)
        return bits @ (1 << np.arange(self.depth)[::-1])

    def candidates(self, queries: np.ndarray, wanted: float, least: int):
        """For each query, the vectors sharing the longest prefixes that bring ``wanted``.

        Trees find some vectors several times. If fewer than ``least`` different ones are met,
        the trees ascend further, up to their roots, where all vectors meet.
        """
        strings = self.strings(queries)
        spans = np.empty((self.depth + 1, 2, len(queries), self.trees), np.int32)
        for cut in range(self.depth + 1):  # bits left off the end
            low = strings >> cut << cut
            for t in range(self.trees):
                spans[cut, 0, :, t] = np.searchsorted(self.sorted[:, t], low[:, t])
                spans[cut, 1, :, t] = np.searchsorted(self.sorted[:, t], low[:, t] + (1 << cut))
        met = (spans[:, 1] - spans[:, 0]).sum(2) >= wanted
        for q, cut in enumerate(np.where(met.any(0), met.argmax(0), self.depth)):
            found = np.zeros(len(self.vectors), bool)
            for up in range(cut, self.depth + 1):
                for t in range(self.trees):
                    found[self.order[spans[up, 0, q, t]:spans[up, 1, q, t], t]] = True
                if np.count_nonzero(found) >= least:
                    break
            yield np.flatnonzero(found)


def nearest(vectors: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding",
            k: int = NEIGHBOURS, share: float = SHARE, trees: int = TREES,
            depth: int = DEPTH) -> DataFrame:
    """The ``k`` nearest other vectors, by Euclidean distance, of every row ``queries`` picks.

    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``, the distance in double
    precision; ties go to the smaller id. ``share`` is the part of the vectors that a query
    is compared with: clustered vectors need little, evenly spread ones much. Vectors that
    are null or zero, hold nulls or non-finite numbers, or lack the usual number of
    components take no part; of rows that share an id, one does.
    """
    kind = vectors.schema[key].dataType.simpleString()
    rows = (vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                           F.coalesce(queries, F.lit(False)).alias("asks"))
            .filter(F.col("id").isNotNull() & _usable("vector")))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = usual.n if usual else 0
    rows = stored(rows.filter(F.size("vector") == size).groupBy("id")
                  .agg(F.min(F.struct("vector", "asks")).alias("v")).select("id", "v.vector", "v.asks"), "vectors")
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks = math.ceil(max(total, 1) / VECTOR_BLOCK)
    parts = math.ceil(max(asked, 1) / QUERY_BLOCK)

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    searched = rows.select("id", "vector", dealt(blocks).alias("block"), every(parts).alias("part"))
    asking = rows.filter("asks").select("id", "vector", every(blocks).alias("block"), dealt(parts).alias("part"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: tuple[list, list, list] = ([], [], [])
        if len(left) and len(right):
            ids, asks = left["id"].to_numpy(), right["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            own = left["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order]
            wanting = right["vector"].combine_chunks().flatten().to_numpy().reshape(len(asks), -1)
            forest = PrefixForest(own, trees, depth)
            wanted = -math.log(1 - share) * len(ids)  # trees find some twice
            sliced = (forest.candidates(wanting[at:at + QUERIES_AT_ONCE], wanted, k + 1)  # one is the query
                      for at in range(0, len(asks), QUERIES_AT_ONCE))
            for q, found in enumerate(chain.from_iterable(sliced)):
                found = found[ids[found] != asks[q]]
                far = np.sqrt(np.square(own[found] - wanting[q]).sum(1))
                best = np.argsort(far, kind="stable")[:k]
                out[0].append(np.full(len(best), asks[q]))
                out[1].append(ids[found[best]])
                out[2].append(far[best])
        columns = [np.concatenate(c) if c else [] for c in out]
        return pa.table([pa.array(columns[0], left["id"].type if len(left) else right["id"].type),
                         pa.array(columns[1], left["id"].type if len(left) else right["id"].type),
                         pa.array(columns[2], pa.float64())], ["query_id", "id", "score"])

    found = (searched.groupBy("block", "part").cogroup(asking.groupBy("block", "part"))
             .applyInArrow(search, f"query_id {kind}, id {kind}, score double"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return (found.withColumn("rank", place).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every hundredth embedding among all embeddings."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 100 == 0)
