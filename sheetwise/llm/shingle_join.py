"""Documents whose sets of word shingles are nearly equal, by a grouped prefix join.

Two sets with a Jaccard similarity of at least ``t`` share an element among the first
``(1 - t) * size + 1`` of each, in any order common to all sets. Rare shingles come first
in that order, so few sets meet by chance. Documents with the same prefix and size form one
group, which takes part in the join once.

Only the clusters of links are wanted, so a link inside a known cluster need not be looked
for. The join has two passes. In the first, every group meets only the smallest group that
shares a shingle, and every member the smallest of its group: a family of a million near
copies costs a million pairs. In the second, documents meet every other one that shares a
prefix shingle and isn't yet in the same cluster. A pair is dropped if sizes, positions or
counts by hash range prove it too different; the rest is verified on the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.tables import documents, sized, stored
from sheetwise.llm.words import Words, mix, text_slices
from sheetwise.operators.components import connected_components

SHINGLE_WORDS = 3
PERCENT = 90
SKETCH_BITS = 22  # counters of shingle frequencies: 16 MB in a task, 512 KB broadcast
PARTNERS = 1000  # a document with more is compared in many places
_RANGE_BITS = 16


def _sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of each text, repeats included, and where each text's begin.

    A text of fewer words than ``size`` has all of them as its one shingle."""
    words = Words(data, offsets, lower=True)
    at, hashes = words.windows(size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        at = np.concatenate([at, words.first[short]])
        hashes = np.concatenate([hashes, words.sequences(words.first[short], words.first[short + 1])])
        order = np.argsort(at, kind="stable")
        at, hashes = at[order], hashes[order]
    return hashes, np.searchsorted(at, words.first)


def frequent(docs: DataFrame, size: int, bits: int = SKETCH_BITS) -> np.ndarray:
    """A bitmap over the top hash bits of shingles: which are clearly more frequent than most.

    Counts cover all texts. Tasks count in arrays of fixed size and hand them on in ranges,
    which are added up where they meet, so neither tasks nor driver hold more than that.
    A rare shingle may share a counter with a frequent one; it is then ordered later than
    it could be, which costs time only.
    """
    step = 1 << min(bits, _RANGE_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.uint32)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(1)):
                hashes, _ = _sets(data, offsets, size)
                np.add.at(total, hashes >> np.uint64(64 - bits), 1)
        parts = [i for i in range(len(total) // step) if total[i * step:(i + 1) * step].any()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.int32()),
             pa.array([total[i * step:(i + 1) * step].tobytes() for i in parts], pa.binary())],
            ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums.setdefault(part, np.zeros(step, np.int64))
                sums[part] += np.frombuffer(counts.as_py(), np.uint32)
        for part, total in sums.items():
            usual = np.median(total)
            heavy = total > usual + 4 * np.sqrt(usual) + 8
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([np.packbits(heavy).tobytes()], pa.binary())],
                ["part", "heavy"])

    found = (docs.mapInArrow(count, "part int, counts binary").repartition("part")
             .mapInArrow(add, "part int, heavy binary").collect())
    out = np.zeros((1 << bits) // 8, np.uint8)
    for r in found:
        out[r.part * step // 8:(r.part + 1) * step // 8] = np.frombuffer(r.heavy, np.uint8)
    return out


def _ranges(count: int) -> int:
    """Hash ranges a set of ``count`` shingles is counted in: about one for eight."""
    return 1 << max(0, math.ceil(math.log2(max(count, 1) / 8)))


def describe(docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per document: number of shingles ``n``, two hashes of the whole set, its prefix, and
    how many shingles fall in each hash range (up to 255)."""
    shared = docs.sparkSession.sparkContext.broadcast(common)
    bits = len(common).bit_length() + 2

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, top = shared.value, np.uint64(1 << 63)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                hashes, bounds = _sets(data, offsets, size)
                slot = hashes >> np.uint64(64 - bits)
                heavy = (bitmap[slot >> np.uint64(3)] >> (7 - (slot & np.uint64(7))).astype(np.uint8)) & 1
                ranked = (hashes >> np.uint64(1)) | (heavy.astype(np.uint64) * top)
                out = []
                for row in range(end - first):
                    own = np.unique(ranked[bounds[row]:bounds[row + 1]])
                    n = len(own)
                    prefix = own[:n - -(-percent * n // 100) + 1] if n else own
                    counts = np.bincount((mix(own) >> np.uint64(32)).astype(np.int64) & (_ranges(n) - 1),
                                         minlength=_ranges(n))
                    out.append((n, int(mix(own).sum(dtype=np.uint64).view(np.int64)),
                                int(mix(own ^ np.uint64(n + 1)).sum(dtype=np.uint64).view(np.int64)),
                                prefix.view(np.int64), np.minimum(counts, 255).astype(np.uint8).tobytes()))
                n, one, two, prefix, counts = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(n, pa.int32()),
                     pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                     pa.array(prefix, pa.list_(pa.int64())), pa.array(counts, pa.binary())],
                    ["id", "n", "one", "two", "prefix", "counts"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sets, f"id {kind}, n int, one long, two long, prefix array<long>, counts binary")


def _may_link(n_a: str, at_a: str, n_b: str, at_b: str, percent: int) -> Column:
    """Whether sets of these sizes, which share an element at these positions and none
    before, can be similar enough."""
    a, b = F.col(n_a), F.col(n_b)
    most = F.least(a - F.col(at_a), b - F.col(at_b))
    return ((100 * F.least(a, b) >= percent * F.greatest(a, b))
            & ((100 + percent) * most >= percent * (a + b)))


def _close(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose counts by hash range don't rule them out."""
    side = sets.select("id", "n", "counts").dropDuplicates(["id"])
    both = (pairs.join(side.toDF("a", "n_a", "counts_a"), "a")
            .join(side.toDF("b", "n_b", "counts_b"), "b"))

    @F.arrow_udf("boolean")
    def near(n_a: pa.Array, n_b: pa.Array, counts_a: pa.Array, counts_b: pa.Array) -> pa.Array:
        out = []
        for n, m, x, y in zip(n_a.to_pylist(), n_b.to_pylist(), counts_a, counts_b):
            x, y = (np.frombuffer(z.as_py(), np.uint8).astype(np.int64) for z in (x, y))
            few = min(len(x), len(y))
            apart = np.abs(x.reshape(-1, few).sum(0) - y.reshape(-1, few).sum(0)).sum()
            out.append(bool((100 + percent) * apart <= (100 - percent) * (n + m)))
        return pa.array(out, pa.bool_())

    return both.filter(near("n_a", "n_b", "counts_a", "counts_b")).select("a", "b")


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs whose shingle sets are similar enough, compared on the texts.

    The text of ``a`` is sent once to each of the places that compare it, not once per
    pair; a document with many partners is compared in many places.
    """
    pairs = stored(pairs, "pairs")
    hubs = stored(pairs.groupBy("a").count().filter(f"count > {PARTNERS}").select("a", F.lit(True).alias("many")),
                  "hubs")
    spread = F.pmod(F.xxhash64("b"), F.lit(1024))
    keyed = (pairs.join(sized(hubs), "a", "left")
             .select("a", "b", F.when(F.col("many"), spread).otherwise(0).alias("part")))
    wanted = keyed.select(F.col("a").alias("id"), "a", "part", F.lit(None).cast(keyed.schema["b"].dataType)
                          .alias("b")).distinct().unionByName(
        keyed.select(F.col("b").alias("id"), "a", "part", "b"))
    needed = stored(wanted.select("id").distinct(), "needed")
    texts = docs.join(sized(needed), "id", "left_semi").dropDuplicates(["id"])
    rows = (wanted.join(texts, "id").select("a", "part", "b", "text").repartition("a", "part")
            .sortWithinPartitions("a", "part", F.col("b").asc_nulls_first()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = np.zeros(0, np.uint64)
        for batch in batches:
            left, right = [], []
            a, b = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for first, end, data, offsets in text_slices(batch.column(3)):
                hashes, bounds = _sets(data, offsets, size)
                for row in range(first, end):
                    own = np.unique(hashes[bounds[row - first]:bounds[row - first + 1]])
                    if b[row] is None:
                        mine = own
                        continue
                    both = len(np.intersect1d(mine, own, assume_unique=True))
                    if 100 * both >= percent * (len(mine) + len(own) - both):
                        left.append(a[row])
                        right.append(b[row])
            yield pa.RecordBatch.from_arrays(
                [pa.array(left, batch.column(0).type), pa.array(right, batch.column(0).type)], ["a", "b"])

    kind = docs.schema["id"].dataType.simpleString()
    return stored(rows.mapInArrow(compare, f"a {kind}, b {kind}"), "links")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Clusters of documents linked by similar shingle sets.

    Two documents link when the Jaccard similarity of their sets of ``size``-word shingles
    is at least ``percent`` hundredths; ASCII letters count as lower case. Returns, for
    each document, ``key``, ``n_shingles`` and ``component_id``, the smallest id it is
    linked to over any number of links. Null and empty texts link with nothing. Rows that
    share an id are one document to the links; a row without id has no component.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sets = stored(describe(rows, size, percent, frequent(rows, size)), "sets")
    full = sets.filter("n > 0 and id is not null")

    # Documents with equal sets: the first stands for all. Which these are is found from
    # numbers alone, so prefixes move once at most.
    whole = ["n", "one", "two"]
    equal = stored(full.groupBy(*whole).agg(F.min("id").alias("first")), "equal")
    copies = full.select("id", *whole).join(equal, whole)
    firsts = stored(equal.groupBy(F.col("first").alias("id")).agg(F.min(F.struct(*whole)).alias("set"))
                    .select("id", "set.*"), "firsts")
    own = stored(full.join(sized(firsts), ["id", *whole], "left_semi").select("id", "n", "prefix", "counts"), "classes")

    # First pass: groups of equal prefix and size, each shingle's smallest group as partner.
    group = ["n", F.xxhash64("prefix").alias("same")]
    members = own.select("id", *group)
    leads = members.groupBy("n", "same").agg(F.min("id").alias("lead"))
    inside = members.join(leads, ["n", "same"]).filter("id > lead").select(F.col("lead").alias("a"), F.col("id").alias("b"))
    of_leads = own.join(sized(stored(leads.select(F.col("lead").alias("id")), "leads")), "id", "left_semi")
    tokens = of_leads.select("id", "n", F.posexplode("prefix").alias("at", "shingle"))
    hubs = (tokens.groupBy("shingle").agg(F.min(F.struct("id", "n", "at")).alias("hub"), F.max("id").alias("last"))
            .filter("hub.id < last").select("shingle", F.col("hub.id").alias("a"), F.col("hub.n").alias("n_a"),
                                            F.col("hub.at").alias("at_a")))
    across = (tokens.join(hubs, "shingle").filter("id > a")
              .filter(100 * F.least("n", "n_a") >= percent * F.greatest("n", "n_a"))
              .select("a", F.col("id").alias("b")))
    pairs = _close(across.unionByName(inside).distinct(), own, percent)
    links = _verified(pairs, rows, size, percent)
    known = connected_components(links)

    # Second pass: whoever shares a prefix shingle and is still in another cluster.
    placed = own.join(known, "id", "left").select("id", "n", "prefix", F.coalesce("component", "id").alias("component"))
    tokens = placed.select("id", "n", "component", F.posexplode("prefix").alias("at", "shingle"))
    mixed = (tokens.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low < high").select("shingle"))
    tokens = stored(tokens.join(mixed, "shingle").distinct(), "open")  # an id may come in several rows
    other = tokens.toDF("shingle", "b", "n_b", "component_b", "at_b")
    rest = (tokens.join(other, "shingle").filter("id < b and component != component_b")
            .filter(_may_link("n", "at", "n_b", "at_b", percent)).select(F.col("id").alias("a"), "b").distinct())
    more = _verified(_close(rest, own, percent), rows, size, percent)
    merged = known.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more)
    final = connected_components(merged)

    placed = (copies.select("id", "first").distinct().join(final.withColumnRenamed("id", "first"), "first", "left")
              .groupBy("id").agg(F.min(F.coalesce("component", "first")).alias("component")))
    return (sets.select("id", "n").join(placed, "id", "left")
            .select(F.col("id").alias(key), F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of near duplicates that every document belongs to."""
    return similar_documents(documents(spark, folder))
