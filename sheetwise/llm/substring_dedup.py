"""Removing passages that earlier documents already have, by level-wise doubling.

A window of words can only repeat if the shorter windows in it do. Windows of a few words are
therefore compared first, and only where they repeat are windows of twice the length looked
at, level by level up to the wanted one, or until nothing repeats. Still longer windows need
no level of their own: each repeated one is covered by repeated windows of the wanted length.

A level compares one short window for each long one, the one with the smallest hash, which
both copies of a long window choose alike. What repeats is remembered in a bitmap of fixed
size; a bit set by chance costs time, not correctness. Windows of the wanted length are
compared by 64-bit hashes, so of 10**13 different ones about one in two million is taken for
another.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.tables import documents, sized, stored
from sheetwise.llm.words import Words, text_slices

WINDOW_WORDS = 13
SHORTEST_WORDS = 4  # below that, nearly everything repeats
BITMAP_BITS = 27  # 16 MB at the driver and, for each level, in each worker


def levels(window: int, shortest: int = SHORTEST_WORDS) -> list[int]:
    """Lengths to compare, each at most twice the one before it, ending at ``window``."""
    lengths = [window]
    while lengths[0] >= 2 * shortest - 1:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _least(words: Words, starts: np.ndarray, length: int, window: int) -> np.ndarray:
    """The smallest hash of the runs of ``length`` words in each window that begins at ``starts``."""
    at, hashes = words.windows(length)
    least = np.zeros(len(words.hashes), np.uint64)
    least[at] = hashes
    seen, runs = 1, window - length + 1
    while seen < runs:  # each step joins two stretches of starts that have their minimum
        step = min(seen, runs - seen)
        least = np.minimum(least[:-step], least[step:])
        seen += step
    return least[starts]


def _rows(hashes: np.ndarray, texts: np.ndarray, ids: pa.Array) -> pa.RecordBatch:
    """Distinct hashes of each text with the text's id."""
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes[new].view(np.int64)), ids.take(pa.array(texts[new]))], ["hash", "id"])


def _repeated(rows: DataFrame) -> DataFrame:
    """Hashes found under several ids, with the smallest."""
    return (rows.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"))
            .filter(F.col("first") < F.col("last")).select("hash", "first"))


def _bitmap(hashes: DataFrame, bits: int = BITMAP_BITS) -> np.ndarray:
    """Bits at the top ``bits`` of the hashes, gathered in the tasks as 64-bit words."""
    slot = F.shiftrightunsigned("hash", 64 - bits)
    packed = (hashes.groupBy(F.shiftrightunsigned(slot, 6).alias("word"))
              .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - bits}) & 63 as int))"))
                   .alias("bits")).toArrow())
    out = np.zeros(1 << (bits - 6), np.int64)
    out[packed["word"].to_numpy()] = packed["bits"].to_numpy()
    return out.view(np.uint8)


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _candidates(docs: DataFrame, length: int, window: int, passed: list[tuple[int, Broadcast]]) -> DataFrame:
    """Hashes to compare at ``length``, from the windows that repeat at all lengths in ``passed``."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_slices(batch.column(1)):
                words = Words(data, offsets)
                starts, _ = words.windows(window)
                for shorter, bitmap in passed:
                    if len(starts):
                        starts = starts[_marked(bitmap.value, _least(words, starts, shorter, window))]
                if len(starts):
                    yield _rows(_least(words, starts, length, window), words.texts_of(starts) + first,
                                batch.column(0))

    return docs.mapInArrow(hashes, f"hash long, id {docs.schema['id'].dataType.simpleString()}")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   window: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the words of passages that a document of smaller id has.

    A word goes if a run of ``window`` words around it also occurs in a document with a
    smaller id. Returns ``key``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by single spaces. Null texts have no words. Rows that share an id don't
    take words from each other; rows without an id keep all words.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    named = rows.filter(F.col("id").isNotNull())
    # Whole copies need no comparison by windows: all but the first lose every window.
    digests = stored(named.select("id", F.md5("text").alias("digest")), "digests")
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"))
    copies = stored(digests.join(firsts, "digest").filter(F.col("id") > F.col("first"))
                    .select("id", "digest").distinct(), "copies")
    is_copy = (F.col("c.id") == F.col("d.id")) & (F.col("c.digest") == F.md5("d.text"))
    originals = named.alias("d").join(sized(copies).alias("c"), is_copy, "left_anti")

    passed: list[tuple[int, Broadcast]] = []
    *shorter, _ = levels(window)
    for length in shorter:
        bitmap = _bitmap(_repeated(_candidates(originals, length, window, passed)))
        if not bitmap.any():  # no candidate is left for the longer ones
            originals = originals.limit(0)
            break
        passed.append((length, docs.sparkSession.sparkContext.broadcast(bitmap)))
    found = _candidates(originals, window, window, passed)
    taken = (found.join(_repeated(found), "hash").filter(F.col("id") > F.col("first"))
             .groupBy("id").agg(F.collect_set("hash").alias("taken")))
    marked = (rows.alias("d").join(sized(copies).alias("c"), is_copy, "left")
              .select("d.id", "d.text", F.col("c.id").isNotNull().alias("copy"))
              .join(taken, "id", "left"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copy, taken = batch.column(2).to_pylist(), batch.column(3)
            for first, end, data, offsets in text_slices(batch.column(1)):
                words = Words(data, offsets)
                kept, removed = [], []
                for row in range(first, end):
                    a, b = words.first[row - first:row - first + 2]
                    own = bytes(data[offsets[row - first]:offsets[row - first + 1]]).split()
                    gone = np.zeros(b - a + 1, np.int64)
                    if copy[row] and b - a >= window:
                        gone[0] = 1
                    elif taken[row].is_valid and b - a >= window:
                        at = np.arange(a, b - window + 1)
                        hashes = words.sequences(at, at + window).view(np.int64)
                        hit = np.flatnonzero(np.isin(hashes, taken[row].values.to_numpy()))
                        gone[hit] += 1
                        gone[hit + window] -= 1
                    stay = np.cumsum(gone)[:-1] == 0
                    removed.append(int(len(stay) - stay.sum()))
                    kept.append(b" ".join(own if stay.all() else compress(own, stay)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(words.counts, pa.int64()),
                     pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["id", "n_words", "n_removed", "kept"])

    kind = rows.schema["id"].dataType.simpleString()
    return (marked.mapInArrow(remove, f"id {kind}, n_words long, n_removed long, kept string")
            .withColumnRenamed("id", key))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier documents already have, and a digest of the rest."""
    return remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
