"""Packing token sequences of one fixed length with little padding.

Shortest-pack-first over the length histogram: texts are cut at the sequence length, and
what is left of them is packed by length alone. Lengths are placed longest first, each into
the emptiest packs that still take it, and packs of the same make-up are counted, not
listed. The work on the driver thus depends on the sequence length, not on the corpus.
Pieces then find their place by their rank among the pieces of their length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sheetwise.llm.tables import documents, sized, stored
from sheetwise.llm.vocabulary import WordCodes, id_bytes, tokenizer_json
from sheetwise.llm.words import release_memory

SEQUENCE_TOKENS = 2048
END_ID = 1
_BATCH_BYTES = 1 << 20
_PIECES = ("doc_id {key}, start long, length int, ids binary, doc_tokens long, "
           "task int, nth long")


@lru_cache(maxsize=1)
def _ids(source: str) -> WordCodes:
    codes = WordCodes(source, id_bytes)
    release_memory()  # building a tokenizer takes twice what it keeps
    return codes


def cut(docs: DataFrame, source: str, key: str = "doc_id", text: str = "text",
        size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Token ids of every text and a closing ``end_id``, in pieces of at most ``size``.

    Ids are little-endian unsigned 32-bit integers side by side. ``nth`` numbers the
    pieces of one length within their task, from 0. A null text is empty and still has
    its closing id.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(source)
    schema = _PIECES.format(key=rows.schema["doc_id"].dataType.simpleString())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, end, task = _ids(shared.value), id_bytes([end_id]), TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        kind = None
        out: list[tuple] = []
        held = 0

        def batch() -> pa.RecordBatch:
            columns = list(zip(*out))
            types = [kind, pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int32(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "task", "nth"])

        for rows in batches:
            kind = rows.schema.field(0).type
            for doc, one in zip(rows.column(0).to_pylist(), rows.column(1)):
                ids = b"".join(map(codes.__getitem__, codes.chunks(one.as_py()))) + end
                total = len(ids) // 4
                for start in range(0, total, size):
                    part = ids[4 * start:4 * (start + size)]
                    length = len(part) // 4
                    out.append((doc, start, length, part, total, task, seen[length]))
                    seen[length] += 1
                    held += len(part) + 50
                if held > _BATCH_BYTES:
                    yield batch()
                    out, held = [], 0
                    release_memory()  # encoding leaves gaps between the words kept
        if out:
            yield batch()
        del codes
        _ids.cache_clear()
        release_memory()

    return rows.mapInArrow(pieces, schema)


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Pack ``counts[length]`` pieces of each length into packs of ``size``.

    Returns patterns with the number of packs of each; a pattern lists lengths with how
    often they occur in the pack, longest first.
    """
    packs: dict[int, Counter] = {}  # free space: pattern: number of packs

    def add(free: int, pattern: tuple, n: int) -> None:
        packs.setdefault(free, Counter())[pattern] += n

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            free = max(packs, default=0)
            if free < length:  # no pack takes it: open full rows of it, then one for the rest
                each = size // length
                if left >= each:
                    add(size - each * length, ((length, each),), left // each)
                if left % each:
                    add(size - left % each * length, ((length, left % each),), 1)
                break
            pattern, n = packs[free].popitem()
            if not packs[free]:
                del packs[free]
            used = min(n, left)
            if n > used:
                add(free, pattern, n - used)
            last = pattern[-1]
            longer = ((*pattern[:-1], (length, last[1] + 1)) if last[0] == length
                      else (*pattern, (length, 1)))
            add(free - length, longer, used)
            left -= used
    return [(p, n) for free in sorted(packs) for p, n in packs[free].items()]


def _places(patterns: list, first_free: int = 0) -> list[tuple[int, int, int, int, int, int]]:
    """Which ranks of each length go where: length, first and end rank, pieces in a pack,
    first sequence, offset of the first piece in it."""
    rank: Counter[int] = Counter()
    places, sequence = [], first_free
    for pattern, packs in patterns:
        offset = 0
        for length, each in pattern:
            places.append((length, rank[length], rank[length] + packs * each, each, sequence, offset))
            rank[length] += packs * each
            offset += length * each
        sequence += packs
    return places


def pack(docs: DataFrame, source: str, key: str = "doc_id", text: str = "text",
         size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """All token ids of ``docs`` in sequences of at most ``size``, one row per piece.

    A piece has its document, where it starts there, its ids, and ``sequence_id`` and
    ``offset`` of its place. An empty table gives no rows; repeated rows are packed as
    often as they occur.
    """
    pieces = stored(cut(docs, source, key, text, size, end_id), "pieces")
    spark = docs.sparkSession
    by_task = stored(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), "lengths")
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0))
                            .alias("before"))
    places = spark.createDataFrame(
        _places(pack_histogram(counts, size)),
        "length int, low long, high long, each long, sequence long, place long")
    rank = F.col("before") + F.col("nth")
    ranked = pieces.join(sized(before), ["task", "length"]).withColumn("rank", rank)
    within = F.col("rank") - F.col("low")
    return (ranked.join(F.broadcast(places), "length")  # at most a few rows per length
            .filter((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
            .select("doc_id", "start", F.col("length").cast("long").alias("length"), "ids", "doc_tokens",
                    (F.col("sequence") + F.floor(within / F.col("each"))).alias("sequence_id"),
                    (F.col("place") + within % F.col("each") * F.col("length")).alias("offset")))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document in training sequences, with a checksum of each piece's ids."""
    packed = pack(documents(spark, folder), tokenizer_json("word_bpe_49k.json", tokenizers))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
