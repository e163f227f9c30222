"""Mixing sources, languages and topics to target weights.

How many words each combination of source, language and topic should give is found by
iterative proportional fitting: starting from what there is, shares are scaled to the
sources' targets, then the languages', then the topics', until all hold together. A
document is then drawn with the chance that its combination needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.sampling import different_values
from sheetwise.llm.tables import documents, sized, stored
from sheetwise.llm.words import SLICE_ROWS, Words, text_slices

TOPICS = 8
STARTING_TEXTS = 3_000  # texts that the first centres come from; all texts then move them
ROUNDS = 25
KEEP = 0.8  # share of all words to draw
EVENNESS = 0.7  # targets are actual shares to this power: 1 keeps them, 0 makes them equal
BUCKETS = 256
UNIT = 1 << 24  # all half-precision numbers are multiples of 1 / UNIT
FIT_ROUNDS = 30


def _word_profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shares of hashed words, as square roots, and the number of words of each text.

    Shares are rounded to half precision, as they are stored.
    """
    out, counts = [np.zeros((0, BUCKETS), np.float32)], [np.zeros(0, np.int64)]
    for first, end, data, offsets in text_slices(texts):
        words = Words(data, offsets, lower=True)
        text = np.repeat(np.arange(end - first), words.counts)
        bucket = (words.hashes % np.uint64(BUCKETS)).astype(np.int64)
        seen = np.bincount(text * BUCKETS + bucket, minlength=(end - first) * BUCKETS).reshape(-1, BUCKETS)
        out.append(np.sqrt(seen / np.maximum(words.counts, 1)[:, None]).astype(np.float16).astype(np.float32))
        counts.append(words.counts)
    return np.concatenate(out), np.concatenate(counts)


def profiles(texts: DataFrame, text: str = "text") -> DataFrame:
    """``texts`` with ``profile``, null without words, and ``words`` in place of the text; stored."""
    @F.arrow_udf("struct<profile binary, words long>")
    def describe(column: pa.Array) -> pa.Array:
        found, words = [], []
        for at in range(0, len(column), SLICE_ROWS):
            x, n = _word_profiles(column.slice(at, SLICE_ROWS))
            found += [row.tobytes() if k else None for row, k in zip(x.astype(np.float16), n)]
            words += n.tolist()
        return pa.StructArray.from_arrays([pa.array(found, pa.binary()), pa.array(words, pa.int64())],
                                          ["profile", "words"])

    rest = [c for c in texts.columns if c != text]
    return stored(texts.select(*rest, describe(text).alias("of text")).select(*rest, "of text.*"), "profiles")


def _stacked(column: pa.Array) -> np.ndarray:
    """Stored profiles as rows; a null one is zero."""
    empty = bytes(2 * BUCKETS)
    return np.frombuffer(b"".join(p or empty for p in column.to_pylist()), np.float16).reshape(-1, BUCKETS).astype(
        np.float32)


def _sums(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The sum of the rows nearest to each centre."""
    near = (x @ centres.T).argmax(1)
    return (near == np.arange(len(centres))[:, None]).astype(float) @ x.astype(float)


def _moved(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The directions of ``sums``; a centre without rows stays."""
    size = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.where(size > 0, sums / np.maximum(size, 1e-9), centres).astype(np.float32)


def find_topics(found: DataFrame, topics: int = TOPICS, rows: int = STARTING_TEXTS) -> np.ndarray:
    """Centres of ``topics`` groups of texts with similar words, from the stored ``profile`` of all.

    The first centres come from about ``rows`` different texts. Then every text is put to
    its nearest centre, in the tasks, and each centre moves to the middle of its texts,
    until none moves. Sums are added up on the executors, as whole numbers, so that they
    don't hang on the order of the texts.
    """
    start = different_values(found, "profile", rows).collect()
    x = _stacked(pa.array(sorted(bytes(r.profile) for r in start), pa.binary()))
    if not len(x):
        return np.zeros((1, BUCKETS), np.float32)
    centres = x[:1]
    while len(centres) < min(topics, len(x)):  # start far apart
        centres = np.vstack([centres, x[(x @ centres.T).max(1).argmin()]])
    for _ in range(ROUNDS):
        centres = _moved(centres, _sums(x, centres))

    for _ in range(ROUNDS):
        def add_up(batches: Iterator[pa.RecordBatch], own: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(own.shape)
            for batch in batches:
                sums += _sums(_stacked(batch.column(0)), own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(sums.size), pa.int32()), pa.array((sums * UNIT).ravel().astype(np.int64))],
                ["place", "part"])

        total = np.zeros(centres.size)
        for r in found.select("profile").mapInArrow(add_up, "place int, part long").groupBy("place").agg(
                F.sum("part").alias("total")).collect():
            total[r.place] = r.total / UNIT
        last, centres = centres, _moved(centres, total.reshape(centres.shape))
        if np.abs(centres - last).max() < 1e-4:
            break
    return centres


def nearest_topic(spark: SparkSession, centres: np.ndarray, profile: str = "profile") -> Column:
    """The topic of a stored profile."""
    shared = spark.sparkContext.broadcast(centres)

    @F.arrow_udf("int")
    def assign(column: pa.Array) -> pa.Array:
        return pa.array((_stacked(column) @ shared.value.T).argmax(1), pa.int32())

    return assign(profile)


def topic_and_words(spark: SparkSession, centres: np.ndarray, text: str = "text") -> Column:
    """Struct of the nearest topic and the number of words; null texts count as empty."""
    shared = spark.sparkContext.broadcast(centres)

    @F.arrow_udf("struct<topic int, words long>")
    def assign(column: pa.Array) -> pa.Array:
        topics, words = [], []
        for at in range(0, len(column), SLICE_ROWS):
            x, n = _word_profiles(column.slice(at, SLICE_ROWS))
            topics.append((x @ shared.value.T).argmax(1))
            words.append(n)
        join = [np.concatenate([np.zeros(0, np.int64), *c]) for c in (topics, words)]
        return pa.StructArray.from_arrays([pa.array(join[0], pa.int32()), pa.array(join[1], pa.int64())],
                                          ["topic", "words"])

    return assign(text)


def rake(words: np.ndarray, labels: list[np.ndarray], targets: list[np.ndarray], keep: float = KEEP,
         rounds: int = 500, start: np.ndarray | None = None) -> np.ndarray:
    """Words to draw from each cell, so that every dimension meets its target shares.

    ``labels`` has each cell's index in each dimension, ``targets`` the shares by index.
    No cell gives more than it has; where that makes a target impossible, the result comes
    as near as it can. Scaling begins at ``start``, or the same share of every cell.
    """
    wanted = keep * words.sum()
    drawn = keep * words.astype(float) if start is None else start
    for _ in range(rounds):
        last = drawn
        for own, shares in zip(labels, targets):
            now = np.bincount(own, drawn, len(shares))
            drawn = np.minimum(drawn * (shares * wanted / np.maximum(now, 1e-9))[own], words)
        if np.abs(drawn - last).max(initial=0) <= 1e-6 * max(wanted, 1):
            break
    return drawn


def _from_sources(words: np.ndarray, source: np.ndarray, wanted: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Words to draw from the cells of many sources, each source meeting its own ``wanted``.

    Cells of a source give in proportion to ``words * weight``, none more than it has.
    """
    level = np.zeros(len(wanted))
    while True:
        full = level[source] * weight >= 1
        given = np.bincount(source, words * full, len(wanted))
        open_ = np.bincount(source, words * weight * ~full, len(wanted))
        new = np.where(open_ > 0, (wanted - given) / np.maximum(open_, 1e-300), level)
        if (new <= level * (1 + 1e-9)).all():  # no further cell is full
            return np.minimum(words * weight * level[source], words)
        level = np.maximum(new, level)


def _drawn(sources: DataFrame, weights: np.ndarray) -> DataFrame:
    """``source``, ``kind`` and its ``words`` and ``drawn`` words, at the given weights of kinds."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, words = batch.column(2), batch.column(3).flatten().to_numpy()
            source, kind = kinds.value_parent_indices(), kinds.flatten()
            drawn = _from_sources(words, source.to_numpy(), batch.column(1).to_numpy(), weights[kind.to_numpy()])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(source), kind, pa.array(words), pa.array(drawn)],
                                             ["source", "kind", "words", "drawn"])

    return sources.select("source", "wanted", "kinds", "words").mapInArrow(
        fit, f"source {sources.schema['source'].dataType.simpleString()}, kind int, words long, drawn double")


def _level(sources: DataFrame, wanted: float) -> float:
    """The number to multiply shares by, so that all sources give ``wanted`` words together.

    Sources too small for their share give all they have, and the others make up for it.
    """
    level = 0.0
    for _ in range(FIT_ROUNDS):
        full = F.col("share") * level >= F.col("all")
        r = sources.agg(F.sum(F.when(full, F.col("all"))).alias("given"),
                        F.sum(F.when(~full, F.col("share"))).alias("open")).first()
        last, level = level, (wanted - (r.given or 0)) / r.open if r.open else level
        if level <= last * (1 + 1e-9):
            break
    return level


def _indices(values: list, shares: dict | None, words: np.ndarray, evenness: float) -> tuple[np.ndarray, np.ndarray]:
    """Each cell's index among the different values, and the target share of every value."""
    index = {v: k for k, v in enumerate(dict.fromkeys(values))}
    own = np.array([index[v] for v in values], np.int64)
    share = (np.array([shares.get(v, 0.0) for v in index], float) if shares is not None
             else np.bincount(own, words, len(index)) ** evenness)
    return own, share / max(share.sum(), 1e-9)


@dataclass
class Mix:
    """Topic centres and the table of chances by source, language and topic."""

    centres: np.ndarray
    chances: DataFrame


def plan(docs: DataFrame, targets: dict[str, dict] | None = None, keep: float = KEEP,
         evenness: float = EVENNESS) -> Mix:
    """Chances to draw documents with ``text``, ``source`` and ``lang`` by.

    ``targets`` has the wanted share of each value by dimension (``source``, ``lang``,
    ``topic``); a dimension left out gets its actual shares, evened out. Null is a value
    like any other. There may be any number of sources: each is fitted to its target where
    its row lies, and the driver scales only the sums by language and topic.
    """
    spark, targets = docs.sparkSession, targets or {}
    found = profiles(docs.select("source", "lang", "text"))
    centres = find_topics(found)
    cells = stored(found.select("source", "lang", "words", nearest_topic(spark, centres).alias("topic"))
                   .groupBy("source", "lang", "topic").agg(F.sum("words").alias("words")), "cells")
    kinds = cells.groupBy("lang", "topic").agg(F.sum("words").alias("words")).orderBy("lang", "topic").collect()
    has = np.array([k.words for k in kinds], np.int64)
    labels, shares = zip(*[_indices([k[name] for k in kinds], targets.get(name), has, evenness)
                           for name in ("lang", "topic")])
    lang = docs.schema["lang"].dataType.simpleString()
    names = F.broadcast(spark.createDataFrame([(k, r.lang, r.topic) for k, r in enumerate(kinds)],
                                              f"kind int, lang {lang}, topic int"))  # languages x topics

    same = F.col("c.lang").eqNullSafe(F.col("k.lang")) & (F.col("c.topic") == F.col("k.topic"))
    sources = (cells.alias("c").join(names.alias("k"), same).groupBy("source")
               .agg(F.sum("c.words").alias("all"), F.collect_list("kind").alias("kinds"),
                    F.collect_list("c.words").alias("words")))
    if "source" in targets:
        given = spark.createDataFrame([(k, float(v)) for k, v in targets["source"].items()],
                                      f"source {docs.schema['source'].dataType.simpleString()}, share double")
        sources = (sources.alias("s").join(given.alias("g"), F.col("s.source").eqNullSafe(F.col("g.source")), "left")
                   .select("s.*", F.coalesce("share", F.lit(0.0)).alias("share")))
    else:
        sources = sources.withColumn("share", F.pow("all", F.lit(evenness)))
    sources = stored(sources, "sources")
    wanted = keep * float(has.sum())
    sources = sources.withColumn("wanted", F.least(F.col("share") * _level(sources, wanted), F.col("all")))

    weights = np.full(len(kinds), keep)
    for _ in range(FIT_ROUNDS):
        now = np.zeros(len(kinds))
        for r in _drawn(sources, weights).groupBy("kind").agg(F.sum("drawn").alias("drawn")).collect():
            now[r.kind] = r.drawn
        meant = rake(has, labels, shares, keep, start=now)
        if np.abs(meant - now).max(initial=0) <= 1e-4 * max(wanted, 1):
            break
        weights = weights * meant / np.maximum(now, 1e-9)
        weights = np.maximum(weights / max(weights.max(initial=0), 1e-300), 1e-12)  # only their ratios count
    chance = F.coalesce(F.try_divide("drawn", "words"), F.lit(keep))
    table = _drawn(sources, weights).join(names, "kind").select("source", "lang", "topic", chance.alias("chance"))
    return Mix(centres, stored(table, "chances"))


def draw(docs: DataFrame, mix: Mix, key: str = "doc_id") -> DataFrame:
    """Adds ``mix``: a document's topic, words, chance and whether it is drawn.

    The draw hangs on a hash of the id alone, so it comes out the same again. A text
    without words costs nothing and is drawn with its combination's chance. A column
    ``mix`` that ``docs`` has is replaced.
    """
    kept = [c for c in docs.columns if c != "mix"]
    rows = docs.select(F.struct(*kept).alias("row"), topic_and_words(docs.sparkSession, mix.centres).alias("found"))
    lot = F.pmod(F.xxhash64(F.lit("mix"), F.col(f"row.{key}")), F.lit(1 << 30)) / float(1 << 30)
    same = (F.col("row.source").eqNullSafe(F.col("m.source")) & F.col("row.lang").eqNullSafe(F.col("m.lang"))
            & (F.col("found.topic") == F.col("m.topic")))
    return rows.join(sized(mix.chances).alias("m"), same, "left").select(
        "row.*", F.struct("found.topic", "found.words", "m.chance", (lot < F.col("m.chance")).alias("drawn")).alias("mix"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance in the mix and whether it is drawn."""
    docs = documents(spark, folder).select("doc_id", "text", "source", "lang")
    return draw(docs, plan(docs)).select("doc_id", "source", "lang", "mix.topic", "mix.words", "mix.chance", "mix.drawn")
