"""Text quality from preferences: a Bradley-Terry ranking.

A good text is preferred to a poor one with a chance that grows with the difference of
their scores. Scores are linear in features of a text's make-up; their coefficients
maximise the likelihood that every labelled good text is preferred to every labelled poor
one. A quantile of the training scores, the share of poor texts, is the threshold.

The pairs are never formed. What a text adds to the slope of the likelihood depends on its own
score and on how the other label's scores are spread, so each step counts scores first and
then sums over texts, both where the texts' features are stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.language_id import held_out
from sheetwise.llm.tables import documents
from sheetwise.llm.words import SLICE_ROWS, Words, text_slices
from sheetwise.session import write_and_read

ACCEPT = 0.3  # a text at the threshold gets this score
PENALTY = 1e-3
STEPS = 25
CELL = 0.02  # scores are counted in cells of this width, the outermost open
GRID = np.arange(-2000, 2001) * CELL
GAPS = np.arange(-4000, 4001) * CELL  # all differences of two cells

_UPPER, _MARK, _DIGIT = (np.array([chr(b) in kind for b in range(256)]) for kind in (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "!\"#$%&'()*+/:;<=>?@[\\]^_`{|}~", "0123456789"))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64)])[bounds])


def features(texts: pa.Array) -> np.ndarray:
    """Make-up of each text: shares of upper case, digits, marks and of each byte, and how
    much its words, word pairs and neighbouring words repeat. An empty text has zeros."""
    out = [np.zeros((0, 256 + 11), np.float32)]
    for first, end, data, offsets in text_slices(texts):
        rows = end - first
        words = Words(data, offsets)
        size, count = np.maximum(np.diff(offsets), 1), np.maximum(words.counts, 1)
        text = np.repeat(np.arange(rows), np.diff(offsets))
        byte = np.bincount(text * 256 + data, minlength=rows * 256).reshape(rows, 256)
        word_text = np.repeat(np.arange(rows), words.counts)
        last = data[words.ends - 1] if len(data) else np.zeros(0, np.uint8)

        def distinct(at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
            own = word_text[at]
            order = np.lexsort((hashes, own))
            own, hashes = own[order], hashes[order]
            new = np.ones(len(own), bool)
            new[1:] = (own[1:] != own[:-1]) | (hashes[1:] != hashes[:-1])
            return np.bincount(own[new], minlength=rows)

        same = np.zeros(len(words.hashes), bool)
        same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (word_text[1:] == word_text[:-1])
        pairs = words.windows(2)
        lengths = words.ends - words.starts
        made = [byte[:, _UPPER].sum(1) / size, byte[:, _DIGIT].sum(1) / size,
                byte[:, _MARK].sum(1) / size, _sums(_MARK[last], words.first) / count,
                _sums(same, words.first) / count, np.log1p(10 * _sums(same, words.first) / count),
                distinct(np.arange(len(lengths)), words.hashes) / count,
                distinct(*pairs) / np.maximum(words.counts - 1, 1), np.log1p(words.counts) / 10,
                _sums(lengths, words.first) / count / 10,
                np.log1p(100 * byte[:, _MARK].sum(1) / size) / 5]
        out.append(np.column_stack([*made, np.sqrt(byte / size[:, None])]).astype(np.float32))
    return np.concatenate(out)


@dataclass
class QualityModel:
    """Score of a text: the scaled features' weighted sum less the threshold."""

    middle: np.ndarray
    spread: np.ndarray
    strengths: np.ndarray
    threshold: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        above = ((x - self.middle) / self.spread) @ self.strengths - self.threshold
        odds = np.log(ACCEPT / (1 - ACCEPT))
        return 1 / (1 + np.exp(-np.clip(above + odds, -30, 30)))


def summed(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part(features, good)`` over all batches of ``rows``, added up on the executors."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = np.frombuffer(b"".join(batch["x"].to_pylist()), np.float32).reshape(batch.num_rows, -1)
                own = part(x.astype(np.float64), batch["label"].to_numpy(zero_copy_only=False) == 1)
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["part"])

    return rows.mapInArrow(parts, "part binary").rdd.map(
        lambda r: np.frombuffer(r.part, np.float64)).treeReduce(np.add)


def moments(x: np.ndarray, good: np.ndarray) -> np.ndarray:
    return np.concatenate([[good.sum(), (~good).sum()], x.sum(0), (x * x).sum(0)])


def fit(texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "quality") -> QualityModel | None:
    """Learn scores from all texts that ``labels`` marks as 1 (good) or 0; None unless both occur.

    Features are made where the texts are read and stored once, so texts don't move. Each Newton
    step reads them twice; the driver gets sums whose size doesn't depend on the number of texts.
    """
    marked = labels.select(key, F.col(label).alias("label")).filter(F.col("label").isin(0, 1))
    if len(marked.select("label").distinct().take(2)) < 2:
        return None

    @F.arrow_udf("binary")
    def made(column: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in features(column)], pa.binary())

    rows = write_and_read(texts.select(key, made(text).alias("x")).join(marked, key).select("label", "x"),
                          "quality-features")
    if len(rows.select("label").distinct().take(2)) < 2:
        return None
    n_good, n_poor, *sums = summed(rows, moments)
    first, second = np.array(sums).reshape(2, -1) / (n_good + n_poor)
    middle, spread = first, np.sqrt(np.maximum(second - first ** 2, 0)) + 1e-2
    size = len(middle)

    def counted(strengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Shares of good and of poor texts by score, and the pairs' mean loss."""
        def count(x: np.ndarray, good: np.ndarray) -> np.ndarray:
            cell = np.clip(np.rint(((x - middle) / spread) @ strengths / CELL) + len(GRID) // 2, 0, len(GRID) - 1)
            return np.bincount(cell.astype(int) + len(GRID) * ~good, minlength=2 * len(GRID)).astype(float)

        good, poor = summed(rows, count).reshape(2, -1) / np.array([[n_good], [n_poor]])
        loss = good @ np.convolve(poor, np.logaddexp(0, -GAPS), "valid")
        return good, poor, float(loss + PENALTY / 2 * strengths @ strengths)

    def step(strengths: np.ndarray, good_scores: np.ndarray, poor_scores: np.ndarray) -> np.ndarray:
        """The Newton step, with the two texts of a pair taken as independent in the curvature."""
        chance = 1 / (1 + np.exp(GAPS))  # that the text with the score higher by this gap loses
        bend = chance * (1 - chance)
        curves = [[np.convolve(poor_scores, chance, "valid"), np.convolve(poor_scores, bend, "valid")],
                  [np.convolve(good_scores, chance[::-1], "valid"), np.convolve(good_scores, bend, "valid")]]

        def slopes(x: np.ndarray, good: np.ndarray) -> np.ndarray:
            x = (x - middle) / spread
            out = []
            for own, (pull, curve) in zip((x[good], x[~good]), curves, strict=True):
                score = own @ strengths
                bent = own * np.interp(score, GRID, curve)[:, None]
                out += [np.interp(score, GRID, pull) @ own, bent.sum(0), (bent.T @ own).ravel()]
            return np.concatenate(out)

        (up, good_bent, good_square), (down, poor_bent, poor_square) = (
            (own[:size], own[size:2 * size], own[2 * size:].reshape(size, size))
            for own in summed(rows, slopes).reshape(2, -1) / np.array([[n_good], [n_poor]]))
        cross = np.outer(good_bent, poor_bent) / max(good_scores @ curves[0][1], 1e-12)
        curvature = good_square + poor_square - cross - cross.T + PENALTY * np.eye(size)
        return np.linalg.solve(curvature, up - down - PENALTY * strengths)

    strengths = np.zeros(size)
    good, poor, loss = counted(strengths)
    for _ in range(STEPS):
        change, before = step(strengths, good, poor), loss
        for _ in range(8):
            tried = counted(strengths + change)
            if tried[2] < before:
                strengths, (good, poor, loss) = strengths + change, tried
                break
            change = change / 2
        if before - loss < 1e-5 * before:
            break
    below = np.cumsum(good * n_good + poor * n_poor)
    return QualityModel(middle, spread, strengths, float(np.interp(n_poor, below, GRID + CELL / 2)))


def quality_score(spark: SparkSession, model: QualityModel | None, text: str = "text") -> Column:
    """Score of a text column from 0 to 1, higher for better texts; without a model, half.

    Null texts count as empty. Equal texts get equal scores.
    """
    if model is None:
        return F.lit(0.5)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [shared.value.scores(features(column.slice(at, SLICE_ROWS)))
                 for at in range(0, len(column), SLICE_ROWS)]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return score(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from all labels of four fifths of them."""
    docs = documents(spark, folder)
    aside = held_out("doc_id", 5, 0)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").distinct()
    model = fit(docs.filter(~aside), labels.filter(~aside))
    return (docs.select("doc_id", aside.alias("held_out"),
                        quality_score(spark, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int")))
