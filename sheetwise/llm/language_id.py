"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit, a logistic model over
hashed letter n-grams, says which side of the bit a text is on. The text gets the language
whose codeword is nearest: each bit costs the logistic loss of the classifier's margin,
weighted by how well that classifier knows the language. A single wrong classifier is thus
outvoted, and two codewords about equally near flag the text as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.sampling import fit_logistic, labelled_sample
from sheetwise.llm.tables import documents
from sheetwise.llm.words import SLICE_ROWS, text_slices

BUCKETS = 4096
TRAINING_TEXTS = 2400  # over all languages; bounds what the driver fits on
UNDETERMINED = "und"
AMBIGUOUS_BELOW = 0.6

_LETTER = np.arange(256, dtype=np.uint32)
_LETTER[[b for b in range(128) if not chr(b).isalpha()]] = 32


def profiles(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of its hashed letter n-grams of one to three bytes, as
    square roots, so that the rows have length one."""
    out = [np.zeros((0, BUCKETS), np.float32)]
    for first, end, data, offsets in text_slices(pc.utf8_lower(texts)):
        codes = _LETTER[data]
        text = np.repeat(np.arange(end - first, dtype=np.int64), np.diff(offsets))
        counts = np.zeros((end - first) * BUCKETS)
        gram = np.zeros(len(codes), np.uint32)
        for n in (1, 2, 3):
            gram = gram[:len(codes) - n + 1] * np.uint32(257) + codes[n - 1:]
            bucket = (gram * np.uint32(2654435761)) >> np.uint32(20)
            inside = text[:len(gram)] == text[n - 1:]
            counts += np.bincount((text[:len(gram)] * BUCKETS + bucket)[inside],
                                  minlength=len(counts))
        counts = counts.reshape(-1, BUCKETS)
        total = np.maximum(counts.sum(1, keepdims=True), 1)
        out.append(np.sqrt(counts / total).astype(np.float32))
    return np.concatenate(out)


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 per language. Up to five languages every way to split them in two
    is a bit; more get about ten bits per doubling, the best spread of 200 random codes."""
    if languages <= 5:
        rest = [c for c in product((-1, 1), repeat=languages - 1) if -1 in c]
        return np.array([(1, *c) for c in rest], np.float32).T.reshape(languages, -1)
    random = np.random.default_rng(7)
    bits = int(np.ceil(10 * np.log2(languages)))

    def code() -> np.ndarray:
        c = random.choice([-1, 1], (languages, bits)).astype(np.float32)
        return c[:, np.abs(c.sum(0)) < languages]

    def closest(c: np.ndarray) -> float:
        return float(-(c @ c.T - 2 * bits * np.eye(len(c))).max())

    return max((code() for _ in range(200)), key=closest)


@dataclass
class LanguageModel:
    """Codewords, bit classifiers and the weight of each bit for each language."""

    languages: list[str]
    codes: np.ndarray
    bits: np.ndarray
    weights: np.ndarray

    def chances(self, x: np.ndarray) -> np.ndarray:
        """For each profile, the share of belief in each language."""
        if self.codes.shape[1] == 0:
            return np.ones((len(x), len(self.languages)))
        margins = x @ self.bits
        losses = np.logaddexp(0, -margins[:, None, :] * self.codes[None])
        far = (losses * self.weights[None]).sum(2) * self.codes.shape[1]
        near = np.exp(far.min(1, keepdims=True) - far)
        return near / near.sum(1, keepdims=True)


def fit(texts: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
        training_texts: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Learn from labelled texts; None without any.

    ``training_texts`` bounds the sample, drawn evenly from the languages; profiles are
    made in the tasks, so the driver holds that many rows of fixed size.
    """
    rows = texts.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    names = rows.select(lang).distinct().count()
    if not names:
        return None
    sample = labelled_sample(rows, lang, max(1, training_texts // names), key)

    @F.arrow_udf("binary")
    def profile(column: pa.Array) -> pa.Array:
        return pa.array([row.astype(np.float16).tobytes() for row in profiles(column)], pa.binary())

    found = sample.select(F.col(lang).alias("lang"), profile(text).alias("x")).collect()
    if not found:
        return None
    found.sort(key=lambda r: (r.lang, r.x))
    x = np.stack([np.frombuffer(r.x, np.float16) for r in found]).astype(np.float32)
    languages = sorted({r.lang for r in found})
    y = np.array([languages.index(r.lang) for r in found])
    codes = codewords(len(languages))
    if codes.shape[1] == 0:
        return LanguageModel(languages, codes, np.zeros((BUCKETS, 0), np.float32), codes)
    even = 1 / np.bincount(y)[y][:, None] / len(languages)
    bits = fit_logistic(x, codes[y], even, penalty=1e-5)
    right = np.sign(x @ bits) == codes[y]
    known = np.stack([right[y == k].mean(0) for k in range(len(languages))]) + 1e-3
    return LanguageModel(languages, codes, bits, known / known.sum(1, keepdims=True))


def identify(spark: SparkSession, model: LanguageModel | None, text: str = "text") -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``ambiguous`` for a text column.

    A text that is null or has no letter is undetermined, with score 0. Equal texts get
    equal answers; equally near codewords go to the alphabetically first language.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang string, score double, ambiguous boolean>")
    def predict(column: pa.Array) -> pa.Array:
        known = shared.value
        langs, scores = [], []
        for at in range(0, len(column), SLICE_ROWS):
            chances = known.chances(profiles(column.slice(at, SLICE_ROWS)))
            best = chances.argmax(1)
            langs += [known.languages[b] for b in best]
            scores.append(chances[np.arange(len(best)), best])
        score = np.concatenate(scores) if scores else np.zeros(0)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(score, pa.float64()),
             pa.array(score < AMBIGUOUS_BELOW)], ["lang", "score", "ambiguous"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"),
                       F.lit(True).alias("ambiguous"))
    if model is None:
        return nothing
    return F.when(F.col(text).rlike(r"\p{L}"), predict(text)).otherwise(nothing)


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row is kept from training: CRC-32 of its id as text falls in ``part``."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters."""
    docs = documents(spark, folder)
    aside = held_out("doc_id", 4, 2)
    model = fit(docs.filter(~aside))
    found = docs.select("doc_id", aside.alias("held_out"), identify(spark, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"),
                        F.col("found.ambiguous").alias("ambiguous"))
