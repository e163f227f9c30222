"""Finding secrets in texts: fixed patterns, and strings that look random.

Keys and tokens are random strings, and ordinary identifiers are not. One Markov model of
neighbouring characters is trained for each kind on labelled samples; a string that the
first explains much better than the second is taken for a secret. Everything is built from
SQL expressions, so texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.columns import let
from sheetwise.llm.sampling import different_values
from sheetwise.llm.tables import documents

# Patterns with the shortest match, or value, that counts; listed in order of precedence.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
# Runs of less than the shortest length can't hold a match: quick to rule out.
HINTS = {"assign": r"(?i:password|passwd|secret|token|api_?key)", "access": "AKIA", "hex": "[0-9a-f]{24}"}
STRING = r"[A-Za-z0-9+/_=-]{16,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SAMPLE_ROWS = 4_000
LEAST_EVIDENCE = 12.0  # log-likelihood ratio from which a string counts as random
PIECE = 64
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _running_sums(numbers: Column) -> Column:
    """For each number, the sum up to it.

    Arrays grow by copying, so sums are first made within pieces and then carried over them.
    """
    def last(values: Column) -> Column:
        return F.get(values, F.size(values) - 1)

    def sums(values: Column) -> Column:
        return F.aggregate(values, F.array().cast("array<int>"), lambda done, x: F.concat(
            done, F.array(F.coalesce(last(done), F.lit(0)) + x)))

    def carried(pieces: Column) -> Column:
        return F.flatten(F.zip_with(pieces, sums(F.transform(pieces, last)),
                                    lambda own, upto: F.transform(own, lambda x: x + upto - last(own))))

    return let(numbers, lambda n: let(F.transform(
        F.sequence(F.lit(0), F.floor((F.size(n) - 1) / PIECE).cast("int")),
        lambda i: sums(F.slice(n, i * PIECE + 1, PIECE))), carried))


def _matches(text: Column, pattern: str, group: int, counts: Callable[[Column], Column], kind: str,
             rank: int, hint: str) -> Column:
    """Spans of all matches, from left to right, whose ``group`` counts."""
    regex = F.lit(pattern)

    def spans(hits: Column) -> Column:
        ends = _running_sums(F.zip_with(F.split(text, pattern, -1), hits, lambda gap, hit: F.length(gap)
                                        + F.coalesce(F.length(hit), F.lit(0))))
        values = hits if group == 0 else F.regexp_extract_all(text, regex, F.lit(group))
        found = F.filter(F.arrays_zip(hits.alias("hit"), values.alias("value"), ends.alias("end")),
                         lambda x: F.coalesce(counts(x["value"]), F.lit(False)))
        return F.transform(found, lambda x: F.struct(
            (x["end"] - F.length(x["hit"])).alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"),
            F.lit(kind).alias("kind")))

    return F.when(text.rlike(hint), let(F.regexp_extract_all(text, regex, F.lit(0)), spans)).otherwise(
        F.array().cast(SPAN))


def pattern_spans(text: Column) -> Column:
    """Spans of the fixed patterns, by start and then by pattern."""
    return F.array_sort(F.concat(*[
        _matches(text, pattern, group, lambda value, least=least: F.length(value) >= least, kind, rank, HINTS[kind])
        for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())]))


def labelled_strings(texts: DataFrame, text: str = "text", rows: int = SAMPLE_ROWS) -> DataFrame:
    """``value`` and ``random``: values that the patterns find, and longer words as ordinary ones.

    The values come from about ``rows`` texts that hold some, however rare these are, and
    the words from about as many of all texts.
    """
    own = F.col(text)
    secret = F.regexp_extract_all(own, F.lit(PATTERNS["assign"][0]), F.lit(1))
    plain = F.regexp_extract_all(own, F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z_-]{6,40}(?![A-Za-z0-9+/_=-])"), F.lit(0))
    holding = texts.filter(own.rlike(HINTS["assign"]) & F.exists(secret, lambda v: F.length(v) >= PATTERNS["assign"][2]))
    return (different_values(holding, text, rows).select(F.explode(secret).alias("value"), F.lit(True).alias("random"))
            .unionByName(different_values(texts, text, rows).select(F.explode(plain).alias("value"),
                                                                    F.lit(False).alias("random")))
            .filter(F.length("value") >= 6))


def train(strings: DataFrame) -> np.ndarray:
    """Log-likelihood ratios of character pairs, random against ordinary.

    ``strings`` has ``value`` and the boolean ``random``. Counts are smoothed, so without
    any sample of a kind its characters are equally likely.
    """
    chars = F.split("value", "")
    pairs = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.concat(chars[i - 1], chars[i]))
    counts = (strings.filter(F.length("value") > 1).select("random", F.explode(pairs).alias("pair"))
              .filter(F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}$")).groupBy("random", "pair").count().collect())
    seen = np.ones((2, len(ALPHABET), len(ALPHABET))) * 0.5
    for r in counts:
        seen[int(r.random), ALPHABET.index(r.pair[0]), ALPHABET.index(r.pair[1])] += r["count"]
    chance = np.log(seen / seen.sum(2, keepdims=True))
    return np.round(chance[1] - chance[0], 3)


def evidence(string: Column, ratios: np.ndarray) -> Column:
    """Log-likelihood ratio of a string of ``ALPHABET`` characters."""
    places = np.zeros(128, np.int64)
    for i, c in enumerate(ALPHABET):
        places[ord(c)] = i
    table, place = F.lit(ratios.ravel()), F.lit(places)
    start = F.struct(F.lit(-1).cast("long").alias("last"), F.lit(0.0).alias("sum"))

    def step(state: Column, c: Column) -> Column:
        at = F.get(place, F.ascii(c))
        gain = F.when(state["last"] < 0, 0.0).otherwise(
            F.get(table, (state["last"] * len(ALPHABET) + at).cast("int")))
        return F.struct(at.alias("last"), (state["sum"] + gain).alias("sum"))

    return F.aggregate(F.split(string, ""), start, step)["sum"]


def random_spans(text: Column, ratios: np.ndarray, least: float = LEAST_EVIDENCE) -> Column:
    """Spans of strings with letters and digits that look random."""
    def looks_random(string: Column) -> Column:
        return string.rlike("[0-9]") & string.rlike("[A-Za-z]") & (evidence(string, ratios) >= least)

    return _matches(text, STRING, 0, looks_random, "random", len(PATTERNS), STRING)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, ratios: np.ndarray, text: str = "text") -> DataFrame:
    """Adds ``pattern_spans`` and ``secret_spans``, replacing columns of these names.

    The first has the matches of the fixed patterns, the second these and the strings that
    look random. Positions count code points from 0, ends are exclusive. A null text has
    no spans.
    """
    own = F.coalesce(F.col(text), F.lit(""))
    return (docs.withColumn("pattern_spans", pattern_spans(own))
            .withColumn("secret_spans", F.array_sort(F.concat("pattern_spans", random_spans(own, ratios)))))


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span, overlapping ones together, replaced by ``mask``."""
    def step(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        new = s["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(new, F.concat(state["out"], between, F.lit(mask))).otherwise(state["out"]).alias("out"))

    done = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has secrets."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = find_secrets(docs, train(labelled_strings(docs)))

    def number(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, PATTERNS),
                        F.sha2(listed(F.col("pattern_spans")), 256).alias("base_sha256"),
                        listed(F.col("secret_spans")).alias("spans"))
