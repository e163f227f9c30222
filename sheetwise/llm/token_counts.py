"""Token counts of texts without tokenizing every word.

Two tiers of lookup stand before the tokenizer, both inside the tasks, so no word is ever
shuffled: a compact broadcast table with the token counts of the corpus' frequent words,
and behind it what the worker has already encoded itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.tables import documents
from sheetwise.llm.vocabulary import WordCodes, tokenizer_json

FREQUENT_WORDS = 50_000  # entries of the broadcast table, about 1 MB
SAMPLE_ROWS = 2_000  # rows whose words fill that table; it changes the speed, not the counts
MODEL_LENGTH = 512


@lru_cache(maxsize=2)
def _counts(source: str) -> WordCodes:
    return WordCodes(source, len)


def frequent_words(texts: DataFrame, source: str, text: str = "text",
                   rows: int = SAMPLE_ROWS, words: int = FREQUENT_WORDS) -> dict[str, int]:
    """Token counts of the most frequent words in about ``rows`` rows of ``texts``."""
    total = texts.count()
    part = F.pmod(F.xxhash64(text), F.lit(1 << 30)) < int(rows / max(total, 1) * (1 << 30))
    sample = texts.filter(part & F.col(text).isNotNull()).select(F.col(text).alias("text")).limit(2 * rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for one in batch.column(0).to_pylist():
                seen.update(_counts(source).chunks(one))
        top = seen.most_common(words)
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()),
                                          pa.array([n for _, n in top], pa.int64())],
                                         ["word", "n"])

    top = (sample.mapInArrow(count, "word string, n long").groupBy("word")
           .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(words).collect())
    codes = WordCodes(source, len)
    return {r.word: codes[r.word] for r in top if len(r.word) < 100}


def token_count(spark: SparkSession, source: str, frequent: dict[str, int],
                text: str = "text") -> Column:
    """Number of tokens of a text column; null and empty texts have none."""
    shared = spark.sparkContext.broadcast((source, frequent))

    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        own, known = shared.value
        codes = _counts(own)
        if codes.known is not known:
            codes.known = known
            codes.update(known)
        return pa.array([sum(map(codes.__getitem__, codes.chunks(t.as_py()))) for t in column],
                        pa.int64())

    return count(F.coalesce(F.col(text), F.lit("")))


def document_token_counts(spark: SparkSession, folder: str,
                          tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the model's length."""
    docs = documents(spark, folder)
    source = tokenizer_json("byte_bpe_50k.json", tokenizers)
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                          .alias("n_bytes"),
                          token_count(spark, source, frequent_words(docs, source)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MODEL_LENGTH)
