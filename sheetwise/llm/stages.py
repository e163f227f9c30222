"""Corpus filters that take the columns of ``documents`` and give them back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwise.llm import language_id, mixing, secrets, shingle_join
from sheetwise.llm.tables import sized, stored

# Near copies to drop: looser than exact reuse, so that scattered edits don't hide a copy.
COPY_SHINGLE_WORDS = 5
COPY_PERCENT = 80
LEAST_CERTAIN = 0.8  # score from which a language counts as told; sentences of a few words reach it


def with_known_language(docs: DataFrame) -> DataFrame:
    """Documents whose language can be told, each with a ``lang``: its own, or else the one found.

    Texts without letters go, and those that are like no known language or like several.
    """
    model = language_id.fit(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # Exploded, so that the filter and the new column share one look at each text.
    found = docs.withColumn("found language", F.explode(F.array(language_id.identify(docs.sparkSession, model))))
    return (found.filter(F.col("found language.score") >= LEAST_CERTAIN)
            .withColumn("lang", F.coalesce("lang", "found language.lang")).select(*docs.columns))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The document of smallest id from each cluster of near duplicates.

    Of rows that share an id one stays; rows without id all do.
    """
    clusters = stored(shingle_join.similar_documents(docs, size=COPY_SHINGLE_WORDS, percent=COPY_PERCENT), "clusters")
    kept = stored(clusters.filter("doc_id = component_id").groupBy("doc_id").agg(
        (F.count(F.lit(1)) > 1).alias("repeated")), "kept")
    out = docs.join(sized(kept.filter("not repeated").select("doc_id")), "doc_id", "left_semi").unionByName(
        docs.filter("doc_id is null"))
    repeated = kept.filter("repeated").select("doc_id")
    if not repeated.isEmpty():
        out = out.unionByName(docs.join(sized(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return out.select(*docs.columns)


def _apart(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` as one column ``row``, and copies of ``columns``: no new column can clash with theirs."""
    return docs.select(F.struct("*").alias("row"), *columns)


def without_secrets(docs: DataFrame) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars`` counted anew."""
    ratios = secrets.train(secrets.labelled_strings(docs))
    found = secrets.find_secrets(_apart(docs, "text"), ratios).withColumn(
        "text", secrets.masked(F.col("text"), F.col("secret_spans")))
    size = F.when(F.size("secret_spans") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(
        F.col("row.n_chars"))
    new = {"text": F.col("text"), "n_chars": size}
    return found.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mixed(docs: DataFrame) -> DataFrame:
    """Documents drawn so that sources, languages and topics meet their targets."""
    drawn = mixing.draw(_apart(docs, "doc_id", "text", "source", "lang"), mixing.plan(docs))
    return drawn.filter("mix.drawn").select("row.*")
