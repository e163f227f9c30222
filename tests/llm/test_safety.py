"""Ids, columns and texts that corpora hold now and then, all made up for the test."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from sheetwise.llm import fingerprints, secrets, stages
from sheetwise.llm.secrets import PATTERNS


@pytest.mark.parametrize("ids", [
    [-2**63, -2**63 + 1, -5, 0, 7, 2**62, 2**63 - 1],  # as far apart as 64-bit hashes
    [0, 10**15, *range(10**12, 10**12 + 60)]])  # most in one clump
def test_next_row_of_any_ids(spark, monkeypatch, ids):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 5)
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    got = fingerprints.with_next(rows, "doc_id", {"n": lambda: F.length("text")}, "text").collect()
    order = sorted(ids)
    assert {r.doc_id: (r.next_text, r.next_n) for r in got} == {
        a: (f"t{b}", len(f"t{b}")) for a, b in zip(order, order[1:] + order[:1])}


def base_spans(text):
    """Spans of the fixed patterns by Python's own engine."""
    out = []
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        out += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text)
                if len(m[group]) >= least]
    return ",".join(s for _, _, s in sorted(out))


def test_a_text_with_many_keys(spark):
    keys = [hashlib.md5(str(i).encode()).hexdigest() for i in range(50_000)]
    texts = ["\n".join(f"é secret = {k}" for k in keys), " ".join(f"api_key: {k} x" for k in keys[:130]),
             "token=abc password: AKIA" + "Z9" * 9, "", "none"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = rows.select("id", secrets.listed(secrets.pattern_spans(F.col("text"))).alias("s")).collect()
    assert {r.id: r.s for r in got} == {i: base_spans(t) for i, t in enumerate(texts)}


def test_stages_keep_columns_named_like_their_own(spark):
    own = ["mix", "mix_topic", "mix_chance", "mix_source", "row", "secret_spans", "pattern_spans"]
    text = "some words here and a password = abcdef0123456789 too"
    rows = [(i, f"{text} {i % 7}", "en", "web", len(text) + 2, *range(len(own))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"{c} int" for c in own))
    for stage in (stages.without_secrets, stages.mixed):
        kept = stage(docs)
        assert kept.columns == docs.columns
        assert {tuple(r[c] for c in own) for r in kept.collect()} == {tuple(range(len(own)))}
    assert stages.without_secrets(docs).filter("text like '%abcdef%' or n_chars != length(text)").count() == 0
