"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed, and of every ``WINDOW`` runs in a row the one with
the smallest hash is kept, the rightmost of equal ones. Two texts that share
``GRAM + WINDOW - 1`` characters in a row are thus sure to share a kept hash, and the positions
say where. White space counts as one space, however long. Everything is built from SQL
expressions, so texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sheetwise.llm.columns import let
from sheetwise.llm.tables import documents

GRAM = 16
WINDOW = 32  # a power of two
_POSITION = 28  # low bits of a packed entry; the 36 above them are hash
_MASK = (1 << _POSITION) - 1
RANGE_ROWS = 2_000
MAX_RANGES = 10_000


def _plain(text: Column) -> Column:
    """The text as it is fingerprinted: white space as one space, none around it."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " "))


def _picks(chars: Column) -> Column:
    """The kept hashes of plain text."""
    def grams(chars: Column) -> Column:
        # Looks ahead from each character, so that runs overlap.
        runs = F.regexp_extract_all(chars, F.lit(f"(?s)(?=(.{{{GRAM}}}))."), F.lit(1))
        return F.transform(F.when(F.length(chars) < GRAM, F.array(chars)).otherwise(runs),
                           lambda run, i: F.xxhash64(run).bitwiseAND(~_MASK) + (_MASK - i))

    def least(hashes: Column, step: int = 1) -> Column:
        if step == WINDOW:
            return hashes
        size = F.size(hashes) - step
        return let(F.zip_with(F.slice(hashes, 1, size), F.slice(hashes, step + 1, size), lambda a, b: F.least(a, b)),
                    lambda x: least(x, 2 * step))

    def picked(hashes: Column) -> Column:
        return F.when(F.size(hashes) < WINDOW, F.array(F.array_min(hashes))).otherwise(F.array_distinct(least(hashes)))

    none = F.array().cast("array<long>")
    return F.when(chars == "", none).otherwise(let(grams(chars), picked))


def winnowed(text: Column) -> Column:
    """The kept hashes of a text in order of position.

    Each is packed in a long: the hash above, the distance of its position from
    ``_MASK`` below, so that of equal hashes the rightmost is the smallest. A text of fewer
    than ``GRAM`` characters has one hash, an empty or null one none.
    """
    return let(_plain(text), _picks)


def _position(packed: Column) -> Column:
    return F.lit(_MASK) - packed.bitwiseAND(_MASK)


def winnowed_joint(head: Column, tail: Column, head_picks: Column, tail_picks: Column) -> Column:
    """``winnowed(concat(head, tail))``, where only what lies around the joint is hashed.

    ``head_picks`` and ``tail_picks`` are kept hashes of texts that begin with ``head`` and
    with ``tail``. Windows inside ``head`` and ``tail`` keep the same hashes there.
    """
    span = GRAM + WINDOW - 1  # characters under one window

    def upto(picks: Column, last: Column) -> Column:
        return F.filter(picks, lambda p: _position(p) <= last)

    def joined(x: Column) -> Column:
        size = F.length(x["whole"])
        start = F.greatest(x["head"] - span, F.lit(0))
        end = F.when(x["tail"] >= span, size - x["tail"] + span).otherwise(size)
        middle = let(F.substring(x["whole"], start + 1, end - start), _picks)
        own = F.struct(x["head"].alias("head"), x["tail"].alias("tail"), start.alias("start"),
                       (size - x["tail"]).alias("moved"), middle.alias("middle"))
        return let(own, put_together)

    def put_together(x: Column) -> Column:
        none = F.array().cast("array<long>")
        # The first window around the joint is the last one inside ``head``.
        before = let(_position(x["middle"][0]) + x["start"], lambda last: upto(head_picks, last))
        edge = x["tail"] - span  # where the last window inside ``tail`` starts
        in_last = F.filter(tail_picks, lambda p: _position(p).between(edge, edge + WINDOW - 1))
        after = let(_position(F.array_min(in_last)), lambda last: upto(tail_picks, last))
        return F.array_distinct(F.concat(
            F.when(x["head"] >= span, before).otherwise(none),
            F.transform(x["middle"], lambda p: p - x["start"]),
            F.when(x["tail"] >= span, F.transform(after, lambda p: p - x["moved"])).otherwise(none)))

    parts = F.struct(_plain(F.concat(head, tail)).alias("whole"), F.length(_plain(head)).alias("head"),
                     F.length(_plain(tail)).alias("tail"))
    return let(parts, joined)


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints' hashes; of two empty ones, 1."""
    def hashes(packed: Column) -> Column:
        return F.array_distinct(F.transform(packed, lambda p: F.shiftrightunsigned(p, _POSITION)))

    def ratio(x: Column, y: Column) -> Column:
        both = F.size(F.array_intersect(x, y))
        return both / (F.size(x) + F.size(y) - both)

    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(
        let(hashes(a), lambda x: let(hashes(b), lambda y: ratio(x, y))))


def readable(packed: Column) -> Column:
    """A fingerprint as text: ``position:hash`` of each entry, joined by spaces."""
    return F.array_join(F.transform(packed, lambda p: F.concat_ws(
        ":", _position(p), F.hex(F.shiftrightunsigned(p, _POSITION)))), " ")


def _place(value: Column, bounds: np.ndarray) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, by halving."""
    table = F.lit(bounds)

    def search(found: Column, step: int) -> Column:
        if not step:
            return found
        more = F.coalesce(F.get(table, found + step - 1) <= value, F.lit(False))
        return let(found + F.when(more, step).otherwise(0), lambda x: search(x, step // 2))

    return search(F.lit(0), 1 << (len(bounds).bit_length() - 1))


def with_next(rows: DataFrame, key: str, columns: dict[str, Callable[[], Column]], value: str) -> DataFrame:
    """Adds ``next_<value>``, that column of the row with the next larger integer ``key``.

    The last row gets the first one's. Rows are cut into ranges of about as many ids, each ordered on its
    own; the first row of a range is also sent to the range before it, and dropped there
    once it has been seen. Of rows with equal ids, the smaller ``value`` comes first.
    ``columns`` are added where the rows lie in order and get a ``next_`` column too.
    """
    ranges = min(MAX_RANGES, rows.count() // RANGE_ROWS + 1)
    shares = [i / ranges for i in range(1, ranges)]
    bounds = rows.agg(F.percentile_approx(key, shares, 10_000)).first()[0] if shares else None
    bounds = np.unique(np.array(bounds or [], np.int64))
    ranges = len(bounds) + 1
    at = F.when(F.col(key).isNull(), 0).otherwise(_place(F.col(key), bounds)) if len(bounds) else F.lit(0)
    firsts = dict(rows.groupBy(at.alias("range")).agg(F.min(key)).collect())
    used = sorted(r for r, first in firsts.items() if first is not None)
    first, before = np.full(ranges, np.iinfo(np.int64).min), np.zeros(ranges, np.int32)
    for i, r in enumerate(used):
        first[r], before[r] = firsts[r], used[i - 1]
    here = F.struct(at.alias("range"), F.lit(False).alias("guest"))
    there = F.struct(F.get(F.lit(before), at).alias("range"), F.lit(True).alias("guest"))
    placed = rows.withColumn("place", F.explode(
        F.when(F.get(F.lit(first), at) == F.col(key), F.array(here, there)).otherwise(F.array(here))))
    # Plain columns, so that both windows below share one exchange.
    placed = placed.select(*rows.columns, F.col("place.range").alias("place range"),
                           F.col("place.guest").alias("place guest"))
    order = Window.partitionBy("place range").orderBy("place guest", key, value)
    out = placed.withColumn(f"next_{value}", F.lead(value).over(order))
    for name, made in columns.items():
        out = out.withColumn(name, made())
        out = out.withColumn(f"next_{name}", F.lead(name).over(order))
    return out.filter(~F.col("place guest")).drop("place range", "place guest")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited one, whose second half is replaced
    by the beginning of the next document, with their likeness."""
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(docs, "doc_id", {"picks": lambda: winnowed(F.col("text"))}, "text")
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    head, tail = F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half)
    rows = (rows.select("doc_id", size.cast("long").alias("n_chars"), head.alias("head"), tail.alias("tail"),
                        "picks", "next_picks")
            .select("doc_id", "n_chars", F.sha2(F.concat("head", "tail"), 256).alias("edited_sha256"), "picks", "next_picks",
                    winnowed_joint(F.col("head"), F.col("tail"), F.col("picks"), F.col("next_picks")).alias("edited_picks")))
    return rows.select("doc_id", "n_chars", "edited_sha256", readable(F.col("picks")).alias("fingerprint"),
                       readable(F.col("edited_picks")).alias("edited_fingerprint"),
                       likeness(F.col("picks"), F.col("edited_picks")).alias("near_edited"),
                       likeness(F.col("picks"), F.col("next_picks")).alias("near_next"))
