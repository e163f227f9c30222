"""Normalised natural keys and deterministic ordering helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nk(col: str | Column) -> Column:
    """Normalised key: outer U+0020 spaces removed, then lower-cased by Unicode rules.

    Tabs and decomposed accents are kept, so 'Cello\\t' and 'cello' stay different keys.
    Spark's ``trim`` strips only the space character, which is exactly what is wanted.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def nk_ascii(col: str | Column) -> Column:
    """Like :func:`nk` but folds only ASCII letters, for sources that expect that."""
    c = F.col(col) if isinstance(col, str) else col
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.trim(c), upper, upper.lower())


def nulls_last_key(*cols: str | Column) -> list[Column]:
    """Fields for a struct that sorts ascending with nulls after every value.

    Spark orders null struct fields first; prefixing each value with its null flag
    (false < true) puts nulls last, so ``min(struct(...))`` picks the smallest non-null.
    """
    out: list[Column] = []
    for i, c in enumerate(cols):
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.isNull().alias(f"_n{i}"))
        out.append(col.alias(f"_v{i}"))
    return out


def delivery_identity(prefix: str = "") -> list[Column]:
    """The delivery identity: normalised address, postcode and client name."""
    return [
        nk(f"{prefix}DeliveryAddress").alias("ka"),
        nk(f"{prefix}DeliveryPostcode").alias("kp"),
        nk(f"{prefix}ClientName").alias("kn"),
    ]
