"""Date handling: strict parsing of text payment dates and UTC calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text layouts of PaymentDate: ISO first, then day-first.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payment_date(col: str | Column) -> Column:
    """Parse text as yyyy-MM-dd or dd/MM/yyyy; null when blank, malformed or not a real day.

    The whole text must match, so surrounding spaces make a value unparseable. Both
    branches use ``try_to_date`` so a bad value becomes null instead of failing the job
    under ANSI mode.
    """
    c = _col(col)
    return (
        F.when(c.rlike(ISO_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "dd/MM/yyyy"))
    )


def date_status(col: str | Column) -> Column:
    """'blank' for null text, 'ok' when it parses, 'bad' otherwise."""
    c = _col(col)
    return (
        F.when(c.isNull(), F.lit("blank"))
        .when(parse_payment_date(c).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("bad"))
    )


def utc_date(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone is."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")
