"""Column expressions used across the jobs. All are built-in Spark expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_date(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def lit_ts(t) -> Column:
    """A zone-less timestamp literal (a date means its midnight).

    Built from text, so neither the Python process nor the session time zone
    can shift it.
    """
    if isinstance(t, dt.datetime):
        return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(t.isoformat()).cast("date").cast("timestamp_ntz")


def midnight(c) -> Column:
    """The first instant of a date, as a zone-less timestamp."""
    return col(c).cast("date").cast("timestamp_ntz")


def end_of_day(c) -> Column:
    """The last second of a date (23:59:59, no fraction), at which source systems end a day."""
    return midnight(c) + F.expr("INTERVAL 1 DAY") - F.expr("INTERVAL 1 SECOND")


def hyphenate_key(c) -> Column:
    """A 32-character key as an 8-4-4-4-12 identifier, case unchanged."""
    k = col(c)
    return F.concat_ws(
        "-",
        F.substring(k, 1, 8),
        F.substring(k, 9, 4),
        F.substring(k, 13, 4),
        F.substring(k, 17, 4),
        F.substring(k, 21, 12),
    )


def utilization(limit, balance) -> Column:
    """Drawn share of the limit at one instant."""
    return F.try_divide(col(balance), col(limit))


def conversion_factor(limit, balance, ead, headroom: float = 0.05) -> Column:
    """Credit conversion factor; the first matching rule wins and there is no cap.

    0 when nothing more was drawn; ead / limit when the undrawn headroom was at
    most ``headroom`` of the limit; otherwise the share of the headroom drawn.
    """
    limit, balance, ead = col(limit), col(balance), col(ead)
    return (
        F.when(ead <= balance, F.lit(0.0))
        .when(limit - balance <= limit * F.lit(headroom), F.try_divide(ead, limit))
        .otherwise(F.try_divide(ead - balance, limit - balance))
    )


def exposure_from_factor(limit, balance, factor, headroom: float = 0.05) -> Column:
    """Exposure that a conversion factor implies: :func:`conversion_factor` read backwards, never below the balance."""
    limit, balance, factor = col(limit), col(balance), col(factor)
    return F.when(limit - balance <= limit * F.lit(headroom), F.greatest(balance, factor * limit)).otherwise(
        balance + factor * (limit - balance)
    )


def elapsed_days(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def right_closed_bucket(value, buckets) -> tuple[Column, Column]:
    """Label and 1-based ordinal of right-closed buckets ``(label, upper)``; the last is open."""
    v = col(value)
    label = None
    ordinal = None
    for i, (name, upper) in enumerate(buckets, start=1):
        cond = v.isNotNull() if upper is None else (v <= F.lit(upper))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        ordinal = F.when(cond, F.lit(i)) if ordinal is None else ordinal.when(cond, F.lit(i))
    return label, ordinal


def strip_space(c) -> Column:
    """Text without white space of any kind, tabs and line breaks included, at its ends."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def parse_date_text(c, formats=("dd/MM/yyyy", "dd.MM.yyyy", "yyyy-MM-dd")) -> Column:
    """First format that parses the trimmed text as a real date, else null."""
    s = strip_space(c)
    attempts = [F.try_to_date(s, f) for f in formats]
    return F.coalesce(*attempts)


def clean_id(c) -> Column:
    """A hand-typed id with surrounding white space removed and letters lower-cased."""
    return F.lower(strip_space(c))


def json_text(c) -> Column:
    """JSON text with escapes decoded (``\\u00f6`` reads as ``ö``); raw text if it is not JSON."""
    return F.coalesce(F.to_json(F.try_parse_json(col(c))), col(c))


def month_start(c) -> Column:
    return F.trunc(col(c), "month")
