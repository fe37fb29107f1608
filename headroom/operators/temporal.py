"""Temporal joins Spark has no native operator for.

* :func:`asof_join` finds, for each probe instant, the validity interval of
  the same key that contains it. Intervals are replicated into the calendar
  years they touch and joined on ``(key, year)`` plus the bounds: each probe
  meets only the few intervals of its year, and a key with a long history is
  spread over many join keys instead of one.
* :func:`expand_days` turns an interval into one row per calendar day with
  ``explode(sequence(...))``: a map-side generator, no join and no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.functions.columns import col, lit_date


def year_bucket(instant: str | Column, year_span: tuple[int, int]) -> Column:
    """The year of an instant; earlier and later ones count as the first and last year of the span."""
    return F.greatest(F.lit(year_span[0]), F.least(F.lit(year_span[1]), F.year(col(instant))))


def asof_join(
    probes: DataFrame,
    intervals: DataFrame,
    on: str | list[str],
    probe_ts: str | Column,
    start: str = "rev_timestamp",
    end: str = "lookup_end",
    how: str = "inner",
    year_span: tuple[int, int] | None = None,
    bucket: str | None = None,
) -> DataFrame:
    """Attach to each probe the interval ``start <= probe_ts <= end`` of the same key.

    ``intervals`` must not overlap per key (see ``lookup_end`` in
    :mod:`headroom.plans.limits`), so a probe matches at most one interval and
    probe multiplicity is kept. Interval columns other than the keys are added
    to the probe row as they are; ``how`` is ``inner`` or ``left``.

    Intervals are replicated only into the years of ``year_span``, by default those
    the probes span (one scalar aggregate), so an open-ended interval does not
    fan out to its far-future end. The span changes only how rows are dealt
    out, never what matches. ``bucket`` names a column of the probes that holds
    :func:`year_bucket` already, so that an earlier partitioning by it is reused.
    """
    keys = [on] if isinstance(on, str) else list(on)
    p = probes.withColumn("_probe_ts", col(probe_ts))
    if year_span is None:
        span = p.agg(F.min(F.year("_probe_ts")), F.max(F.year("_probe_ts"))).first()
        year_span = (span[0], span[1]) if span[0] is not None else (0, 0)
        intervals = intervals.filter((F.year(end) >= year_span[0]) & (F.year(start) <= year_span[1]))
    p = p.withColumn("_probe_year", F.col(bucket) if bucket else year_bucket("_probe_ts", year_span))
    years = F.sequence(year_bucket(start, year_span), year_bucket(end, year_span))
    iv = intervals.select(
        *[F.col(k).alias(f"_iv_{k}") for k in keys],
        *[F.col(c) for c in intervals.columns if c not in keys],
    ).filter(F.col(start) <= F.col(end)).withColumn("_iv_year", F.explode(years))
    cond = [p[k] == iv[f"_iv_{k}"] for k in keys] + [
        p["_probe_year"] == iv["_iv_year"],
        iv[start] <= p["_probe_ts"],
        p["_probe_ts"] <= iv[end],
    ]
    joined = p.join(iv, cond, how)
    return joined.drop("_probe_ts", "_probe_year", "_iv_year", *[f"_iv_{k}" for k in keys])


def expand_days(
    df: DataFrame,
    first_day: Column,
    last_day: Column,
    calendar_start: dt.date,
    calendar_end: dt.date,
    name: str = "day",
) -> DataFrame:
    """One row per calendar day from ``first_day`` to ``last_day``, clipped to the calendar.

    Rows whose clipped range is empty yield nothing; the range is clipped
    before ``sequence`` so an open-ended interval never expands past the calendar.
    """
    lo = F.greatest(first_day, lit_date(calendar_start))
    hi = F.least(last_day, lit_date(calendar_end))
    return (
        df.withColumn("_lo", lo)
        .withColumn("_hi", hi)
        .filter(F.col("_lo") <= F.col("_hi"))
        .withColumn(name, F.explode(F.sequence(F.col("_lo"), F.col("_hi"))))
        .drop("_lo", "_hi")
    )
