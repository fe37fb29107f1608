"""Text renderings of typed values that keep nulls as nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _plain_double(c: Column) -> Column:
    """A double as the shortest decimal that reads back to it, never in E-notation.

    Spark renders doubles like Java: plain between 1e-3 and 1e7, otherwise as
    ``d.dddE±k``. The E-form is rewritten by moving the decimal point.
    """
    s = c.cast("string")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(s, "^-", "")
    lead = F.regexp_extract(body, r"^(\d)\.(\d+)E(-?\d+)$", 1)
    frac = F.regexp_extract(body, r"^(\d)\.(\d+)E(-?\d+)$", 2)
    exp = F.regexp_extract(body, r"^(\d)\.(\d+)E(-?\d+)$", 3).cast("int")
    frac = F.when(frac == "0", F.lit("")).otherwise(frac)
    digits = F.concat(lead, frac)
    n_frac = F.length(frac)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    large = F.when(
        n_frac <= exp,
        F.concat(digits, F.repeat(F.lit("0"), exp - n_frac), F.lit(".0")),
    ).otherwise(
        F.concat(lead, frac.substr(F.lit(1), exp), F.lit("."), frac.substr(exp + 1, F.lit(1000)))
    )
    converted = F.concat(sign, F.when(exp < 0, small).otherwise(large))
    return F.when(s.contains("E"), converted).otherwise(s)


def _plain_timestamp(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus the non-zero fraction of a second without trailing zeros."""
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    frac = F.regexp_replace(F.date_format(c, "SSSSSS"), "0+$", "")
    return F.when(c.isNull(), F.lit(None)).when(frac == "", base).otherwise(F.concat(base, F.lit("."), frac))


def as_text(c: Column, dtype: T.DataType) -> Column:
    """One column as text with a fixed rendering per type; null stays null."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return _plain_timestamp(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return _plain_double(c.cast("double"))
    return c.cast("string")


def stringify(df: DataFrame, columns=None) -> DataFrame:
    """Render ``columns`` (default: all) as text, keeping names, order and nulls."""
    targets = set(columns) if columns is not None else {f.name for f in df.schema.fields}
    return df.select([
        as_text(F.col(f.name), f.dataType).alias(f.name) if f.name in targets else F.col(f.name)
        for f in df.schema.fields
    ])
