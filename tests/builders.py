"""Small input tables built row by row for hand-worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from headroom.sources.tables import MONEY, REQUIRED_COLUMNS, Tables


def schema_of(name: str) -> T.StructType:
    return T.StructType([
        T.StructField(c, T.DecimalType(18, 2) if t == MONEY else t, True)
        for c, t in REQUIRED_COLUMNS[name].items()
    ])


def _coerce(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.DecimalType):
        return Decimal(str(value))
    if isinstance(dtype, T.TimestampNTZType) and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if isinstance(dtype, T.TimestampNTZType) and type(value) is dt.date:
        return dt.datetime(value.year, value.month, value.day)
    return value


def frame(spark, name: str, rows: list[dict]):
    schema = schema_of(name)
    data = [tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark, **rows) -> Tables:
    """Every input table, empty unless rows are given."""
    return Tables.from_frames(spark, {name: frame(spark, name, rows.get(name, [])) for name in REQUIRED_COLUMNS})


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
