"""Rows in a comparable form: order does not count, numbers are rounded."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

def _norm(v, digits=7):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == int(f) and abs(f) < 1e15:
            return float(int(f))
        return round(f, digits)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows, digits=7):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)
