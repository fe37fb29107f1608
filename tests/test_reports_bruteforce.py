"""Reports without a SQL statement, checked against a direct computation on the sf0.01 training set."""

import datetime as dt
import math
import os
from decimal import Decimal

import numpy as np
import pytest

from headroom import jobs
from headroom.plans import diagnostics as diag
from headroom.plans import utilization as ut


@pytest.fixture(scope="module")
def training(spark, data_root):
    return jobs.training_set(spark, os.path.join(data_root, "sf0.01"))


def render(v):
    if v is None:
        return None
    if isinstance(v, float):
        text = repr(v)
        if "e" in text:
            text = format(Decimal(text), "f")
            text = text if "." in text else text + ".0"
        return text
    if isinstance(v, dt.datetime):
        base = v.strftime("%Y-%m-%d %H:%M:%S")
        return base + ("." + f"{v.microsecond:06d}".rstrip("0") if v.microsecond else "")
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def test_stringified_export_matches_python_rendering(training):
    rows = training.collect()
    text = {r["user_id"]: r for r in diag.stringified_export(training).collect()}
    assert len(text) == len(rows)
    for r in rows:
        t = text[r["user_id"]]
        for c in training.columns:
            assert t[c] == render(r[c]), (c, r[c], t[c])


def test_density_matches_direct_sum(training):
    values = np.array([r["ccf"] for r in training.collect() if r["ccf"] is not None and r["ccf"] <= 2])
    got = {r["point"]: r for r in diag.ccf_density(training).collect()}
    n, s = len(values), values.std(ddof=1)
    h = s * n ** (-0.2)
    lo, hi = values.min(), values.max()
    for k in (0, 57, 199):
        x = lo + k * (hi - lo) / 199
        dens = np.exp(-0.5 * ((x - values) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi))
        assert got[k]["x"] == pytest.approx(x)
        assert got[k]["density"] == pytest.approx(dens, rel=1e-9)
        assert got[k]["scaled_density"] == pytest.approx(dens * n * (hi - lo) / 30, rel=1e-9)


def _within_rank(values, q, got, n):
    """Some rank of ``got`` lies within 0.01 * n of q * n, allowing one rank for discreteness."""
    sample = sorted(values)
    lo = sample.index(got) + 1
    hi = len(sample) - sample[::-1].index(got)
    target = q * n
    return lo - 1 - 0.01 * n <= target <= hi + 0.01 * n


def test_ccf_quantiles_are_within_rank_error(training):
    rows = training.collect()
    out = diag.ccf_quantiles(training).collect()
    for r in out:
        vals = [x["ccf"] for x in rows if x["ccf"] is not None and (r["product"] == "ALL" or x["product"] == r["product"])]
        assert r["rows"] == len(vals)
        assert _within_rank(vals, r["q"], r["ccf_at_q"], len(vals))


def test_utilization_quantiles_are_within_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    util = jobs.daily_utilization(spark, data_dir).filter("utilization is not null").collect()
    by_month = {}
    for r in util:
        by_month.setdefault(r["day"].replace(day=1), []).append(r["utilization"])
    out = ut.utilization_quantiles(jobs.daily_utilization(spark, data_dir)).collect()
    assert {r["month"] for r in out} == set(by_month)
    for r in out:
        vals = by_month[r["month"]]
        assert r["rows"] == len(vals) and _within_rank(vals, r["q"], r["utilization_at_q"], len(vals))
