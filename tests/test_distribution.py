import math
import random

import pytest

from headroom.operators.distribution import approx_quantiles, histogram, kernel_density


def values(spark, vs):
    return spark.createDataFrame([(v,) for v in vs], "ccf double")


def test_histogram_closes_the_last_bin(spark):
    rows = histogram(values(spark, [0.0, 0.5, 1.0, 1.5, 2.0, None]), "ccf", bins=4).orderBy("bin").collect()
    assert [r["rows"] for r in rows] == [1, 1, 1, 2]
    assert [r["lower"] for r in rows] == [0.0, 0.5, 1.0, 1.5]
    assert rows[-1]["upper"] == 2.0


def test_histogram_of_constant_and_empty_samples(spark):
    rows = histogram(values(spark, [3.0, 3.0]), "ccf", bins=2).orderBy("bin").collect()
    assert [(r["lower"], r["upper"], r["rows"]) for r in rows] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]
    assert histogram(values(spark, [None]), "ccf").count() == 0


def test_histogram_counts_sum_to_values(spark):
    rnd = random.Random(3)
    vs = [rnd.uniform(-1, 2) for _ in range(500)]
    rows = histogram(values(spark, vs), "ccf", bins=30).collect()
    assert len(rows) == 30 and sum(r["rows"] for r in rows) == 500


def test_kernel_density_matches_hand_computation(spark):
    rows = {r["point"]: r for r in kernel_density(values(spark, [0.0, 1.0, 2.0]), "ccf", points=3).collect()}
    h = 1.0 * 3 ** (-0.2)
    assert h == pytest.approx(0.802742, abs=1e-6)
    assert rows[0]["density"] == pytest.approx(0.249343, abs=1e-6)
    assert rows[1]["density"] == pytest.approx(0.318156, abs=1e-6)
    assert rows[1]["scaled_density"] == pytest.approx(0.318156 * 3 * 2 / 30, abs=1e-6)


def test_kernel_density_needs_variation(spark):
    assert kernel_density(values(spark, [1.0, 1.0]), "ccf").count() == 0
    assert kernel_density(values(spark, [1.0]), "ccf").count() == 0


def test_approx_quantiles_are_within_rank_error(spark):
    rnd = random.Random(5)
    data = [("A" if i % 3 else "B", rnd.expovariate(1.0)) for i in range(3000)]
    df = spark.createDataFrame(data, "product string, ccf double")
    qs = (0.01, 0.25, 0.5, 0.95, 0.99)
    rows = approx_quantiles(df, "ccf", qs, by="product", total_label="ALL", value_name="ccf_at_q").collect()
    groups = {"A": [v for p, v in data if p == "A"], "B": [v for p, v in data if p == "B"], "ALL": [v for _, v in data]}
    assert {r["product"] for r in rows} == set(groups)
    for r in rows:
        sample = sorted(groups[r["product"]])
        n = len(sample)
        assert r["rows"] == n
        rank = sample.index(r["ccf_at_q"]) + 1
        assert abs(rank - r["q"] * n) <= 0.01 * n + 1
    for g in groups:
        series = [r["ccf_at_q"] for r in sorted((r for r in rows if r["product"] == g), key=lambda r: r["q"])]
        assert series == sorted(series) and not any(math.isnan(x) for x in series)


def test_ccf_distribution_filters_a_segment(spark):
    from headroom.plans.diagnostics import ccf_distribution

    df = spark.createDataFrame([("OD", 0.1), ("OD", 0.9), ("RP_1", 1.5), ("OD", 3.0)], "product string, ccf double")
    dist = ccf_distribution(df, where="product = 'OD'", bins=2)
    assert [r["rows"] for r in dist.histogram.orderBy("bin").collect()] == [1, 1]
    assert dist.density.count() == 200
    assert dist.maximum.first()["max_ccf"] == 3.0
