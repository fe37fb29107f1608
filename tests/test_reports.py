"""Reports on a training set of a few rows, with results worked out by hand."""

import os

import pytest
from pyspark.sql import functions as F

from builders import d, ts
from headroom import jobs
from headroom.functions.columns import clean_id
from headroom.plans import diagnostics as diag
from headroom.plans import exposure as x

SCHEMA = ("user_id string, default_date date, default_reason string, reference_date timestamp_ntz, rp_creation_date timestamp_ntz, "
          "product string, rn int, `limit` double, balance double, ead double, avg_utilization_0m double, ccf double")


def row(user, product, limit, balance, ead, ccf, reference="2023-06-30 00:00:00", reason="dpd_90_date"):
    return user, d("2024-06-30"), reason, ts(reference), None, product, 1, limit, balance, ead, 0.5, ccf


@pytest.fixture(scope="module")
def training(spark):
    return spark.createDataFrame([
        row("a", "OD", 1000.0, 100.0, 500.0, 0.4),
        row("b", "RP_0", 0.0, 0.0, 0.0, 60.0),
        row("c", "OD", 20000.0, 10.0, 0.0, 0.0, reference="2024-07-05 00:00:00"),
        row("c", "RP_0", 500.0, 50.0, 40.0, None, reason="write_off_date"),
    ], SCHEMA)


def test_each_quality_rule_finds_its_rows(training):
    counts = {r["rule"]: r["offending"] for r in diag.quality_rule_counts(training).collect()}
    assert counts == {"ccf_over_50": 1, "rp0_zero_ead": 1, "zero_limit": 1, "zero_ead_positive_balance": 1,
                      "reference_after_default": 1, "limit_over_10000": 1, "repeated_customer": 1}
    found = {(r["rule"], r["user_id"]) for r in diag.quality_rule_violations(training).collect()}
    assert found == {("ccf_over_50", "b"), ("rp0_zero_ead", "b"), ("zero_limit", "b"), ("zero_ead_positive_balance", "c"),
                     ("reference_after_default", "c"), ("limit_over_10000", "c"), ("repeated_customer", "c")}


def test_slices_filter_by_product_limit_and_balance(training):
    def users(**options):
        return sorted(r["user_id"] for r in diag.product_slice(training, **options).collect())

    assert users() == ["b", "c"]
    assert users(nonzero_limit=True) == ["c"]
    assert users(balance_le_ead=True) == ["b"]
    assert users(product="OD", where="ead > 0") == ["a"]


@pytest.mark.parametrize("product, ead", [("RP_1", 70.0), ("RP_2", 70.0), ("OD", 300.0), ("RP_0", 300.0)])
def test_plans_without_a_date_keep_their_observation(spark, product, ead):
    position = spark.createDataFrame(
        [("a", d("2024-06-30"), "dpd_90_date", ts("2023-06-30 00:00:00"), None, product, 1000.0, 10.0)],
        "user_id string, default_date date, default_reason string, reference_date timestamp_ntz, rp_creation_date timestamp_ntz, "
        "product string, `limit` double, balance double")
    balance = spark.createDataFrame([("a", d("2024-06-30"), 300.0)], "user_id string, day date, outstanding_balance_eur double")
    plan = balance.withColumn("outstanding_balance_eur", F.lit(70.0))
    assert [r["ead"] for r in x.exposure_at_default(position, balance, plan).collect()] == [ead]


def test_ids_lose_white_space_of_any_kind(spark):
    ids = spark.createDataFrame([("\tABC \n",), (" a b",), (None,)], "id string")
    assert [r[0] for r in ids.select(clean_id("id")).collect()] == ["abc", "a b", None]


def test_results_stay_readable_after_later_runs(spark, data_root):
    small, larger = (os.path.join(data_root, sf) for sf in ("sf0.001", "sf0.01"))
    first, second, again = jobs.limit_timeline(spark, small), jobs.limit_timeline(spark, larger), jobs.limit_timeline(spark, small)
    assert 0 < first.count() == again.count() < second.count()
    one, two = jobs.horizon_profile(spark, small), jobs.exposure_by_reason(spark, small)
    assert one.count() and two.count()
