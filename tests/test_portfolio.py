"""Hand-worked cases of the live portfolio: scoring set, default rates, restatements and limits in the daily snapshots."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from builders import d, tables, ts
from headroom.functions.columns import exposure_from_factor
from headroom.operators.relational import changed_keys
from headroom.plans import portfolio as pf
from headroom.plans import utilization as ut
from headroom.plans.build import CreditBuild

A, B, C, D = (f"00000000-0000-0000-0000-0000000000a{i}" for i in range(4))


def rev(i, user, created, cents, status="ENABLED"):
    return {"revision_id": i, "user_id": user, "created": ts(created), "status": status, "amount_cents": cents}


def daily(user, day, balance, cents=None, flag=1, timeframe="day"):
    return {"user_id": user, "end_time": ts(f"{day} 23:59:59"), "timeframe": timeframe, "od_enabled_flag": flag,
            "max_amount_cents": cents, "outstanding_balance_eur": balance}


def reminder(i, user, day):
    return {"entry_id": i, "source": "legacy_status", "user_id": user, "created_at": ts(f"{day} 00:00:00"),
            "code": "BO_2nd_Official_Notice", "ingested_at": ts(f"{day} 00:00:00")}


def build(spark, revisions, **rows):
    users = [{"id": u, "user_created": ts("2015-01-01 00:00:00") + dt.timedelta(seconds=i)} for i, u in enumerate((A, B, C, D))]
    return CreditBuild(tables(spark, users=users, limit_revisions=revisions, **rows))


def test_inference_set_takes_the_latest_balance_of_customers_without_default_or_plan(spark):
    b = build(
        spark,
        [rev(1, A, "2024-01-10 09:00:00", 50000), rev(2, A, "2025-10-03 00:00:00", 80000), rev(3, B, "2024-01-10 09:00:00", 50000),
         rev(4, C, "2024-01-10 09:00:00", 50000), rev(5, D, "2024-01-10 09:00:00", 50000)],
        dunning_log=[reminder(1, B, "2024-06-30")],
        repayment_plans=[{"plan_id": 1, "origin": "system", "user_id": C, "created": ts("2025-10-02 15:00:00")},
                         {"plan_id": 2, "origin": "system", "user_id": D, "created": ts("2025-10-03 00:00:00")}],
        daily_balances=[daily(A, "2025-10-01", 100), daily(A, "2025-10-03", 200), daily(A, "2025-10-03", 200),
                        daily(A, "2025-10-03", -5), daily(A, "2025-10-03", 900, flag=0), daily(A, "2025-10-03", 900, timeframe="week"),
                        daily(A, "2025-10-04", 900)],
    )
    rows = {r["user_id"]: tuple(r)[1:] for r in b.inference_set.collect()}
    instant = dt.datetime(2025, 10, 3)
    assert rows == {A: (instant, 800.0, 200.0, 0.25), D: (instant, 500.0, 0.0, 0.0)}


def test_default_rates_count_a_customer_once_a_month_until_default(spark):
    b = build(
        spark,
        [rev(1, A, "2023-01-01 00:00:00", 50000), rev(2, A, "2023-02-10 09:00:00", 60000), rev(3, A, "2023-02-20 09:00:00", 70000),
         rev(4, B, "2023-01-01 00:00:01", 50000), rev(5, B, "2023-04-01 00:00:00", 50000, status="DISABLED")],
        dunning_log=[reminder(1, A, "2024-03-01")],
    )
    rates = {r["month"]: (r["customers"], r["defaulted_12m"], r["default_rate"])
             for r in pf.observed_default_rates(b.months_at_risk, b.params).collect()}
    assert rates[d("2023-01-01")] == (1, 0, 0.0)  # B's limit starts a second too late
    assert rates[d("2023-02-01")] == (2, 0, 0.0)
    assert rates[d("2023-03-01")] == (2, 0, 0.0)  # default lies 366 days after, over a leap day
    assert rates[d("2023-04-01")] == (1, 1, 1.0)  # B's limit has just been disabled
    assert max(rates) == d("2024-02-01")  # A defaults on the first of March


def test_restatements_follow_a_later_internal_trigger(spark):
    rating = {"response_id": 1, "user_id": A, "requested_on": ts("2024-05-01 10:00:00"), "provider": "CRIF", "rating": "P"}
    b = build(spark, [rev(i, u, "2020-01-10 09:00:00", 50000) for i, u in enumerate((A, B, C))],
              bureau_responses=[rating], dunning_log=[reminder(1, A, "2025-02-01"), reminder(2, B, "2025-02-01"), reminder(3, C, "2023-02-01")])
    rows = changed_keys(b.as_of(dt.date(2024, 9, 30)).snapshot, b.snapshot, "user_id", ["default_date", "default_reason"]).collect()
    reason = "dunning_second_reminder_date"
    assert sorted(map(tuple, rows)) == [
        (A, "changed", d("2024-05-01"), "crif_insolvency_date", d("2025-02-01"), reason),
        (B, "added", None, None, d("2025-02-01"), reason)]


def test_changed_keys_treats_nulls_as_values(spark):
    old = spark.createDataFrame([("a", 1), ("b", None), ("c", None), ("d", 4)], "k string, v int")
    new = spark.createDataFrame([("a", 1), ("b", None), ("c", 3), ("e", None)], "k string, v int")
    assert sorted(map(tuple, changed_keys(old, new, "k", ["v"]).collect())) == [
        ("c", "changed", None, 3), ("d", "dropped", 4, None), ("e", "added", None, None)]


def test_history_windows_end_at_the_reference_day_and_respect_short_months(spark):
    b = build(spark, [rev(1, A, "2020-01-10 09:00:00", 100000)], daily_balances=[
        daily(A, "2024-02-29", 900),  # three months before 31 May end on this day
        daily(A, "2024-03-01", 100), daily(A, "2024-03-01", 100), daily(A, "2024-05-31", 300), daily(A, "2024-05-31", None),
        daily(A, "2024-06-01", 1000), daily(A, "2023-05-31", 1000)])
    training = spark.createDataFrame([(A, ts("2024-05-31 12:00:00")), (B, ts("2024-05-31 12:00:00"))], "user_id string, reference_date timestamp_ntz")
    rows = {r["user_id"]: r for r in ut.utilization_history(
        training, b.t["daily_balances"], b.t["users"], b.lookup_intervals).collect()}
    assert rows[A]["avg_utilization_3m"] == pytest.approx(0.2)
    assert rows[A]["avg_utilization_6m"] == rows[A]["avg_utilization_12m"] == pytest.approx(1.3 / 3)
    assert rows[A]["snapshots_12m"] == 3
    assert tuple(rows[B])[2:] == (None, None, None, 0)


def test_tasks_get_a_bounded_share_of_snapshots_and_customers(spark, monkeypatch, capsys):
    monkeypatch.setattr(ut, "SNAPSHOTS_PER_TASK", 4)
    users = [f"customer-{i:03d}" for i in range(200)]
    b = CreditBuild(tables(
        spark, users=[{"id": u, "user_created": ts("2019-01-01")} for u in users],
        limit_revisions=[rev(i, u, "2020-01-01", 10_000) for i, u in enumerate(users)],
        daily_balances=[daily(u, "2021-03-01", 50) for u in users]))
    out = ut.daily_utilization(b.snapshots_with_limit(ut.customer_ids(b.t["users"])))
    out.explain()
    assert not re.search(r"BroadcastHashJoin \[user_id#\d+, _year#\d+\], \[user_id", capsys.readouterr().out)
    rows = out.withColumn("task", F.spark_partition_id()).collect()
    assert len({r["task"] for r in rows}) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted((r["user_id"], r["utilization"]) for r in rows) == [(u, 0.5) for u in users]


def test_limits_are_reconciled_per_source_system(spark):
    legacy = {"audit_id": 1, "user_created": ts("2015-01-01 00:00:00"), "rev_timestamp": ts("2019-01-01 00:00:00"), "enabled": 1, "max_amount_cents": 500}
    b = build(spark, [rev(1, A, "2020-01-10 09:00:00", 50000), rev(2, A, "2021-01-10 09:00:00", 50000, status="DISABLED")],
              legacy_limits=[legacy],
              daily_balances=[daily(A, "2019-06-01", 1, 50000), daily(A, "2018-06-01", 1, 500), daily(A, "2020-06-01", 1, 50000),
                              daily(A, "2020-06-01", 1, 50000), daily(A, "2020-06-02", 1, 50001), daily(A, "2020-06-03", 1),
                              daily(A, "2021-06-03", 1, 100), daily(B, "2021-06-03", 1, 100), daily("x", "2021-06-03", 1, 100)])
    rows = ut.limit_reconciliation(b.t["daily_balances"], b.t["users"], b.t["limit_revisions"], b.lookup_intervals).collect()
    assert {(r["source"], r["outcome"]): (r["snapshots"], r["customers"]) for r in rows} == {
        ("legacy", "factor_100"): (1, 1), ("legacy", "no_limit"): (2, 2), ("current", "equal"): (1, 1),
        ("current", "different"): (1, 1), ("current", "not_recorded"): (1, 1), ("current", "disabled"): (1, 1)}


def test_exposure_reverses_the_factor(spark):
    rows = [(1000.0, 400.0, 0.5, 700.0), (1000.0, 990.0, 0.0, 990.0), (1000.0, 990.0, 1.2, 1200.0), (1000.0, -50.0, 0.0, -50.0)]
    df = spark.createDataFrame(rows, "limit double, balance double, f double, expected double")
    got = df.select(exposure_from_factor("limit", "balance", "f").alias("e"), "expected").collect()
    assert [r["e"] for r in got] == pytest.approx([r["expected"] for r in got])
