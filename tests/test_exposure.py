import datetime as dt

import pytest

from builders import d, tables, ts
from headroom.plans import diagnostics as diag
from headroom.plans.build import CreditBuild

U = "00000000-0000-0000-0000-0000000000c1"


def rev(i, created, cents, status="ENABLED", user=U):
    return {"revision_id": i, "user_id": user, "created": ts(created), "status": status, "amount_cents": cents}


def daily(day, balance, flag=1, cents=None, user=U, timeframe="day"):
    return {"user_id": user, "end_time": ts(f"{day} 23:59:59"), "timeframe": timeframe, "od_enabled_flag": flag,
            "max_amount_cents": cents, "outstanding_balance_eur": balance}


def reminder(i, day, user=U):
    return {"entry_id": i, "source": "legacy_status", "user_id": user, "created_at": ts(f"{day} 00:00:00"),
            "code": "BO_2nd_Official_Notice", "ingested_at": ts(f"{day} 00:00:00")}


def build(spark, revisions, log, balances=(), **rows):
    users = [{"id": U, "user_created": ts("2015-01-01 00:00:00")}]
    return CreditBuild(tables(spark, users=users, limit_revisions=revisions, dunning_log=log,
                              daily_balances=list(balances), **rows))


def test_worked_example_end_to_end(spark):
    b = build(
        spark,
        [rev(1, "2022-01-10 09:00:00", 50000), rev(2, "2023-09-01 10:00:00", 80000), rev(3, "2024-02-01 10:00:00", 100000)],
        [reminder(1, "2024-06-30")],
        [daily("2024-02-01", 400), daily("2024-06-30", 700)],
        bureau_responses=[{"response_id": 1, "user_id": U, "requested_on": ts("2024-05-01 08:00:00"),
                           "provider": "CRIF", "rating": "P"}],
    )
    rows = b.training.collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["default_date"] == d("2024-06-30")
    assert r["default_reason"] == "dunning_second_reminder_date"
    assert r["reference_date"] == dt.datetime(2024, 2, 1, 10)
    assert (r["product"], r["rn"], r["rp_creation_date"]) == ("OD", 1, None)
    assert (r["limit"], r["balance"], r["ead"]) == (1000.0, 400.0, 700.0)
    assert r["avg_utilization_0m"] == pytest.approx(0.4)
    assert r["ccf"] == pytest.approx(0.5)
    profile = {p["bucket"]: p["customers"] for p in diag.horizon_profile(b.training).collect()}
    assert profile == {"<=5": 0, "6-90": 0, "91-179": 1, "180-365": 0, ">365": 0}


def test_reference_date_crosses_a_leap_day_and_ignores_increase_on_default_day(spark):
    b = build(
        spark,
        [rev(1, "2020-01-10 09:00:00", 50000), rev(2, "2024-03-01 10:00:00", 90000)],
        [reminder(1, "2024-03-01")],
    )
    refs = b.references.collect()
    assert [r["reference_date"] for r in refs] == [dt.datetime(2023, 3, 2)]


def test_limit_falls_back_to_the_enabled_daily_row(spark):
    b = build(
        spark,
        [rev(1, "2020-01-10 09:00:00", 50000), rev(2, "2023-01-01 00:00:00", 50000, status="DISABLED")],
        [reminder(1, "2024-06-30")],
        [daily("2023-07-01", 120, cents=30000), daily("2024-06-30", 200)],
    )
    r = b.training.first()
    assert (r["limit"], r["balance"], r["ead"]) == (300.0, 120.0, 200.0)


@pytest.mark.parametrize("on_day,expected", [(None, 650.0), (0, 0.0)])
def test_exposure_falls_back_to_the_day_before(spark, on_day, expected):
    balances = [daily("2024-06-29", 650, flag=0)]
    if on_day is not None:
        balances.append(daily("2024-06-30", on_day))
    b = build(spark, [rev(1, "2020-01-10 09:00:00", 100000)], [reminder(1, "2024-06-30")], balances)
    assert [r["ead"] for r in b.exposures.collect()] == [expected]


def test_a_snapshot_delivered_twice_gives_one_exposure(spark):
    balances = [daily("2024-06-30", 700), daily("2024-06-30", 700)]
    b = build(spark, [rev(1, "2020-01-10 09:00:00", 100000)], [reminder(1, "2024-06-30")], balances)
    assert [r["ead"] for r in b.exposures.collect()] == [700.0]
    b = build(spark, [rev(1, "2020-01-10 09:00:00", 100000)], [reminder(1, "2024-06-30")], [*balances, daily("2024-06-30", 800)])
    assert sorted(r["ead"] for r in b.exposures.collect()) == [700.0, 800.0]


def test_plans_choose_the_latest_and_one_after_default_counts_as_overdraft(spark):
    accounts = [
        {"encoded_key": "a" * 32, "account_type": "CURRENT_ACCOUNT", "user_id": U, "client_key": "c" * 32,
         "is_current": True, "account_state": "ACTIVE", "creation_date": ts("2020-01-01 00:00:00")},
        {"encoded_key": "b" * 32, "account_type": "LOAN", "client_key": "c" * 32, "loan_name": "RP_STANDARD",
         "product": "repayment_plans", "account_state": "ACTIVE", "creation_date": ts("2024-08-01 12:00:00")},
    ]
    plans = [{"plan_id": 1, "origin": "system", "user_id": U, "created": ts("2024-03-05 15:00:00")}]
    b = build(spark, [rev(1, "2020-01-10 09:00:00", 100000)], [reminder(1, "2024-06-30")],
              [daily("2024-06-30", 300)], accounts=accounts, repayment_plans=plans)
    candidates = sorted((r["product"], r["rp_creation_date"]) for r in b.candidates.collect())
    assert candidates == [("OD", dt.datetime(2024, 8, 1, 12)), ("RP_1", dt.datetime(2024, 3, 5))]
    chosen = b.training.collect()
    assert [(r["product"], r["rp_creation_date"]) for r in chosen] == [("OD", dt.datetime(2024, 8, 1, 12))]
    assert chosen[0]["ead"] == 300.0


def test_zero_limits_and_plans_before_the_reference_are_dropped(spark):
    plans = [{"plan_id": 1, "origin": "system", "user_id": U, "created": ts("2021-01-01 00:00:00")}]
    b = build(spark, [rev(1, "2020-01-10 09:00:00", 100000)], [reminder(1, "2024-06-30")], repayment_plans=plans)
    assert b.candidates.count() == 0
    b2 = build(spark, [rev(1, "2020-01-10 09:00:00", 0)], [reminder(1, "2024-06-30")])
    assert b2.candidates.count() == 0
