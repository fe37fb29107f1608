import datetime as dt

from pyspark.sql import functions as F

from builders import tables, ts
from headroom.operators.temporal import asof_join
from headroom.plans.build import CreditBuild

USER = "00000000-0000-0000-0000-0000000000a1"


def _build(spark, revisions, legacy=(), users=None):
    users = users or [{"id": USER, "user_created": ts("2015-01-01 00:00:00")}]
    return CreditBuild(tables(spark, limit_revisions=list(revisions), legacy_limits=list(legacy), users=users))


def rev(i, created, status="ENABLED", cents=50000, user=USER):
    return {"revision_id": i, "user_id": user, "created": ts(created), "status": status, "amount_cents": cents,
            "user_amount_cents": cents, "potential_amount_cents": cents * 2}


def legacy(i, start, end, enabled=1, cents=10000, created="2015-01-01 00:00:00"):
    return {"audit_id": i, "user_created": ts(created), "rev_timestamp": ts(start),
            "end_timestamp": ts(end) if end else None, "enabled": enabled, "max_amount_cents": cents,
            "user_amount_cents": None, "potential_max_amount_cents": cents}


def test_current_revisions_end_a_microsecond_before_the_next(spark):
    b = _build(spark, [rev(1, "2024-01-01 00:00:00"), rev(2, "2024-02-01 00:00:00"), rev(2, "2024-02-01 00:00:00")])
    rows = b.timeline.orderBy("rev_timestamp").collect()
    assert [r["end_timestamp"] for r in rows] == [dt.datetime(2024, 1, 31, 23, 59, 59, 999999), dt.datetime(2100, 1, 1)]
    assert rows[0]["max_amount_cents"] == 5_000_000  # current amounts scaled by 100
    eff = b.effective.orderBy("rev_timestamp").collect()
    assert eff[0]["limit"] == 500.0


def test_cutover_drops_legacy_rows_at_or_after_it_and_legacy_only_customers(spark):
    other = "00000000-0000-0000-0000-0000000000b2"
    users = [
        {"id": USER, "user_created": ts("2015-01-01 00:00:00")},
        {"id": other, "user_created": ts("2015-06-01 00:00:00")},
    ]
    b = _build(
        spark,
        [rev(1, "2024-01-01 00:00:00")],
        [legacy(10, "2023-01-01 00:00:00", None), legacy(11, "2024-01-01 00:00:00", "2024-05-01 00:00:00"),
         legacy(12, "2020-01-01 00:00:00", "2021-01-01 00:00:00", created="2015-06-01 00:00:00")],
        users,
    )
    stitched = b.stitched.collect()
    assert sorted((r["source"], r["rev_timestamp"]) for r in stitched) == [
        ("current", dt.datetime(2024, 1, 1)),
        ("legacy", dt.datetime(2023, 1, 1)),
    ]
    # the open legacy row is clipped to the cutover instant ...
    rows = b.intervals.orderBy("rev_timestamp").collect()
    assert rows[0]["end_timestamp"] == dt.datetime(2024, 1, 1)
    # ... and a lookup at that instant returns the later, current revision
    probe = spark.createDataFrame([(USER, dt.datetime(2024, 1, 1))], "user_id string, t timestamp_ntz")
    hit = asof_join(probe, b.lookup_intervals.select("user_id", "rev_timestamp", "lookup_end", "source"), "user_id", "t")
    assert [r["source"] for r in hit.collect()] == ["current"]


def test_current_revisions_sharing_an_instant_keep_the_last(spark):
    b = _build(spark, [rev(1, "2024-01-01 00:00:00", cents=30000), rev(2, "2024-01-01 00:00:00", cents=60000)])
    rows = b.timeline.collect()
    assert len(rows) == 1 and rows[0]["max_amount_cents"] == 6_000_000


def test_disabled_and_null_status_give_zero_limit_and_openings_use_enabled_rows(spark):
    b = _build(spark, [rev(1, "2024-01-01 00:00:00", status="DISABLED"), rev(2, "2024-02-01 00:00:00", status=None),
                       rev(3, "2024-03-01 00:00:00", status="Enabled"), rev(4, "2024-04-01 00:00:00")])
    assert [r["limit"] for r in b.effective.orderBy("rev_timestamp").collect()] == [0.0, 0.0, 0.0, 500.0]
    assert b.openings.first()["creation_date"] == dt.datetime(2024, 4, 1)
    increases = b.increases.collect()
    assert [(r["increase_date"], r["prev_limit"]) for r in increases] == [(dt.datetime(2024, 4, 1), 0.0)]


def test_limit_lookup_keeps_every_probe(spark):
    b = _build(spark, [rev(1, "2024-01-01 00:00:00"), rev(2, "2024-02-01 00:00:00", cents=80000)])
    probes = spark.createDataFrame(
        [(USER, dt.datetime(2024, 1, 15)), (USER, dt.datetime(2024, 1, 15)), (USER, dt.datetime(2023, 1, 1))],
        "user_id string, t timestamp_ntz",
    )
    hit = asof_join(probes, b.lookup_intervals.select("user_id", "rev_timestamp", "lookup_end", "limit"), "user_id", "t", how="left")
    assert sorted((r["limit"] is None, r["limit"]) for r in hit.collect()) == [(False, 500.0), (False, 500.0), (True, None)]
    assert hit.filter(F.col("limit").isNull()).count() == 1


def test_legacy_only_customers_can_be_kept(spark):
    from headroom.plans import limits as lim

    t = tables(spark, users=[{"id": USER, "user_created": ts("2015-01-01 00:00:00")}],
               legacy_limits=[legacy(1, "2020-01-01 00:00:00", "2021-01-01 00:00:00")])
    assert lim.stitch_histories(t["limit_revisions"], t["legacy_limits"], t["users"]).count() == 0
    kept = lim.stitch_histories(t["limit_revisions"], t["legacy_limits"], t["users"], keep_legacy_only=True)
    assert [r["source"] for r in kept.collect()] == ["legacy"]


def test_odd_legacy_rows(spark):
    # a legacy row with a null enabled flag and null amount, and an open legacy row followed by nothing
    other = "00000000-0000-0000-0000-0000000000c3"
    users = [
        {"id": USER, "user_created": ts("2015-01-01 00:00:00")},
        {"id": other, "user_created": ts("2015-02-01 00:00:00")},
    ]
    odd = legacy(1, "2022-01-01 00:00:00", "2022-06-01 00:00:00", enabled=None, cents=None)
    b = _build(
        spark,
        [rev(1, "2023-01-01 00:00:00"), rev(2, "2023-01-01 00:00:00", user=other)],
        [odd, legacy(2, "2024-06-01 00:00:00", None, created="2015-02-01 00:00:00")],
        users,
    )
    eff = {(r["user_id"], r["rev_timestamp"]): r for r in b.effective.collect()}
    row = eff[(USER, dt.datetime(2022, 1, 1))]
    assert row["enabled"] is None and row["limit"] == 0.0 and row["end_timestamp"] == dt.datetime(2022, 6, 1)
    # the open legacy row after the cutover never enters the stitched list
    assert (other, dt.datetime(2024, 6, 1)) not in eff
