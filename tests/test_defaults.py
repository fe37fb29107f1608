import datetime as dt

from builders import d, tables, ts
from headroom.plans import defaults as dflt
from headroom.plans.build import CreditBuild

A = "00000000-0000-0000-0000-00000000000a"
B = "00000000-0000-0000-0000-00000000000b"
OPEN = "2024-01-10 09:00:00"


def users(*ids, closed=()):
    return [{"id": u, "user_created": ts("2015-01-01 00:00:00") + dt.timedelta(seconds=i),
             "closed_at": ts("2025-01-01 00:00:00") if u in closed else None} for i, u in enumerate(ids)]


def opened(*ids, at=OPEN):
    return [{"revision_id": i, "user_id": u, "created": ts(at), "status": "ENABLED", "amount_cents": 50000}
            for i, u in enumerate(ids)]


def build(spark, ids=(A, B), closed=(), **rows):
    return CreditBuild(tables(spark, users=users(*ids, closed=closed), limit_revisions=opened(*ids), **rows))


def dl(i, source, code, created, user=A, account=None):
    return {"entry_id": i, "source": source, "user_id": user, "account_id": account, "created_at": ts(created),
            "dunning_process_id": None if source in ("legacy_status", "notice") else "dp-1", "code": code,
            "ingested_at": ts(created)}


def test_eligibility_window_is_opening_day_to_cutoff(spark):
    log = [
        dl(1, "legacy_status", "BO_2nd_Official_Notice", "2024-01-10 00:00:00"),  # opening day: kept
        dl(2, "legacy_status", "BO_Revocation_Premium", "2024-01-09 23:00:00"),  # day before: dropped
        dl(3, "legacy_status", "Account_closed", "2025-10-03 12:00:00", user=B),  # cutoff day: kept
        dl(4, "legacy_status", "BO_2nd_Official_Notice_OD", "2025-10-04 00:00:00", user=B),  # after: dropped
        dl(5, "legacy_status", "bo_2nd_official_notice", "2024-02-01 00:00:00", user=B),  # other case: ignored
    ]
    rows = {r["user_id"]: r for r in build(spark, dunning_log=log).legacy_dunning.collect()}
    assert rows[A]["second_reminder_date"] == d("2024-01-10") and rows[A]["downgrade_date"] is None
    assert rows[B]["closure_date"] == d("2025-10-03") and rows[B]["second_reminder_date"] is None


def test_action_log_maps_tasks_to_customers_and_normalises_steps(spark):
    accounts = [{"encoded_key": "k" * 32, "account_type": "CURRENT_ACCOUNT", "user_id": A, "client_key": "c" * 32,
                 "is_current": True, "account_state": "ACTIVE", "creation_date": ts("2020-01-01 00:00:00")}]
    log = [
        dl(1, "task", "SEND CLOSURE EMAIL", "2024-03-01 10:00:00", user=None, account="k" * 32),
        dl(2, "task", "SEND CLOSURE EMAIL", "2024-03-01 18:00:00", user=None, account="k" * 32),
        dl(3, "task", "SEND CLOSURE EMAIL", "2024-03-01 18:00:00", user=None, account="z" * 32),
        dl(4, "action", "SEND_USER_DOWNGRADE_EMAIL", "2024-02-01 10:00:00"),
        dl(4, "action", "SEND_USER_DOWNGRADE_EMAIL", "2024-02-01 10:00:00"),
    ]
    b = build(spark, dunning_log=log, accounts=accounts)
    actions = sorted((r["action"], r["created_at"]) for r in b.action_log.collect())
    assert actions == [("SEND_CLOSURE_EMAIL", dt.datetime(2024, 3, 1)),
                       ("SEND_USER_DOWNGRADE_EMAIL", dt.datetime(2024, 2, 1, 10))]
    row = b.dunning.filter(f"user_id = '{A}'").first()
    assert row["dunning_downgrade_date"] == d("2024-02-01") and row["dunning_closure_date"] == d("2024-03-01")


def test_overdraft_write_off_nets_amounts_and_needs_a_closure_record(spark):
    ledger = [
        {"txn_id": 1, "ledger": "overdraft", "user_id": A, "type": "OD_WRITE_OFF", "closure_type": "DUNNING",
         "amount_eur": 100, "booked_at": ts("2024-03-01 10:00:00")},
        {"txn_id": 2, "ledger": "overdraft", "user_id": A, "type": "OD_WRITE_OFF", "closure_type": "AML",
         "amount_eur": 50, "booked_at": ts("2024-04-01 10:00:00")},
        {"txn_id": 3, "ledger": "overdraft", "user_id": B, "type": "OD_WRITE_OFF", "closure_type": "OTHER",
         "amount_eur": 100, "booked_at": ts("2024-03-01 10:00:00")},
        {"txn_id": 4, "ledger": "overdraft", "user_id": B, "type": "OD_WRITE_OFF", "closure_type": "OTHER",
         "amount_eur": -100, "booked_at": ts("2024-03-02 10:00:00")},
    ]
    b = build(spark, ledger_txns=ledger, closed=(A,))
    rows = b.overdraft_write_offs.collect()
    assert [(r["user_id"], r["write_off_date"], r["value"], r["closure_type"]) for r in rows] == [
        (A, d("2024-04-01"), -150.0, "AML")]
    assert [r["user_id"] for r in b.write_offs.collect()] == [A]
    b2 = build(spark, ledger_txns=ledger)  # no closure record: no trigger
    assert b2.write_offs.count() == 0


def test_loan_write_offs_skip_reversals_and_cutoff_day_times(spark):
    key, key2 = "0123456789abcdef0123456789abcdef", "fedcba9876543210fedcba9876543210"
    accounts = [
        {"encoded_key": "a" * 32, "account_type": "CURRENT_ACCOUNT", "user_id": A, "client_key": "c" * 32,
         "is_current": True, "account_state": "ACTIVE", "creation_date": ts("2020-01-01 00:00:00")},
        {"encoded_key": key, "account_type": "LOAN", "client_key": "c" * 32, "loan_name": "X",
         "product": "installment_loans", "account_state": "CLOSED_WRITTEN_OFF", "creation_date": ts("2020-01-01 00:00:00")},
        {"encoded_key": key2, "account_type": "LOAN", "client_key": "c" * 32, "loan_name": "Y",
         "product": "consumer_credit", "account_state": "CLOSED_WRITTEN_OFF", "creation_date": ts("2020-01-01 00:00:00")},
    ]
    ledger = [
        {"txn_id": 1, "ledger": "loan", "account_key": key, "type": "WRITE_OFF", "booked_at": ts("2024-05-01 10:00:00")},
        {"txn_id": 2, "ledger": "loan", "account_key": key, "type": "WRITE_OFF", "reversal_txn_id": 9,
         "booked_at": ts("2024-06-01 10:00:00")},
        {"txn_id": 3, "ledger": "loan", "account_key": key2, "type": "WRITE_OFF", "booked_at": ts("2025-10-03 12:00:00")},
    ]
    rows = build(spark, ledger_txns=ledger, accounts=accounts).loan_write_offs.collect()
    assert [(r["loan_key"], r["product"], r["write_off_date"]) for r in rows] == [
        ("01234567-89ab-cdef-0123-456789abcdef", "TBIL", d("2024-05-01"))]


def test_day_ninety_needs_the_spell_to_last_through_that_day(spark):
    spells = [
        {"spell_id": 1, "user_id": A, "start_in_arrears": ts("2024-01-01 00:00:00"),
         "end_in_arrears": ts("2024-03-30 23:59:59")},
        {"spell_id": 2, "user_id": B, "start_in_arrears": ts("2024-01-01 00:00:00"),
         "end_in_arrears": ts("2024-03-29 23:59:59")},
    ]
    b = build(spark, arrears_spells=spells)
    assert [(r["user_id"], r["dpd_90_date"]) for r in b.dpd.collect()] == [(A, d("2024-03-30"))]
    daily = dflt.daily_days_past_due(b.t["arrears_spells"], b.params)
    # the closed form agrees with the daily expansion filtered to day 90
    assert [r["day"] for r in daily.filter("dpd = 90").collect()] == [d("2024-03-30")]
    assert daily.filter(f"user_id = '{B}'").count() == 89


def test_every_day_of_a_spell_counts_the_last_one_too(spark):
    spell = {"spell_id": 1, "user_id": A, "start_in_arrears": ts("2024-01-01 00:00:00"), "end_in_arrears": ts("2024-01-03 23:59:59")}
    still_open = {**spell, "spell_id": 2, "end_in_arrears": None}
    ends_early = {**spell, "spell_id": 3, "end_in_arrears": ts("2024-01-03 23:59:58")}
    t = tables(spark, arrears_spells=[spell, spell, still_open, ends_early])
    days = sorted((r["spell_id"], r["day"], r["dpd"]) for r in dflt.daily_days_past_due(t["arrears_spells"]).collect())
    assert days == [(1, d("2024-01-01"), 1), (1, d("2024-01-02"), 2), (1, d("2024-01-03"), 3),
                    (3, d("2024-01-01"), 1), (3, d("2024-01-02"), 2)]


def test_insolvency_needs_respondent_and_both_dates_eligible(spark):
    parties = [
        {"party_id": 1, "garnishment_id": "g1", "customer_id": A, "type": "RESPONDENT",
         "created": ts("2024-02-01 00:00:00"), "origin_date": ts("2024-01-20 00:00:00")},
        {"party_id": 2, "garnishment_id": "g2", "customer_id": B, "type": "RESPONDENT",
         "created": ts("2025-10-04 00:00:00"), "origin_date": ts("2024-01-20 00:00:00")},
        {"party_id": 3, "garnishment_id": "g3", "customer_id": B, "type": "respondent",
         "created": ts("2024-02-01 00:00:00"), "origin_date": ts("2024-01-20 00:00:00")},
    ]
    rows = build(spark, insolvency_parties=parties).insolvencies.collect()
    assert [(r["user_id"], r["insolvency_date"]) for r in rows] == [(A, d("2024-01-20"))]


def test_bureau_signals_must_coincide_and_retracted_features_drop(spark):
    bureau = [
        {"response_id": 1, "user_id": A, "requested_on": ts("2024-03-01 10:00:00"), "provider": "SCHUFA_B2C", "rating": "P"},
        {"response_id": 2, "user_id": A, "requested_on": ts("2024-03-01 11:00:00"), "provider": "SCHUFA",
         "merkmalcode": "EV", "merkmal": '{"nachmeldegrund":"neu"}'},
        {"response_id": 3, "user_id": B, "requested_on": ts("2024-03-01 10:00:00"), "provider": "SCHUFA", "rating": "N"},
        {"response_id": 4, "user_id": B, "requested_on": ts("2024-03-02 10:00:00"), "provider": "SCHUFA",
         "merkmalcode": "IE", "merkmal": '{"a":"b"}'},
        {"response_id": 5, "user_id": B, "requested_on": ts("2024-03-01 12:00:00"), "provider": "SCHUFA",
         "merkmalcode": "IE", "merkmal": '{"nachmeldegrund":"gel\\u00f6scht"}'},
        {"response_id": 6, "user_id": B, "requested_on": ts("2024-04-01 12:00:00"), "provider": "CRIF", "rating": "P"},
        {"response_id": 7, "user_id": B, "requested_on": ts("2024-03-01 12:00:00"), "provider": "CRIF_B2B", "rating": "P"},
    ]
    b = build(spark, bureau_responses=bureau)
    assert [(r["user_id"], r["schufa_insolvency_date"]) for r in b.schufa.collect()] == [(A, d("2024-03-01"))]
    assert [(r["user_id"], r["crif_insolvency_date"]) for r in b.crif.collect()] == [(B, d("2024-04-01"))]


def test_snapshot_prefers_internal_triggers_and_breaks_ties_in_column_order(spark):
    log = [
        dl(1, "action", "SEND_USER_DOWNGRADE_EMAIL", "2024-05-01 10:00:00"),
        dl(2, "action", "ACCOUNT_CLOSED_EMAIL", "2024-05-01 11:00:00"),
        dl(3, "notice", "TRANSACTION_BASED_INSTALMENT_LOAN_COLLECTION_PROCESS_ACTION_FOUR", "2024-06-01 10:00:00", user=B),
        dl(4, "notice", "TRANSACTION_BASED_INSTALMENT_LOAN_COLLECTION_PROCESS_ACTION_FOUR_V2", "2024-02-01 10:00:00", user=B),
    ]
    bureau = [{"response_id": 1, "user_id": B, "requested_on": ts("2024-02-01 10:00:00"), "provider": "CRIF", "rating": "P"}]
    accounts = [
        {"encoded_key": f"{i}" * 32, "account_type": "CURRENT_ACCOUNT", "user_id": A, "client_key": "c" * 32,
         "is_current": True, "account_state": "ACTIVE", "creation_date": ts("2020-01-01 00:00:00")} for i in (1, 2)
    ]
    snap = {r["user_id"]: r for r in build(spark, dunning_log=log, bureau_responses=bureau, accounts=accounts).snapshot.collect()}
    assert len(snap) == 2  # one row per customer despite two accounts
    assert snap[A]["default_reason"] == "dunning_downgrade_date" and snap[A]["default_date"] == d("2024-05-01")
    # the earlier external date does not beat the internal one
    assert snap[B]["default_date"] == d("2024-06-01") and snap[B]["default_reason"] == "tbil_infocard_date"
    assert snap[B]["crif_insolvency_date"] == d("2024-02-01")
