"""Default detection: nine triggers per customer, then the first default date and reason.

Every trigger source is filtered to its codes first, gated to the eligibility
window (facility opening day to the cutoff) by one join with the openings,
and reduced to one date per customer with a partial (map-side) aggregation.
The snapshot is one aggregation over the long table of trigger dates instead
of a chain of wide outer joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.functions.columns import end_of_day, hyphenate_key, json_text, lit_date, lit_ts
from headroom.operators.temporal import expand_days
from headroom.params import (
    CANCELLATION_TEMPLATE,
    CLOSURE_FALLBACK,
    CLOSURE_PRIORITY,
    CURRENT_CLOSURE,
    CURRENT_DOWNGRADE,
    CURRENT_SECOND_REMINDER,
    DEFAULT_PARAMS,
    EXTERNAL_TRIGGERS,
    HARD_NEGATIVE_FEATURES,
    INTERNAL_TRIGGERS,
    LEGACY_CLOSURE,
    LEGACY_DOWNGRADE,
    LEGACY_SECOND_REMINDER,
    MAIN_BUREAU_PREFIX,
    NEGATIVE_RATINGS,
    REASON_LABELS,
    RETRACTION_MARKER,
    RETRACTION_WORDS,
    SECOND_BUREAU,
    SECOND_BUREAU_WORST_RATING,
    TRIGGERS,
    WRITTEN_OFF_LOAN_LABELS,
    Params,
)

SNAPSHOT_COLUMNS = ["user_id", *[t[0] for t in TRIGGERS], "internal_default_date", "default_date", "default_reason"]
STAGES = ("second_reminder_date", "downgrade_date", "closure_date")


# --- eligibility -----------------------------------------------------------------

def opening_days(openings: DataFrame) -> DataFrame:
    """Customer and the calendar day their facility opened."""
    return openings.select("user_id", F.to_date("creation_date").alias("_open_day"))


def gate_eligible(events: DataFrame, openings: DataFrame, date_cols, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Keep events whose every date in ``date_cols`` lies in ``[opening day, cutoff]``.

    Customers without an opening have no eligible events (inner join).
    """
    cols = [date_cols] if isinstance(date_cols, str) else list(date_cols)
    cutoff = lit_date(params.cutoff)
    cond = reduce(
        lambda a, b: a & b,
        [F.col(c).between(F.col("_open_day"), cutoff) for c in cols],
    )
    pre = reduce(lambda a, b: a & b, [F.col(c) <= cutoff for c in cols])
    return events.filter(pre).join(opening_days(openings), "user_id").filter(cond).drop("_open_day")


def _first_per_stage(events: DataFrame, stage_codes: dict[str, tuple], code_col: str, date_col: str) -> DataFrame:
    aggs = [
        F.min(F.when(F.col(code_col).isin(*codes), F.col(date_col))).alias(stage)
        for stage, codes in stage_codes.items()
    ]
    return events.groupBy("user_id").agg(*aggs)


# --- dunning --------------------------------------------------------------------

def unique_entries(dunning_log: DataFrame) -> DataFrame:
    """The collection log with repeated deliveries (same ``entry_id``, exact copies) counted once."""
    return dunning_log.distinct()


def legacy_dunning_milestones(dunning_log: DataFrame, openings: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """First eligible date of each dunning stage from the legacy status log."""
    stage_codes = dict(zip(STAGES, (LEGACY_SECOND_REMINDER, LEGACY_DOWNGRADE, LEGACY_CLOSURE)))
    all_codes = [c for codes in stage_codes.values() for c in codes]
    events = dunning_log.filter(
        (F.col("source") == "legacy_status") & F.col("code").isin(*all_codes)
    ).select("user_id", "code", F.to_date("created_at").alias("event_date"))
    eligible = gate_eligible(events, openings, "event_date", params)
    return _first_per_stage(eligible, stage_codes, "code", "event_date")


def dunning_action_log(dunning_log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Current-system actions and task steps as one log keyed by customer.

    Task rows reach a customer through the account they name (any mapping
    row of that account), are cut to midnight, have spaces in the step name
    replaced by ``_`` and are deduplicated; action rows pass unchanged.
    """
    entries = unique_entries(dunning_log.filter(F.col("source").isin("action", "task")))
    actions = entries.filter(F.col("source") == "action").select(
        "user_id", "created_at", "dunning_process_id", F.col("code").alias("action")
    )
    owners = accounts.filter(F.col("user_id").isNotNull()).select(
        F.col("encoded_key").alias("account_id"), "user_id"
    ).distinct()
    tasks = (
        entries.filter(F.col("source") == "task")
        .select("account_id", "created_at", "dunning_process_id", "code")
        .join(owners, "account_id")
        .select(
            "user_id",
            F.to_date("created_at").cast("timestamp_ntz").alias("created_at"),
            "dunning_process_id",
            F.replace(F.col("code"), F.lit(" "), F.lit("_")).alias("action"),
        )
        .distinct()
    )
    return actions.unionByName(tasks)


def current_dunning_milestones(action_log: DataFrame, openings: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """First eligible date of each dunning stage from the current-system action log."""
    stage_codes = dict(zip(STAGES, (CURRENT_SECOND_REMINDER, CURRENT_DOWNGRADE, CURRENT_CLOSURE)))
    all_codes = [c for codes in stage_codes.values() for c in codes]
    events = action_log.filter(F.col("action").isin(*all_codes)).select(
        "user_id", "action", F.to_date("created_at").alias("event_date")
    )
    eligible = gate_eligible(events, openings, "event_date", params)
    return _first_per_stage(eligible, stage_codes, "action", "event_date")


def dunning_milestones(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Earliest date per stage across the legacy and current sources."""
    both = legacy.select("user_id", *STAGES).unionByName(current.select("user_id", *STAGES))
    return both.groupBy("user_id").agg(*[F.min(s).alias(f"dunning_{s}") for s in STAGES])


def instalment_cancellations(
    dunning_log: DataFrame, users: DataFrame, openings: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """First eligible instalment-loan cancellation notice of each known customer."""
    notices = dunning_log.filter(
        (F.col("source") == "notice")
        & (F.col("code") == CANCELLATION_TEMPLATE)
        & (F.to_date("created_at") >= lit_date(params.notice_since))
    ).select("user_id", F.to_date("created_at").alias("event_date"))
    known = notices.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    eligible = gate_eligible(known, openings, "event_date", params)
    return eligible.groupBy("user_id").agg(F.min("event_date").alias("infocard_date"))


# --- insolvency and arrears ------------------------------------------------------

def insolvency_dates(parties: DataFrame, openings: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """First eligible case date where the customer is the respondent (case and party both eligible)."""
    rows = parties.filter((F.col("type") == "RESPONDENT") & F.col("origin_date").isNotNull()).select(
        F.col("customer_id").alias("user_id"),
        F.to_date("origin_date").alias("case_day"),
        F.to_date("created").alias("party_day"),
    )
    eligible = gate_eligible(rows, openings, ["case_day", "party_day"], params)
    return eligible.groupBy("user_id").agg(F.min("case_day").alias("insolvency_date"))


def unique_spells(spells: DataFrame) -> DataFrame:
    """Arrears spells with repeated deliveries (same ``spell_id``, exact copies) counted once."""
    return spells.distinct()


def daily_days_past_due(spells: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """One days-past-due value per spell and calendar day whose end lies inside the spell.

    A day counts when its last second lies in ``[start, end]``, so a spell's last
    day does; open spells yield nothing. Expansion is a map-side generator clipped to the
    calendar, so no join or shuffle is needed.
    """
    closed = unique_spells(spells).filter(F.col("end_in_arrears").isNotNull())
    days = expand_days(
        closed,
        F.to_date("start_in_arrears"),
        F.to_date("end_in_arrears"),
        params.calendar_start,
        params.calendar_end,
    )
    return days.filter(
        end_of_day(F.col("day")).between(F.col("start_in_arrears"), F.col("end_in_arrears"))
    ).select(
        "user_id",
        "spell_id",
        "day",
        (F.datediff(F.col("day"), F.to_date("start_in_arrears")) + 1).cast("int").alias("dpd"),
    )


def dpd_threshold_candidates(spells: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """The day each spell reaches exactly ``dpd_threshold`` days past due, if it lasts that long.

    Closed form of filtering the daily expansion to ``dpd == threshold``: the
    start day plus ``threshold - 1``, kept when that day is on the calendar and
    its end lies inside the spell.
    """
    day = F.date_add(F.to_date("start_in_arrears"), params.dpd_threshold - 1)
    return (
        spells.filter(F.col("end_in_arrears").isNotNull())
        .select("user_id", "start_in_arrears", "end_in_arrears", day.alias("event_date"))
        .filter(
            F.col("event_date").between(lit_date(params.calendar_start), lit_date(params.calendar_end))
            & end_of_day(F.col("event_date")).between(F.col("start_in_arrears"), F.col("end_in_arrears"))
        )
        .select("user_id", "event_date")
    )


def dpd_threshold_dates(spells: DataFrame, openings: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """First eligible day on which a customer is exactly ``dpd_threshold`` days past due."""
    eligible = gate_eligible(dpd_threshold_candidates(spells, params), openings, "event_date", params)
    return eligible.groupBy("user_id").agg(F.min("event_date").alias("dpd_90_date"))


# --- write-offs ------------------------------------------------------------------

def overdraft_write_offs(ledger: DataFrame, openings: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Net eligible overdraft write-off per customer, its latest date and top closure type.

    Keeps customers whose net value (minus the summed amounts) is negative.
    """
    rows = ledger.filter((F.col("ledger") == "overdraft") & (F.col("type") == "OD_WRITE_OFF")).select(
        "user_id", F.to_date("booked_at").alias("event_date"), "amount_eur", "closure_type"
    )
    eligible = gate_eligible(rows, openings, "event_date", params)
    closure = reduce(
        lambda acc, code: acc.when(F.bool_or(F.coalesce(F.col("closure_type") == code, F.lit(False))), F.lit(code)),
        CLOSURE_PRIORITY[1:],
        F.when(F.bool_or(F.coalesce(F.col("closure_type") == CLOSURE_PRIORITY[0], F.lit(False))), F.lit(CLOSURE_PRIORITY[0])),
    ).otherwise(F.lit(CLOSURE_FALLBACK))
    return (
        eligible.groupBy("user_id")
        .agg(
            F.max("event_date").alias("write_off_date"),
            (-F.sum("amount_eur")).cast("double").alias("value"),
            closure.alias("closure_type"),
        )
        .filter(F.col("value") < 0)
    )


def written_off_loans(accounts: DataFrame) -> DataFrame:
    """Written-off loans of the default products, with their label and holder key."""
    labels = F.create_map(*[F.lit(x) for kv in WRITTEN_OFF_LOAN_LABELS.items() for x in kv])
    return accounts.filter(
        (F.col("account_type") == "LOAN")
        & (F.col("account_state") == "CLOSED_WRITTEN_OFF")
        & F.col("product").isin(*WRITTEN_OFF_LOAN_LABELS)
    ).select(
        F.col("encoded_key").alias("account_key"),
        "client_key",
        labels[F.col("product")].alias("product"),
    ).distinct()


def loan_holders(accounts: DataFrame) -> DataFrame:
    """Customer of each account holder key, from mapping rows in force."""
    return (
        accounts.filter((F.col("is_current") == F.lit(True)) & F.col("user_id").isNotNull())
        .select("client_key", "user_id")
        .distinct()
    )


def loan_write_offs(ledger: DataFrame, accounts: DataFrame, openings: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Latest eligible, unreversed write-off booking per written-off loan and customer.

    Bookings count up to the cutoff day's midnight (a later time that day does not).
    """
    bookings = ledger.filter(
        (F.col("ledger") == "loan")
        & (F.col("type") == "WRITE_OFF")
        & F.col("reversal_txn_id").isNull()
        & (F.col("booked_at") <= lit_ts(params.cutoff))
    ).select("account_key", F.to_date("booked_at").alias("event_date"))
    rows = bookings.join(written_off_loans(accounts), "account_key").join(loan_holders(accounts), "client_key")
    eligible = gate_eligible(rows, openings, "event_date", params)
    return (
        eligible.groupBy("user_id", "account_key", "product")
        .agg(F.max("event_date").alias("write_off_date"))
        .select("user_id", hyphenate_key("account_key").alias("loan_key"), "product", "write_off_date")
    )


def hyphenated_loan_keys(accounts: DataFrame) -> DataFrame:
    return (
        accounts.filter(F.col("account_type") == "LOAN")
        .select("encoded_key")
        .distinct()
        .select("encoded_key", hyphenate_key("encoded_key").alias("loan_uuid"))
    )


def first_write_offs(overdraft: DataFrame, loans: DataFrame, users: DataFrame) -> DataFrame:
    """Earliest write-off per customer; overdraft write-offs count only with a closure record."""
    closed = users.filter(F.col("closed_at").isNotNull()).select(F.col("id").alias("user_id"))
    od = overdraft.join(closed, "user_id", "left_semi").select("user_id", "write_off_date")
    both = od.unionByName(loans.select("user_id", "write_off_date"))
    return both.groupBy("user_id").agg(F.min("write_off_date").alias("write_off_date"))


# --- credit bureaus --------------------------------------------------------------

def bureau_rating_events(bureau: DataFrame, openings: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Distinct eligible days with a negative main-bureau rating."""
    rows = bureau.filter(
        F.col("rating").isin(*NEGATIVE_RATINGS) & F.col("provider").startswith(MAIN_BUREAU_PREFIX)
    ).select("user_id", F.to_date("requested_on").alias("rating_date"))
    return gate_eligible(rows, openings, "rating_date", params).distinct()


def retracted(payload: Column) -> Column:
    """A feature payload that carries the retraction marker and a retraction word.

    Payloads with escapes are decoded first; plain ones are searched as they are.
    """
    text = F.when(payload.contains("\\"), json_text(payload)).otherwise(payload)
    words = reduce(lambda a, b: a | b, [text.contains(w) for w in RETRACTION_WORDS])
    return text.contains(RETRACTION_MARKER) & words


def bureau_feature_events(bureau: DataFrame, openings: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Distinct eligible days with an unretracted hard-negative bureau feature."""
    rows = (
        bureau.filter(F.col("merkmalcode").isin(*HARD_NEGATIVE_FEATURES) & F.col("merkmal").isNotNull())
        .filter(~retracted(F.col("merkmal")))
        .select("user_id", F.to_date("requested_on").alias("feature_date"))
    )
    return gate_eligible(rows, openings, "feature_date", params).distinct()


def confirmed_bureau_defaults(ratings: DataFrame, features: DataFrame) -> DataFrame:
    """First day on which a negative rating and a hard-negative feature coincide."""
    both = ratings.join(
        features.select("user_id", F.col("feature_date").alias("rating_date")), ["user_id", "rating_date"], "left_semi"
    )
    return both.groupBy("user_id").agg(F.min("rating_date").alias("schufa_insolvency_date"))


def rating_only_bureau_defaults(bureau: DataFrame, openings: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """First eligible worst rating from the second bureau."""
    rows = bureau.filter(
        (F.col("provider") == SECOND_BUREAU) & (F.col("rating") == SECOND_BUREAU_WORST_RATING)
    ).select("user_id", F.to_date("requested_on").alias("event_date"))
    eligible = gate_eligible(rows, openings, "event_date", params)
    return eligible.groupBy("user_id").agg(F.min("event_date").alias("crif_insolvency_date"))


# --- assembly --------------------------------------------------------------------

def trigger_events(per_trigger: dict[str, DataFrame]) -> DataFrame:
    """Long table ``(user_id, trigger, event_date, tier)`` from per-trigger date tables.

    ``per_trigger`` maps each trigger name to a DataFrame of ``user_id`` and a
    date column of the same name.
    """
    tiers = {name: tier for name, tier, _ in TRIGGERS}
    parts = [
        df.select(
            "user_id",
            F.lit(name).alias("trigger"),
            F.col(name).alias("event_date"),
            F.lit(tiers[name]).alias("tier"),
        ).filter(F.col("event_date").isNotNull())
        for name, df in per_trigger.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def resolve_default(wide: DataFrame) -> DataFrame:
    """Default date and reason from the nine trigger columns.

    Internal triggers decide; the bureau dates count only when no internal
    date exists, even if earlier. The reason is the first trigger, in tie
    order, whose date equals the default date.
    """
    internal = F.least(*[F.col(c) for c in INTERNAL_TRIGGERS])
    external = F.least(*[F.col(c) for c in EXTERNAL_TRIGGERS])
    with_dates = wide.withColumn("internal_default_date", internal).withColumn(
        "default_date", F.coalesce(F.col("internal_default_date"), external)
    )
    reason = None
    for name, _, label in TRIGGERS:
        cond = F.col(name) == F.col("default_date")
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    return with_dates.withColumn("default_reason", reason).filter(F.col("default_date").isNotNull()).select(
        *SNAPSHOT_COLUMNS
    )


def default_snapshot(events: DataFrame) -> DataFrame:
    """One row per customer with any trigger: nine dates, first default date and reason."""
    wide = events.groupBy("user_id").agg(
        *[F.min(F.when(F.col("trigger") == name, F.col("event_date"))).alias(name) for name, _, _ in TRIGGERS]
    )
    return resolve_default(wide)


def reason_label(trigger: Column) -> Column:
    """The reason label a trigger gets in the snapshot."""
    mapping = F.create_map(*[F.lit(x) for kv in REASON_LABELS.items() for x in kv])
    return mapping[trigger]


# --- all triggers in one pass -------------------------------------------------------

def collection_candidates(
    dunning_log: DataFrame, accounts: DataFrame, users: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Dunning-stage and cancellation-notice signals from the collection log.

    One expression names the trigger of each row (legacy status codes, current
    action codes, task steps with spaces as ``_``, the cancellation template
    on or after ``notice_since``). Only task rows are joined to accounts and only
    notices to customers, so rows without those keys meet in no task. Returns ``(user_id, trigger, event_date, check_date)``.
    """
    source, code = F.col("source"), F.col("code")
    action = F.when(source == "task", F.replace(code, F.lit(" "), F.lit("_"))).otherwise(code)
    day = F.to_date("created_at")
    trigger = None
    for stage, (legacy_codes, current_codes) in {
        "dunning_second_reminder_date": (LEGACY_SECOND_REMINDER, CURRENT_SECOND_REMINDER),
        "dunning_downgrade_date": (LEGACY_DOWNGRADE, CURRENT_DOWNGRADE),
        "dunning_closure_date": (LEGACY_CLOSURE, CURRENT_CLOSURE),
    }.items():
        legacy_hit = (source == "legacy_status") & action.isin(*legacy_codes)
        current_hit = source.isin("action", "task") & action.isin(*current_codes)
        trigger = (F.when(legacy_hit, F.lit(stage)) if trigger is None else trigger.when(legacy_hit, F.lit(stage)))
        trigger = trigger.when(current_hit, F.lit(stage))
    notice_hit = (source == "notice") & (code == CANCELLATION_TEMPLATE) & (day >= lit_date(params.notice_since))
    trigger = trigger.when(notice_hit, F.lit("infocard_date"))
    rows = dunning_log.select(
        "user_id", "account_id", source.alias("_source"), trigger.alias("trigger"), day.alias("event_date")
    ).filter(F.col("trigger").isNotNull())
    owners = accounts.filter(F.col("user_id").isNotNull()).select(
        F.col("encoded_key").alias("_account"), F.col("user_id").alias("_owner")
    ).distinct()
    tasks = (rows.filter(F.col("_source") == "task").join(owners, F.col("account_id") == F.col("_account"))
             .select(F.col("_owner").alias("user_id"), "trigger", "event_date"))
    known = users.select(F.col("id").alias("user_id"))
    notices = rows.filter(F.col("_source") == "notice").join(known, "user_id", "left_semi")
    others = rows.filter(F.col("_source").isin("legacy_status", "action") & F.col("user_id").isNotNull())
    columns = ["user_id", "trigger", "event_date"]
    return (tasks.unionByName(notices.select(*columns)).unionByName(others.select(*columns))
            .withColumn("check_date", F.col("event_date")))


def _candidates(df: DataFrame, trigger: str, date_col: str, check_col: str | None = None) -> DataFrame:
    return df.select(
        "user_id",
        F.lit(trigger).alias("trigger"),
        F.col(date_col).alias("event_date"),
        F.col(check_col or date_col).alias("check_date"),
    )


def trigger_candidates(
    dunning_log: DataFrame,
    accounts: DataFrame,
    users: DataFrame,
    parties: DataFrame,
    spells: DataFrame,
    ledger: DataFrame,
    bureau: DataFrame,
    openings: DataFrame,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Every dated trigger signal before eligibility, as ``(user_id, trigger, event_date, check_date)``.

    Both dates must be eligible (``check_date`` is the party date of an
    insolvency, else the event date). Repeated deliveries need no removal
    here, as only the earliest eligible date per trigger is kept. Two inputs
    are reduced first because their rule is not a plain minimum: the
    overdraft write-off nets eligible bookings (so it is gated on its own),
    and a loan's write-off date is its latest unreversed booking, which is
    eligible exactly when that latest booking is.
    """
    dunning = collection_candidates(dunning_log, accounts, users, params)

    insolvency = parties.filter((F.col("type") == "RESPONDENT") & F.col("origin_date").isNotNull()).select(
        F.col("customer_id").alias("user_id"),
        F.to_date("origin_date").alias("event_date"),
        F.to_date("created").alias("check_date"),
    )

    od = overdraft_write_offs(ledger, openings, params).join(
        users.filter(F.col("closed_at").isNotNull()).select(F.col("id").alias("user_id")), "user_id", "left_semi"
    )
    loan_bookings = ledger.filter(
        (F.col("ledger") == "loan")
        & (F.col("type") == "WRITE_OFF")
        & F.col("reversal_txn_id").isNull()
        & (F.col("booked_at") <= lit_ts(params.cutoff))
    ).select("account_key", F.to_date("booked_at").alias("event_date"))
    latest_per_loan = (
        loan_bookings.join(written_off_loans(accounts), "account_key")
        .join(loan_holders(accounts), "client_key")
        .groupBy("user_id", "account_key")
        .agg(F.max("event_date").alias("event_date"))
    )

    bureau_days = bureau_candidates(bureau)

    parts = [
        dunning,
        _candidates(insolvency, "insolvency_date", "event_date", "check_date"),
        _candidates(dpd_threshold_candidates(spells, params), "dpd_90_date", "event_date"),
        _candidates(od, "write_off_date", "write_off_date"),
        _candidates(latest_per_loan, "write_off_date", "event_date"),
        bureau_days,
    ]
    return reduce(DataFrame.unionByName, parts)


def bureau_candidates(bureau: DataFrame) -> DataFrame:
    """Both bureau triggers from one scan: an aggregation per customer and day.

    A day is a main-bureau candidate when it has a negative rating and an
    unretracted hard-negative feature, and a second-bureau candidate when it
    has a worst rating from that bureau. The per-day aggregation replaces a
    self-join of ratings and features and combines map-side.
    """
    negative_rating = F.col("rating").isin(*NEGATIVE_RATINGS) & F.col("provider").startswith(MAIN_BUREAU_PREFIX)
    hard_feature = (
        F.col("merkmalcode").isin(*HARD_NEGATIVE_FEATURES) & F.col("merkmal").isNotNull() & ~retracted(F.col("merkmal"))
    )
    worst_second = (F.col("provider") == SECOND_BUREAU) & (F.col("rating") == SECOND_BUREAU_WORST_RATING)
    flagged = bureau.select(
        "user_id",
        F.to_date("requested_on").alias("event_date"),
        F.coalesce(negative_rating, F.lit(False)).alias("_rating"),
        F.coalesce(hard_feature, F.lit(False)).alias("_feature"),
        F.coalesce(worst_second, F.lit(False)).alias("_second"),
    ).filter(F.col("_rating") | F.col("_feature") | F.col("_second"))
    days = flagged.groupBy("user_id", "event_date").agg(
        F.bool_or("_rating").alias("_rating"), F.bool_or("_feature").alias("_feature"), F.bool_or("_second").alias("_second")
    )
    triggers = F.filter(
        F.array(
            F.when(F.col("_rating") & F.col("_feature"), F.lit("schufa_insolvency_date")),
            F.when(F.col("_second"), F.lit("crif_insolvency_date")),
        ),
        lambda t: t.isNotNull(),
    )
    return days.select("user_id", F.explode(triggers).alias("trigger"), "event_date").select(
        "user_id", "trigger", "event_date", F.col("event_date").alias("check_date")
    )


def gated_trigger_events(candidates: DataFrame, openings: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """First eligible date per customer and trigger: one join with the openings, one aggregation."""
    tiers = F.create_map(*[F.lit(x) for name, tier, _ in TRIGGERS for x in (name, tier)])
    eligible = gate_eligible(candidates, openings, ["event_date", "check_date"], params)
    return (
        eligible.groupBy("user_id", "trigger")
        .agg(F.min("event_date").alias("event_date"))
        .withColumn("tier", tiers[F.col("trigger")])
    )
