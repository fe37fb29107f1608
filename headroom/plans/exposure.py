"""Exposure at default and the credit conversion factor training set.

Each defaulted facility gets an observation point (reference date) within a
year before default. The limit and balance at that point and the exposure at
default are looked up, and the factor measures how much of the undrawn limit
was drawn by default.

The daily balance table is the largest input. It is only ever probed at a
few days per observation, so it is first restricted to the probed
``(customer, day)`` keys. The keys are stored before that, so Spark knows their
size: it broadcasts a small set and shuffles both sides for a large one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.functions.columns import conversion_factor, lit_ts, midnight, utilization
from headroom.operators.relational import desc_nulls_first, first_per_key
from headroom.operators.temporal import asof_join, expand_days
from headroom.params import (
    DEFAULT_PARAMS,
    PLAIN_OVERDRAFT,
    PLAN_FROM_LOAN,
    PLAN_FROM_SYSTEM,
    PLAN_FROM_TRACKER,
    Params,
)
from headroom.plans.defaults import loan_holders

REFERENCE_COLUMNS = ["user_id", "default_date", "default_reason", "reference_date", "rp_creation_date", "product"]
POSITION_COLUMNS = REFERENCE_COLUMNS + ["limit", "balance"]
EXPOSURE_COLUMNS = POSITION_COLUMNS + ["ead"]
CANDIDATE_COLUMNS = EXPOSURE_COLUMNS + ["avg_utilization_0m", "ccf"]
TRAINING_COLUMNS = [
    "user_id", "default_date", "default_reason", "reference_date", "rp_creation_date", "product", "rn",
    "limit", "balance", "ead", "avg_utilization_0m", "ccf",
]
BALANCE_COMPONENTS = (
    "principal_balance", "interest_balance", "interest_from_arrears_balance", "fees_balance", "penalty_balance",
)


# --- repayment plans -------------------------------------------------------------

def repayment_plan_products(tracker: DataFrame, repayment_plans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each customer's repayment plans with product code and creation time.

    ``RP_0``: earliest tracked plan per customer. ``RP_1``: each distinct day of
    a plan-system plan, at midnight. ``RP_2``: each repayment-plan loan, once
    per customer mapped to its holder, with its creation time.
    """
    rp0 = tracker.groupBy("user_id").agg(F.min("creation_date").alias("creation_date")).select(
        "user_id", F.lit(PLAN_FROM_TRACKER).alias("product"), "creation_date"
    )
    rp1 = repayment_plans.filter(F.col("origin") == "system").select(
        "user_id", F.lit(PLAN_FROM_SYSTEM).alias("product"), midnight("created").alias("creation_date")
    )
    plan_loans = accounts.filter(
        (F.col("account_type") == "LOAN") & (F.col("product") == "repayment_plans")
    ).select("client_key", "creation_date")
    rp2 = plan_loans.join(loan_holders(accounts), "client_key").select(
        "user_id", F.lit(PLAN_FROM_LOAN).alias("product"), "creation_date"
    )
    return rp0.unionByName(rp1).unionByName(rp2).distinct()


def facility_products(eff_intervals: DataFrame, plan_products: DataFrame) -> DataFrame:
    """One row per facility and plan of its customer; ``OD`` without a plan."""
    facilities = (
        eff_intervals.filter(F.col("enabled") == 1)
        .groupBy("user_id")
        .agg(F.min("rev_timestamp").alias("creation_date"))
    )
    plans = plan_products.select(
        "user_id", F.col("product").alias("_plan"), F.col("creation_date").alias("rp_creation_date")
    )
    return facilities.join(plans, "user_id", "left").select(
        "user_id",
        "creation_date",
        F.coalesce(F.col("_plan"), F.lit(PLAIN_OVERDRAFT)).alias("product"),
        "rp_creation_date",
    )


def plan_loan_rows(loan_balance_history: DataFrame, accounts: DataFrame) -> DataFrame:
    """Balance revisions of repayment-plan loans with their summed outstanding balance.

    A revision with any missing component contributes nothing to a sum.
    """
    plan_names = accounts.filter(F.col("product") == "repayment_plans").select("loan_name").distinct()
    total = None
    for c in BALANCE_COMPONENTS:
        total = F.col(c) if total is None else total + F.col(c)
    return loan_balance_history.join(plan_names, "loan_name", "left_semi").select(
        "user_id", "rev_timestamp", "end_timestamp", total.alias("outstanding")
    )


def daily_plan_balances(plan_rows: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Outstanding plan-loan balance per customer and calendar day, valid at the day's start."""
    days = expand_days(
        plan_rows,
        F.to_date("rev_timestamp"),
        F.to_date("end_timestamp"),
        params.calendar_start,
        params.calendar_end,
    ).filter(midnight(F.col("day")).between(F.col("rev_timestamp"), F.col("end_timestamp")))
    return days.groupBy("user_id", "day").agg(F.sum("outstanding").cast("double").alias("outstanding_balance_eur"))


def plan_balances_on(plan_rows: DataFrame, probes: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Plan balance per probed ``(user_id, day)`` only; no calendar expansion.

    ``probes`` holds distinct ``(user_id, day)`` keys on the calendar.
    """
    on_calendar = probes.filter(
        F.col("day").between(F.lit(params.calendar_start), F.lit(params.calendar_end))
    )
    hits = plan_rows.join(on_calendar, "user_id").filter(
        midnight(F.col("day")).between(F.col("rev_timestamp"), F.col("end_timestamp"))
    )
    return hits.groupBy("user_id", "day").agg(F.sum("outstanding").cast("double").alias("outstanding_balance_eur"))


# --- observation points ------------------------------------------------------------

def latest_limit_increase(increases: DataFrame, snapshot: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Latest limit increase from ``horizon_days`` before default to the default day's midnight."""
    window_start = midnight(F.date_sub(F.col("default_date"), params.horizon_days))
    return (
        increases.join(snapshot.select("user_id", "default_date"), "user_id")
        .filter(F.col("increase_date").between(window_start, midnight("default_date")))
        .groupBy("user_id")
        .agg(F.max("increase_date").alias("increase_date"))
    )


def reference_dates(
    snapshot: DataFrame, facilities: DataFrame, increases: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Observation point of each defaulted facility and plan.

    The base is the later of one horizon before default and the opening; the
    latest increase replaces it when it lies between the base and default.
    A plan created after default makes the product a plain overdraft.
    """
    default_midnight = midnight("default_date")
    base = F.greatest(midnight(F.date_sub(F.col("default_date"), params.horizon_days)), F.col("creation_date"))
    inc = F.col("increase_date")
    return (
        snapshot.select("user_id", "default_date", "default_reason")
        .join(facilities, "user_id")
        .join(increases, "user_id", "left")
        .withColumn("_base", base)
        .select(
            "user_id",
            "default_date",
            "default_reason",
            F.when(inc.isNotNull() & inc.between(F.col("_base"), default_midnight), inc)
            .otherwise(F.col("_base"))
            .alias("reference_date"),
            "rp_creation_date",
            F.when(F.col("rp_creation_date") > default_midnight, F.lit(PLAIN_OVERDRAFT))
            .otherwise(F.col("product"))
            .alias("product"),
        )
    )


# --- lookups -----------------------------------------------------------------------

def daily_rows_for(
    daily_balances: DataFrame, keys: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Distinct daily (``timeframe = 'day'``) snapshots restricted to the probed ``(user_id, day)`` keys.

    Repeated deliveries are removed after the restriction, when few rows are left.
    ``keys`` should be distinct and materialised: its first and last day bound
    ``end_time``, so files and row groups of other days are skipped.
    """
    first, last = keys.agg(F.min("day"), F.max("day")).first()
    daily = daily_balances.filter(F.col("timeframe") == "day")
    if first is not None:
        end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
        daily = daily.filter((F.col("end_time") >= lit_ts(dt.datetime.combine(first, dt.time()))) & (F.col("end_time") < lit_ts(end)))
    probed = daily.withColumn("day", F.to_date("end_time")).join(keys.select("user_id", "day"), ["user_id", "day"], "left_semi")
    return probed.distinct()


def position_at_reference(
    refs: DataFrame, eff_intervals: DataFrame, daily: DataFrame
) -> DataFrame:
    """Limit and drawn balance at each observation's reference date.

    The limit comes from the effective interval valid at that instant
    (observations without one are dropped), else from the enabled daily
    snapshot of that day; the balance from that snapshot, else 0.
    """
    intervals = eff_intervals.select(
        "user_id", "rev_timestamp", "lookup_end", F.col("limit").alias("_interval_limit")
    )
    with_limit = asof_join(refs, intervals, "user_id", "reference_date", how="inner").drop(
        "rev_timestamp", "lookup_end"
    )
    enabled_daily = (
        daily.filter(F.col("od_enabled_flag") == 1)
        .select("user_id", "end_time", "timeframe", "od_enabled_flag", "max_amount_cents", "outstanding_balance_eur")
        .distinct()
        .select(
            "user_id",
            F.to_date("end_time").alias("_ref_day"),
            F.col("max_amount_cents").alias("_daily_cents"),
            F.col("outstanding_balance_eur").alias("_daily_balance"),
        )
    )
    joined = with_limit.withColumn("_ref_day", F.to_date("reference_date")).join(
        enabled_daily, ["user_id", "_ref_day"], "left"
    )
    return joined.select(
        *REFERENCE_COLUMNS,
        F.coalesce(
            F.nullif(F.col("_interval_limit"), F.lit(0.0)),
            F.col("_daily_cents") / F.lit(100.0),
            F.lit(0.0),
        ).cast("double").alias("limit"),
        F.coalesce(F.col("_daily_balance").cast("double"), F.lit(0.0)).alias("balance"),
    )


def uses_daily_balance() -> F.Column:
    """Products whose exposure is the overdraft balance (plans created after default included)."""
    created_later = F.coalesce(F.col("rp_creation_date") > midnight("default_date"), F.lit(False))  # undated plans too
    return F.col("product").isin(PLAIN_OVERDRAFT, PLAN_FROM_TRACKER) | created_later


def exposure_at_default(positions: DataFrame, daily: DataFrame, plan_balances: DataFrame) -> DataFrame:
    """Exposure at default for each position row.

    Overdraft-like rows: the daily balance on the default day, else the day
    before, else 0 (each matching snapshot gives a row). Plan rows
    (``RP_1``, ``RP_2``): the plan-loan balance on the default day, else 0.
    """
    balances = daily.filter(F.col("outstanding_balance_eur").isNotNull()).select(
        "user_id", "day", F.col("outstanding_balance_eur").cast("double").alias("_bal")
    )
    od = positions.filter(uses_daily_balance())
    plan = positions.filter(~uses_daily_balance() & F.col("product").isin(PLAN_FROM_SYSTEM, PLAN_FROM_LOAN))
    other = positions.filter(
        ~uses_daily_balance() & ~F.col("product").isin(PLAN_FROM_SYSTEM, PLAN_FROM_LOAN)
    )

    on_day = od.withColumn("day", F.col("default_date")).join(balances, ["user_id", "day"], "left")
    found = on_day.filter(F.col("_bal").isNotNull()).select(*POSITION_COLUMNS, F.col("_bal").alias("ead"))
    missing = on_day.filter(F.col("_bal").isNull()).select(*POSITION_COLUMNS)
    day_before = (
        missing.withColumn("day", F.date_sub(F.col("default_date"), 1))
        .join(balances, ["user_id", "day"], "left")
        .select(*POSITION_COLUMNS, F.coalesce(F.col("_bal"), F.lit(0.0)).alias("ead"))
    )
    plan_ead = (
        plan.withColumn("day", F.col("default_date"))
        .join(plan_balances.select("user_id", "day", F.col("outstanding_balance_eur").alias("_pb")),
              ["user_id", "day"], "left")
        .select(*POSITION_COLUMNS, F.coalesce(F.col("_pb"), F.lit(0.0)).alias("ead"))
    )
    zero = other.select(*POSITION_COLUMNS, F.lit(0.0).alias("ead"))
    return found.unionByName(day_before).unionByName(plan_ead).unionByName(zero)


# --- factor and selection -------------------------------------------------------------

def ccf_candidates(exposures: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Valid observations with utilisation and conversion factor, before selection.

    Drops zero limits, observations whose plan predates the reference date
    and excluded customers.
    """
    valid = exposures.filter(
        (F.col("limit") != 0)
        & (F.col("rp_creation_date").isNull() | (F.col("reference_date") <= F.col("rp_creation_date")))
    )
    if params.exclusions:
        valid = valid.filter(~F.col("user_id").isin(*params.exclusions))
    return valid.select(
        *EXPOSURE_COLUMNS,
        utilization("limit", "balance").cast("double").alias("avg_utilization_0m"),
        conversion_factor("limit", "balance", "ead", params.headroom).cast("double").alias("ccf"),
    )


def selection_order(params: Params = DEFAULT_PARAMS) -> list:
    """Ascending sort keys that put each customer's chosen observation first.

    Override pairs first, then the latest plan (no plan first), then product,
    reference date, limit, balance and exposure.
    """
    override = F.lit(False)
    for user_id, limit in params.overrides:
        override = override | ((F.col("user_id") == F.lit(user_id)) & (F.col("limit") == F.lit(float(limit))))
    return [
        ~override,
        *desc_nulls_first(F.col("rp_creation_date")),
        F.col("product"),
        F.col("reference_date"),
        F.col("limit"),
        F.col("balance"),
        F.col("ead"),
    ]


def ccf_training_set(candidates: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """One observation per customer, chosen by :func:`selection_order`; ``rn`` is 1."""
    chosen = first_per_key(candidates.select(*CANDIDATE_COLUMNS), "user_id", selection_order(params))
    return chosen.withColumn("rn", F.lit(1).cast("int")).select(*TRAINING_COLUMNS)


def repeated_customer_rows(candidates: DataFrame, training: DataFrame) -> DataFrame:
    """Candidate observations that lose the one-row-per-customer selection (multiset difference)."""
    return candidates.select(*CANDIDATE_COLUMNS).exceptAll(training.select(*CANDIDATE_COLUMNS))
