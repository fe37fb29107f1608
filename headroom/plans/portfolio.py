"""The live overdraft portfolio: who is at risk at an instant or a month's start, and what they have drawn.

Customers are at risk while a limit is in force for them and they have not
defaulted. Both questions start from the limit intervals, so they need neither
a calendar join nor the daily balances to find the customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.functions.columns import lit_date, lit_ts, month_start, utilization
from headroom.params import DEFAULT_PARAMS, NO_CUSTOMER, Params

INFERENCE_COLUMNS = ["user_id", "reference_date", "limit", "balance", "avg_utilization_0m"]


def latest_balances(daily_balances: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Each customer's drawn balance from the latest enabled daily snapshot up to the cutoff day.

    One maximum per customer, combined before the shuffle; snapshots at the same
    instant resolve to the largest balance.
    """
    balance = F.col("outstanding_balance_eur").cast("double")
    rows = daily_balances.filter(
        (F.col("timeframe") == "day") & (F.col("od_enabled_flag") == 1) & balance.isNotNull()
        & (F.to_date("end_time") <= lit_date(params.cutoff)) & (F.col("user_id") != NO_CUSTOMER)
    )
    latest = rows.groupBy("user_id").agg(F.max(F.struct("end_time", balance.alias("balance"))).alias("_latest"))
    return latest.select("user_id", F.col("_latest.balance").alias("balance"))


def inference_set(
    lookup_intervals: DataFrame, snapshot: DataFrame, plan_products: DataFrame, daily_balances: DataFrame,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Limit, balance and utilisation at the cutoff of every customer whom a conversion factor may be asked for.

    They have a limit in force then, no default and no repayment plan from before,
    as in the training set. A customer without a daily snapshot has drawn nothing.
    """
    instant = lit_ts(params.cutoff)
    in_force = lookup_intervals.filter(
        (F.col("rev_timestamp") <= instant) & (instant <= F.col("lookup_end")) & (F.col("limit") > 0)
    ).select("user_id", "limit")
    earlier_plans = plan_products.filter(F.col("creation_date") < instant).select("user_id")
    return (
        in_force.join(snapshot.select("user_id"), "user_id", "left_anti")
        .join(earlier_plans, "user_id", "left_anti")
        .join(latest_balances(daily_balances, params), "user_id", "left")
        .withColumn("balance", F.coalesce("balance", F.lit(0.0)))
        .withColumn("reference_date", instant)
        .withColumn("avg_utilization_0m", utilization("limit", "balance"))
        .select(*INFERENCE_COLUMNS)
    )


def months_at_risk(lookup_intervals: DataFrame, snapshot: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row per customer and month whose first instant finds them with a limit and not defaulted.

    Months run from the calendar's start to the last one that is followed by a
    whole ``horizon_days`` before the cutoff. Each interval yields the months whose
    start it covers; as intervals never share an instant, no pair repeats.
    """
    before = F.col("rev_timestamp") - F.expr("INTERVAL 1 MICROSECOND")
    first = F.greatest(F.add_months(month_start(before), 1), month_start(lit_date(params.calendar_start)))
    last = F.least(
        month_start("lookup_end"),
        month_start(F.date_sub("default_date", 1)),  # ignored by least() when there is no default
        month_start(F.date_sub(lit_date(params.cutoff), params.horizon_days)),
    )
    return (
        lookup_intervals.filter(F.col("limit") > 0)
        .join(snapshot.select("user_id", "default_date"), "user_id", "left")
        .select("user_id", "limit", "default_date", first.alias("_first"), last.alias("_last"))
        .filter(F.col("_first") <= F.col("_last"))
        .select("user_id", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"),
                "limit", "default_date")
    )


def defaults_within(month: str, horizon_days: int):
    """Whether ``default_date`` lies 1 to ``horizon_days`` days after the month's first day."""
    return F.coalesce(F.datediff("default_date", month).between(1, horizon_days), F.lit(False))


def observed_default_rates(at_risk: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Customers at risk at each month's start and the share that defaults within the horizon."""
    return (
        at_risk.groupBy("month")
        .agg(F.count("*").alias("customers"), F.count_if(defaults_within("month", params.horizon_days)).alias("defaulted_12m"))
        .withColumn("default_rate", F.col("defaulted_12m") / F.col("customers"))
    )
