"""Daily overdraft snapshots with the limit in force: how much of it is drawn, and whether the sources agree on it.

The snapshots are the largest input. Every report here reaches them through
:func:`snapshots_with_limit`, which deals them out once, by customer and year:
customers join, repeated deliveries go and limits are looked up within that
partitioning. Its number of partitions follows the number of snapshots, because
each task holds its share of them several times over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.functions.columns import month_start
from headroom.operators.distribution import approx_quantiles
from headroom.operators.relational import deal_out
from headroom.operators.temporal import asof_join, year_bucket
from headroom.params import DEFAULT_PARAMS, NO_CUSTOMER, Params

HISTORY_MONTHS = (3, 6, 12)
SNAPSHOTS_PER_TASK = 250_000


def snapshots_with_limit(
    daily_balances: DataFrame, customers: DataFrame, lookup_intervals: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Distinct daily snapshots of the given customers with the effective limit at that instant.

    ``customers`` has one row per ``user_id``; its other columns are carried along.
    Adds ``day``, ``balance``, ``limit`` (null when no interval covers the
    snapshot) and ``utilization`` (null without a balance or with no limit).
    """
    span = (params.calendar_start.year, params.calendar_end.year)
    wanted = customers.filter(F.col("user_id") != NO_CUSTOMER).withColumn(
        "_year", F.explode(F.sequence(F.lit(span[0]), F.lit(span[1])))
    )
    daily = daily_balances.filter((F.col("timeframe") == "day") & (F.col("user_id") != NO_CUSTOMER)).withColumn(
        "_year", year_bucket("end_time", span)
    )
    daily = deal_out(daily, daily_balances.count(), ["user_id", "_year"], SNAPSHOTS_PER_TASK)
    # Spark's size estimate leaves out the years, so it would broadcast many times its limit to every task.
    snapshots = daily.join(wanted.hint("merge"), ["user_id", "_year"]).distinct()
    limits = lookup_intervals.select("user_id", "rev_timestamp", "lookup_end", "limit")
    balance = F.col("outstanding_balance_eur").cast("double")
    return (
        asof_join(snapshots, limits, "user_id", "end_time", how="left", year_span=span, bucket="_year")
        .withColumn("day", F.to_date("end_time"))
        .withColumn("balance", balance)
        .withColumn("utilization", F.when(F.col("limit") != 0, F.try_divide("balance", "limit")).cast("double"))
        .drop("_year", "rev_timestamp", "lookup_end")
    )


def customer_ids(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("user_id"))


def daily_utilization(snapshots: DataFrame) -> DataFrame:
    """Each daily snapshot with the limit in force and the share drawn."""
    return snapshots.select("user_id", "day", "balance", "limit", "utilization")


def utilization_quantiles(utilization: DataFrame) -> DataFrame:
    rows = utilization.filter(F.col("utilization").isNotNull()).withColumn("month", month_start("day"))
    return approx_quantiles(rows, "utilization", (0.5, 0.9), by="month", value_name="utilization_at_q").select(
        "month", "q", "rows", "utilization_at_q"
    )


def utilization_history(
    training: DataFrame, daily_balances: DataFrame, users: DataFrame, lookup_intervals: DataFrame,
    params: Params = DEFAULT_PARAMS, months: tuple[int, ...] = HISTORY_MONTHS,
) -> DataFrame:
    """Mean utilisation of each observation over the calendar months that end at its reference day.

    The window of ``m`` months starts after the same day ``m`` months earlier (its
    month's last day where that is shorter). Each observation brings its own
    windows to the snapshots, which are read once; only rows in the longest
    window get a limit. ``snapshots_<m>m`` counts the rows averaged in it.
    """
    observations = training.select("user_id", "reference_date")
    known = observations.join(customer_ids(users), "user_id", "left_semi")
    reference_day, longest = F.to_date("reference_date"), max(months)
    day = F.to_date("end_time")
    rows = snapshots_with_limit(daily_balances, known, lookup_intervals, params).filter(
        (day > F.add_months(reference_day, -longest)) & (day <= reference_day)
    )
    means = rows.groupBy("user_id").agg(
        *[F.avg(F.when(day > F.add_months(reference_day, -m), F.col("utilization"))).alias(f"avg_utilization_{m}m")
          for m in months],
        F.count("utilization").alias("_rows"),
    )
    return observations.join(means, "user_id", "left").select(
        "user_id", "reference_date", *[f"avg_utilization_{m}m" for m in months],
        F.coalesce("_rows", F.lit(0)).cast("long").alias(f"snapshots_{longest}m"),
    )


def limit_reconciliation(
    daily_balances: DataFrame, users: DataFrame, limit_revisions: DataFrame, lookup_intervals: DataFrame,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Daily snapshots by how their recorded limit compares with the limit in force, per source system.

    A snapshot belongs to the current system from the customer's first revision
    there on. ``factor_100`` marks amounts read in the wrong unit. Amounts are
    compared in whole cents. Customers are counted in two steps, so no group's
    ids have to meet in one task.
    """
    cutover = limit_revisions.groupBy("user_id").agg(F.min("created").alias("_cutover"))
    rows = snapshots_with_limit(
        daily_balances, customer_ids(users).join(cutover, "user_id", "left"), lookup_intervals, params
    )
    recorded = F.col("max_amount_cents")
    in_force = F.round(F.col("limit") * 100).cast("long")
    outcome = (
        F.when(in_force.isNull(), "no_limit")
        .when(recorded.isNull(), "not_recorded")
        .when(in_force == recorded, "equal")
        .when(in_force == 0, "disabled")
        .when((recorded != 0) & ((in_force == recorded * 100) | (recorded == in_force * 100)), "factor_100")
        .otherwise("different")
    )
    source = F.when(F.col("end_time") >= F.col("_cutover"), "current").otherwise("legacy")
    per_customer = rows.groupBy(source.alias("source"), outcome.alias("outcome"), "user_id").agg(
        F.count("*").alias("snapshots"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    return per_customer.groupBy("source", "outcome").agg(
        F.sum("snapshots").alias("snapshots"), F.count("*").alias("customers"),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
    )
