"""Reports over the training set and the default snapshot.

Sanity checks and distribution tables a modeller looks at before fitting:
horizon profile, factor histogram and density, quality rules, slices,
summaries by product and reason, and portfolio views of arrears.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headroom.functions.columns import elapsed_days, midnight, month_start, right_closed_bucket
from headroom.functions.formatting import stringify
from headroom.operators.distribution import approx_quantiles, bucket_counts, histogram, kernel_density
from headroom.params import DPD_BUCKETS, HORIZON_BUCKETS, REASON_LABELS, TRIGGERS
from headroom.plans.exposure import TRAINING_COLUMNS, selection_order

QUALITY_RULES = (
    "ccf_over_50",
    "rp0_zero_ead",
    "zero_limit",
    "zero_ead_positive_balance",
    "reference_after_default",
    "limit_over_10000",
    "repeated_customer",
)
VIOLATION_COLUMNS = ["user_id", "product", "reference_date", "default_date", "limit", "balance", "ead", "ccf"]
CCF_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def with_horizon(training: DataFrame) -> DataFrame:
    """Adds ``days`` (whole days from reference to default midnight), ``bucket`` and ``ordinal``."""
    days = elapsed_days(F.col("reference_date"), midnight("default_date"))
    label, ordinal = right_closed_bucket(F.col("days"), HORIZON_BUCKETS)
    return training.withColumn("days", days).withColumn("bucket", label).withColumn("ordinal", ordinal)


def horizon_profile(training: DataFrame) -> DataFrame:
    """Observations per horizon bucket; all five buckets present, null horizons skipped."""
    return bucket_counts(with_horizon(training), "bucket", "ordinal", HORIZON_BUCKETS).orderBy("ordinal")


def ccf_by_horizon_bucket(training: DataFrame) -> DataFrame:
    return (
        with_horizon(training)
        .filter(F.col("bucket").isNotNull())
        .groupBy("bucket", "ordinal", "product")
        .agg(F.count(F.lit(1)).alias("customers"), F.avg("ccf").alias("mean_ccf"))
        .select("bucket", F.col("ordinal").cast("int"), "product", "customers", "mean_ccf")
    )


def capped_ccf(training: DataFrame, cap: float = 2.0, where=None) -> DataFrame:
    """Rows meeting ``where`` (a Column or SQL text; default all) with ``ccf <= cap``."""
    rows = training
    if where is not None:
        rows = rows.filter(where if not isinstance(where, str) else F.expr(where))
    return rows.filter(F.col("ccf") <= F.lit(cap))


def ccf_histogram(training: DataFrame, cap: float = 2.0, bins: int = 30, where=None) -> DataFrame:
    return histogram(capped_ccf(training, cap, where), "ccf", bins)


def ccf_density(training: DataFrame, cap: float = 2.0, points: int = 200, bins: int = 30, where=None) -> DataFrame:
    return kernel_density(capped_ccf(training, cap, where), "ccf", points, bins)


def ccf_maximum(training: DataFrame) -> DataFrame:
    return training.agg(F.max("ccf").cast("double").alias("max_ccf"), F.count(F.lit(1)).alias("rows"))


@dataclass
class CcfDistribution:
    histogram: DataFrame
    density: DataFrame
    maximum: DataFrame


def ccf_distribution(training: DataFrame, where=None, cap: float = 2.0, bins: int = 30) -> CcfDistribution:
    """Histogram and density of one segment's factors up to ``cap``, with the overall maximum."""
    return CcfDistribution(
        ccf_histogram(training, cap, bins, where),
        ccf_density(training, cap, 200, bins, where),
        ccf_maximum(training),
    )


def _rule_flags(training: DataFrame, params=None) -> DataFrame:
    """Boolean column per quality rule (a comparison with null is no offence)."""
    order = Window.partitionBy("user_id").orderBy(*selection_order(params) if params else selection_order())
    flags = {
        "ccf_over_50": F.col("ccf") > 50,
        "rp0_zero_ead": (F.col("product") == "RP_0") & (F.col("ead") == 0),
        "zero_limit": F.col("limit") == 0,
        "zero_ead_positive_balance": (F.col("ead") == 0) & (F.col("balance") > 0),
        "reference_after_default": F.col("reference_date") > midnight("default_date"),
        "limit_over_10000": F.col("limit") > 10000,
        "repeated_customer": F.row_number().over(order) > 1,
    }
    return training.select(
        *VIOLATION_COLUMNS, *[F.coalesce(cond, F.lit(False)).alias(f"_{name}") for name, cond in flags.items()]
    )


def quality_rule_counts(training: DataFrame) -> DataFrame:
    """Offending rows per rule, every rule present."""
    flagged = _rule_flags(training)
    counts = flagged.agg(*[F.count_if(F.col(f"_{r}")).alias(r) for r in QUALITY_RULES])
    stacked = F.stack(
        F.lit(len(QUALITY_RULES)), *[x for r in QUALITY_RULES for x in (F.lit(r), F.col(r))]
    )
    return counts.select(stacked.alias("rule", "offending")).select(
        "rule", F.col("offending").cast("long").alias("offending")
    )


def quality_rule_violations(training: DataFrame) -> DataFrame:
    """One row per rule and offending training row."""
    flagged = _rule_flags(training)
    hit_rules = F.filter(
        F.array(*[F.when(F.col(f"_{r}"), F.lit(r)) for r in QUALITY_RULES]), lambda r: r.isNotNull()
    )
    return flagged.select(F.explode(hit_rules).alias("rule"), *VIOLATION_COLUMNS)


def product_slice(
    training: DataFrame, product: str = "RP_0", nonzero_limit: bool = False, balance_le_ead: bool = False,
    where=None,
) -> DataFrame:
    """Rows of one product, optionally with a non-zero limit, exposure covering the balance, or any predicate."""
    rows = training.filter(F.col("product") == F.lit(product))
    if where is not None:
        rows = rows.filter(where if not isinstance(where, str) else F.expr(where))
    if nonzero_limit:
        rows = rows.filter(F.col("limit") != 0)
    if balance_le_ead:
        rows = rows.filter(F.col("balance") <= F.col("ead"))
    return rows.select(*TRAINING_COLUMNS)


def training_set_preview(training: DataFrame, n: int = 5) -> DataFrame:
    """First and last ``n`` rows in customer order (a top-k on each end)."""
    head = training.orderBy(F.col("user_id").asc()).limit(n).withColumn("side", F.lit("head"))
    tail = training.orderBy(F.col("user_id").desc()).limit(n).withColumn("side", F.lit("tail"))
    return head.unionByName(tail).select("side", *TRAINING_COLUMNS)


def stringified_export(training: DataFrame) -> DataFrame:
    return stringify(training.select(*TRAINING_COLUMNS))


def exposure_by_reason(training: DataFrame) -> DataFrame:
    return training.groupBy("product", "default_reason").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("limit").alias("total_limit"),
        F.sum("balance").alias("total_balance"),
        F.sum("ead").alias("total_ead"),
        F.avg("ccf").alias("mean_ccf"),
    )


def ccf_quantiles(training: DataFrame, quantiles=CCF_QUANTILES) -> DataFrame:
    """Approximate factor quantiles per product and for all rows (``ALL``)."""
    return approx_quantiles(
        training, "ccf", quantiles, by="product", total_label="ALL", value_name="ccf_at_q"
    ).select("product", "q", "rows", "ccf_at_q")


# --- snapshot reports ------------------------------------------------------------------

def trigger_coverage(events: DataFrame, snapshot: DataFrame, spark) -> DataFrame:
    """Customers having each trigger, and customers defaulting because of it."""
    dim = spark.createDataFrame(
        [(name, i, REASON_LABELS[name]) for i, (name, _, _) in enumerate(TRIGGERS, start=1)],
        "trigger string, ordinal int, reason string",
    )
    having = events.groupBy("trigger").agg(F.count(F.lit(1)).alias("customers_with_date"))
    as_reason = snapshot.groupBy(F.col("default_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("customers_as_reason")
    )
    return (
        dim.join(having, "trigger", "left")
        .join(as_reason, "reason", "left")
        .select(
            "trigger",
            "ordinal",
            F.coalesce("customers_with_date", F.lit(0)).cast("long").alias("customers_with_date"),
            F.coalesce("customers_as_reason", F.lit(0)).cast("long").alias("customers_as_reason"),
        )
        .orderBy("ordinal")
    )


def default_reason_counts(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy(month_start("default_date").alias("default_month"), "default_reason").agg(
        F.count(F.lit(1)).alias("customers")
    )


def default_cohorts(openings: DataFrame, snapshot: DataFrame, horizon_days: int = 365) -> DataFrame:
    """Share of each opening-month cohort that defaults within ``horizon_days`` of opening."""
    joined = openings.join(snapshot.select("user_id", "default_date"), "user_id", "left")
    within = F.col("default_date").isNotNull() & (
        F.datediff(F.col("default_date"), F.to_date("creation_date")) <= horizon_days
    )
    return (
        joined.groupBy(month_start("creation_date").alias("open_month"))
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(within).alias("defaulted_12m"))
        .select(
            "open_month",
            "customers",
            F.col("defaulted_12m").cast("long"),
            (F.col("defaulted_12m") / F.col("customers")).cast("double").alias("default_rate"),
        )
    )


# --- portfolio views ---------------------------------------------------------------------

def dpd_bucket_daily_counts(daily_dpd: DataFrame) -> DataFrame:
    """Customers per day and days-past-due bucket, by each customer's largest value that day."""
    per_customer = daily_dpd.groupBy("user_id", "day").agg(F.max("dpd").alias("dpd"))
    label, _ = right_closed_bucket(F.col("dpd"), DPD_BUCKETS)
    return per_customer.groupBy("day", label.alias("bucket")).agg(F.count(F.lit(1)).alias("customers"))


def arrears_months(spells: DataFrame, params) -> DataFrame:
    """Distinct ``(month, user_id)`` pairs with at least one day in arrears.

    Equal to the months of the daily expansion, but expanded per month: a
    spell's first and last counted days come from the same rule as the daily
    view, so the month set is exact at a thirtieth of the rows.
    """
    from headroom.functions.columns import end_of_day, lit_date
    from headroom.plans.defaults import unique_spells

    closed = unique_spells(spells).filter(F.col("end_in_arrears").isNotNull())
    first = F.greatest(F.to_date("start_in_arrears"), lit_date(params.calendar_start))
    last_raw = F.to_date("end_in_arrears")
    last = F.when(end_of_day(last_raw) <= F.col("end_in_arrears"), last_raw).otherwise(F.date_sub(last_raw, 1))
    last = F.least(last, lit_date(params.calendar_end))
    bounded = closed.select("user_id", first.alias("_first"), last.alias("_last")).filter(
        F.col("_first") <= F.col("_last")
    )
    months = bounded.select(
        "user_id",
        F.explode(
            F.sequence(month_start("_first"), month_start("_last"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month"),
    )
    return months.distinct()


def distinct_customers_in_arrears(spells: DataFrame, params) -> DataFrame:
    """Distinct customers in arrears per month (exact two-level distinct count)."""
    return (
        arrears_months(spells, params)
        .groupBy("month")
        .agg(F.count(F.lit(1)).cast("double").alias("customers_estimate"))
    )


ATTRITION_STEPS = (
    "defaulted",
    "with_facility",
    "limit_at_reference",
    "valid_observation",
    "in_training_set",
)


def training_attrition(snapshot: DataFrame, references: DataFrame, positions: DataFrame,
                       candidates: DataFrame, training: DataFrame) -> DataFrame:
    """Defaulted customers remaining after each step from the snapshot to the training set.

    ``with_facility``: an enabled limit revision exists; ``limit_at_reference``:
    a limit interval covers the reference date; ``valid_observation``: non-zero
    limit and no plan before the reference date. ``lost`` is the drop from the
    previous step.
    """
    stages = [snapshot, references, positions, candidates, training]
    counts = [
        df.agg(F.countDistinct("user_id").alias("customers")).select(
            F.lit(name).alias("step"), F.lit(i).alias("ordinal"), "customers"
        )
        for i, (name, df) in enumerate(zip(ATTRITION_STEPS, stages), start=1)
    ]
    table = reduce(DataFrame.unionByName, counts)
    # five rows, so an unpartitioned window is harmless here
    previous = F.lag("customers").over(Window.orderBy("ordinal"))
    return table.select(
        "step",
        F.col("ordinal").cast("int"),
        F.col("customers").cast("long"),
        F.coalesce(previous - F.col("customers"), F.lit(0)).cast("long").alias("lost"),
    )


def ccf_by_segment(training: DataFrame, users: DataFrame) -> DataFrame:
    """Observations, totals and mean factor per customer segment and product (null segment kept)."""
    segments = users.select(F.col("id").alias("user_id"), "segment")
    return (
        training.join(segments, "user_id", "left")
        .groupBy("segment", "product")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("limit").alias("total_limit"),
            F.sum("ead").alias("total_ead"),
            F.avg("ccf").alias("mean_ccf"),
        )
    )
