"""Overdraft limit history: two source systems stitched into validity intervals.

The current system's log starts at each customer's cutover (their first
current revision); the legacy audit supplies everything before it. Both are
unioned once and keyed by ``(customer, day)``; the cutover and every "next
revision" step (provisional ends, clipping, lookup ends) reach the rows
through small per-chunk tables joined on that key, so the revisions are
shuffled once per stage and no customer's history has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.functions.columns import lit_ts
from headroom.operators.sequence import ascending, chunk_window, link_next, previous_in_order
from headroom.params import DEFAULT_PARAMS, Params

CURRENT = "current"
LEGACY = "legacy"


def one_micro() -> F.Column:
    return F.expr("INTERVAL 1 MICROSECOND")


STITCHED_COLUMNS = [
    "user_id", "source", "rev_timestamp", "legacy_end", "enabled",
    "max_amount_cents", "user_amount_cents", "potential_amount_cents",
]
TIMELINE_COLUMNS = [
    "user_id", "rev_timestamp", "end_timestamp", "enabled",
    "max_amount_cents", "user_amount_cents", "potential_amount_cents",
]
EFFECTIVE_COLUMNS = ["user_id", "rev_timestamp", "end_timestamp", "enabled", "limit"]


def current_revisions(limit_revisions: DataFrame) -> DataFrame:
    """Current-system revisions with repeated deliveries (same ``revision_id``) counted once.

    Repeated deliveries are exact copies, so a whole-row ``distinct`` removes
    them with a hash aggregate that combines map-side before the shuffle.
    """
    return limit_revisions.distinct()


def stitch_histories(
    limit_revisions: DataFrame, legacy_limits: DataFrame, users: DataFrame, keep_legacy_only: bool = False
) -> DataFrame:
    """One revision list per customer: all current rows plus legacy rows before the cutover.

    Legacy rows reach customers through ``users.user_created`` (a shared
    instant gives the row to each such customer). Customers with no current
    row get nothing, unless ``keep_legacy_only`` keeps their whole legacy
    history. ``enabled`` is 1 for status exactly ``ENABLED``.
    """
    current = current_revisions(limit_revisions).select(
        "user_id",
        F.lit(CURRENT).alias("source"),
        F.col("created").alias("rev_timestamp"),
        F.lit(None).cast("timestamp_ntz").alias("legacy_end"),
        F.when(F.col("status") == "ENABLED", 1).otherwise(0).cast("int").alias("enabled"),
        F.col("amount_cents").alias("max_amount_cents"),
        "user_amount_cents",
        "potential_amount_cents",
    )
    owners = users.select(F.col("id").alias("user_id"), "user_created")
    legacy = legacy_limits.join(owners, "user_created").select(
        "user_id",
        F.lit(LEGACY).alias("source"),
        "rev_timestamp",
        F.col("end_timestamp").alias("legacy_end"),
        F.col("enabled").cast("int").alias("enabled"),
        "max_amount_cents",
        "user_amount_cents",
        F.col("potential_max_amount_cents").alias("potential_amount_cents"),
    )
    both = current.unionByName(legacy)
    # The cutover is a per-customer minimum (partial aggregation) joined back;
    # adaptive skew-join splitting spreads a customer with a huge history.
    cutover = both.filter(F.col("source") == CURRENT).groupBy("user_id").agg(
        F.min("rev_timestamp").alias("_cutover")
    )
    return (
        both.join(cutover, "user_id", "left")
        .filter(
            (F.col("source") == CURRENT)
            | (F.col("rev_timestamp") < F.col("_cutover"))
            | (F.lit(keep_legacy_only) & F.col("_cutover").isNull())
        )
        .select(*STITCHED_COLUMNS)
    )


# Order of a customer's revisions: time, then enabled, amount and provisional
# end (all ascending, nulls first); the rest only makes ties deterministic.
CURRENT_ORDER = ["rev_timestamp", "enabled", "max_amount_cents", "user_amount_cents", "potential_amount_cents"]
TIMELINE_ORDER = [
    "rev_timestamp", "enabled", "max_amount_cents", "_prov_end", "user_amount_cents", "potential_amount_cents",
    "source",
]


def build_intervals(stitched: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Closed validity intervals ``[rev_timestamp, end_timestamp]`` of stitched revisions.

    A current row provisionally ends one microsecond before the next current
    row, or at ``params.open_end``; a legacy row at its own end. Each end is
    then clipped to the next row's start, and rows that start after their end
    are dropped, so of current revisions sharing an instant only the last
    survives.

    ``_prov_end`` and ``_day`` are kept as ordering and chunk keys for later
    steps (:func:`with_lookup_end`, :func:`limit_increase_events`).

    Rows are windowed per ``(customer, day)``; the next start across a day
    boundary is the earliest start of a later day of that customer, taken
    from a per-day table (see :mod:`headroom.operators.sequence`).
    """
    is_current = F.col("source") == CURRENT
    rows = stitched.withColumn("_day", F.to_date("rev_timestamp"))
    days = rows.groupBy("user_id", "_day").agg(
        F.min("rev_timestamp").alias("_first_any"),
        F.min(F.when(is_current, F.col("rev_timestamp"))).alias("_first_current"),
    )
    rows = rows.join(
        link_next(days, "user_id", "_day", {"_first_any": "_later_any", "_first_current": "_later_current"}),
        ["user_id", "_day"],
    )
    current_first = chunk_window("user_id", "_day", [F.col("source").asc(), *ascending(CURRENT_ORDER)])
    next_current_today = F.when(
        F.lead("source").over(current_first) == CURRENT, F.lead("rev_timestamp").over(current_first)
    )
    next_current = F.coalesce(next_current_today, F.col("_later_current"))
    prov_end = F.when(is_current, F.coalesce(next_current - one_micro(), lit_ts(params.open_end))).otherwise(
        F.col("legacy_end")
    )
    ordered = chunk_window("user_id", "_day", ascending(TIMELINE_ORDER))
    next_start = F.coalesce(F.lead("rev_timestamp").over(ordered), F.col("_later_any"))
    end = (
        F.when(next_start.isNull(), F.col("_prov_end"))
        .when(F.col("_prov_end").isNull(), next_start)
        .otherwise(F.least(F.col("_prov_end"), next_start))
    )
    return (
        rows.withColumn("_prov_end", prov_end)
        .withColumn("end_timestamp", end)
        .filter(F.col("rev_timestamp") <= F.col("end_timestamp"))
        .drop("_later_any", "_later_current")
    )


def with_lookup_end(intervals: DataFrame) -> DataFrame:
    """Add ``lookup_end``, the end used for point lookups.

    Where a clipped end equals the next interval's start, that instant belongs
    to the later revision, so each instant lies in at most one lookup interval.
    """
    kept = intervals
    ordered = chunk_window("user_id", "_day", ascending(TIMELINE_ORDER))
    kept_days = kept.groupBy("user_id", "_day").agg(F.min("rev_timestamp").alias("_first_kept"))
    kept = kept.join(link_next(kept_days, "user_id", "_day", {"_first_kept": "_later_kept"}), ["user_id", "_day"])
    next_kept = F.coalesce(F.lead("rev_timestamp").over(ordered), F.col("_later_kept"))
    lookup_end = F.when(next_kept == F.col("end_timestamp"), F.col("end_timestamp") - one_micro()).otherwise(
        F.col("end_timestamp")
    )
    return kept.withColumn("lookup_end", lookup_end).drop("_later_kept")


def limit_timeline(intervals: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Intervals with the three amounts; current-system amounts scaled by ``current_scale``."""
    scale = F.when(F.col("source") == CURRENT, F.lit(params.current_scale)).otherwise(F.lit(1))
    return intervals.select(
        "user_id",
        "rev_timestamp",
        "end_timestamp",
        "enabled",
        (F.col("max_amount_cents") * scale).cast("long").alias("max_amount_cents"),
        (F.col("user_amount_cents") * scale).cast("long").alias("user_amount_cents"),
        (F.col("potential_amount_cents") * scale).cast("long").alias("potential_amount_cents"),
    )


def effective_limit_column() -> F.Column:
    """Limit in euros: cents / 100 while enabled, else 0; a missing amount is 0."""
    return F.when(F.col("enabled") == 1, F.coalesce(F.col("max_amount_cents"), F.lit(0)) / F.lit(100.0)).otherwise(
        F.lit(0.0)
    )


def effective_intervals(intervals: DataFrame) -> DataFrame:
    """Intervals with the effective limit, keeping lookup and ordering columns."""
    return intervals.withColumn("limit", effective_limit_column().cast("double"))


def effective_limits(intervals: DataFrame) -> DataFrame:
    return effective_intervals(intervals).select(*EFFECTIVE_COLUMNS)


def facility_openings(stitched: DataFrame) -> DataFrame:
    """First enabled revision per customer: the facility's ``creation_date``."""
    return (
        stitched.filter(F.col("enabled") == 1)
        .groupBy("user_id")
        .agg(F.min("rev_timestamp").alias("creation_date"))
    )


def limit_instruments(effective: DataFrame, accounts: DataFrame) -> DataFrame:
    """Effective intervals with each current-account key of the customer (null when none)."""
    instruments = (
        accounts.filter((F.col("account_type") == "CURRENT_ACCOUNT") & F.col("user_id").isNotNull())
        .select("user_id", F.col("encoded_key").alias("instrument_id"))
        .distinct()
    )
    return effective.select(*EFFECTIVE_COLUMNS).join(instruments, "user_id", "left").select(
        *EFFECTIVE_COLUMNS, "instrument_id"
    )


def limit_increase_events(eff_intervals: DataFrame) -> DataFrame:
    """Revisions whose effective limit exceeds the previous revision's (re-enabling counts)."""
    rows = eff_intervals.withColumn("_day", F.to_date("rev_timestamp"))
    return (
        previous_in_order(rows, "user_id", "_day", TIMELINE_ORDER, "limit", "prev_limit")
        .filter(F.col("prev_limit").isNotNull() & (F.col("limit") > F.col("prev_limit")))
        .select("user_id", F.col("rev_timestamp").alias("increase_date"), "limit", "prev_limit")
    )


def legacy_only_customers(limit_revisions: DataFrame, legacy_limits: DataFrame, users: DataFrame) -> DataFrame:
    """Customers with legacy history but no current revision, so absent from the timeline."""
    no_current = users.join(
        limit_revisions.select(F.col("user_id").alias("id")), "id", "left_anti"
    ).select(F.col("id").alias("user_id"), "user_created")
    return (
        no_current.join(legacy_limits.select("user_created", "rev_timestamp"), "user_created")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("legacy_rows"),
            F.min("rev_timestamp").alias("first_rev"),
            F.max("rev_timestamp").alias("last_rev"),
        )
    )


def customer_limit_history(timeline: DataFrame, user_id: str | None = None) -> DataFrame:
    """One customer's timeline; by default the customer with the most rows (ties: smallest id)."""
    if user_id is not None:
        return timeline.filter(F.col("user_id") == F.lit(user_id))
    busiest = (
        timeline.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("user_id").asc())
        .limit(1)
        .select("user_id")
    )
    return timeline.join(busiest, "user_id", "left_semi")
