"""Wiring of the whole build from the raw input tables.

:class:`CreditBuild` exposes every intermediate result as a lazily built
DataFrame, so a job asks for what it needs and Spark plans only that part.
Results reused by many later steps (the openings, the observations) are
planned once and stored as Parquet in the shared checkpoint folder, so a lost
executor does not recompute them, later steps read only the columns they need,
and Spark knows their size when it chooses a join.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.params import DEFAULT_PARAMS, Params
from headroom.plans import defaults as d
from headroom.plans import exposure as x
from headroom.plans import limits as lim
from headroom.plans import portfolio as pf
from headroom.plans import utilization as ut
from headroom.sources import tracker
from headroom.sources.sinks import store_step
from headroom.sources.tables import Tables


class CreditBuild:
    """All intermediate results of the default snapshot and the training set."""

    def __init__(self, tables: Tables, params: Params = DEFAULT_PARAMS, checkpoint: bool = True):
        self.t = tables
        self.params = params
        self.checkpoint = checkpoint

    def as_of(self, cutoff: dt.date) -> CreditBuild:
        """The same build with another last eligible day; the limit history does not depend on it and is shared."""
        other = CreditBuild(self.t, replace(self.params, cutoff=cutoff), self.checkpoint)
        other.stitched, other.openings = self.stitched, self.openings
        return other

    def _materialise(self, df: DataFrame) -> DataFrame:
        """Store a result that many later steps read (no-op when disabled)."""
        return store_step(df) if self.checkpoint else df

    # --- limits ---------------------------------------------------------------------
    @cached_property
    def stitched(self) -> DataFrame:
        return self._materialise(
            lim.stitch_histories(self.t["limit_revisions"], self.t["legacy_limits"], self.t["users"])
        )

    @cached_property
    def intervals(self) -> DataFrame:
        return self._materialise(lim.build_intervals(self.stitched, self.params))

    @cached_property
    def eff_intervals(self) -> DataFrame:
        return lim.effective_intervals(self.intervals)

    @cached_property
    def lookup_intervals(self) -> DataFrame:
        """Effective intervals with ``lookup_end``, for point-in-time limit lookups (read once per job)."""
        return lim.with_lookup_end(self.eff_intervals)

    @cached_property
    def timeline(self) -> DataFrame:
        return lim.limit_timeline(self.intervals, self.params)

    @cached_property
    def effective(self) -> DataFrame:
        return lim.effective_limits(self.intervals)

    @cached_property
    def openings(self) -> DataFrame:
        return self._materialise(lim.facility_openings(self.stitched))

    @cached_property
    def increases(self) -> DataFrame:
        return lim.limit_increase_events(self.eff_intervals)

    # --- portfolio --------------------------------------------------------------------
    @cached_property
    def inference_set(self) -> DataFrame:
        return pf.inference_set(
            self.lookup_intervals, self.snapshot, self.plan_products, self.t["daily_balances"], self.params
        )

    @cached_property
    def months_at_risk(self) -> DataFrame:
        return pf.months_at_risk(self.lookup_intervals, self.snapshot, self.params)

    def snapshots_with_limit(self, customers: DataFrame) -> DataFrame:
        return ut.snapshots_with_limit(self.t["daily_balances"], customers, self.lookup_intervals, self.params)

    # --- triggers ---------------------------------------------------------------------
    @cached_property
    def legacy_dunning(self) -> DataFrame:
        return d.legacy_dunning_milestones(self.t["dunning_log"], self.openings, self.params)

    @cached_property
    def action_log(self) -> DataFrame:
        return d.dunning_action_log(self.t["dunning_log"], self.t["accounts"])

    @cached_property
    def current_dunning(self) -> DataFrame:
        return d.current_dunning_milestones(self.action_log, self.openings, self.params)

    @cached_property
    def dunning(self) -> DataFrame:
        return d.dunning_milestones(self.legacy_dunning, self.current_dunning)

    @cached_property
    def cancellations(self) -> DataFrame:
        return d.instalment_cancellations(self.t["dunning_log"], self.t["users"], self.openings, self.params)

    @cached_property
    def insolvencies(self) -> DataFrame:
        return d.insolvency_dates(self.t["insolvency_parties"], self.openings, self.params)

    @cached_property
    def dpd(self) -> DataFrame:
        return d.dpd_threshold_dates(self.t["arrears_spells"], self.openings, self.params)

    @cached_property
    def overdraft_write_offs(self) -> DataFrame:
        return d.overdraft_write_offs(self.t["ledger_txns"], self.openings, self.params)

    @cached_property
    def loan_write_offs(self) -> DataFrame:
        return d.loan_write_offs(self.t["ledger_txns"], self.t["accounts"], self.openings, self.params)

    @cached_property
    def write_offs(self) -> DataFrame:
        return d.first_write_offs(self.overdraft_write_offs, self.loan_write_offs, self.t["users"])

    @cached_property
    def ratings(self) -> DataFrame:
        return d.bureau_rating_events(self.t["bureau_responses"], self.openings, self.params)

    @cached_property
    def features(self) -> DataFrame:
        return d.bureau_feature_events(self.t["bureau_responses"], self.openings, self.params)

    @cached_property
    def schufa(self) -> DataFrame:
        return d.confirmed_bureau_defaults(self.ratings, self.features)

    @cached_property
    def crif(self) -> DataFrame:
        return d.rating_only_bureau_defaults(self.t["bureau_responses"], self.openings, self.params)

    def per_trigger(self) -> dict[str, DataFrame]:
        return {
            "dunning_second_reminder_date": self.dunning,
            "dunning_downgrade_date": self.dunning,
            "dunning_closure_date": self.dunning,
            "write_off_date": self.write_offs,
            "dpd_90_date": self.dpd,
            "insolvency_date": self.insolvencies,
            "infocard_date": self.cancellations,
            "schufa_insolvency_date": self.schufa,
            "crif_insolvency_date": self.crif,
        }

    @cached_property
    def trigger_events(self) -> DataFrame:
        """All triggers gated by one join with the openings (equal to the union of the parts)."""
        t = self.t
        candidates = d.trigger_candidates(
            t["dunning_log"], t["accounts"], t["users"], t["insolvency_parties"], t["arrears_spells"],
            t["ledger_txns"], t["bureau_responses"], self.openings, self.params,
        )
        return self._materialise(d.gated_trigger_events(candidates, self.openings, self.params))

    @cached_property
    def snapshot(self) -> DataFrame:
        return d.default_snapshot(self.trigger_events)

    # --- exposure ---------------------------------------------------------------------
    @cached_property
    def tracker_parsed(self) -> DataFrame:
        return tracker.tracker_rows(self.t["repayment_plans"])

    @cached_property
    def plan_products(self) -> DataFrame:
        return x.repayment_plan_products(
            tracker.parsed_plans(self.tracker_parsed), self.t["repayment_plans"], self.t["accounts"]
        )

    @cached_property
    def facilities(self) -> DataFrame:
        return x.facility_products(self.eff_intervals, self.plan_products)

    @cached_property
    def plan_rows(self) -> DataFrame:
        return x.plan_loan_rows(self.t["loan_balance_history"], self.t["accounts"])

    @cached_property
    def latest_increase(self) -> DataFrame:
        return x.latest_limit_increase(self.increases, self.snapshot, self.params)

    @cached_property
    def references(self) -> DataFrame:
        return self._materialise(
            x.reference_dates(self.snapshot, self.facilities, self.latest_increase, self.params)
        )

    @cached_property
    def probed_daily(self) -> DataFrame:
        """Daily snapshots on reference days, default days and the days before default."""
        r = self.references
        keys = (
            r.select("user_id", F.to_date("reference_date").alias("day"))
            .unionByName(r.select("user_id", F.col("default_date").alias("day")))
            .unionByName(r.select("user_id", F.date_sub("default_date", 1).alias("day")))
            .distinct()
        )
        return self._materialise(x.daily_rows_for(self.t["daily_balances"], self._materialise(keys), self.params))

    @cached_property
    def positions(self) -> DataFrame:
        return self._materialise(x.position_at_reference(self.references, self.lookup_intervals, self.probed_daily))

    @cached_property
    def plan_balances_at_default(self) -> DataFrame:
        keys = self.references.select("user_id", F.col("default_date").alias("day")).distinct()
        return x.plan_balances_on(self.plan_rows, keys, self.params)

    @cached_property
    def exposures(self) -> DataFrame:
        return x.exposure_at_default(self.positions, self.probed_daily, self.plan_balances_at_default)

    @cached_property
    def candidates(self) -> DataFrame:
        return x.ccf_candidates(self.exposures, self.params)

    @cached_property
    def training(self) -> DataFrame:
        return x.ccf_training_set(self.candidates, self.params)
