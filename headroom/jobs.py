"""Runnable jobs: each takes a Spark session and the folder of input tables.

A job validates the inputs it reads, builds its result with
:class:`~headroom.plans.build.CreditBuild`, stores it where the job's purpose
asks for a stored result, and returns a DataFrame. Stored results live under
:func:`headroom.session.output_root`.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from headroom.operators.relational import changed_keys
from headroom.params import DEFAULT_PARAMS, Params
from headroom.plans import defaults as d
from headroom.plans import diagnostics as diag
from headroom.plans import exposure as x
from headroom.plans import limits as lim
from headroom.plans import portfolio as pf
from headroom.plans import utilization as ut
from headroom.plans.build import CreditBuild
from headroom.session import apply_recommended_conf, ensure_checkpoint_dir, output_root
from headroom.sources import tracker
from headroom.sources.sinks import DatasetLayout, rebuild_table, store_step, write_parquet
from headroom.sources.tables import LIMIT_TABLES, SNAPSHOT_TABLES, TRAINING_TABLES, load_tables

# Catalog name under which the current default snapshot is found.
SNAPSHOT_TABLE = "default_snapshot"


def _build(spark: SparkSession, data_dir: str, names, params: Params = DEFAULT_PARAMS) -> CreditBuild:
    apply_recommended_conf(spark)
    ensure_checkpoint_dir(spark)
    return CreditBuild(load_tables(spark, data_dir, names), params)


def layout(spark: SparkSession, data_dir: str, mode: str = "training") -> DatasetLayout:
    """Raw and processed folders of one run under the output root.

    Every run has a folder of its own, below one for its input folder, so what a
    job returned stays readable whatever runs later.
    """
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return DatasetLayout(f"{output_root(spark)}/{_input_tag(data_dir)}/{run}", mode)


def _input_tag(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


# --- limit history -------------------------------------------------------------------

def stitched_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and legacy limit logs as one revision list per customer."""
    return _build(spark, data_dir, LIMIT_TABLES).stitched


def limit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of limit revisions with three amounts, stored as Parquet."""
    b = _build(spark, data_dir, LIMIT_TABLES)
    return write_parquet(b.timeline, layout(spark, data_dir).raw("limit_timeline"))


def effective_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals with the effective limit in euros."""
    return _build(spark, data_dir, LIMIT_TABLES).effective


def facility_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First enabled revision per customer."""
    return _build(spark, data_dir, LIMIT_TABLES).openings


def limit_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective intervals with the customer's current-account keys."""
    b = _build(spark, data_dir, LIMIT_TABLES + ("accounts",))
    return lim.limit_instruments(b.effective, b.t["accounts"])


def limit_increase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions that raised the effective limit."""
    return _build(spark, data_dir, LIMIT_TABLES).increases


def legacy_only_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with only legacy limit history."""
    b = _build(spark, data_dir, LIMIT_TABLES)
    return lim.legacy_only_customers(b.t["limit_revisions"], b.t["legacy_limits"], b.t["users"])


def customer_limit_history(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """One customer's timeline (default: the customer with the most revisions)."""
    return lim.customer_limit_history(_build(spark, data_dir, LIMIT_TABLES).timeline, user_id)


# --- default triggers ------------------------------------------------------------------

def legacy_dunning_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """First eligible date of each dunning stage from the legacy status log."""
    b = _build(spark, data_dir, LIMIT_TABLES + ("dunning_log",))
    return b.legacy_dunning


def dunning_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-system dunning actions and task steps as one log keyed by customer."""
    b = _build(spark, data_dir, ("dunning_log", "accounts"))
    return b.action_log


def current_dunning_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """First eligible date of each dunning stage from the current-system action log."""
    return _build(spark, data_dir, LIMIT_TABLES + ("dunning_log", "accounts")).current_dunning


def dunning_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest second-reminder, downgrade and closure dates across both dunning systems."""
    return _build(spark, data_dir, LIMIT_TABLES + ("dunning_log", "accounts")).dunning


def instalment_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """First eligible instalment-loan cancellation notice per known customer."""
    return _build(spark, data_dir, LIMIT_TABLES + ("dunning_log",)).cancellations


def insolvency_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First eligible insolvency case date where the customer is the respondent."""
    return _build(spark, data_dir, LIMIT_TABLES + ("insolvency_parties",)).insolvencies


def daily_days_past_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """One days-past-due value per arrears spell and calendar day."""
    b = _build(spark, data_dir, ("arrears_spells",))
    return d.daily_days_past_due(b.t["arrears_spells"], b.params)


def dpd_threshold_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First eligible day a customer is exactly 90 days past due."""
    return _build(spark, data_dir, LIMIT_TABLES + ("arrears_spells",)).dpd


def overdraft_write_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net eligible overdraft write-off per customer, its latest date and top closure type."""
    return _build(spark, data_dir, LIMIT_TABLES + ("ledger_txns",)).overdraft_write_offs


def loan_write_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest eligible, unreversed write-off per written-off loan and customer."""
    return _build(spark, data_dir, LIMIT_TABLES + ("ledger_txns", "accounts")).loan_write_offs


def hyphenated_loan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan key as an 8-4-4-4-12 identifier."""
    b = _build(spark, data_dir, ("accounts",))
    return d.hyphenated_loan_keys(b.t["accounts"])


def first_write_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest overdraft (with a closure record) or loan write-off per customer."""
    return _build(spark, data_dir, LIMIT_TABLES + ("ledger_txns", "accounts")).write_offs


def bureau_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with an eligible negative rating from the main bureau."""
    return _build(spark, data_dir, LIMIT_TABLES + ("bureau_responses",)).ratings


def bureau_feature_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with an eligible, unretracted hard-negative bureau feature."""
    return _build(spark, data_dir, LIMIT_TABLES + ("bureau_responses",)).features


def confirmed_bureau_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """First day a negative rating and a hard-negative feature coincide."""
    return _build(spark, data_dir, LIMIT_TABLES + ("bureau_responses",)).schufa


def rating_only_bureau_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """First eligible worst rating from the second bureau."""
    return _build(spark, data_dir, LIMIT_TABLES + ("bureau_responses",)).crif


def trigger_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every default trigger that fires for a customer, with its first date."""
    return _build(spark, data_dir, SNAPSHOT_TABLES).trigger_events


def default_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default snapshot, which replaces the catalog table ``default_snapshot`` in full."""
    b = _build(spark, data_dir, SNAPSHOT_TABLES)
    return rebuild_table(b.snapshot, SNAPSHOT_TABLE, layout(spark, data_dir).table("default_snapshot"))


def snapshot_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose default differs between the snapshot a year ago and the current one, which is stored."""
    b = _build(spark, data_dir, SNAPSHOT_TABLES)
    current = rebuild_table(b.snapshot, SNAPSHOT_TABLE, layout(spark, data_dir).table("default_snapshot"))
    previous = b.as_of(b.params.previous_cutoff).snapshot
    return changed_keys(previous, current, "user_id", ["default_date", "default_reason"])


def trigger_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers having each trigger, and customers defaulting because of it."""
    b = _build(spark, data_dir, SNAPSHOT_TABLES)
    return diag.trigger_coverage(b.trigger_events, b.snapshot, spark)


def default_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaulted customers per default month and reason."""
    return diag.default_reason_counts(_build(spark, data_dir, SNAPSHOT_TABLES).snapshot)


def default_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each opening-month cohort defaulting within a year of opening."""
    b = _build(spark, data_dir, SNAPSHOT_TABLES)
    return diag.default_cohorts(b.openings, b.snapshot, b.params.horizon_days)


def observed_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers at risk at each month's start and the share of them that defaults within a year."""
    b = _build(spark, data_dir, SNAPSHOT_TABLES)
    return pf.observed_default_rates(b.months_at_risk, b.params)


# --- arrears portfolio -------------------------------------------------------------------

def dpd_bucket_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per day in each days-past-due bucket."""
    b = _build(spark, data_dir, ("arrears_spells",))
    return diag.dpd_bucket_daily_counts(d.daily_days_past_due(b.t["arrears_spells"], b.params))


def distinct_customers_in_arrears_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers with at least one day in arrears, per month."""
    b = _build(spark, data_dir, ("arrears_spells",))
    return diag.distinct_customers_in_arrears(b.t["arrears_spells"], b.params)


# --- plans and exposure ---------------------------------------------------------------------

def ingest_plan_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the plan tracker, store parsed rows and quarantine the rest."""
    b = _build(spark, data_dir, ("repayment_plans",))
    lay = layout(spark, data_dir)
    stored, report = tracker.ingest_plan_tracker(
        b.tracker_parsed, lay.raw("plan_tracker"), lay.raw("plan_tracker_quarantine")
    )
    print(f"plan tracker: {report.quarantined} rows quarantined at {report.quarantine_path}")
    return stored


def repayment_plan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's repayment plans from the tracker, the plan system and plan loans."""
    return _build(spark, data_dir, ("repayment_plans", "accounts")).plan_products


def facility_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each overdraft facility tagged with its customer's plans, or as a plain overdraft."""
    return _build(spark, data_dir, LIMIT_TABLES + ("repayment_plans", "accounts")).facilities


def daily_plan_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outstanding plan-loan balance per customer at the start of each calendar day."""
    b = _build(spark, data_dir, ("loan_balance_history", "accounts"))
    return x.daily_plan_balances(b.plan_rows, b.params)


def latest_limit_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest limit increase in the year before each customer's default."""
    return _build(spark, data_dir, SNAPSHOT_TABLES).latest_increase


def reference_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation point of each defaulted facility and plan."""
    return _build(spark, data_dir, TRAINING_TABLES).references


def position_at_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit and drawn balance at each observation's reference date."""
    return _build(spark, data_dir, TRAINING_TABLES).positions


def exposure_at_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure at default added to each observation."""
    return _build(spark, data_dir, TRAINING_TABLES).exposures


def ccf_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Utilisation and conversion factor of every valid observation, before selection."""
    return _build(spark, data_dir, TRAINING_TABLES).candidates


def training_set(spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """The training set, built and stored under the raw layer; returns the stored rows."""
    b = _build(spark, data_dir, TRAINING_TABLES, params)
    return write_parquet(b.training, layout(spark, data_dir).raw("ccf_training_set"))


def ccf_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """One observation per defaulted overdraft customer, stored as Parquet under raw."""
    return training_set(spark, data_dir)


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set for a report, built once and not stored as a result."""
    return _build(spark, data_dir, TRAINING_TABLES).training.checkpoint()


def training_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaulted customers remaining after each step towards the training set."""
    b = _build(spark, data_dir, TRAINING_TABLES)
    return diag.training_attrition(b.snapshot, b.references, b.positions, b.candidates, b.training)


def repeated_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate observations that lose the one-row-per-customer selection."""
    b = _build(spark, data_dir, TRAINING_TABLES)
    candidates = b.candidates.checkpoint()
    return x.repeated_customer_rows(candidates, x.ccf_training_set(candidates, b.params))


def utilization_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean utilisation over the 3, 6 and 12 months before each training observation, stored as Parquet."""
    b = _build(spark, data_dir, TRAINING_TABLES)
    features = ut.utilization_history(
        store_step(b.training), b.t["daily_balances"], b.t["users"], b.lookup_intervals, b.params
    )
    return write_parquet(features, layout(spark, data_dir).raw("utilization_history_features"))


# --- training-set reports --------------------------------------------------------------------

def horizon_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training observations per horizon bucket (reference date to default)."""
    return diag.horizon_profile(_training_rows(spark, data_dir))


def ccf_by_horizon_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean conversion factor per horizon bucket and product."""
    return diag.ccf_by_horizon_bucket(_training_rows(spark, data_dir))


def ccf_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram of the conversion factor, capped at 2."""
    return diag.ccf_histogram(_training_rows(spark, data_dir))


def ccf_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of the capped conversion factor on a 200-point grid."""
    return diag.ccf_density(_training_rows(spark, data_dir))


def ccf_maximum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest conversion factor and the training set's row count."""
    return diag.ccf_maximum(_training_rows(spark, data_dir))


def quality_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows breaking each data-quality rule."""
    return diag.quality_rule_counts(_training_rows(spark, data_dir))


def quality_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training rows breaking each data-quality rule."""
    return diag.quality_rule_violations(_training_rows(spark, data_dir))


def product_slice(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Training rows of one product (default RP_0); options as in :func:`diagnostics.product_slice`."""
    return diag.product_slice(_training_rows(spark, data_dir), **options)


def training_set_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last five training rows in customer order."""
    return diag.training_set_preview(_training_rows(spark, data_dir))


def stringified_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set with every value as text, nulls kept."""
    return diag.stringified_export(_training_rows(spark, data_dir))


def exposure_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limits, balances, exposures and mean factor by product and default reason."""
    return diag.exposure_by_reason(_training_rows(spark, data_dir))


def ccf_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean conversion factor and totals per customer segment and product."""
    return diag.ccf_by_segment(_training_rows(spark, data_dir), load_tables(spark, data_dir)["users"])


def ccf_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate conversion-factor quantiles per product and overall."""
    return diag.ccf_quantiles(_training_rows(spark, data_dir))


# --- utilisation ------------------------------------------------------------------------------

def daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily snapshot with the limit in force and the share drawn."""
    b = _build(spark, data_dir, LIMIT_TABLES + ("daily_balances",))
    return ut.daily_utilization(b.snapshots_with_limit(ut.customer_ids(b.t["users"])))


def utilization_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily utilisation per month."""
    return ut.utilization_quantiles(daily_utilization(spark, data_dir))


def limit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily snapshots by how their recorded limit compares with the limit in force, per source system."""
    b = _build(spark, data_dir, LIMIT_TABLES + ("daily_balances",))
    return ut.limit_reconciliation(
        b.t["daily_balances"], b.t["users"], b.t["limit_revisions"], b.lookup_intervals, b.params
    )


# --- streams ---------------------------------------------------------------------------------

def _stream_root(spark: SparkSession, name: str, data_dir: str) -> str:
    """Folder of one stream's output, state and checkpoint, keyed by its input folder."""
    return f"{output_root(spark)}/streams/{name}/{_input_tag(data_dir)}"


def dunning_log_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collection log as a stream and append each event once; returns the stored log."""
    from headroom.streaming.jobs import dedupe_event_stream, table_stream

    tables = load_tables(spark, data_dir, ("dunning_log",))
    root = _stream_root(spark, "dunning_log_dedup", data_dir)
    events = table_stream(spark, data_dir, "dunning_log", tables["dunning_log"].schema)
    dedupe_event_stream(events, f"{root}/output", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/output").select(*tables["dunning_log"].columns)


def default_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the default snapshot from the collection log read as a stream."""
    from headroom.streaming.jobs import maintain_default_snapshot, table_stream

    b = _build(spark, data_dir, SNAPSHOT_TABLES)
    root = _stream_root(spark, "default_snapshot", data_dir)
    events = table_stream(spark, data_dir, "dunning_log", b.t["dunning_log"].schema)
    query, maintainer = maintain_default_snapshot(b, events, f"{root}/state", f"{root}/checkpoint")
    query.awaitTermination()
    return maintainer.snapshot(spark).select(*d.SNAPSHOT_COLUMNS)


def limit_timeline_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the limit timeline from the limit log read as a stream."""
    from headroom.streaming.jobs import maintain_limit_timeline, table_stream

    b = _build(spark, data_dir, LIMIT_TABLES)
    root = _stream_root(spark, "limit_timeline", data_dir)
    revisions = table_stream(spark, data_dir, "limit_revisions", b.t["limit_revisions"].schema)
    query, maintainer = maintain_limit_timeline(
        revisions, b.t["legacy_limits"], b.t["users"], f"{root}/state", f"{root}/checkpoint", b.params
    )
    query.awaitTermination()
    return maintainer.timeline(spark).select(*lim.TIMELINE_COLUMNS)


# --- collection, named queries and the model ---------------------------------------------------

def collect_and_store(spark: SparkSession, data_dir: str, merge_on: str = "user_id", how: str = "inner",
                      sql_dir: str | None = None) -> DataFrame:
    """Run every training query, store each under raw, merge on the customer and store the merge."""
    from headroom.plans.collect import collect_and_store as collect

    b = _build(spark, data_dir, TRAINING_TABLES)
    return collect(b, layout(spark, data_dir), merge_on=merge_on, how=how, sql_dir=sql_dir)


def collect_query_files(spark: SparkSession, data_dir: str, folder=None) -> DataFrame:
    """Run every SQL file of a folder, store each result, merge them on the customer and store the merge.

    By default the folder that comes with the library, which counts each customer's
    arrears spells and overdraft write-offs.
    """
    from headroom.plans.collect import CUSTOMER_ENTRIES, collect_query_files as collect

    return collect(load_tables(spark, data_dir), layout(spark, data_dir), folder or CUSTOMER_ENTRIES)


def run_training_query(
    spark: SparkSession, data_dir: str, name: str = "limit_timeline", mode: str = "training", sql_dir: str | None = None
) -> DataFrame:
    """Run one named query of a mode (a registered builder or a SQL file in ``sql_dir/<mode>``)."""
    from headroom.plans.collect import run_query

    b = _build(spark, data_dir, TRAINING_TABLES)
    return run_query(b, name, mode, sql_dir)


def ccf_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the conversion-factor model, store it and its training error, return the fitted values."""
    from headroom.plans.model import fit_ccf_model

    lay = layout(spark, data_dir)
    result = fit_ccf_model(training_set(spark, data_dir), lay.processed("ccf_model"))
    metrics = spark.createDataFrame(
        [(result.training_mse, result.baseline_mse)], "training_mse double, baseline_mse double"
    )
    metrics.write.mode("overwrite").parquet(lay.processed("ccf_model_metrics"))
    print(f"ccf model: training mse {result.training_mse}, mean-only mse {result.baseline_mse}")
    return result.predictions


def ccf_inference_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current limit, balance and utilisation of every customer who has not defaulted, stored for scoring."""
    b = _build(spark, data_dir, TRAINING_TABLES)
    return write_parquet(b.inference_set, layout(spark, data_dir, "inference").raw("ccf_inference_set"))


def _store_errors(spark: SparkSession, path: str, **errors: float | None) -> None:
    """Report mean squared errors and keep them next to the results they belong to."""
    spark.createDataFrame([tuple(errors.values())], ", ".join(f"{k} double" for k in errors)).write.mode("overwrite").parquet(path)
    print("ccf model: " + ", ".join(f"{k} {v}" for k, v in errors.items()))


def exposure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected exposure at default of every customer in the inference set, stored with the model behind it."""
    from headroom.plans import model as m

    b, lay = _build(spark, data_dir, TRAINING_TABLES), layout(spark, data_dir, "inference")
    inference = write_parquet(b.inference_set, lay.raw("ccf_inference_set"))
    rows = store_step(m.known_factors(b.training))
    if rows.isEmpty():  # nothing to learn from, so nothing to forecast
        return write_parquet(spark.createDataFrame([], m.FORECAST_SCHEMA), lay.processed("exposure_forecast"))
    model = m.fit_position_model(rows)
    model.write().overwrite().save(lay.processed("position_model"))
    _store_errors(spark, lay.processed("position_model_metrics"),
                  training_mse=m.mean_squared_errors(m.predict_factor(model, rows), "predicted_ccf")[0])
    return write_parquet(m.exposure_forecast(model, inference, b.params), lay.processed("exposure_forecast"))


def ccf_out_of_time_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and true factors of the latest defaults, by a model fitted on earlier ones, next to the plain mean."""
    from headroom.plans import model as m

    b, lay = _build(spark, data_dir, TRAINING_TABLES), layout(spark, data_dir)
    scored = write_parquet(m.out_of_time_validation(store_step(b.training), b.params.previous_cutoff),
                           lay.processed("ccf_out_of_time_validation"))
    model, baseline = m.mean_squared_errors(scored, "predicted_ccf", "baseline_ccf")
    _store_errors(spark, lay.processed("ccf_out_of_time_metrics"), testing_mse=model, baseline_mse=baseline)
    return scored
