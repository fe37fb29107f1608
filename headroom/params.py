"""Business parameters of the default and exposure builds.

Every literal that changes a result lives here, so that a run can be
re-parameterised without touching the jobs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


# Collection codes that mark each dunning stage, matched exactly (case and spacing count).
LEGACY_SECOND_REMINDER = ("BO_2nd_Official_Notice", "BO_2nd_Official_Notice_OD")
LEGACY_DOWNGRADE = ("BO_Revocation_Premium",)
LEGACY_CLOSURE = ("Account_closed", "BO_Account_Closure")
CURRENT_SECOND_REMINDER = (
    "SECOND_OFFICIAL_NOTIFICATION",
    "SEND_SECOND_OFFICIAL_REMINDER_EMAIL",
    "SECOND_OFFICIAL_REMINDER",
)
CURRENT_DOWNGRADE = ("SEND_USER_DOWNGRADE_EMAIL",)
CURRENT_CLOSURE = ("SEND_CLOSURE_EMAIL", "ACCOUNT_CLOSED_EMAIL")

# Notice template that cancels an instalment loan.
CANCELLATION_TEMPLATE = "TRANSACTION_BASED_INSTALMENT_LOAN_COLLECTION_PROCESS_ACTION_FOUR"

# Credit-bureau hard-negative feature codes.
HARD_NEGATIVE_FEATURES = ("EV", "HB", "IA", "IE", "IS", "RA", "RV", "S1", "S2", "S3")
# Main-bureau ratings that count as negative, and its provider prefix.
NEGATIVE_RATINGS = ("N", "O", "P")
MAIN_BUREAU_PREFIX = "SCHUFA"
# Second bureau and its worst rating.
SECOND_BUREAU = "CRIF"
SECOND_BUREAU_WORST_RATING = "P"
# Words in a feature payload that together mark a retracted feature.
RETRACTION_MARKER = "nachmeldegrund"
RETRACTION_WORDS = ("lösch", "erledigungsvermerk")

# Loan products whose write-off is a default, with the label each gets.
WRITTEN_OFF_LOAN_LABELS = {
    "consumer_credit": "Credit",
    "installment_loans": "TBIL",
    "repayment_plans": "RP_PHASE2",
}

# Overdraft write-off closure types by priority, highest first.
CLOSURE_PRIORITY = ("AML", "DUNNING")
CLOSURE_FALLBACK = "OTHER"

# Default triggers in tie-break order, with their tier and reason label.
TRIGGERS = (
    ("dunning_second_reminder_date", "internal", "dunning_second_reminder_date"),
    ("dunning_downgrade_date", "internal", "dunning_downgrade_date"),
    ("dunning_closure_date", "internal", "dunning_closure_date"),
    ("write_off_date", "internal", "write_off_date"),
    ("dpd_90_date", "internal", "dpd_90_date"),
    ("insolvency_date", "internal", "insolvency_date"),
    ("infocard_date", "internal", "tbil_infocard_date"),
    ("schufa_insolvency_date", "external", "schufa_insolvency_date"),
    ("crif_insolvency_date", "external", "crif_insolvency_date"),
)
TRIGGER_NAMES = tuple(t[0] for t in TRIGGERS)
INTERNAL_TRIGGERS = tuple(t[0] for t in TRIGGERS if t[1] == "internal")
EXTERNAL_TRIGGERS = tuple(t[0] for t in TRIGGERS if t[1] == "external")
REASON_LABELS = {t[0]: t[2] for t in TRIGGERS}

# Stands for accounts that match no customer in the daily balances.
NO_CUSTOMER = "00000000-0000-0000-0000-000000000000"

# Repayment-plan product codes; a facility without a plan is a plain overdraft.
PLAN_FROM_TRACKER = "RP_0"
PLAN_FROM_SYSTEM = "RP_1"
PLAN_FROM_LOAN = "RP_2"
PLAIN_OVERDRAFT = "OD"

# Horizon buckets (right-closed upper bounds in days), in display order.
HORIZON_BUCKETS = (("<=5", 5), ("6-90", 90), ("91-179", 179), ("180-365", 365), (">365", None))

# Days-past-due buckets (inclusive upper bounds), in display order.
DPD_BUCKETS = (("1-30", 30), ("31-60", 60), ("61-90", 90), (">90", None))


@dataclass(frozen=True)
class Params:
    """Run parameters of the default snapshot and the training set."""

    # Last eligible event day: 2024-09-30 plus one year and three days.
    cutoff: dt.date = dt.date(2025, 10, 3)
    # Last default day of the observations a model is fitted on when later ones test it,
    # and the cutoff of the snapshot that restatements are measured against.
    previous_cutoff: dt.date = dt.date(2024, 9, 30)
    # End given to a limit revision that nothing supersedes.
    open_end: dt.datetime = dt.datetime(2100, 1, 1)
    # Daily calendar used for days past due and plan balances.
    calendar_start: dt.date = dt.date(2016, 1, 1)
    calendar_end: dt.date = dt.date(2025, 12, 31)
    # First day on which cancellation notices were sent.
    notice_since: dt.date = dt.date(2020, 11, 29)
    # Days past due that mark a default.
    dpd_threshold: int = 90
    # Look-back window before default, in days.
    horizon_days: int = 365
    # Headroom share under which the factor falls back to ead / limit.
    headroom: float = 0.05
    # Factor applied to current-system amounts in the limit timeline.
    current_scale: int = 100
    # Customer/limit pairs ranked first when choosing an observation.
    overrides: tuple = field(default_factory=tuple)
    # Customers left out of the training set.
    exclusions: tuple = field(default_factory=tuple)


DEFAULT_PARAMS = Params()
