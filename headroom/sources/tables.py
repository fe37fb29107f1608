"""Raw input tables: required columns, types, and a validating loader.

Each input is one Parquet dataset named after the table. Loading checks the
columns a job needs and their types before any work starts, so that a
renamed or retyped source fails fast instead of producing wrong numbers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()
MONEY = "decimal"

# Columns each job reads, with their types. "decimal" accepts any precision.
REQUIRED_COLUMNS: dict[str, dict[str, object]] = {
    "users": {"id": S, "user_created": TS, "closed_at": TS},
    "limit_revisions": {
        "revision_id": L, "user_id": S, "created": TS, "status": S,
        "amount_cents": L, "user_amount_cents": L, "potential_amount_cents": L,
    },
    "legacy_limits": {
        "audit_id": L, "user_created": TS, "rev_timestamp": TS, "end_timestamp": TS, "enabled": I,
        "max_amount_cents": L, "user_amount_cents": L, "potential_max_amount_cents": L,
    },
    "accounts": {
        "encoded_key": S, "account_type": S, "user_id": S, "client_key": S, "is_current": B,
        "loan_name": S, "product": S, "account_state": S, "creation_date": TS,
    },
    "dunning_log": {
        "entry_id": L, "source": S, "user_id": S, "account_id": S, "created_at": TS,
        "dunning_process_id": S, "code": S, "ingested_at": TS,
    },
    "insolvency_parties": {
        "party_id": L, "garnishment_id": S, "customer_id": S, "type": S, "created": TS, "origin_date": TS,
    },
    "arrears_spells": {"spell_id": L, "user_id": S, "start_in_arrears": TS, "end_in_arrears": TS},
    "ledger_txns": {
        "txn_id": L, "ledger": S, "user_id": S, "account_key": S, "type": S, "closure_type": S,
        "amount_eur": MONEY, "reversal_txn_id": L, "booked_at": TS,
    },
    "loan_balance_history": {
        "rev_id": L, "loan_key": S, "user_id": S, "loan_name": S, "rev_timestamp": TS, "end_timestamp": TS,
        "principal_balance": MONEY, "interest_balance": MONEY, "interest_from_arrears_balance": MONEY,
        "fees_balance": MONEY, "penalty_balance": MONEY,
    },
    "bureau_responses": {
        "response_id": L, "user_id": S, "requested_on": TS, "provider": S, "rating": S,
        "merkmalcode": S, "merkmal": S,
    },
    "repayment_plans": {
        "plan_id": L, "origin": S, "user_id": S, "created": TS, "created_text": S, "status": S, "reason": S,
    },
    "daily_balances": {
        "user_id": S, "end_time": TS, "timeframe": S, "od_enabled_flag": I, "max_amount_cents": L,
        "outstanding_balance_eur": MONEY,
    },
}

# Inputs of each stage, so that a job validates only what it reads.
LIMIT_TABLES = ("limit_revisions", "legacy_limits", "users")
SNAPSHOT_TABLES = LIMIT_TABLES + (
    "dunning_log", "accounts", "insolvency_parties", "arrears_spells", "ledger_txns", "bureau_responses",
)
TRAINING_TABLES = SNAPSHOT_TABLES + ("repayment_plans", "loan_balance_history", "daily_balances")


class SchemaError(ValueError):
    """An input lacks a required column or has it with the wrong type."""


def _type_ok(actual: T.DataType, expected: object) -> bool:
    if expected == MONEY:
        return isinstance(actual, (T.DecimalType, T.DoubleType))
    if isinstance(expected, T.TimestampNTZType):
        return isinstance(actual, (T.TimestampNTZType, T.TimestampType))
    if isinstance(expected, T.LongType):
        return isinstance(actual, (T.LongType, T.IntegerType))
    if isinstance(expected, T.IntegerType):
        return isinstance(actual, (T.IntegerType, T.ShortType, T.ByteType))
    return type(actual) is type(expected)


def validate(df: DataFrame, name: str) -> DataFrame:
    """Check required columns and types; cast zone-aware timestamps to wall clock."""
    required = REQUIRED_COLUMNS[name]
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in fields]
    if missing:
        raise SchemaError(f"{name}: missing required columns {missing}")
    wrong = [
        f"{c} is {fields[c].simpleString()}"
        for c, t in required.items()
        if not _type_ok(fields[c], t)
    ]
    if wrong:
        raise SchemaError(f"{name}: unexpected column types: {', '.join(wrong)}")
    casts = {
        c: df[c].cast(TS)
        for c, t in required.items()
        if isinstance(t, T.TimestampNTZType) and isinstance(fields[c], T.TimestampType)
    }
    return df.withColumns(casts) if casts else df


@dataclass
class Tables:
    """Lazily loaded, validated input tables of one data folder."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            path = f"{self.data_dir.rstrip('/')}/{name}.parquet"
            self._cache[name] = validate(self.spark.read.parquet(path), name)
        return self._cache[name]

    def require(self, names) -> "Tables":
        """Validate a set of inputs up front."""
        for name in names:
            self[name]
        return self

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Tables":
        """Wrap already-built DataFrames (for example, test inputs)."""
        tables = cls(spark, "")
        for name, df in frames.items():
            tables._cache[name] = validate(df, name) if name in REQUIRED_COLUMNS else df
        return tables


def load_tables(spark: SparkSession, data_dir: str, names=()) -> Tables:
    """Open the tables of a data folder, validating ``names`` immediately."""
    return Tables(spark, data_dir).require(names)


def empty_frame(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with a table's required schema (for tests and optional inputs)."""
    schema = T.StructType([
        T.StructField(c, T.DecimalType(18, 2) if t == MONEY else t, True)
        for c, t in REQUIRED_COLUMNS[name].items()
    ])
    return spark.createDataFrame([], schema)
