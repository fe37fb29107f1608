"""The hand-kept repayment plan tracker: cleaning, day-first dates, quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.functions.columns import clean_id, parse_date_text
from headroom.sources.sinks import write_parquet

PLAN_COLUMNS = ["status", "user_id", "reason", "creation_date"]
TRACKER_COLUMNS = ["plan_id", *PLAN_COLUMNS]

# Spreadsheet headers of the tracker export and the column each becomes.
TRACKER_HEADERS = {
    "Status": "status",
    "User ID": "user_id",
    "Reason (manually added, not 100% clear)": "reason",
    "Created at": "created_text",
}


def parse_tracker(rows: DataFrame) -> DataFrame:
    """Tracker rows with a cleaned id and the day that ``created_text`` names (null when it is no date)."""
    return rows.withColumns({
        "user_id": clean_id("user_id"), "creation_date": parse_date_text("created_text").cast("timestamp_ntz")
    })


def tracker_rows(repayment_plans: DataFrame) -> DataFrame:
    """Tracker-origin rows of the plan table, parsed."""
    return parse_tracker(repayment_plans.filter(F.col("origin") == "tracker"))


def parsed_plans(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("creation_date").isNotNull()).select(*TRACKER_COLUMNS)


def quarantined_plans(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("creation_date").isNull()).select("plan_id", "created_text")


@dataclass(frozen=True)
class IngestReport:
    parsed_path: str
    quarantine_path: str
    quarantined: int


def _store(good: DataFrame, bad: DataFrame, out_path: str, quarantine_path: str) -> tuple[DataFrame, IngestReport]:
    stored, set_aside = write_parquet(good, out_path), write_parquet(bad, quarantine_path)
    return stored, IngestReport(out_path, quarantine_path, set_aside.count())


def ingest_plan_tracker(parsed: DataFrame, out_path: str, quarantine_path: str) -> tuple[DataFrame, IngestReport]:
    """Store parsable tracker rows and set the rest aside with their raw text.

    Returns the stored rows (read back) and a report with the quarantine count.
    """
    return _store(parsed_plans(parsed), quarantined_plans(parsed), out_path, quarantine_path)


def read_tracker_csv(spark: SparkSession, path: str) -> DataFrame:
    """The tracker's spreadsheet export as text: leading index column dropped, headers renamed.

    Quoted fields may hold commas, quotes and line breaks. An empty field and an
    empty text are both null.
    """
    raw = spark.read.csv(path, header=True, multiLine=True, escape='"', inferSchema=False)
    missing = TRACKER_HEADERS.keys() - set(raw.columns[1:])
    if missing:
        raise ValueError(f"{path}: no column {', '.join(sorted(missing))}")
    return raw.select(*[F.nullif(F.col(f"`{header}`"), F.lit("")).alias(name) for header, name in TRACKER_HEADERS.items()])


def import_tracker_csv(spark: SparkSession, path: str, out_path: str, quarantine_path: str) -> tuple[DataFrame, IngestReport]:
    """Import the tracker's spreadsheet export: store dated records and set the others aside as they were written.

    Equal records all stay: the export has no key to tell a repeat from a second plan.
    """
    raw = read_tracker_csv(spark, path)
    dated = parse_tracker(raw).filter(F.col("creation_date").isNotNull()).select(*PLAN_COLUMNS)
    undated = raw.filter(parse_date_text("created_text").isNull())
    return _store(dated, undated, out_path, quarantine_path)
