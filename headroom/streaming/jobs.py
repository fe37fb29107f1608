"""Streaming jobs over the collection log and the limit log.

* :func:`dedupe_event_stream` emits each collection event once although
  deliveries repeat and arrive late.
* :func:`maintain_default_snapshot` keeps the default snapshot current as
  collection events arrive, including late ones that move a default earlier.
* :func:`maintain_limit_timeline` merges arriving limit revisions into a
  stored timeline instead of rebuilding it.

All three checkpoint their progress in the given checkpoint folder and
resume after a stop without losing or double-applying input. They only ever
append; an aggregation over what was appended gives the current rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headroom.params import DEFAULT_PARAMS, Params
from headroom.plans import defaults as d
from headroom.plans import limits as lim
from headroom.plans.build import CreditBuild
from headroom.sources.sinks import store_step

TIMELINE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("rev_timestamp", T.TimestampNTZType()),
    T.StructField("end_timestamp", T.TimestampNTZType()),
    T.StructField("enabled", T.IntegerType()),
    T.StructField("max_amount_cents", T.LongType()),
    T.StructField("user_amount_cents", T.LongType()),
    T.StructField("potential_amount_cents", T.LongType()),
])
TRIGGER_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("trigger", T.StringType()),
    T.StructField("event_date", T.DateType()),
])
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A table's Parquet files read as a stream, in file (arrival) order."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{name}.parquet}}")


def _run(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- deduplicated event log ------------------------------------------------------------

def dedupe_event_stream(events: DataFrame, output_path: str, checkpoint: str, available_now: bool = True):
    """Append each ``entry_id`` once to ``output_path``, however late it first arrives.

    There is no watermark, so the ids seen stay in the stream's state for good;
    RocksDB keeps that state on disk, spread over the executors.
    """
    events.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    unique = events.dropDuplicates(["entry_id"])
    return _run(unique.writeStream.format("parquet").option("path", output_path), checkpoint, available_now)


# --- default snapshot ---------------------------------------------------------------------

class SnapshotMaintainer:
    """Keeps the default snapshot current from a stream of the collection log.

    The stream appends the eligible trigger dates of arriving events. A customer's
    snapshot row follows from the earliest date of each trigger, so late and
    repeated deliveries need no special treatment. Trigger dates from the static
    sources are computed once when the stream starts.
    """

    def __init__(self, build: CreditBuild, state_root: str):
        self.b = build
        self.path = f"{state_root}/collection_triggers"
        static = {k: v for k, v in build.per_trigger().items() if k in (
            "write_off_date", "dpd_90_date", "insolvency_date", "schufa_insolvency_date", "crif_insolvency_date")}
        self.static_events = store_step(d.trigger_events(static).select("user_id", "trigger", "event_date"))

    def collection_events(self, events: DataFrame) -> DataFrame:
        """Eligible collection trigger dates of a batch or a stream of events."""
        candidates = d.collection_candidates(events, self.b.t["accounts"], self.b.t["users"], self.b.params)
        eligible = d.gate_eligible(candidates, self.b.openings, "event_date", self.b.params)
        return eligible.select("user_id", "trigger", "event_date")

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """The snapshot after all events processed so far."""
        arrived = spark.read.schema(TRIGGER_SCHEMA).parquet(self.path)
        return d.default_snapshot(self.static_events.unionByName(arrived))


def maintain_default_snapshot(
    build: CreditBuild, events: DataFrame, state_root: str, checkpoint: str, available_now: bool = True
):
    """Start the stream that keeps the maintainer's ``snapshot`` equal to the batch snapshot."""
    maintainer = SnapshotMaintainer(build, state_root)
    writer = maintainer.collection_events(events).writeStream.format("parquet").option("path", maintainer.path)
    return _run(writer, checkpoint, available_now), maintainer


# --- limit timeline -------------------------------------------------------------------------

class TimelineMaintainer:
    """Merges arriving limit revisions into the stored timeline, customer by customer.

    Each micro-batch appends its revisions, then the new timelines of the customers
    they belong to, and last the ids of these customers. All carry the mark of
    their merge. A customer's current rows are those of the last merge that
    names the customer, so a merge that stopped half-way has no effect.
    """

    def __init__(
        self, legacy_limits: DataFrame, users: DataFrame, state_root: str, revision_schema: T.StructType,
        params: Params = DEFAULT_PARAMS,
    ):
        self.params = params
        self.legacy = legacy_limits
        self.users = users
        self.revision_schema = revision_schema
        self.revisions, self.rows, self.merged = (
            f"{state_root}/{name}" for name in ("current_revisions", "limit_timeline", "merged_customers"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark, merge = batch.sparkSession, F.lit(f"{batch_id:012d}-{uuid.uuid4().hex}").alias("merge")
        batch.write.mode("append").parquet(self.revisions)
        changed = store_step(batch.select("user_id").filter(F.col("user_id").isNotNull()).distinct())
        current = (spark.read.schema(self.revision_schema).parquet(self.revisions)
                   .join(changed, "user_id", "left_semi").dropDuplicates(["revision_id"]))
        owners = self.users.join(changed.select(F.col("user_id").alias("id")), "id", "left_semi")
        stitched = lim.stitch_histories(current, self.legacy, owners)
        timeline = lim.limit_timeline(lim.build_intervals(stitched, self.params), self.params)
        timeline.select(*TIMELINE_SCHEMA.fieldNames(), merge).write.mode("append").parquet(self.rows)
        changed.select("user_id", merge).write.mode("append").parquet(self.merged)

    def timeline(self, spark: SparkSession) -> DataFrame:
        """The timeline after all revisions merged so far."""
        mark = T.StructField("merge", T.StringType())
        merged = spark.read.schema(T.StructType([TIMELINE_SCHEMA["user_id"], mark])).parquet(self.merged)
        last = merged.groupBy("user_id").agg(F.max("merge").alias("merge"))
        rows = spark.read.schema(T.StructType([*TIMELINE_SCHEMA.fields, mark])).parquet(self.rows)
        return rows.join(last, ["user_id", "merge"], "left_semi").drop("merge")


def maintain_limit_timeline(
    revisions: DataFrame, legacy_limits: DataFrame, users: DataFrame, state_root: str, checkpoint: str,
    params: Params = DEFAULT_PARAMS, available_now: bool = True,
):
    """Start the stream that keeps the maintainer's ``timeline`` equal to the batch timeline."""
    maintainer = TimelineMaintainer(legacy_limits, users, state_root, revisions.schema, params)
    return _run(revisions.writeStream.foreachBatch(maintainer.apply), checkpoint, available_now), maintainer
