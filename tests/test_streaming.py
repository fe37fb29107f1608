import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from compare import normalise
from headroom.plans import defaults as dflt
from headroom.plans import limits as lim
from headroom.plans.build import CreditBuild
from headroom.sources.tables import SNAPSHOT_TABLES, load_tables
from headroom.streaming.jobs import TimelineMaintainer, dedupe_event_stream, maintain_default_snapshot, maintain_limit_timeline


def split_into_arrivals(source: str, folder: str, parts: int = 3, repeat_every: int = 5) -> None:
    """Write a table as several arrival files; the last file repeats earlier rows."""
    table = pq.read_table(source)
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    step = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    repeats = table.take(list(range(0, n, repeat_every)))
    pq.write_table(repeats, os.path.join(folder, f"part-{parts}.parquet"))


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def rows_of(df, cols):
    return normalise([tuple(r[c] for c in cols) for r in df.collect()])


def test_dedupe_stream_emits_each_entry_once_and_resumes(spark, data_root, scratch_dir):
    src = os.path.join(data_root, "sf0.001", "dunning_log.parquet")
    arrivals = os.path.join(scratch_dir, "arrivals")
    split_into_arrivals(src, arrivals)
    schema = spark.read.parquet(src).schema
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    dedupe_event_stream(stream_of(spark, arrivals, schema), out, ck).awaitTermination()
    expected = spark.read.parquet(src).dropDuplicates(["entry_id"])
    cols = expected.columns
    assert rows_of(spark.read.parquet(out), cols) == rows_of(expected, cols)
    # a later delivery of old rows, after a restart from the checkpoint, changes nothing
    pq.write_table(pq.read_table(src).slice(0, 10), os.path.join(arrivals, "part-9.parquet"))
    dedupe_event_stream(stream_of(spark, arrivals, schema), out, ck).awaitTermination()
    assert rows_of(spark.read.parquet(out), cols) == rows_of(expected, cols)


def test_snapshot_stream_equals_batch_snapshot(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    arrivals = os.path.join(scratch_dir, "arrivals")
    split_into_arrivals(os.path.join(data_dir, "dunning_log.parquet"), arrivals)
    build = CreditBuild(load_tables(spark, data_dir, SNAPSHOT_TABLES))
    events = stream_of(spark, arrivals, build.t["dunning_log"].schema)
    state, ck = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ck")
    query, maintainer = maintain_default_snapshot(build, events, state, ck)
    query.awaitTermination()
    cols = dflt.SNAPSHOT_COLUMNS
    assert rows_of(maintainer.snapshot(spark), cols) == rows_of(build.snapshot, cols)
    # resume: the next run starts from the checkpoint and keeps the same table
    query, maintainer = maintain_default_snapshot(build, stream_of(spark, arrivals, build.t["dunning_log"].schema), state, ck)
    query.awaitTermination()
    assert rows_of(maintainer.snapshot(spark), cols) == rows_of(build.snapshot, cols)


def test_timeline_upsert_equals_batch_timeline(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    arrivals = os.path.join(scratch_dir, "arrivals")
    split_into_arrivals(os.path.join(data_dir, "limit_revisions.parquet"), arrivals, parts=2)
    t = load_tables(spark, data_dir, ("limit_revisions", "legacy_limits", "users"))
    revisions = stream_of(spark, arrivals, t["limit_revisions"].schema)
    query, maintainer = maintain_limit_timeline(
        revisions, t["legacy_limits"], t["users"], os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ck")
    )
    query.awaitTermination()
    expected = CreditBuild(t).timeline
    cols = lim.TIMELINE_COLUMNS
    assert rows_of(maintainer.timeline(spark), cols) == rows_of(expected, cols)


def test_dedupe_stream_keeps_first_deliveries_that_arrive_years_late(spark, data_root, scratch_dir):
    table = pq.read_table(os.path.join(data_root, "sf0.001", "dunning_log.parquet")).sort_by("ingested_at")
    arrivals, half = os.path.join(scratch_dir, "arrivals"), table.num_rows // 2
    os.makedirs(arrivals)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    for i, part in enumerate((table.slice(half), table.slice(0, half), table)):  # newer half, older half, all again
        pq.write_table(part, os.path.join(arrivals, f"part-{i}.parquet"))
        schema = spark.read.parquet(arrivals).schema
        dedupe_event_stream(stream_of(spark, arrivals, schema), out, ck).awaitTermination()
    ids = [r[0] for r in spark.read.parquet(out).select("entry_id").collect()]
    assert sorted(ids) == sorted(set(table.column("entry_id").to_pylist()))


def test_timeline_upsert_recovers_from_a_stop_within_a_merge(spark, data_root, scratch_dir, monkeypatch):
    data_dir = os.path.join(data_root, "sf0.001")
    arrivals = os.path.join(scratch_dir, "arrivals")
    split_into_arrivals(os.path.join(data_dir, "limit_revisions.parquet"), arrivals, parts=2)
    t = load_tables(spark, data_dir, ("limit_revisions", "legacy_limits", "users"))
    cols, expected = lim.TIMELINE_COLUMNS, CreditBuild(t).timeline
    apply = TimelineMaintainer.apply

    def stop_before_the_merge_counts(maintainer, batch, batch_id):
        if batch_id == 1:
            maintainer.merged = os.path.join(scratch_dir, "elsewhere")
        apply(maintainer, batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped")

    def start():
        return maintain_limit_timeline(
            stream_of(spark, arrivals, t["limit_revisions"].schema), t["legacy_limits"], t["users"],
            os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ck"))

    with monkeypatch.context() as m:
        m.setattr(TimelineMaintainer, "apply", stop_before_the_merge_counts)
        query, _ = start()
        with pytest.raises(StreamingQueryException):
            query.awaitTermination()
    query, maintainer = start()
    query.awaitTermination()
    assert rows_of(maintainer.timeline(spark), cols) == rows_of(expected, cols)
    assert spark.read.parquet(maintainer.rows).count() > expected.count()  # replaced rows stay, and do not count
