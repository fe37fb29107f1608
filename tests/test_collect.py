import os

import pytest

from builders import tables, ts
from headroom.operators.relational import first_per_key, merge_all
from headroom.plans.build import CreditBuild
from headroom.plans.collect import collect_and_store, query_names, run_query
from headroom.sources.sinks import DatasetLayout, rebuild_table
from pyspark.sql import functions as F


def test_merge_all_matches_null_keys_and_suffixes_clashes(spark):
    left = spark.createDataFrame([("a", 1, "x"), (None, 2, "y"), ("c", 3, "z")], "user_id string, v int, tag string")
    right = spark.createDataFrame([("a", 10, "p"), (None, 20, "q"), ("d", 30, "r")], "user_id string, w int, tag string")
    inner = merge_all([left, right]).collect()
    assert inner[0].__fields__ == ["user_id", "v", "tag_x", "w", "tag_y"]
    assert sorted((r["user_id"] or "", r["v"], r["w"]) for r in inner) == [("", 2, 20), ("a", 1, 10)]
    outer = merge_all([left, right], how="outer").collect()
    assert sorted(r["user_id"] or "" for r in outer) == ["", "a", "c", "d"]
    right_only = merge_all([left, right], how="right").collect()
    assert sorted(r["user_id"] or "" for r in right_only) == ["", "a", "d"]
    with pytest.raises(ValueError):
        merge_all([])


def test_first_per_key_agrees_with_a_window_ranking(spark):
    rows = [("u1", 3, 1.0), ("u1", 1, 5.0), ("u1", 1, 2.0), ("u2", None, 7.0), ("u2", 4, 1.0)]
    df = spark.createDataFrame(rows, "user_id string, rank int, value double")
    got = {r["user_id"]: (r["rank"], r["value"]) for r in
           first_per_key(df, "user_id", [F.col("rank").isNotNull(), F.col("rank"), F.col("value")]).collect()}
    assert got == {"u1": (1, 2.0), "u2": (None, 7.0)}


def test_run_query_resolves_modes_files_and_errors(spark, scratch_dir):
    b = CreditBuild(tables(spark, users=[{"id": "u", "user_created": ts("2015-01-01 00:00:00")}]))
    with pytest.raises(ValueError):
        run_query(b, "limit_timeline", mode="nightly")
    with pytest.raises(FileNotFoundError):
        run_query(b, "nothing_here")
    os.makedirs(os.path.join(scratch_dir, "training"))
    with open(os.path.join(scratch_dir, "training", "user_count.sql"), "w", encoding="utf-8") as f:
        f.write("SELECT COUNT(*) AS n FROM users")
    assert run_query(b, "user_count", sql_dir=scratch_dir).first()["n"] == 1
    assert query_names("training", scratch_dir) == ["ccf_training_set", "limit_timeline", "user_count"]
    assert query_names("inference") == ["ccf_inference_set"]


def test_collect_and_store_writes_raw_and_processed(spark, scratch_dir):
    u = "00000000-0000-0000-0000-0000000000d1"
    b = CreditBuild(tables(
        spark,
        users=[{"id": u, "user_created": ts("2015-01-01 00:00:00")}],
        limit_revisions=[{"revision_id": 1, "user_id": u, "created": ts("2022-01-10 09:00:00"), "status": "ENABLED",
                          "amount_cents": 100000},
                         {"revision_id": 2, "user_id": u, "created": ts("2023-01-10 09:00:00"), "status": "ENABLED",
                          "amount_cents": 150000}],
        dunning_log=[{"entry_id": 1, "source": "legacy_status", "user_id": u, "created_at": ts("2024-06-30 00:00:00"),
                      "code": "BO_2nd_Official_Notice", "ingested_at": ts("2024-06-30 00:00:00")}],
        daily_balances=[{"user_id": u, "end_time": ts("2024-06-30 23:59:59"), "timeframe": "day", "od_enabled_flag": 1,
                         "max_amount_cents": 150000, "outstanding_balance_eur": 900}],
    ))
    layout = DatasetLayout(scratch_dir, "training")
    merged = collect_and_store(b, layout)
    assert merged.count() == 2  # one training row times two timeline rows
    assert merged.columns[:2] == ["user_id", "default_date"] and merged.columns[-1] == "potential_amount_cents"
    assert dict(merged.dtypes)["default_date"] == "date"
    for name in ("raw/ccf_training_set", "raw/limit_timeline", "processed/merged_data"):
        assert os.path.exists(os.path.join(scratch_dir, "training", name, "_SUCCESS"))
    with pytest.raises(ValueError):
        collect_and_store(b, layout, names=[])


def test_a_rebuilt_table_shows_new_rows_and_leaves_earlier_frames_readable(spark, scratch_dir):
    first = rebuild_table(spark.range(3).toDF("n"), "rebuilt_numbers", f"{scratch_dir}/one")
    rebuild_table(spark.range(5).toDF("n"), "rebuilt_numbers", f"{scratch_dir}/two's")
    assert (first.count(), spark.table("rebuilt_numbers").count()) == (3, 5)
    rebuild_table(spark.range(2).toDF("m"), "rebuilt_numbers", f"{scratch_dir}/three")
    assert spark.table("rebuilt_numbers").columns == ["m"]


def test_warehouse_reader_options():
    from headroom.sources.warehouse import jdbc_options

    plain = jdbc_options("jdbc:postgresql://warehouse/db", "SELECT 1 AS x")
    assert plain["query"] == "SELECT 1 AS x" and "dbtable" not in plain
    split = jdbc_options("jdbc:postgresql://warehouse/db", "SELECT id FROM t", "id", 0, 1000, 8)
    assert split["dbtable"].startswith("(SELECT id FROM t)") and split["numPartitions"] == "8"
    with pytest.raises(ValueError):
        jdbc_options("jdbc:postgresql://warehouse/db", "SELECT id FROM t", "id")


def test_repeated_keys_returns_all_but_the_first(spark):
    from headroom.operators.relational import repeated_keys

    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), ("b", 5)], "k string, v int")
    assert sorted(tuple(r) for r in repeated_keys(df, "k", [F.col("v")]).collect()) == [("a", 2), ("a", 2)]


def test_large_tables_stay_dealt_out_in_small_shares(spark):
    from headroom.operators.relational import deal_out

    rows = spark.range(4000).withColumn("key", F.col("id") % 1000)
    per_key = deal_out(rows, 4000, ["key"], 1000).groupBy("key").agg(F.count("*").alias("n"))
    shares = per_key.groupBy(F.spark_partition_id()).agg(F.sum("n").alias("n"))
    assert sum(r.n for r in shares.collect()) == 4000
    assert max(r.n for r in shares.collect()) <= 1000
