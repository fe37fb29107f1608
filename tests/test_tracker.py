import datetime as dt
import os

from builders import frame
from headroom.sources.tracker import import_tracker_csv, ingest_plan_tracker, tracker_rows


def test_tracker_rows_are_cleaned_parsed_and_quarantined(spark, scratch_dir):
    # made-up tracker rows for the test, including a reason with a comma, quotes and a line break
    rows = [
        {"plan_id": 1, "origin": "tracker", "user_id": "  ABC-1 ", "created_text": "03/04/2024", "status": "active",
         "reason": 'said "yes", then\nsigned'},
        {"plan_id": 2, "origin": "tracker", "user_id": "abc-2", "created_text": "29.11.2019", "status": "Active"},
        {"plan_id": 3, "origin": "tracker", "user_id": "abc-3", "created_text": "tbd"},
        {"plan_id": 4, "origin": "tracker", "user_id": "abc-4", "created_text": None},
        {"plan_id": 5, "origin": "tracker", "user_id": "abc-5", "created_text": "31/02/2024"},
        {"plan_id": 6, "origin": "system", "user_id": "abc-6", "created": dt.datetime(2024, 1, 1)},
    ]
    parsed = tracker_rows(frame(spark, "repayment_plans", rows))
    stored, report = ingest_plan_tracker(parsed, os.path.join(scratch_dir, "ok"), os.path.join(scratch_dir, "bad"))
    got = {r["plan_id"]: r for r in stored.collect()}
    assert set(got) == {1, 2}
    assert got[1]["user_id"] == "abc-1" and got[1]["creation_date"] == dt.datetime(2024, 4, 3)
    assert got[1]["reason"] == 'said "yes", then\nsigned'
    assert got[2]["creation_date"] == dt.datetime(2019, 11, 29)
    assert report.quarantined == 3


def test_tracker_csv_export(spark, scratch_dir):
    # a made-up spreadsheet export with an index column, quotes, a line break and an equal record
    path, good, bad = (os.path.join(scratch_dir, name) for name in ("tracker.csv", "good", "bad"))
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(',Status,User ID,"Reason (manually added, not 100% clear)",Created at\n')
        f.write('0,active,"\t U-1\n","called, ""agreed""\r\non phone ",03/04/2024\n' * 2)
        f.write('1,"",u-2,,\n2,done, u-3 ,x,31/02/2024\n3,"",u-4,,2024-01-02\n')
    stored, report = import_tracker_csv(spark, path, good, bad)
    yes = ("active", "u-1", 'called, "agreed"\r\non phone ', dt.datetime(2024, 4, 3))
    assert sorted(map(tuple, stored.collect()), key=str) == sorted([yes, yes, (None, "u-4", None, dt.datetime(2024, 1, 2))], key=str)
    assert report.quarantined == 2
    aside = {(r["status"], r["user_id"], r["created_text"]) for r in spark.read.parquet(bad).collect()}
    assert aside == {(None, "u-2", None), ("done", " u-3 ", "31/02/2024")}
