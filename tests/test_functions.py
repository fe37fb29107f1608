import datetime as dt

import pytest
from pyspark.sql import functions as F

from headroom.functions.columns import (
    conversion_factor,
    elapsed_days,
    hyphenate_key,
    parse_date_text,
    right_closed_bucket,
)
from headroom.functions.formatting import stringify
from headroom.params import HORIZON_BUCKETS
from headroom.plans.defaults import retracted


@pytest.mark.parametrize(
    "limit,balance,ead,expected",
    [
        (1000.0, 400.0, 700.0, 0.5),  # standard
        (1000.0, 400.0, 400.0, 0.0),  # nothing more drawn
        (1000.0, 990.0, 100.0, 0.0),  # the zero rule comes before the headroom rule
        (1000.0, 950.0, 990.0, 0.99),  # headroom of exactly 5%
        (1000.0, 949.0, 1000.0, 1.0),  # just over 5%
        (1000.0, 1100.0, 1200.0, 1.2),  # already over the limit
        (1000.0, 0.0, 1500.0, 1.5),  # no cap
    ],
)
def test_conversion_factor_rules(spark, limit, balance, ead, expected):
    df = spark.createDataFrame([(limit, balance, ead)], "limit double, balance double, ead double")
    got = df.select(conversion_factor("limit", "balance", "ead").alias("ccf")).first()["ccf"]
    assert got == pytest.approx(expected)


def test_hyphenate_key(spark):
    df = spark.createDataFrame([("0123456789abcdef0123456789abcdef",), ("ABCDEF0123456789ABCDEF0123456789",)], "k string")
    got = [r[0] for r in df.select(hyphenate_key("k")).collect()]
    assert got == ["01234567-89ab-cdef-0123-456789abcdef", "ABCDEF01-2345-6789-ABCD-EF0123456789"]


def test_elapsed_days_is_floored(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 2, 1, 10), dt.datetime(2024, 6, 30)), (dt.datetime(2024, 7, 1, 1), dt.datetime(2024, 6, 30))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(elapsed_days("a", "b")).collect()] == [149, -2]


def test_horizon_buckets_are_right_closed(spark):
    days = [-1, 5, 6, 90, 180, 365, 366, None]
    df = spark.createDataFrame([(v,) for v in days], "days int")
    label, ordinal = right_closed_bucket(F.col("days"), HORIZON_BUCKETS)
    rows = df.select(label.alias("b"), ordinal.alias("o")).collect()
    counts = {}
    for r in rows:
        if r["b"] is not None:
            counts[r["b"]] = counts.get(r["b"], 0) + 1
    assert counts == {"<=5": 2, "6-90": 2, "180-365": 2, ">365": 1}
    assert rows[-1]["b"] is None


def test_day_first_dates(spark):
    texts = ["03/04/2024", " 03.04.2024 ", "2024-04-03", "31/02/2024", "tbd", None, "13/13/2020"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date_text("t")).collect()]
    april = dt.date(2024, 4, 3)
    assert got == [april, april, april, None, None, None, None]


def test_stringify_keeps_nulls_and_plain_numbers(spark):
    df = spark.createDataFrame(
        [
            (1.0, 1, dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4, 5, 120000)),
            (0.5, None, None, dt.datetime(2024, 1, 2, 3, 4, 5)),
            (0.0003, 2, dt.date(2024, 1, 2), None),
            (12345678.9, 3, None, None),
            (None, 4, None, None),
            (-1.5e-7, 5, None, None),
        ],
        "x double, n int, d date, t timestamp_ntz",
    )
    rows = stringify(df).collect()
    assert [r["x"] for r in rows] == ["1.0", "0.5", "0.0003", "12345678.9", None, "-0.00000015"]
    assert [r["n"] for r in rows] == ["1", None, "2", "3", "4", "5"]
    assert rows[0]["d"] == "2024-01-02" and rows[1]["d"] is None
    assert rows[0]["t"] == "2024-01-02 03:04:05.12" and rows[1]["t"] == "2024-01-02 03:04:05"


def test_retraction_reads_escaped_umlauts(spark):
    payloads = [
        '{"nachmeldegrund":"gelöscht"}',
        '{"nachmeldegrund":"gel\\u00f6scht"}',
        '{"nachmeldegrund":"neu"}',
        '{"x":"gelöscht"}',
        '{"nachmeldegrund":"x","hinweis":"erledigungsvermerk"}',
        '{"NACHMELDEGRUND":"gelöscht"}',
    ]
    df = spark.createDataFrame([(p,) for p in payloads], "m string")
    got = [r[0] for r in df.select(retracted(F.col("m"))).collect()]
    assert got == [True, True, False, False, True, False]
