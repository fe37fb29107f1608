import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from headroom.operators.sequence import ascending, link_next, previous_in_order


def test_chunked_neighbours_match_a_per_key_window(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):  # one hot key with most rows, spread over many days, with tied instants
        key = "hot" if i % 10 else f"k{i % 7}"
        t = base + dt.timedelta(hours=rnd.randint(0, 24 * 60))
        rows.append((key, t, rnd.randint(0, 3), float(i)))
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, tie int, v double").withColumn("day", F.to_date("t"))
    order = ["t", "tie", "v"]

    expected = df.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy(*ascending(order))))
    got = previous_in_order(df, "k", "day", order, "v", "prev")
    key = ["k", "t", "tie", "v"]
    assert sorted(tuple(r) for r in got.select(*key, "prev").collect()) == \
        sorted(tuple(r) for r in expected.select(*key, "prev").collect())

    days = df.groupBy("k", "day").agg(F.min("t").alias("first_t"))
    linked = df.join(link_next(days, "k", "day", {"first_t": "later_t"}), ["k", "day"])
    nxt = F.coalesce(F.lead("t").over(Window.partitionBy("k", "day").orderBy(*ascending(order))), F.col("later_t"))
    got_next = linked.withColumn("next_t", nxt)
    want_next = df.withColumn("next_t", F.lead("t").over(Window.partitionBy("k").orderBy(*ascending(order))))
    assert sorted(tuple(r) for r in got_next.select(*key, "next_t").collect()) == \
        sorted(tuple(r) for r in want_next.select(*key, "next_t").collect())
