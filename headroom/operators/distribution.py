"""Distribution summaries computed on the cluster: histogram, kernel density, quantiles.

Only scalar statistics (count, min, max, standard deviation) reach the
Spark driver; every per-value step runs in Spark tasks with map-side partial
aggregation, so the cost grows linearly with the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HISTOGRAM_SCHEMA = T.StructType([
    T.StructField("bin", T.IntegerType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
    T.StructField("rows", T.LongType()),
])

DENSITY_SCHEMA = T.StructType([
    T.StructField("point", T.IntegerType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("density", T.DoubleType()),
    T.StructField("scaled_density", T.DoubleType()),
])


def _values(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width bins over the values' range; the maximum falls in the last bin.

    A constant sample spans ``value ± 0.5``. Empty bins are kept; no values
    gives no rows.
    """
    spark = df.sparkSession
    values = _values(df, column)
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if stats is None or stats["lo"] is None:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    counts = (
        values.select(
            F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int").alias("bin")
        )
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
            (F.lit(lo) + F.col("bin") * F.lit(width) + F.lit(width)).alias("upper"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        )
    )


def kernel_density(df: DataFrame, column: str, points: int = 200, scale_bins: int = 30) -> DataFrame:
    """Gaussian kernel density on an even grid from the minimum to the maximum.

    Bandwidth is ``stddev_samp * n ** (-1/5)``. ``scaled_density`` multiplies by
    ``n * (max - min) / scale_bins`` so the curve sits on a histogram of
    ``scale_bins`` bins. No rows when there are fewer than two values or they
    do not vary. Each value contributes to every grid point through a
    generator and a partial sum per task, so no pairs are materialised.
    """
    spark = df.sparkSession
    values = _values(df, column)
    stats = values.agg(
        F.count("v").alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")
    ).first()
    n = int(stats["n"]) if stats is not None else 0
    s = stats["s"] if stats is not None else None
    if n < 2 or s is None or s == 0 or math.isnan(s):
        return spark.createDataFrame([], DENSITY_SCHEMA)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    h = float(s) * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    contributions = (
        values.select("v", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
        .withColumn("x", F.lit(lo) + F.col("point") * F.lit(step))
        .withColumn("z", (F.col("x") - F.col("v")) / F.lit(h))
        .groupBy("point")
        .agg(F.sum(F.exp(-0.5 * F.col("z") * F.col("z"))).alias("kernel_sum"))
    )
    scale = n * (hi - lo) / scale_bins
    return contributions.select(
        F.col("point").cast("int").alias("point"),
        (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"),
        (F.col("kernel_sum") * F.lit(norm / (n * h))).alias("density"),
        (F.col("kernel_sum") * F.lit(norm / (n * h)) * F.lit(scale)).alias("scaled_density"),
    )


def approx_quantiles(
    df: DataFrame,
    column: str,
    quantiles,
    by: str | None = None,
    total_label: str | None = None,
    accuracy: int = 10_000,
    value_name: str = "value_at_q",
) -> DataFrame:
    """Approximate quantiles per group, with an optional all-rows group.

    ``percentile_approx`` keeps a mergeable sketch per group (rank error at
    most ``1 / accuracy`` of the group size), so groups of any size aggregate
    in bounded memory. Groups without values give no rows.
    """
    qs = [float(q) for q in quantiles]
    value = F.col(column).cast("double")
    aggs = [
        F.count(value).alias("rows"),
        F.percentile_approx(value, qs, accuracy).alias("_qv"),
    ]
    if by is None:
        grouped = df.agg(*aggs).withColumn(by or "_group", F.lit(total_label))
        group_col = "_group"
    elif total_label is not None:
        grouped = (
            df.rollup(by)
            .agg(F.grouping(by).alias("_total"), *aggs)
            .withColumn(by, F.when(F.col("_total") == 1, F.lit(total_label)).otherwise(F.col(by)))
            .drop("_total")
        )
        group_col = by
    else:
        grouped = df.groupBy(by).agg(*aggs)
        group_col = by
    qarr = F.array(*[F.lit(q) for q in qs])
    out = (
        grouped.filter(F.col("rows") > 0)
        .select(group_col, "rows", F.posexplode(F.arrays_zip(qarr.alias("q"), F.col("_qv").alias("v"))))
        .select(
            F.col(group_col),
            F.col("col.q").alias("q"),
            F.col("rows").cast("long").alias("rows"),
            F.col("col.v").alias(value_name),
        )
    )
    return out if by is not None else out.drop(group_col)


def bucket_counts(df: DataFrame, label: str, ordinal: str, buckets) -> DataFrame:
    """Rows per bucket, every bucket present (zero when empty); null labels are skipped."""
    spark: SparkSession = df.sparkSession
    dim = spark.createDataFrame(
        [(name, i) for i, (name, _) in enumerate(buckets, start=1)],
        T.StructType([T.StructField(label, T.StringType()), T.StructField(ordinal, T.IntegerType())]),
    )
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("customers"))
    return (
        dim.join(counts, label, "left")
        .select(label, ordinal, F.coalesce("customers", F.lit(0)).cast("long").alias("customers"))
    )
