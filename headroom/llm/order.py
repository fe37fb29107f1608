"""Positions in a large order, without one task seeing the whole order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROWS_PER_CHUNK = 20_000


def running_total(rows: DataFrame, group: str, order: str, value: str, name: str, n_rows: int) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group before this one in ascending ``order``.

    ``order`` is a non-null bigint that spreads evenly over its range, such as a
    hash. Each group is cut into ranges of it; the sums of whole ranges are
    added up first, so that a window only ever covers one range. Tied rows take
    places in an unspecified order.
    """
    chunks = 1 << max(0, (max(1, n_rows) // ROWS_PER_CHUNK).bit_length())
    shift = 64 - (chunks.bit_length() - 1)
    chunk: Column = (F.shiftright(order, shift) if shift < 64 else F.lit(0)).cast("long")
    rows = rows.withColumn("_chunk", chunk)
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(group, "_chunk").agg(F.sum(value).alias("_sum"))
    sums = sums.select(F.col(group).alias("_group"), F.col("_chunk").alias("_of"),
                       F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
    return (rows.join(sums, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_chunk") == F.col("_of")))
            .withColumn(name, F.col(name) + F.col("_before")).drop("_chunk", "_group", "_of", "_before"))
