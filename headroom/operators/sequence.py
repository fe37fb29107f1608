"""Next and previous row within a key, without sending a whole key to one task.

A window partitioned by the key alone puts all of a key's rows in one task,
so a key holding a large share of the rows serialises the stage. Here rows
are chunked by ``(key, chunk)``, where ``chunk`` (for example the calendar day
of the leading timestamp) never decreases along the order. Windows run per
chunk; what crosses a chunk boundary comes from a small chunk table (one row
per key and chunk, built with partial aggregation) in which each chunk is
linked to its neighbours, joined back on ``(key, chunk)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending(order: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def chunk_window(key: str, chunk: str, order: list[Column]) -> Window:
    return Window.partitionBy(key, chunk).orderBy(*order)


def link_next(chunks: DataFrame, key: str, chunk: str, columns: dict[str, str]) -> DataFrame:
    """For each chunk, the first non-null value of each column in a later chunk of the same key.

    ``columns`` maps a column of ``chunks`` to the name of its linked value.
    A key has one row per chunk here, so the window per key stays small.
    """
    later = Window.partitionBy(key).orderBy(chunk).rowsBetween(1, Window.unboundedFollowing)
    return chunks.select(
        key, chunk, *[F.first(c, ignorenulls=True).over(later).alias(out) for c, out in columns.items()]
    )


def link_previous(chunks: DataFrame, key: str, chunk: str, columns: dict[str, str]) -> DataFrame:
    """For each chunk, the value of each column in the previous chunk of the same key."""
    by_key = Window.partitionBy(key).orderBy(chunk)
    return chunks.select(key, chunk, *[F.lag(c).over(by_key).alias(out) for c, out in columns.items()])


def previous_in_order(df: DataFrame, key: str, chunk: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in ``order`` (null for the first)."""
    ordered = chunk_window(key, chunk, ascending(order))
    whole_chunk = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (
        df.withColumn("_prev_value", F.lag(value).over(ordered))
        .withColumn("_first_in_chunk", F.row_number().over(ordered) == 1)
        .withColumn("_chunk_last", F.last(value).over(whole_chunk))
    )
    chain = link_previous(
        rows.select(key, chunk, "_chunk_last").distinct(), key, chunk, {"_chunk_last": "_prev_chunk_last"}
    )
    return (
        rows.join(chain, [key, chunk], "left")
        .withColumn(out, F.when(F.col("_first_in_chunk"), F.col("_prev_chunk_last")).otherwise(F.col("_prev_value")))
        .drop("_prev_value", "_first_in_chunk", "_chunk_last", "_prev_chunk_last")
    )
