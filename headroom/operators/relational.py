"""Relational building blocks: top-1 per key, multi-way merge, size-checked lookups, even shares of large tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal_out(df: DataFrame, rows: int, keys: list[str], rows_per_task: int) -> DataFrame:
    """Partition ``df`` by ``keys`` into the session's default number of partitions, or more where ``rows`` rows need them.

    Joins and groupings by the same keys keep this partitioning, so the memory of
    their tasks stays the same however large the table is. Spark does not merge
    partitions of a given number; those it plans itself it merges by their compressed
    size, into tasks of many times ``rows_per_task`` narrow rows. A table that fits
    one task is left as it is.
    """
    default = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df if rows <= rows_per_task else df.repartition(max(default, -(-rows // rows_per_task)), *keys)


def first_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key by ``order`` (ascending, as given).

    Written as one aggregation of ``min(struct(order..., row))`` rather than a
    window: the partial aggregate runs before the shuffle, so a key holding a
    large share of the rows costs one row per task, not one sorted partition.
    Ties on ``order`` resolve on the remaining columns, so the result is
    deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in df.columns if c not in keys]
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_fields, *[F.col(c) for c in payload])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload]).select(*df.columns)


def repeated_keys(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """Every row of a key except the first by ``order`` (rows that lose a one-per-key selection).

    The multiset difference with :func:`first_per_key`, so no key's rows
    have to meet in one task.
    """
    return df.exceptAll(first_per_key(df, key, order))


def changed_keys(old: DataFrame, new: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys whose ``columns`` differ between two versions of a table with one row per key.

    ``change`` is ``added`` (only in ``new``), ``dropped`` (only in ``old``) or
    ``changed``; nulls count as equal values. Each column comes back twice, as
    ``old_<column>`` and ``new_<column>``, null where the key is absent.
    """
    before = old.select(key, F.lit(True).alias("_old"), *[F.col(c).alias(f"old_{c}") for c in columns])
    after = new.select(key, F.lit(True).alias("_new"), *[F.col(c).alias(f"new_{c}") for c in columns])
    equal = reduce(lambda a, b: a & b, [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in columns])
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "dropped").when(~equal, "changed")
    both = [f"{version}_{c}" for version in ("old", "new") for c in columns]
    return before.join(after, key, "full").select(key, change.alias("change"), *both).filter(F.col("change").isNotNull())


def desc_nulls_first(c: Column) -> list[Column]:
    """Ascending sort keys equal to ``c DESC NULLS FIRST`` for timestamps."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return [c.isNotNull(), -F.timestamp_diff("MICROSECOND", epoch, c)]


def merge_all(frames: list[DataFrame], on: str | list[str] = "user_id", how: str = "inner") -> DataFrame:
    """Left fold of joins on ``on``, like successive table merges.

    Null keys match each other. Columns present on both sides (other than the
    keys) get the suffixes ``_x`` and ``_y``. Keys come first in the left
    frame's position; right-only columns follow the left ones.
    """
    if not frames:
        raise ValueError("merge_all needs at least one DataFrame")
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left", "right", "outer", "full"):
        raise ValueError(f"unsupported merge type {how!r}")
    return reduce(lambda left, right: _merge_two(left, right, keys, how), frames)


def _merge_two(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    lcols = [c for c in left.columns if c not in keys]
    rcols = [c for c in right.columns if c not in keys]
    clash = set(lcols) & set(rcols)
    lname = {c: (c + "_x" if c in clash else c) for c in lcols}
    rname = {c: (c + "_y" if c in clash else c) for c in rcols}
    lsel = left.select(
        *[F.col(k).alias(f"_l_{k}") if k in keys else F.col(k).alias(lname[k]) for k in left.columns]
    )
    rsel = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[F.col(c).alias(rname[c]) for c in rcols])
    cond = reduce(lambda a, b: a & b, [lsel[f"_l_{k}"].eqNullSafe(rsel[f"_r_{k}"]) for k in keys])
    joined = lsel.join(rsel, cond, "full" if how == "outer" else how)

    def key_col(k):
        if how in ("inner", "left"):
            return joined[f"_l_{k}"].alias(k)
        if how == "right":
            return joined[f"_r_{k}"].alias(k)
        return F.coalesce(joined[f"_l_{k}"], joined[f"_r_{k}"]).alias(k)

    out = [key_col(c) if c in keys else F.col(lname[c]) for c in left.columns]
    out += [F.col(rname[c]) for c in rcols]
    return joined.select(*out)
