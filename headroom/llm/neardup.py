"""Near-duplicate documents by MinHash bands and odd sketches.

Texts become sets of word shingles. Sets that agree in a band of MinHash values
share a bucket. Before full sets are compared, an odd sketch estimates how
similar two members are: MinHash samples fold into a parity bitmap, and the
number of ones in the XOR of two bitmaps grows with the samples that differ,
most sharply for high similarities. A second bitmap holds the parity of the set
itself: two of them differ in no more bits than the sets differ in shingles, which
rules out pairs with certainty. Every link is confirmed on the full sets.

Buckets may hold a large part of all documents. Each member is first compared
with one hub of its buckets, the member that shares buckets with most others;
only members that stay in different components are then compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.llm import words as w
from headroom.llm.components import connected_components
from headroom.llm.storage import Scratch

BANDS, BAND_ROWS = 32, 4  # misses a pair of similarity 0.75 with probability 5e-6
SAMPLES, SKETCH_BITS = 512, 2048
# Pairs whose sketches suggest less than this are not confirmed; misses a pair of similarity 0.75 with probability 4e-6.
LEAST_ESTIMATE = 0.65
BLOCK = 1024
_random = np.random.default_rng(5)
MULTIPLIERS = _random.integers(1, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: w.Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles, each text's range of them, and which are the first of their kind in a text.

    Letters A-Z count as a-z. A text with fewer than ``size`` words is one shingle, an empty text none.
    """
    n = texts.n_words
    counts = np.where(n >= size, n - size + 1, n > 0)
    at = w.runs(texts.first[:-1], counts)
    of = np.repeat(np.arange(len(n)), counts)
    hashes = w.span_hashes(texts.word_hashes(lower=True), at, np.minimum(at + size, texts.first[of + 1]), w.WORD_BASE)
    keys = hashes ^ w.mix(of.astype(np.uint64) + np.uint64(1))
    first = ~w.repeated(keys)
    again = np.flatnonzero(~first)
    first[again[np.unique(keys[again], return_index=True)[1]]] = True
    return hashes, np.concatenate([[0], np.cumsum(counts)]), first


def min_hashes(hashes: np.ndarray, rows: np.ndarray, samples: int) -> np.ndarray:
    """MinHash values, one row per sample and one column per text with at least one shingle."""
    starts = rows[:-1][np.diff(rows) > 0]
    values = np.empty((samples, len(starts)), np.uint64)
    product = np.empty_like(hashes)
    for k in range(samples if len(starts) else 0):
        np.multiply(hashes, MULTIPLIERS[k], out=product)
        np.minimum.reduceat(product, starts, out=values[k])
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """Keys of the buckets of each text, one row per text, from its first MinHash values."""
    keys = np.zeros((BANDS, values.shape[1]), np.uint64)
    for k in range(BANDS * BAND_ROWS):
        keys[k // BAND_ROWS] = w.mix(keys[k // BAND_ROWS] + values[k] + np.uint64(k // BAND_ROWS))
    return np.ascontiguousarray(keys.T).view(np.int64)


def odd_sketches(values: np.ndarray) -> np.ndarray:
    """Parity bitmap of each column of MinHash values, packed into bytes."""
    n = values.shape[1]
    bits = w.mix(values + np.arange(1, len(values) + 1, dtype=np.uint64)[:, None]) % np.uint64(SKETCH_BITS)
    return _parities(bits.astype(np.int64) + np.arange(n) * SKETCH_BITS, n)


def set_parities(hashes: np.ndarray, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Parity bitmap of each text's distinct shingles, packed into bytes."""
    n = len(rows) - 1
    bits = w.mix(hashes[first]) % np.uint64(SKETCH_BITS)
    return _parities(bits.astype(np.int64) + np.repeat(np.arange(n), w.row_sums(first, rows)) * SKETCH_BITS, n)


def _parities(places: np.ndarray, n: int) -> np.ndarray:
    parity = np.bincount(places.ravel(), minlength=n * SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8).reshape(n, SKETCH_BITS), axis=1)


def most_ones(similarity: float) -> int:
    """Expected ones in the XOR of two sketches at a similarity; more ones mean less alike."""
    throws = 2 * SAMPLES * (1 - similarity)
    return int(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** throws))


def _set_keys(hashes: np.ndarray, rows: np.ndarray, first: np.ndarray) -> pa.Array:
    """A 128-bit key of each text's set of shingles."""
    parts = []
    for salt in (0x51ED270B, 0x2545F491):
        sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(np.where(first, w.mix(hashes + np.uint64(salt)), np.uint64(0)), out=sums[1:])
        parts.append(sums[rows[1:]] - sums[rows[:-1]])
    data = np.stack(parts, axis=1).astype(">u8")
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(data), [None, pa.py_buffer(data)]).cast(pa.binary())


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per row: n_shingles, set_key and the MinHash band keys of the text's shingle set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, "text"):
            hashes, rows, first = shingles(w.Texts(batch.column("text")), size)
            some = np.diff(rows) > 0
            keys = band_keys(min_hashes(hashes, rows, BANDS * BAND_ROWS))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "row_key": batch.column("row_key"),
                "n_shingles": w.row_sums(first, rows), "set_key": _set_keys(hashes, rows, first),
                "bands": w.lists(keys.ravel(), some * BANDS)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(w.lean(describe), f"doc_id {kind}, row_key long, n_shingles long, set_key binary, bands array<long>")


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per row with a ``set_key``: the text's distinct shingles and their parities, its odd sketch and packed band keys."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, "text"):
            hashes, rows, first = shingles(w.Texts(batch.column("text")), size)
            values = min_hashes(hashes, rows, SAMPLES)
            yield pa.RecordBatch.from_pydict({
                "set_key": batch.column("set_key"),
                "shingles": w.lists(hashes[first].view(np.int64), w.row_sums(first, rows)),
                **{k: pa.array([x.tobytes() for x in v], pa.binary()) for k, v in
                   (("sketch", odd_sketches(values)), ("parity", set_parities(hashes, rows, first)),
                    ("buckets", band_keys(values)))}})

    return docs.mapInArrow(w.lean(expand), "set_key binary, shingles array<long>, sketch binary, parity binary, buckets binary")


def _ones(a: str, b: str) -> Column:
    """Ones in the XOR of two sketches, eight bytes at a time."""

    @F.pandas_udf("int")
    def ones(x: pd.Series, y: pd.Series) -> pd.Series:
        differ = np.frombuffer(b"".join(x), np.uint64) ^ np.frombuffer(b"".join(y), np.uint64)
        return pd.Series(np.bitwise_count(differ).reshape(len(x), -1).sum(axis=1, dtype=np.int32))

    return ones.asNondeterministic()(a, b)  # else a filter on the result computes it again, in a second Python worker


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of set keys whose full sets have at least ``percent`` percent of their union in common."""
    left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * common >= percent * (F.size("sa") + F.size("sb") - common)).select("a", "b"))


def pairs_between(members: DataFrame, n_members: int, percent: int) -> DataFrame:
    """Pairs of one bucket, of different components, whose sketches suggest that they may be linked.

    ``members`` has band, set_key, n_shingles, component, sketch, parity, all its buckets
    and the size n of this one. Sets of a and b shingles that share ``percent`` percent of
    their union differ in at most (a + b) * (100 - percent) / (100 + percent) shingles, so
    pairs whose parities differ in more bits are left out without losing a link.
    Large buckets are compared block by block, small ones many to a task. Of the
    buckets that two members share, only the first gives the pair.
    """
    limit = most_ones(LEAST_ESTIMATE)
    groups = max(1, n_members // 20_000)
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    spread = (members.withColumn("blocks", blocks).withColumn("mine", mine).withColumn("other", other)
              .withColumn("low", F.least("mine", "other")).withColumn("high", F.greatest("mine", "other"))
              .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("band"), F.lit(groups)))
                          .otherwise(F.xxhash64("band", "low", "high")))
              .select("task", "band", "low", "high", "mine", "set_key", "n_shingles", "component", "sketch", "parity",
                      "buckets"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = [], []
        for (band, low, high), bucket in rows.groupby(["band", "low", "high"], sort=False):
            if len(bucket) < 2 or bucket["component"].nunique() < 2:
                continue
            sketch = np.frombuffer(b"".join(bucket["sketch"]), np.uint64).reshape(len(bucket), -1)
            parity = np.frombuffer(b"".join(bucket["parity"]), np.uint64).reshape(len(bucket), -1)
            buckets = np.frombuffer(b"".join(bucket["buckets"]), np.int64).reshape(len(bucket), -1)
            size = bucket["n_shingles"].to_numpy(np.int64)
            component = pd.factorize(bucket["component"])[0]
            keys, block = bucket["set_key"].to_numpy(), bucket["mine"].to_numpy()
            for i in np.flatnonzero(block == low):
                later = np.flatnonzero((component != component[i]) & ((block == high) & (low != high) | (np.arange(len(keys)) > i) & (low == high)))
                near = later[np.bitwise_count(sketch[later] ^ sketch[i]).sum(axis=1, dtype=np.int32) <= limit]
                differ = np.bitwise_count(parity[near] ^ parity[i]).sum(axis=1, dtype=np.int64)
                near = near[differ * (100 + percent) <= (size[near] + size[i]) * (100 - percent)]
                near = near[buckets[i][(buckets[near] == buckets[i]).argmax(axis=1)] == band]
                a += [keys[i]] * len(near)
                b += list(keys[near])
        return pd.DataFrame({"a": a, "b": b}, columns=["a", "b"]).drop_duplicates()

    found = spread.groupBy("task").applyInPandas(compare, "a binary, b binary")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are ``percent`` percent alike.

    Returns per row: doc_id, row_key (a hash of id and text), n_shingles,
    group_key (equal for linked rows, whatever their ids; null without shingles),
    component_id (the smallest id reachable over links, its own included) and
    kept (whether it is that document).

    Null and empty texts have no shingles and link with nothing. Rows with equal
    sets, repeated rows among them, are linked. A null id keeps its row; its
    component is that of its links, null if they have no other id. An empty table
    gives an empty result.
    """
    scratch = Scratch(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.xxhash64(F.col(doc_id), F.col(text)).alias("row_key"))
    described = scratch.store(describe_sets(rows, size))

    # One row stands for all with the same set.
    distinct = described.where("n_shingles > 0").groupBy("set_key").agg(F.min("row_key").alias("row_key"))
    banded = (described.where("n_shingles > 0").select("set_key", "row_key", "bands")
              .join(distinct, ["set_key", "row_key"], "left_semi")
              .select("set_key", F.explode("bands").alias("band")).distinct())
    banded = scratch.store(banded)
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = scratch.store(banded.join(shared, "band"))
    scratch.drop(banded)

    weight = members.groupBy("set_key").agg(F.sum("n").alias("weight"))
    needed = weight.select("set_key").join(distinct, "set_key")
    needed = rows.join(needed, "row_key").dropDuplicates(["set_key"]).select("set_key", "text")
    sets = scratch.store(full_sets(needed, size))
    sketches = sets.select("set_key", "sketch")
    buckets = sets.select("set_key", F.size("shingles").alias("n_shingles"), "sketch", "parity", "buckets")

    hubs = members.join(weight, "set_key").groupBy("band").agg(F.max(F.struct("weight", "set_key")).alias("hub"))
    pairs = (members.join(hubs, "band").select(F.col("set_key").alias("a"), F.col("hub.set_key").alias("b"))
             .where("a != b").distinct()
             .join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
             .withColumn("ones", _ones("sketch_a", "sketch_b")).where(F.col("ones") <= most_ones(LEAST_ESTIMATE))
             .groupBy("a").agg(F.min(F.struct("ones", "b")).alias("best")).select("a", "best.b"))
    links = scratch.store(confirm(pairs, sets, percent))

    component = scratch.store(connected_components(links)).withColumnRenamed("node", "set_key")
    members = scratch.store(members.join(component, "set_key", "left")
                            .withColumn("component", F.coalesce("component", "set_key")))
    mixed = members.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("band")
    open_members = scratch.store(members.join(mixed, "band", "left_semi").join(buckets, "set_key"))
    more = scratch.store(confirm(pairs_between(open_members, open_members.count(), percent), sets, percent))

    component = scratch.store(connected_components(links.union(more))).withColumnRenamed("node", "set_key")
    grouped = described.join(component, "set_key", "left").withColumn(
        "group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key")))
    least = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    result = grouped.join(least, "group", "left").withColumn(
        "component_id", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("least")))
    return result.select("doc_id", "row_key", "n_shingles", F.col("group").alias("group_key"), "component_id",
                         F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))
