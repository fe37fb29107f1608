"""Mix sources to target weights with a low-discrepancy schedule.

The documents of a source, shuffled, form a stream that repeats once it is used
up; the stream is cut into blocks of equally many words. A schedule of slots
names the source of each next block: points of a golden-ratio sequence are
mapped through the cumulative target weights, so every stretch of the schedule,
long or short, holds the sources in almost exactly their target shares.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from headroom.llm.order import running_total
from headroom.llm.storage import Scratch

# Neighbouring Fibonacci numbers: n * 1134903170 mod 1836311903 steps by the golden ratio in exact integers.
PERIOD, STEP = 1836311903, 1134903170
SLOTS_PER_CHUNK = 1 << 16


def source_targets(sizes: list[tuple[str | None, int]], weights: tuple[int, ...], share: float, most: float) -> list[float]:
    """Words to take of each source: ``share`` of all words by weight, at most ``most`` times a source's own.

    Weights go to sources in code-point order, null last, and repeat. What a
    source cannot take is shared among the others by their weights.
    """
    order = sorted(range(len(sizes)), key=lambda i: (sizes[i][0] is None, (sizes[i][0] or "").encode()))
    weight = [0] * len(sizes)
    for place, i in enumerate(order):
        weight[i] = weights[place % len(weights)]
    targets = [0.0] * len(sizes)
    left, open_weight = share * sum(size for _, size in sizes), sum(weight)
    for i in sorted(order, key=lambda i: sizes[i][1] / weight[i]):  # the first to reach their limit come first
        targets[i] = min(most * sizes[i][1], left * weight[i] / open_weight)
        left, open_weight = left - targets[i], open_weight - weight[i]
    return targets


def schedule(spark, blocks: list[int]) -> DataFrame:
    """Slots (slot, source_no, block): ``blocks[i]`` blocks of source ``i``, spread evenly over the schedule."""
    total = sum(blocks)
    if not total:
        return spark.createDataFrame([], "slot long, source_no int, block long")
    edges = np.cumsum(blocks) / total
    # No interval's share of the first n points is off by more than this many points, so each source gets its blocks.
    slack = (3 + 3.6 * math.log(total + 1)) * total / min(b for b in blocks if b)
    chunks = spark.range(0, math.ceil((total + slack) / SLOTS_PER_CHUNK))

    def sources_of(chunk: int) -> np.ndarray:
        slots = np.arange(chunk * SLOTS_PER_CHUNK, (chunk + 1) * SLOTS_PER_CHUNK, dtype=np.int64)
        points = (slots % PERIOD + 1) * STEP % PERIOD / PERIOD
        return np.minimum(np.searchsorted(edges, points, "right"), len(edges) - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.column(0).to_pylist():
                n = np.bincount(sources_of(chunk), minlength=len(edges))
                yield pa.RecordBatch.from_pydict(
                    {"chunk": np.full(len(n), chunk), "source_no": np.arange(len(n), dtype=np.int32), "n": n.astype(np.int64)})

    earlier = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    ranks = (chunks.mapInArrow(count, "chunk long, source_no int, n long")
             .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
             .groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("source_no", "before"))).alias("r"))
             .select("chunk", F.col("r.before").alias("before")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = np.array(blocks)
        for batch in batches:
            for chunk, before in zip(*(c.to_pylist() for c in batch.columns)):
                source = sources_of(chunk)
                order = np.argsort(source, kind="stable")
                first = np.searchsorted(source[order], np.arange(len(edges)))
                rank = np.empty(len(source), np.int64)
                rank[order] = np.arange(len(source)) - first[source[order]]
                rank += np.array(before)[source]
                used = rank < limits[source]
                yield pa.RecordBatch.from_pydict({
                    "slot": chunk * SLOTS_PER_CHUNK + np.flatnonzero(used),
                    "source_no": source[used].astype(np.int32), "block": rank[used]})

    return ranks.mapInArrow(place, "slot long, source_no int, block long")


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                block_words: int = 256, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Schedule blocks of documents so that each source contributes its target number of words.

    Returns two frames. The first has a row per document: ``row_key`` (a hash of
    id and text), doc_id, size in words, source_size, target and the ``stream``
    position of its first word. The second has a row for each stretch of a
    document in a slot: slot, source_no, stream, epoch, words.

    Null and empty texts have size 0 and appear in no slot; a null source is a
    source of its own; repeated rows count as often as they occur; no rows give
    no slots. One row per source passes through the driver.
    """
    scratch = Scratch(docs.sparkSession)
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = scratch.store(docs.select(
        F.xxhash64(F.col(doc_id), F.col(text)).alias("row_key"), F.col(doc_id).alias("doc_id"),
        F.col(source).cast("string").alias("source"), size.alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    targets = source_targets([(r["source"], r["size"]) for r in totals], weights, share, most)
    info = docs.sparkSession.createDataFrame(
        [(i, r["source"], r["size"], t) for i, (r, t) in enumerate(zip(totals, targets))],
        "source_no int, _source string, source_size long, target double")
    placed = sized.join(F.broadcast(info), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")  # one row a source
    placed = placed.withColumn("_order", F.xxhash64("row_key", F.lit(seed)))
    placed = scratch.store(running_total(placed, "source_no", "_order", "size", "stream", sum(r["n"] for r in totals)).drop("_order"))

    slots = schedule(docs.sparkSession, [math.ceil(t / block_words) for t in targets])
    begin = F.col("stream") + F.col("epoch") * F.col("source_size")
    stretches = (placed.where("size > 0")
                 .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1))))
                 .withColumn("begin", begin).withColumn("end", F.least(begin + F.col("size"), F.round("target").cast("long")))
                 .where("begin < end")
                 .withColumn("block", F.explode(F.expr(f"sequence(begin div {block_words}, (end - 1) div {block_words})")))
                 .withColumn("words", F.least("end", (F.col("block") + 1) * block_words)
                             - F.greatest("begin", F.col("block") * block_words))
                 .select("source_no", "block", "stream", "epoch", "words"))
    # Spark takes the schedule for as small as the chunk numbers it is made from; it must not be broadcast.
    slots = slots.hint("merge")
    return placed, slots.join(stretches, ["source_no", "block"]).select("slot", "source_no", "stream", "epoch", "words")


def words_taken(placed: DataFrame, stretches: DataFrame) -> DataFrame:
    """Each document with the words the mix takes of it, repeats counted, and the slot where it first appears.

    Documents in the order of ``first_slot`` are mixed: every stretch of them holds the sources near their shares.
    """
    taken = stretches.groupBy("source_no", "stream").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    some = placed.where("size > 0").join(taken, ["source_no", "stream"], "left")
    none = placed.where("size = 0").withColumns({c: F.lit(None).cast("long") for c in ("taken", "first_slot")})
    return some.unionByName(none).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot")


def copies_taken(placed: DataFrame, stretches: DataFrame) -> DataFrame:
    """How often whole documents appear (row_key, copies): once per epoch that takes at least half of their words."""
    passes = stretches.groupBy("source_no", "stream", "epoch").agg(F.sum("words").alias("words"))
    taken = (placed.where("size > 0").join(passes, ["source_no", "stream"], "left")
             .groupBy("row_key", "stream").agg(F.count(F.when(F.col("words") * 2 >= F.col("size"), 1)).alias("copies")))
    # Rows that repeat an id and text share its copies evenly.
    return taken.groupBy("row_key").agg(F.round(F.avg("copies")).cast("int").alias("copies")).where("copies > 0")
