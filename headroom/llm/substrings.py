"""Remove passages that repeat anywhere in a corpus, by suffix trees over words.

A passage of ``min_words`` words repeats if two suffixes of the corpus share
that many first words, that is, if both lie below one internal node of the
suffix tree at that depth. The tree is never built whole: suffixes are dealt out
by their first words. Spark's range partitioning picks the boundaries, so a
prefix with many suffixes is cut at more words, down to single suffixes, and
every task gets a similar share. Within a task the suffixes stand in tree order;
neighbours with the same path down to ``min_words`` mark a deep internal node.
Paths are identified by fingerprints of their words.

Most suffixes share no such node with any other. They are left out beforehand
without loss: each window of ``min_words`` words is represented by its smallest
word n-gram, equal windows by equal ones, so only windows whose n-gram occurs at
a second place can repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.llm import words as w
from headroom.llm.storage import Scratch

PREFIX_WORDS = 8
LARGEST = np.uint64(2**64 - 1)
KEY = ["k1", "k2"]  # 128-bit hash of a text; rows with equal texts share all work


def _sliding(values: np.ndarray, size: int, choose: np.ufunc, fill: int) -> np.ndarray:
    """``choose`` over ``values[i:i + size]`` for every i."""

    def ahead(v: np.ndarray, k: int) -> np.ndarray:
        return np.concatenate([v[k:], np.full(min(k, len(v)), fill, np.uint64)])

    step = 1
    while step * 2 <= size:
        values = choose(values, ahead(values, step))
        step *= 2
    return choose(values, ahead(values, size - step))


class Windows:
    """All windows of ``size`` words in a slice of texts, each with the smallest n-gram inside."""

    def __init__(self, texts: w.Texts, size: int):
        self.size, self.hashes = size, texts.word_hashes()
        gram = min(10, max(1, size // 3))
        at, _ = w.windows(texts.first, gram)
        self.grams = np.full(len(self.hashes), LARGEST)
        self.grams[at] = w.span_hashes(self.hashes, at, at + gram, w.WORD_BASE)
        self.reach = size - gram + 1
        self.starts, self.counts = w.windows(texts.first, size)
        self.least = _sliding(self.grams, self.reach, np.minimum, int(LARGEST))[self.starts]

    def anchors(self) -> np.ndarray:
        """Marks the n-grams that are the smallest of at least one window."""
        least = np.zeros(len(self.grams), np.uint64)
        least[self.starts] = self.least
        highest = _sliding(least[::-1], self.reach, np.maximum, 0)[::-1]
        return (highest == self.grams) & (highest > 0)

    def paths(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of the first words of some windows and of all their words."""
        at = self.starts[which]
        ends = [at + min(PREFIX_WORDS, self.size), at + self.size]
        short, full = (w.span_hashes(self.hashes, at, e, w.WORD_BASE) for e in ends)
        return (short >> np.uint64(32)).astype(np.int64), full.view(np.int64)


def digests(texts: w.Texts, keep: np.ndarray) -> list[str]:
    """SHA-256 of each text's kept words joined by single spaces."""
    starts, lengths = texts.starts[keep], (texts.ends - texts.starts)[keep] + 1
    ends = np.cumsum(lengths)
    data = np.append(texts.data, np.uint8(32))[w.runs(starts, lengths)]
    data[ends - 1] = 32
    kept = np.concatenate([[0], np.cumsum(keep)])[texts.first]
    place = np.concatenate([[0], ends])[kept]
    return [hashlib.sha256(data[a: max(a, b - 1)]).hexdigest() for a, b in zip(place[:-1], place[1:])]


def _find_anchors(rows: DataFrame, size: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, "text"):
            texts = w.Texts(batch.column("text"))
            found = Windows(texts, size)
            marked = found.anchors()
            yield pa.RecordBatch.from_pydict({
                **{k: batch.column(k) for k in (*KEY, "row_key")},
                "anchors": w.lists(found.grams[marked].view(np.int64), w.row_sums(marked, texts.first))})

    return rows.select(*KEY, "row_key", "text").mapInArrow(w.lean(find), "k1 long, k2 long, row_key long, anchors array<long>")


def _list_suffixes(rows: DataFrame, size: int) -> DataFrame:
    """Per row its digest, and the suffixes that may share a deep node; text stays only where they may matter to it."""

    def list_them(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, "text"):
            texts = w.Texts(batch.column("text"))
            found = Windows(texts, size)
            shared = batch.column("anchors")
            values = shared.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            salt = w.mix(np.arange(1, batch.num_rows + 1, dtype=np.uint64))
            known = np.sort(values ^ np.repeat(salt, shared.value_lengths().fill_null(0).to_numpy()))
            keys = found.least ^ np.repeat(salt, found.counts)
            maybe = np.zeros(len(keys), bool)
            if len(known):
                maybe = known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys
            counts = w.row_sums(maybe, np.concatenate([[0], np.cumsum(found.counts)]))
            copied = batch.column("copies").to_numpy() > 1
            whole = copied & (texts.n_words >= size)
            prefix, node = found.paths(maybe)
            starts = found.starts[maybe] - np.repeat(texts.first[:-1], counts)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), **{k: batch.column(k) for k in KEY},
                "n_words": texts.n_words, "n_removed": np.where(whole, texts.n_words, 0),
                "kept_sha256": digests(texts, np.repeat(~whole, texts.n_words)),
                "text": _only(batch.column("text"), (counts > 0) & ~copied),
                "starts": w.lists(starts.astype(np.int32), counts),
                "prefixes": w.lists(prefix, counts), "nodes": w.lists(node, counts)})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(w.lean(list_them), f"doc_id {kind}, k1 long, k2 long, n_words long, n_removed long, kept_sha256 string, "
                                      "text string, starts array<int>, prefixes array<long>, nodes array<long>")


def _only(values: pa.Array, chosen: np.ndarray) -> pa.Array:
    return values.take(pa.array(np.arange(len(chosen)), mask=~chosen))


def deep_suffixes(suffixes: DataFrame) -> DataFrame:
    """Suffixes (k1, k2, start) that share a node, from rows that also have its prefix and path (node)."""
    order = ["prefix", "node", "k1", "k2", "start"]
    columns = [*KEY, "start", "prefix", "node"]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of shared nodes, and the first and last row, whose neighbours may be in another task."""
        held: pa.RecordBatch | None = None  # the last row waits for its next neighbour
        before = None

        def emit(rows: pa.RecordBatch, after: tuple | None) -> pa.RecordBatch:
            nonlocal before
            path = np.stack([rows.column("prefix").to_numpy(), rows.column("node").to_numpy()])
            same = np.zeros(rows.num_rows + 1, bool)
            same[1:-1] = (path[:, 1:] == path[:, :-1]).all(axis=0)
            same[0], same[-1] = before == tuple(path[:, 0]), after == tuple(path[:, -1])
            edge = np.zeros(rows.num_rows, bool)
            edge[0] |= before is None
            edge[-1] |= after is None
            before = tuple(path[:, -1])
            shared = same[1:] | same[:-1]
            out = rows.append_column("shared", pa.array(shared)).append_column("edge", pa.array(edge))
            return out.filter(pa.array(shared | edge))

        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                yield emit(held, (batch.column("prefix")[0].as_py(), batch.column("node")[0].as_py()))
            if batch.num_rows > 1:
                last = batch.slice(batch.num_rows - 1)
                yield emit(batch.slice(0, batch.num_rows - 1), (last.column("prefix")[0].as_py(), last.column("node")[0].as_py()))
            held = batch.slice(batch.num_rows - 1)
        if held is not None:
            yield emit(held, None)

    marked = (suffixes.select(*columns).repartitionByRange(*order).sortWithinPartitions("prefix", "node")
              .mapInArrow(mark, "k1 long, k2 long, start int, prefix long, node long, shared boolean, edge boolean"))
    marked = Scratch(suffixes.sparkSession).store(marked)
    edges = marked.where("edge")  # at most two rows from each task
    across = edges.groupBy("prefix", "node").count().where("count > 1").select("prefix", "node")
    return marked.where("shared").select(*KEY, "start").union(
        edges.where("not shared").join(across, ["prefix", "node"]).select(*KEY, "start"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 35) -> DataFrame:
    """Find every word covered by a passage of ``min_words`` words that also starts elsewhere, and drop it.

    Returns per row: doc_id, k1 and k2 (a hash of the text), n_words, n_removed,
    kept_sha256 (of the kept words joined by spaces) and ``spans``: the removed
    stretches as first word and end, null where all or nothing goes.

    All occurrences go, the first one too, and those within one document count.
    Null, empty and shorter texts lose nothing. Equal texts, repeated rows among
    them, lose all words if they have ``min_words``. An empty table gives an
    empty result; columns other than the two named are not read.
    """
    scratch = Scratch(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), body.alias("text"), F.xxhash64(body).alias("k1"),
                       F.xxhash64(F.lit(min_words), body).alias("k2"), F.xxhash64(F.col(doc_id)).alias("row_key"))
    anchored = scratch.store(_find_anchors(rows, min_words))
    copies = anchored.groupBy(*KEY).agg(F.count("*").alias("copies"), F.min("row_key").alias("row_key"))
    single = anchored.join(copies, [*KEY, "row_key"]).select(*KEY, F.explode("anchors").alias("anchor"))
    twice = single.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = single.join(twice, "anchor").groupBy(*KEY).agg(F.collect_set("anchor").alias("anchors"))
    known = scratch.store(copies.join(shared, KEY, "left").withColumnRenamed("row_key", "first_key"))
    scratch.drop(anchored)

    first = F.col("row_key") == F.col("first_key")  # one copy of a text speaks for all
    listed = (rows.join(known, KEY).withColumn("anchors", F.when(first, F.col("anchors")))
              .select("doc_id", "text", *KEY, "copies", "anchors"))
    listed = scratch.store(_list_suffixes(listed, min_words))
    suffixes = (listed.where("size(starts) > 0")
                .select(*KEY, F.explode(F.arrays_zip("starts", "prefixes", "nodes")).alias("s"))
                .select(*KEY, F.col("s.starts").alias("start"), F.col("s.prefixes").alias("prefix"), F.col("s.nodes").alias("node")))
    deep = deep_suffixes(suffixes).groupBy(*KEY).agg(F.collect_list("start").alias("deep"))
    opened = listed.where("text is not null").select("doc_id", *KEY, "text").join(deep, KEY, "left")
    settled = listed.where("text is null").select("doc_id", *KEY, "n_words", "n_removed", "kept_sha256")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, "text"):
            texts = w.Texts(batch.column("text"))
            deep = batch.column("deep")
            counts = deep.value_lengths().fill_null(0).to_numpy()
            starts = deep.flatten().to_numpy(zero_copy_only=False) + np.repeat(texts.first[:-1], counts)
            cover = np.zeros(len(texts.starts) + 1, np.int64)
            np.add.at(cover, starts, 1)
            np.add.at(cover, starts + min_words, -1)
            keep = np.cumsum(cover)[:-1] == 0
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), **{k: batch.column(k) for k in KEY}, "n_words": texts.n_words,
                "n_removed": w.row_sums(~keep, texts.first), "kept_sha256": digests(texts, keep),
                "spans": _spans(~keep, texts.first)})

    kind = docs.schema[doc_id].dataType.simpleString()
    columns = f"doc_id {kind}, k1 long, k2 long, n_words long, n_removed long, kept_sha256 string, spans array<struct<first:int,end:int>>"
    return opened.mapInArrow(w.lean(cut), columns).unionByName(settled, allowMissingColumns=True)


def _spans(gone: np.ndarray, first: np.ndarray) -> pa.Array:
    """Runs of marked words of each text, as first word and end counted from the text's start."""
    edge = np.zeros(len(gone) + 1, bool)
    edge[first] = True
    before, after = np.append(False, gone), np.append(gone, False)
    begins = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    counts = np.diff(np.searchsorted(begins, first))
    base = np.repeat(first[:-1], counts)
    pairs = pa.StructArray.from_arrays([pa.array((x - base).astype(np.int32)) for x in (begins, ends)], ["first", "end"])
    return w.lists(pairs, counts)


def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the given stretches of words; white space before a stretch stays."""
    parts = []
    for batch in w.slices(iter([pa.RecordBatch.from_arrays([texts, spans], ["text", "spans"])]), "text"):
        t, gone = w.Texts(batch.column("text")), batch.column("spans")
        counts = gone.value_lengths().fill_null(0).to_numpy()
        first, end = (gone.flatten().field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("first", "end"))
        row = np.repeat(np.arange(len(counts)), counts)
        begins = np.append(t.starts, len(t.data))
        stops = np.where(end < t.n_words[row], begins[np.minimum(t.first[row] + end, len(t.starts))], t.rows[row + 1])
        cover = np.zeros(len(t.data) + 1, np.int64)
        np.add.at(cover, begins[t.first[row] + first], 1)
        np.add.at(cover, stops, -1)
        keep = np.cumsum(cover)[:-1] == 0
        places = np.concatenate([[0], np.cumsum(keep)])[t.rows].astype(np.int32)
        parts.append(pa.StringArray.from_buffers(len(counts), pa.py_buffer(places), pa.py_buffer(t.data[keep])))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def keep_rest(docs: DataFrame, removed: DataFrame, text: str = "text", min_words: int = 35) -> DataFrame:
    """The documents with what :func:`remove_repeats` leaves of their texts; those that lose every word go."""
    @F.arrow_udf("string")
    def rest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return without_spans(texts, spans)

    body = F.coalesce(F.col(text), F.lit(""))
    verdict = (removed.where("n_removed > 0").dropDuplicates(KEY)
               .select(F.struct(*KEY).alias("_key"), (F.col("n_removed") == F.col("n_words")).alias("_all"), F.col("spans").alias("_spans")))
    key = F.struct(F.xxhash64(body).alias("k1"), F.xxhash64(F.lit(min_words), body).alias("k2"))
    joined = docs.withColumn("_key", key).join(verdict, "_key", "left").where("not coalesce(_all, false)")
    changed = joined.where("_spans is not null").withColumn(text, rest(text, "_spans"))
    return joined.where("_spans is null").select(docs.columns).union(changed.select(docs.columns))
