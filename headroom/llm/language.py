"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, and everything but letters and their marks becomes a space.
Spark counts the n-grams of each language over all labelled texts; the table of
log-probabilities has one row per language and one column per hash value, so it
stays small however large the corpus is, and goes to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.llm import words as w
from headroom.llm.storage import Scratch

UNKNOWN = "und"
SIZES = (1, 2, 3)  # characters of an n-gram
BUCKETS = 1 << 16
SMOOTHING = 0.5
SLICE_BYTES = 1 << 22  # more words repeat in larger slices
# Bounds the table that is sent to executors: 4 bytes a bucket, 256 MB in all.
MOST_LANGUAGES = 1024


@dataclass(frozen=True)
class LanguageModel:
    """Languages in code point order with their log-probabilities: of each, and of each hash value in each."""

    languages: list[str]
    priors: np.ndarray
    grams: np.ndarray


def has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(zero_copy_only=False)


class Grams:
    """Hashed n-grams of the distinct words of a slice of texts, and where those words stand.

    Text ``i`` has the distinct words ``words[first[i]:first[i + 1]]``; for each size of
    n-gram, ``hashed`` holds the hash values of all words in turn and where each
    word's begin. A space on either side of a word is part of its n-grams.
    """

    def __init__(self, texts: pa.Array):
        clean = pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")), r"[^\pL\pM]+", " ")
        t = w.Texts(clean)
        self.first = t.first
        _, at, self.words = np.unique(t.word_hashes(), return_index=True, return_inverse=True)
        lengths = t.ends[at] - t.starts[at]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        data = t.data[w.runs(t.starts[at], lengths)]
        distinct = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        ends = np.concatenate([[0], np.cumsum(pc.utf8_length(distinct).to_numpy() + 2)])
        letters = np.frombuffer("".join(f" {word} " for word in distinct.to_pylist()).encode("utf-32-le"), "<u4").astype(np.uint64)
        self.hashed = []
        for size in SIZES:
            starts, counts = w.windows(ends, size)
            gram = np.full(len(starts), size, np.uint64)
            for place in range(size):
                gram = gram * np.uint64(w.BASE) + letters[starts + place]
            places = (w.mix(gram) % np.uint64(BUCKETS)).astype(np.int64)
            self.hashed.append((places, np.concatenate([[0], np.cumsum(counts)])))

    def count(self, texts: np.ndarray) -> np.ndarray:
        """How often each hash value occurs in the marked texts."""
        inside = np.repeat(texts, np.diff(self.first))
        times = np.bincount(self.words[inside], minlength=len(self.hashed[0][1]) - 1)
        return sum(np.bincount(grams, np.repeat(times, np.diff(ends)), BUCKETS) for grams, ends in self.hashed).astype(np.int64)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text's n-grams of a value for each hash value."""
        by_word = sum(w.row_sums(values[grams], ends) for grams, ends in self.hashed)
        return w.row_sums(by_word[self.words], self.first)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of each language in the texts of one task."""
    totals: dict[str, np.ndarray] = {}
    for batch in w.slices(batches, "text", SLICE_BYTES):
        coded = batch.column("lang").dictionary_encode()
        names, which = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        grams = Grams(batch.column("text"))
        for k, name in enumerate(names):
            totals[name] = totals.get(name, 0) + grams.count(which == k)
    for name, total in totals.items():
        grams = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(grams), pa.string()), pa.array(grams.astype(np.int32)), pa.array(total[grams])], ["lang", "gram", "n"])


def fit_languages(documents: DataFrame) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of all given documents; rows without either are left out.

    Repeated rows count again. The driver receives one number for each language and
    hash value that occurs. More than ``MOST_LANGUAGES`` names are an error, as the
    table would outgrow its bound.
    """
    scratch = Scratch(documents.sparkSession)
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).limit(MOST_LANGUAGES + 1).collect()}
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"More than {MOST_LANGUAGES} languages; clean the labels first")
    languages = sorted(sizes)
    counts = labelled.mapInArrow(_count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = scratch.store(counts).toArrow()
    grams = np.full((len(languages), BUCKETS), SMOOTHING)
    if len(languages):
        place = pc.index_in(table["lang"], pa.array(languages)).to_numpy()
        grams[place, table["gram"].to_numpy()] += table["n"].to_numpy()
    priors = np.log([sizes[x] / sum(sizes.values()) for x in languages])
    return LanguageModel(languages, priors, np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32))


def best_languages(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Place of the likeliest language of each text and its probability."""
    grams = Grams(texts)
    logs = np.stack([grams.total(table) for table in model.grams]) + model.priors[:, None]
    best = logs.argmax(axis=0)
    return best, 1 / np.exp(logs - logs.max(axis=0)).sum(axis=0)


def identify_languages(documents: DataFrame, model: LanguageModel, keep: list[str | Column] = ("doc_id",)) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to the ``keep`` columns of every document.

    A text that is null or has no letter gets ``und`` with score 0, and so does every
    text when the model knows no language. Ties go to the first language in code point order.
    """
    Scratch(documents.sparkSession)  # bounds the size of Arrow batches
    rows = documents.select(F.struct(*keep).alias("_kept"), F.col("text").alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = documents.sparkSession.createDataFrame([], rows.drop("text").schema.add("lang_pred", "string").add("score", "double")).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in w.slices(batches, "text", SLICE_BYTES):
            best, scores = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
            if model.languages:
                best, scores = best_languages(model, batch.column("text"))
                known = has_letter(batch.column("text"))
                best, scores = np.where(known, best, -1), np.where(known, scores, 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_kept"), pa.array(names[best], pa.string()), pa.array(scores)], ["_kept", "lang_pred", "score"])

    return rows.mapInArrow(score, schema).select("_kept.*", "lang_pred", "score")
