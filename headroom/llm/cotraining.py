"""Quality scores from two classifiers that teach each other.

One classifier sees only the wording of a document, the other only what is known
about it: source, language, length and layout. In each round both label a pool of
unlabelled documents, and each hands its most confident labels to the other. The
two views are then calibrated on labelled documents and combined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.llm import words as w
from headroom.llm.perplexity import surface_stats
from headroom.llm.toxicity import logistic

HASHED = 24  # columns for the values of source and language

# Classes: white space 0, letters 1-26, capitals 27, digits 28, punctuation 29, symbols 30, bytes beyond ASCII 31.
CLASSES = 32
CLASS = np.full(256, 30, np.int32)
CLASS[w.IS_SPACE] = 0
CLASS[ord("a"):ord("z") + 1] = np.arange(1, 27)
CLASS[ord("A"):ord("Z") + 1] = 27
CLASS[ord("0"):ord("9") + 1] = 28
CLASS[[ord(c) for c in ".,;:'\"?-()"]] = 29
CLASS[128:] = 31


def content_view(texts: w.Texts) -> np.ndarray:
    """Shares of character classes, of classes that end words, and of repeated words and lines."""
    n = len(texts.rows) - 1
    row = np.repeat(np.arange(n), np.diff(texts.rows))
    classes = np.bincount(row * CLASSES + CLASS[texts.data], minlength=n * CLASSES).reshape(n, CLASSES)
    last = CLASS[texts.data[texts.ends - 1]] if len(texts.ends) else np.zeros(0, np.int64)
    endings = np.bincount(texts.row_of_words() * CLASSES + last, minlength=n * CLASSES).reshape(n, CLASSES)
    stats = surface_stats(texts)
    n_words = np.maximum(texts.n_words, 1)
    return np.column_stack([
        np.sqrt(classes / np.maximum(np.diff(texts.rows), 1)[:, None]), np.sqrt(endings / n_words[:, None]),
        stats["n_repeat_words"] / n_words, stats["n_symbols"] / n_words])


def metadata_view(texts: w.Texts, source: list, lang: list) -> np.ndarray:
    """Length and layout of a text and hashed indicators of its source and language."""
    size, n_lines = np.diff(texts.rows), w.row_sums(texts.data == 10, texts.rows) + 1
    named = np.zeros((len(size), HASHED))
    for column, values in enumerate((source, lang)):
        names = pa.array([f"{column}{v}" for v in values])
        places = w.span_hashes(w.BYTE_VALUES[(t := w.Texts(names)).data], t.rows[:-1], t.rows[1:], w.BASE) % np.uint64(HASHED)
        named[np.arange(len(size)), places.astype(np.int64)] = 1
    spread = [np.log1p(size), np.log1p(n_lines), np.log1p(size / n_lines), np.log1p(texts.n_words / n_lines),
              size / np.maximum(texts.n_words, 1) / 10]
    return np.column_stack([*spread, *(x * x / 10 for x in spread), named])


def describe(docs: DataFrame, doc_id: str, text: str, source: str, lang: str, *others: str) -> DataFrame:
    """Both views of every document as arrays, next to the columns ``others``."""

    def views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, "text"):
            texts = w.Texts(batch.column("text"))
            content = content_view(texts)
            known = metadata_view(texts, batch.column("source").to_pylist(), batch.column("lang").to_pylist())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), **{k: batch.column(k) for k in others},
                **{k: w.lists(v.astype(np.float32).ravel(), np.full(len(v), v.shape[1])) for k, v in (("content", content), ("known", known))}})

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(source).cast("string").alias("source"),
                       F.col(lang).cast("string").alias("lang"), *others)
    kinds = "".join(f", {k} {rows.schema[k].dataType.simpleString()}" for k in others)
    kind = docs.schema[doc_id].dataType.simpleString()
    return rows.mapInArrow(views, f"doc_id {kind}{kinds}, content array<float>, known array<float>")


def _margin(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(x @ weights[:-1] + weights[-1], -30, 30)


@dataclass
class CoTrained:
    """Weights of both views and of their calibrated combination."""

    content: np.ndarray
    known: np.ndarray
    combined: np.ndarray

    def score(self, content: np.ndarray, known: np.ndarray) -> np.ndarray:
        both = np.column_stack([_margin(content, self.content), _margin(known, self.known)])
        return 1 / (1 + np.exp(-_margin(both, self.combined)))


def co_train(views: list[np.ndarray], y: np.ndarray, pool: list[np.ndarray], rounds: int = 5, share: float = 0.1) -> CoTrained:
    """Train on labelled views; in each round a view labels ``share`` of the pool for the other.

    Every fourth labelled document is kept apart for the calibration. Confident
    labels are taken in the proportion of the classes, so none crowds out the other.
    """
    apart = np.arange(len(y)) % 4 == 3
    train = [[v[~apart]] for v in views]
    labels = [[y[~apart]], [y[~apart]]]
    free = np.ones(len(pool[0]), bool)

    def fit(k: int) -> np.ndarray:
        known = np.concatenate(labels[k])
        return logistic(np.concatenate(train[k]), known, np.ones(len(known)))

    weights = [fit(0), fit(1)]
    for _ in range(rounds):
        taken = int(share * len(free) / 2)
        for k in (0, 1):
            left = np.flatnonzero(free)
            if not taken or len(left) < 2 * taken:
                break
            order = left[np.argsort(_margin(pool[k][left], weights[k]), kind="stable")]
            good = round(taken * y.mean())
            for chosen, label in ((order[len(order) - good:], 1.0), (order[: taken - good], 0.0)):
                train[1 - k].append(pool[1 - k][chosen])
                labels[1 - k].append(np.full(len(chosen), label))
                free[chosen] = False
        weights = [fit(0), fit(1)]
    margins = np.column_stack([_margin(v[apart], wt) for v, wt in zip(views, weights)])
    return CoTrained(*weights, logistic(margins, y[apart], np.ones(apart.sum())))


def score_quality(docs: DataFrame, labels: DataFrame, learn_from, label: str = "quality", max_sample: int = 8000,
                  doc_id: str = "doc_id", text: str = "text", source: str = "source", lang: str = "lang") -> DataFrame:
    """Probability that each whole document is of good quality: (doc_id, score).

    ``labels`` has the id and a label of 0 or 1; only documents that meet the
    condition ``learn_from`` teach. Up to ``max_sample`` labelled and as many
    unlabelled documents are used, chosen by a hash of their id.

    Null texts count as empty; a null source or language is a value of its own;
    repeated rows get equal scores. Without labels of both kinds every score is the
    share of good labels, 0.5 if there are none. An empty table gives an empty result.
    """
    marks = labels.groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).cast("int").alias("y"))
    ids = docs.where(learn_from).select(F.col(doc_id).alias("_own")).where("_own is not null").distinct()
    ids = ids.join(marks, F.col("_own") == F.col("_id"), "left").select("_own", "y")
    sides = []
    for known in (F.col("y").isin(0, 1), F.col("y").isNull()):
        few = docs.select(*{doc_id, text, source, lang}).join(F.broadcast(ids.where(known).orderBy(F.xxhash64("_own")).limit(max_sample)),
                                                                   F.col(doc_id) == F.col("_own"))
        table = describe(few, doc_id, text, source, lang, "y").toArrow()
        sides.append(([_matrix(table.column(k)) for k in ("content", "known")], table.column("y").to_numpy()))
    (views, y), (pool, _) = sides
    model = co_train(views, y.astype(float), pool) if len(set(y)) == 2 and min(np.bincount(y.astype(int))) >= 4 else None
    constant = float(y.mean()) if len(y) else 0.5

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, "text"):
            texts = w.Texts(batch.column("text"))
            found = np.full(batch.num_rows, constant) if model is None else model.score(
                content_view(texts), metadata_view(texts, batch.column("source").to_pylist(), batch.column("lang").to_pylist()))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": found})

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(source).cast("string").alias("source"),
                       F.col(lang).cast("string").alias("lang"))
    return rows.mapInArrow(score, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, score double")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy().astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))
