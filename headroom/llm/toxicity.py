"""Toxicity scores from how well two zstandard dictionaries compress a text.

One dictionary is made of ordinary text. The other holds the same and, besides,
the words that set toxic documents apart. Windows of one word each are
compressed with both: only wording known from toxic text gets shorter with the
second. How many windows gain how much is turned into a probability by a
logistic model fitted on labelled documents.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.llm import words as w

LEVEL, GRAM = 9, 6
OPENING = bytes(random.Random(1).choices(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=24))
CLOSING = OPENING[::-1][:12]  # zstandard looks for no match in the last bytes of its input
NOT_LETTERS = re.compile(rb"[^a-z\x80-\xff]+")
GAINS = 8
MEMO_WORDS = 500_000


def distinct_words(text: str) -> set[bytes]:
    return set(NOT_LETTERS.sub(b" ", text.lower().encode()).split())


def grams(word: bytes) -> set[bytes]:
    padded = b" " + word + b" "
    return {padded[i: i + GRAM] for i in range(max(1, len(padded) - GRAM + 1))}


def typical_grams(toxic: list[set[bytes]], ordinary: list[set[bytes]]) -> set[bytes]:
    """Byte n-grams found in far more toxic than ordinary documents."""
    t, o = (Counter(g for doc in docs for g in set().union(*map(grams, doc))) for docs in (toxic, ordinary))
    chosen = set()
    for gram, n in t.items():
        a, b = n / len(toxic), o[gram] / len(ordinary)
        p = (n + o[gram]) / (len(toxic) + len(ordinary))
        deviation = (p * (1 - p) * (1 / len(toxic) + 1 / len(ordinary))) ** 0.5
        if n >= 3 and a - b > 4.5 * deviation and a > 6 * (o[gram] + 0.5) / len(ordinary):
            chosen.add(gram)
    return chosen


def content(words: Counter, size: float = float("inf")) -> bytes:
    """The most frequent words, all unless ``size`` bytes are too few, the commonest last, where matches cost least."""
    taken, total = [], 0
    for word, _ in sorted(words.items(), key=lambda x: (-x[1], x[0])):
        total += len(word) + 1
        if total > size:
            break
        taken.append(word)
    return b" ".join([b"", *taken[::-1], b""])


@dataclass
class Model:
    """Both dictionaries and the weights of the gains."""

    ordinary: bytes = b""
    toxic: bytes = b""
    weights: np.ndarray = field(default_factory=lambda: np.zeros(2 * GAINS + 1))
    _memo: dict[bytes, int] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {"ordinary": self.ordinary, "toxic": self.toxic, "weights": self.weights, "_memo": {}}

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for data in (self.ordinary, self.toxic + self.ordinary):
            known = zstandard.ZstdCompressionDict(data + OPENING, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=known, write_checksum=False, write_content_size=False, write_dict_id=False))
        return made

    def features(self, docs: list[set[bytes]]) -> np.ndarray:
        """Per document, how many words gain 1, 2, ... bytes, those matched whole apart from others."""
        plain, toxic = self._compressors()
        match = len(toxic.compress(OPENING + CLOSING)) + 4
        if len(self._memo) > MEMO_WORDS:
            self._memo.clear()
        rows = np.zeros((len(docs), 2 * GAINS))
        for row, doc in zip(rows, docs):
            for word in doc:
                place = self._memo.get(word)
                if place is None:
                    window = OPENING + b" " + word + b" " + CLOSING
                    short = len(toxic.compress(window))
                    gain = min(GAINS, len(plain.compress(window)) - short)
                    place = self._memo[word] = gain - 1 + GAINS * (short <= match) if gain > 0 else -1
                if place >= 0:
                    row[place] += 1
        return np.log1p(rows)

    def score(self, docs: list[set[bytes]]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(docs) @ self.weights[:-1] + self.weights[-1], -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray, importance: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights and intercept of a ridge-penalised logistic regression, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (importance * (y - p)) - ridge @ weights
        weights += np.linalg.solve((x * (importance * p * (1 - p))[:, None]).T @ x + ridge, slope)
    return weights


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
        max_per_class: int = 3000) -> Model:
    """Fit on the texts of at most ``max_per_class`` labels of each kind, chosen by a hash of their id."""
    marks = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).alias("y"))
    sizes = {r["y"]: r["count"] for r in marks.groupBy("y").count().collect()}
    sides = []
    for y in (1, 0):
        sample = marks.where(F.col("y") == y).orderBy(F.xxhash64("_id")).limit(max_per_class)
        found = docs.select(doc_id, text).join(F.broadcast(sample), F.col(doc_id) == F.col("_id")).where(F.col(text).isNotNull())
        sides.append([distinct_words(r[0]) for r in found.select(text).toLocalIterator()])
    if not all(sides):  # nothing to tell apart
        model = Model()
        model.weights[-1] = 4.0 if sides[0] else -4.0
        return model
    toxic, ordinary = sides
    strong = typical_grams(toxic, ordinary)
    common = Counter(x for doc in ordinary for x in doc if not grams(x) & strong)
    telling = Counter(x for doc in toxic for x in doc if grams(x) & strong)
    model = Model(content(common, 4096), content(telling))
    y = np.repeat([1.0, 0.0], [len(toxic), len(ordinary)])
    importance = np.where(y == 1, sizes[1] / len(toxic), sizes[0] / len(ordinary))
    model.weights = logistic(model.features(toxic + ordinary), y, importance / importance.mean())
    return model


def score_toxicity(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Probability that each whole document is toxic: (doc_id, score).

    Null and empty texts get the score of a text without any toxic wording.
    Repeated rows get equal scores; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, "text"):
            found = [distinct_words(x or "") for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": shared.value.score(found)})

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(score, f"doc_id {kind}, score double")
