"""Language identification on invented languages and on held-out documents."""

import collections
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from headroom.llm.language import BUCKETS, Grams, fit_languages, identify_languages
from headroom.llm.queries import language_ids

SCHEMA = "doc_id long, text string, lang string, score int, _kept string"


def test_grams_are_those_of_every_word_in_turn():
    """Sums over the distinct words equal sums over all words; null and empty texts have none."""
    texts = [None, "", "Aa b", "b, b!", "éa", "1 2"]
    grams = Grams(pa.array(texts))
    sizes = [sum(3 * len(word) + 3 for word in text.split()) for text in ("", "", "aa b", "b b", "éa", "")]
    assert grams.total(np.ones(BUCKETS)).tolist() == sizes
    values = np.random.default_rng(0).random(BUCKETS)
    assert grams.total(values)[3] == pytest.approx(2 * Grams(pa.array(["B"])).total(values)[0])
    assert grams.count(np.array([False, False, True, True, False, False])).sum() == sizes[2] + sizes[3]


def test_texts_get_the_language_whose_syllables_they_use(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ba", "ko"], "bb": ["шо", "ту"], "cc": ["中国", "人"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[x], k=3)) for _ in range(20)), x, 1, "x") for i, x in enumerate(sorted(syllables) * 8)]
    odd = [(100, None, "aa", 1, "x"), (101, "", None, 1, "x"), (102, "12 %% 。", "bb", 1, "x"), (103, "KOBA", None, 1, "x"), (None, "шоту", None, 1, "x"),
           (104, "ba " * 500_000, None, 1, "x")]
    docs = spark.createDataFrame(rows + odd + odd[3:4], SCHEMA)
    found = [(r["doc_id"], r["lang_pred"]) for r in identify_languages(docs, fit_languages(docs)).where("score between 0 and 1").collect()]
    expected = [(r[0], r[2]) for r in rows] + [(100, "und"), (101, "und"), (102, "und"), (103, "aa"), (103, "aa"), (None, "bb"), (104, "aa")]
    assert collections.Counter(found) == collections.Counter(expected)


def test_without_labels_every_language_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some text", None, 1, "x")], SCHEMA)
    model = fit_languages(docs)
    assert [tuple(r) for r in identify_languages(docs, model).collect()] == [(1, "und", 0.0)]
    assert identify_languages(docs.limit(0), model).count() == 0


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = language_ids(spark, folder).where("held_out").join(langs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.98
