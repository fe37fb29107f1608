"""The filter audit against counting every order document by document. All texts are made up for the test."""

import collections
import random
from itertools import permutations

from headroom.llm.audit import audit_filters

WORDS = [f"w{i}" for i in range(400)]


def failures(text, smaller):
    words = text.split()
    capitals = sum("A" <= c <= "Z" for c in text)
    tests = len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text), any(c in "#$%&*|" for c in text), smaller
    return {name for name, fails in zip("ABCDE", tests) if fails}


def test_audit_counts_every_order_like_applying_it(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.sample(WORDS, rng.choice([20, 150]))) + rng.choice(["", " " + "CAPITALS " * 60, " a|b"]) for _ in range(25)]
    texts += [texts[0], texts[0], None, "", " ".join(["same"] * 120)]
    rows = [(i, t, rng.choice(["en", None]), "x", i) for i, t in enumerate(texts)]
    rows += [rows[3], (4, "another text with the same id", "en", "x", 0), (None, texts[1], "en", "x", 0)]
    labels = [(i, rng.randrange(2), rng.choice([0, 1, None])) for i in range(0, 20)] + [(0, 1, 1), (0, 0, 0), (None, 1, 1)]
    judged = []
    for i, t, lang, *_ in rows:
        smaller = any((u or "") == (t or "") and j is not None and (i is None or j < i) for j, u, *_ in rows)
        mine = [x for x in labels if i is not None and x[0] == i]
        judged.append((lang or "", failures(t or "", smaller), any(x[1] == 1 for x in mine), any(x[2] == 1 for x in mine)))
    expected, shapley = {}, collections.Counter()
    for part in ("", "en"):
        for order in permutations("ABCDE"):
            left = [x for x in judged if x[0] == part]
            every = list(left)
            for step, f in enumerate(order, 1):
                gone = [x for x in left if f in x[1]]
                left = [x for x in left if f not in x[1]]
                shapley[part, f] += len(gone)
                expected[part, "".join(order), step] = (
                    f, len(left), len(gone), sum(f in x[1] for x in every) - len(gone), sum(x[1] == {f} for x in every),
                    sum(x[2] for x in gone), sum(x[3] for x in gone))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, document string, filter int").repartition(3)
    found = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    columns = "filter", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in columns) for r in found} == expected
    assert all(r["shapley"] == shapley[r["part"], r["filter"]] for r in found) and len(found) == 2 * 120 * 5


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
