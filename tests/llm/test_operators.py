"""Document operators on small tables built here, against direct computations. All texts are made up for the tests."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from headroom.llm import attribution, cotraining, mixing, neardup, packing, perplexity, substrings, tokenfiles, tokens, toxicity, vectors
from headroom.llm.queries import held_out, perplexity_rules
from headroom.llm.storage import Scratch
from headroom.llm.tokens import tokenizer_path
from headroom.llm.words import lean

SCHEMA = "doc_id long, text string, lang string, source string, row_key string, anchors int, node int, length int"
WORD = re.compile("[^\x20\x09-\x0d]+")


def sentence(rng, n):
    return " ".join("".join(rng.choices(["ba", "ko", "ri", "tu", "né", "Sa"], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Ordinary texts, copies, near copies, shared passages, and odd rows: null, empty, blank, very long, repeated."""
    rng = random.Random(3)
    texts = [sentence(rng, rng.randint(1, 300)) for _ in range(60)]
    passage, base = sentence(rng, 50), sentence(rng, 120)
    texts += [f"{sentence(rng, 20)}\n{passage}  {sentence(rng, 10)}" for _ in range(4)] + [texts[7]] * 5
    for _ in range(12):
        changed = base.split()
        for place in rng.sample(range(len(changed)), rng.randint(0, 6)):
            changed[place] = "ando"
        texts.append(" ".join(changed))
    texts += [None, "", " \n\t ", "one", "A b\x0bC", "ha " * 400, sentence(rng, 30_000), "<|endoftext|> x  y　z"]
    out = [(i, t, rng.choice(["en", None, "fr"]), rng.choice(["a", "b", None]), "x", 1, 2, 3) for i, t in enumerate(texts)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


OPERATORS = {
    "perplexity": perplexity.quality_rules,
    "near_duplicates": neardup.near_duplicates,
    "repeats": substrings.remove_repeats,
    "mix": lambda d: mixing.words_taken(*mixing.mix_sources(d)),
    "pack": lambda d: packing.pack_documents(d, tokenizer_path("byte_bpe_50k.json")),
    "files": lambda d: tokenfiles.read_token_files(tokenfiles.write_token_files(d, tokenizer_path("word_bpe_49k.json"))),
    "sections": lambda d: attribution.attribute_tokens(d, tokenizer_path("byte_bpe_50k.json")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_repeated_or_null_ids(spark, rows, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0
    odd = [rows[3], rows[3], (None, *rows[4][1:]), (None, None, None, None, None, None, None, None)]
    assert OPERATORS[name](spark.createDataFrame(odd, SCHEMA)).count() >= len(odd)


def test_near_duplicates_match_comparing_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = neardup.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_one_document_of_each_near_duplicate_group_stays_whatever_the_ids(spark):
    rng = random.Random(8)
    base, other, third = (sentence(rng, 100) for _ in range(3))
    rows = [(None, base), (None, base + " ando"), (None, base + " ko ri"), (1, other), (1, third), (2, third + " ando")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()}
    assert len(kept) == 3 and {(1, other), (1, third)} < kept


def test_texts_just_below_the_threshold_are_not_candidates(spark):
    """Copies that each change five words of one text: 71% alike, too close to 75% for a sketch of samples."""
    rng = random.Random(5)
    words, rows = sentence(rng, 154).split(), []
    for i in range(20):
        copy = [f"x{i}y{k}" if k % 30 == 15 else word for k, word in enumerate(words)]
        rows.append((bytes([i]), " ".join(copy)))
    rows.append((bytes([20]), rows[0][1] + " ando"))
    sets = neardup.full_sets(spark.createDataFrame(rows, "set_key binary, text string"), 5)
    members = sets.select("set_key", F.size("shingles").alias("n_shingles"), F.col("set_key").alias("component"), "sketch", "parity",
                          F.lit(bytes(8)).alias("buckets"), F.lit(0).cast("long").alias("band"), F.lit(len(rows)).alias("n"))
    pairs = neardup.pairs_between(members, len(rows), 75).collect()
    assert [(bytes(a), bytes(b)) for a, b in pairs] == [(bytes([0]), bytes([20]))]


def test_sketches_miss_no_more_links_than_bands():
    """Exact chances for two sets of similarity 0.75 and ideal hashes."""
    size, limit = neardup.SKETCH_BITS, neardup.most_ones(neardup.LEAST_ESTIMATE)
    ones, missed = np.arange(size + 1), 0.0
    chance = (ones == 0).astype(float)  # of each number of ones, after the throws of so many differing samples
    for differ in range(neardup.SAMPLES + 1):
        ways = math.comb(neardup.SAMPLES, differ) * 3 ** (neardup.SAMPLES - differ) / 4**neardup.SAMPLES
        missed += ways * chance[limit + 1:].sum()
        for _ in range(2):
            up, down = chance * (1 - ones / size), chance * ones / size
            chance = np.append(0, up[:-1]) + np.append(down[1:], 0)
    assert missed <= (1 - 0.75**neardup.BAND_ROWS) ** neardup.BANDS


def test_sketches_are_compared_once_for_filter_and_result(spark):
    pair = spark.createDataFrame([(bytes(8), bytes([3] * 8))], "a binary, b binary")
    near = pair.withColumn("ones", neardup._ones("a", "b")).where("ones <= 16").groupBy("a").agg(F.min("ones").alias("ones"))
    assert near._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert near.first()["ones"] == 16


def test_workers_give_memory_back_after_their_last_batch():
    kept = []

    def work(batches):
        for batch in batches:
            parts = [np.ones(10_000) for _ in range(2_000)]
            kept.append(np.ones(10_000))  # lies above the others, so the allocator does not shrink its heap by itself
            yield len(parts)

    def resident():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    before = resident()
    assert list(lean(work)(iter([None]))) == [2_000]
    assert resident() - before < 50_000_000


def test_repeated_passages_match_counting_every_window(docs, rows):
    words = {i: WORD.findall(text or "") for i, text, *_ in rows}
    seen = collections.Counter(tuple(x[k: k + 35]) for x in words.values() for k in range(len(x) - 34))
    expected = {}
    for i, x in words.items():
        gone = {k + j for k in range(len(x) - 34) if seen[tuple(x[k: k + 35])] > 1 for j in range(35)}
        rest = " ".join(v for k, v in enumerate(x) if k not in gone)
        expected[i] = len(x), len(gone), hashlib.sha256(rest.encode()).hexdigest()
    removed = substrings.remove_repeats(docs)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in removed.collect()} == expected
    for r in substrings.keep_rest(docs, removed).collect():
        assert hashlib.sha256(" ".join(WORD.findall(r["text"] or "")).encode()).hexdigest() == expected[r["doc_id"]][2]


def test_pieces_fill_sequences_without_gaps_and_hold_the_documents_ids(docs, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json")).toPandas()
    for i, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        mine = pieces[pieces.doc_id == i].sort_values("piece")
        assert mine.length.sum() == len(ids) and (mine.length[1:] == 2048).all()
        assert [zlib.crc32(ids[a: a + n]) for a, n in zip(mine.start, mine.length)] == mine.ids_crc32.tolist()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048
    assert pieces.sequence_id.nunique() <= -(-pieces.length.sum() // 2048) + 1


def test_short_pieces_fill_sequences_too():
    """Five to ten pieces make a sequence here, so pairs and triples alone cannot fill one."""
    counts = np.zeros(2049, np.int64)
    counts[200:401] = 100
    used, size = np.zeros_like(counts), 0
    for pattern, times in packing.complete_bins(counts, 2048):
        assert sum(pattern) <= 2048
        np.add.at(used, list(pattern), times)
        size += times
    assert (used == counts).all() and size * 2048 <= 1.005 * (counts * np.arange(2049)).sum()


def test_pieces_that_share_a_hash_still_get_their_own_ids(monkeypatch):
    import pyarrow as pa

    texts = ["one two three, four", None, "two five"]
    path = tokenizer_path("byte_bpe_50k.json")
    expected = [i for t in texts for i in Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids]
    assert tokens.Encoder(path).encode(pa.array(texts))[0].tolist() == expected
    monkeypatch.setattr(tokens, "hash", lambda piece: 7, raising=False)
    ids, starts = tokens.Encoder(path).encode(pa.array(texts))
    assert ids.tolist() == expected and starts[1] == starts[2]


def test_token_files_give_back_every_document_in_order(docs, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    index = tokenfiles.write_token_files(docs, tokenizer_path("word_bpe_49k.json"), sequence_length=64)
    found, start = {r["doc_id"]: r for r in tokenfiles.read_token_files(index).collect()}, 0
    for i, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    ids, mask = tokenfiles.TokenFile(index.first()["file"]).sequence(0)
    assert len(ids) == len(mask) == 64 and mask[0]


def test_mix_meets_the_targets_and_repeats_nothing_too_often(docs):
    taken = mixing.words_taken(*mixing.mix_sources(docs, block_words=16)).toPandas()
    assert (taken.taken <= 2 * taken["size"]).all()
    for target, group in taken.groupby("target"):
        assert abs(group.taken.sum() - target) <= 1
    assert mixing.source_targets([("b", 100), ("a", 10), (None, 100)], (5, 2, 1), 1.5, 2.0) == pytest.approx([590 / 3, 20, 295 / 3], rel=0.02)


def test_documents_in_slot_order_are_mixed_from_the_start(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, 16), "abc"[i % 3]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.words_taken(*mixing.mix_sources(docs, weights=(3, 2, 1), share=0.5, block_words=16)).toPandas()
    order = taken.dropna(subset="first_slot").sort_values("first_slot").doc_id % 3
    for n in range(60, len(order), 60):
        assert np.abs(np.bincount(order[:n], minlength=3) / n - np.array([3, 2, 1]) / 6).max() < 0.05


def test_pipeline_keeps_columns_whose_names_it_uses_itself(spark, scratch_dir):
    rng = random.Random(10)
    texts = [sentence(rng, 150) for _ in range(40)]
    rows = [(i, t, "en", "ab"[i % 2], len(t), i, f"c{i}", -i, 0.5 * i) for i, t in enumerate([*texts, texts[0] + " ando", "too short", None]) if t]
    columns = "doc_id long, text string, lang string, source string, n_chars long, row_key long, copy string, copies int, y double"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = Scratch(spark).store(stage(spark, docs, scratch_dir))
        found = docs.collect()
        assert docs.columns == [c.split()[0] for c in columns.split(", ")], name
        assert all((r["row_key"], r["copy"], r["copies"], r["y"]) == (i, f"c{i}", -i, 0.5 * i) for r in found for i in [r["doc_id"]]), name
    assert {r["doc_id"] for r in found} == set(range(40))
    pieces = corpus_pipeline.run(spark, scratch_dir)
    assert {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()} == set(range(40))


def test_language_model_is_a_distribution(spark):
    rng = random.Random(4)
    rows = [("en", "".join(rng.choices("ab я", [4, 3, 3, 2], k=4000))) for _ in range(3)]
    counts = perplexity.count_grams(spark.createDataFrame(rows, "lang string, text string"))
    sums = collections.Counter()
    for row in perplexity.kneser_ney(counts, Scratch(spark)).collect():
        sums[(row["gram"] % 2**64) >> 16] += np.exp(row["log_p"])
    assert len(sums) == 4**3 and np.allclose(list(sums.values()), 1)


def test_scrambled_text_is_rejected_in_any_alphabet(spark):
    """Texts of real letters in the wrong order, made up for the test."""
    rng = random.Random(5)
    syllables = {"ru": ["ба", "ко", "ри", "ту", "не", "шо"], "el": ["βα", "κο", "ρι", "τυ", "νε", "σο"], "zh": ["中国", "人民", "大学", "经济", "发展", "问题"]}
    rows = []
    for lang, parts in syllables.items():
        texts = [" ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(200)) for _ in range(40)]
        letters = [c for c in texts[0] if c != " "]
        rng.shuffle(letters)
        scrambled = "".join(c if c == " " else letters.pop() for c in texts[0])
        rows += [(f"{lang}{i}", text, lang) for i, text in enumerate([*texts, scrambled])]
    docs = spark.createDataFrame(rows, "doc_id string, text string, lang string")
    judged = perplexity.quality_rules(docs, docs.where("doc_id not like '%40'"))
    assert {r["doc_id"] for r in judged.where("not kept").collect()} == {"ru40", "el40", "zh40"}


def test_every_language_is_judged_by_its_own_band(spark):
    """Seventy invented languages of the same size, each with letters of its own."""
    rng = random.Random(6)
    rows = [(f"{k}-{i}", " ".join("".join(chr(0x4E00 + 20 * k + rng.randrange(20)) for _ in range(3)) for _ in range(60 + k)), f"l{k}")
            for k in range(70) for i in range(3)]
    judged = perplexity.quality_rules(spark.createDataFrame(rows, "doc_id string, text string, lang string")).collect()
    bands = collections.defaultdict(set)
    for r in judged:
        bands[r["doc_id"].split("-")[0]].add((r["lowest"], r["highest"]))
    assert all(len(x) == 1 for x in bands.values()) and len(set.union(*bands.values())) == 70
    assert all(r["kept"] for r in judged)


def test_perplexity_band_tells_held_out_documents_apart(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where(held_out())
    judged = perplexity_rules(spark, f"{data_root}/sf0.1").where("not base_failed").join(labels, "doc_id")
    kept = {r["quality"]: r["share"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[0] < 0.02 and kept[1] > 0.99


def test_vectors_link_as_comparing_all_pairs_does(spark):
    rng = np.random.default_rng(1)
    v = rng.normal(size=(300, 16))
    v[100:200] = v[:10].repeat(10, axis=0) + rng.normal(size=(100, 16)) * 0.2
    v[200:220] = v[0]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 2.0])]
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    frame = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)] + odd, "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in vectors.similar_vectors(frame).collect()}
    assert [found[i]["n_links"] for i in range(300)] == links.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i, _ in odd)


def test_cover_trees_of_several_blocks_compare_only_near_nodes(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 32))
    v = centres.repeat(20, axis=0) + rng.normal(size=(1200, 32)) * rng.choice([0.1, 0.35], size=(1200, 1))
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(v))
    for _ in range(50):
        group = np.where(near, group, len(v)).min(axis=1)
    monkeypatch.setattr(vectors, "BLOCK", 200)
    frame = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.similar_vectors(frame).collect()}
    assert found == {i: (near[i].sum() - 1, group[i]) for i in range(len(v))}

    tight = centres.repeat(20, axis=0) + rng.normal(size=(1200, 32)) * 0.02
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (tight[::2], tight[1::2]))
    trees = tuple(np.stack(vectors.cover_levels(x), axis=1) for x in (a, b))
    i, j, compared = vectors.linked(a, b, trees, 0.9)
    assert len(i) == (a @ b.T >= 0.9).sum() and compared == 60 * 10 * 10


def test_classifiers_tell_held_out_documents_apart(spark, data_root):
    from headroom.llm import queries

    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").toPandas()
    for query, label in ((queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")):
        found = query(spark, folder).where("held_out").toPandas().merge(labels, on="doc_id")
        assert ((found.score >= 0.5) == (found[label] == 1)).mean() > 0.95


def test_classifiers_without_labels_give_a_constant(spark, docs):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.score_toxicity(docs, toxicity.fit(docs, none)).select("score").distinct().count() == 1
    assert cotraining.score_quality(docs, none, docs["doc_id"] >= 0).select("score").distinct().count() == 1


def test_tokens_across_a_border_go_to_the_larger_part(spark):
    frame = spark.createDataFrame([(1, "worthless", [("a", 0, 7), ("b", 7, 9)])], f"doc_id long, text string, parts {attribution.SECTIONS}")
    n = len(Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")).encode("worthless").ids)
    got = attribution.attribute_tokens(frame, tokenizer_path("byte_bpe_50k.json"), sections="parts").collect()
    assert sum(r["n_tokens"] for r in got) == n and {r["section"] for r in got} == {"a", "b"}


@pytest.mark.parametrize("rule, winner", [("most", "c"), ("first", "a")])
def test_tokens_over_many_short_sections_go_to_the_largest_or_first(spark, rule, winner):
    parts = [("c", 2, 11), ("a", 0, 1), ("b", 1, 2), ("empty", 0, 0)]
    frame = spark.createDataFrame([(1, "information", parts)], f"doc_id long, text string, parts {attribution.SECTIONS}")
    got = attribution.attribute_tokens(frame, tokenizer_path("byte_bpe_50k.json"), sections="parts", rule=rule).collect()
    assert {r["section"]: (r["n_tokens"], r["n_crossing"]) for r in got if r["n_tokens"]} == {winner: (1, 1)}
