"""Quality rules: surface statistics and an n-gram perplexity band per language.

A modified Kneser-Ney model over characters is counted on the documents of a
language that pass surface checks, so that it does not learn junk. Documents
whose perplexity falls outside the language's band are rejected: repeated filler
scores far too low, symbol junk and broken text far too high. The band is as wide
as documents known to be good need it.

The model is a table of n-grams that grows with the corpus. No task holds all of
it: documents are scored in groups, each joined with the n-grams it contains.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.llm import words as w
from headroom.llm.storage import Scratch

ORDER, BITS = 4, 16  # an n-gram fills 64 bits
SHARED = ""  # language of documents that name none

HELD_GRAMS = 2_000_000  # a task passes its counts on at about this many
GROUP_BYTES = 8_000_000  # text scored together

IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])

STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def surface_stats(texts: w.Texts) -> dict[str, np.ndarray]:
    """Counts of words, characters in words, symbols, repeated lines and repeated words of each text."""
    data, rows = texts.data, texts.rows
    line_feeds = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([rows[:-1], line_feeds + 1]))
    ends = np.sort(np.concatenate([line_feeds, rows[1:]]))
    per_row = np.diff(np.searchsorted(line_feeds, rows)) + 1
    line_row = np.repeat(np.arange(len(rows) - 1), per_row)
    filled = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    line_row = line_row[filled]
    keys = w.span_hashes(w.BYTE_VALUES[data], starts[filled], ends[filled], w.BASE)
    keys = keys ^ w.mix(line_row.astype(np.uint64) + np.uint64(1))
    distinct = line_row[np.unique(keys, return_index=True)[1]]
    n_rows = len(rows) - 1
    dup_lines = np.bincount(line_row, minlength=n_rows) - np.bincount(distinct, minlength=n_rows)

    at, counts = w.windows(texts.first, 3)
    h = texts.word_hashes()
    row_salt = np.repeat(w.mix(np.arange(1, n_rows + 1, dtype=np.uint64)), counts)
    grams = w.mix(h[at] * np.uint64(3) + w.mix(h[at + 1] * np.uint64(5) + w.mix(h[at + 2]))) ^ row_salt
    twice = at[w.repeated(grams)]
    covered = np.zeros(len(h), bool)
    for k in range(3):
        covered[twice + k] = True
    return {
        "n_words": texts.n_words,
        "word_chars": w.row_sums(texts.inside & ((data & 0xC0) != 0x80), rows),
        "n_symbols": w.row_sums(IS_SYMBOL[data], rows),
        "n_dup_lines": dup_lines,
        "n_repeat_words": w.row_sums(covered, texts.first),
    }


def characters(texts: w.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all characters and each text's range of them.

    Those beyond 16 bits (emoji, rare ideographs) share the 8192 codes from 0xD800 on, which ordinary text does not use.
    """
    at = np.flatnonzero((texts.data & 0xC0) != 0x80)
    data = np.concatenate([texts.data, np.zeros(3, np.uint8)])
    codes = data[at].astype(np.uint64)
    wide = np.flatnonzero(codes >= 0xC0)
    for size, least in ((2, 0xC0), (3, 0xE0), (4, 0xF0)):
        wide = wide[data[at[wide]] >= least]
        value = (data[at[wide]] & (0x7F >> size)).astype(np.uint64)
        for k in range(1, size):
            value = value << np.uint64(6) | (data[at[wide] + k] & 0x3F).astype(np.uint64)
        codes[wide] = value
    return np.where(codes > 0xFFFF, 0xD800 + codes % 0x2000, codes), np.searchsorted(at, texts.rows)


def gram_codes(texts: w.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Code of each n-gram and each text's range of codes; none crosses a text's start."""
    chars, rows = characters(texts)
    codes = np.zeros(max(0, len(chars) - ORDER + 1), np.uint64)
    for k in range(ORDER):
        codes = codes << np.uint64(BITS) | chars[k: k + len(codes)]
    at, counts = w.windows(rows, ORDER)
    return codes[at].view(np.int64), np.concatenate([[0], np.cumsum(counts)])


def by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, w.Texts, list[tuple[str, int, int]]]]:
    """Slices of documents in order of language, with the first row and the end of each language."""
    for batch in w.slices(iter(batches), "text"):
        batch = batch.take(pc.sort_indices(batch.column("lang")))
        runs = pc.run_end_encode(batch.column("lang"))
        ends = runs.run_ends.to_pylist()
        yield batch, w.Texts(batch.column("text")), list(zip(runs.values.to_pylist(), [0, *ends[:-1]], ends, strict=True))


def count_grams(docs: DataFrame, min_words: int = 0, max_repeat_percent: int = 100, max_symbol_percent: int = 100) -> DataFrame:
    """Occurrences of each n-gram per language in texts that pass the surface checks: (lang, gram, n).

    N-grams that occur in other texts only have a count of 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        size = 0

        def merge() -> int:
            for name, parts in tables.items():
                grams, place = np.unique(np.concatenate([x[0] for x in parts]), return_inverse=True)
                n = np.bincount(place, np.concatenate([x[1] for x in parts]), len(grams))
                tables[name] = [(grams, n.astype(np.int64))]
            return sum(len(parts[0][0]) for parts in tables.values())

        def flush() -> Iterator[pa.RecordBatch]:
            for name, [(grams, n)] in tables.items():
                yield pa.RecordBatch.from_pydict({"lang": pa.repeat(name, len(grams)), "gram": grams, "n": n})
            tables.clear()

        for _, texts, languages in by_language(batches):
            codes, rows = gram_codes(texts)
            stats = surface_stats(texts)
            n_words = stats["n_words"]
            clean = ((n_words >= min_words) & (100 * stats["n_repeat_words"] <= max_repeat_percent * n_words)
                     & (100 * stats["n_symbols"] <= max_symbol_percent * n_words))
            learnt = np.repeat(clean, np.diff(rows))
            for name, start, end in languages:
                mine = slice(rows[start], rows[end])
                grams, place = np.unique(codes[mine], return_inverse=True)
                tables.setdefault(name, []).append((grams, np.bincount(place, learnt[mine], len(grams))))
                size += len(grams)
            if size > HELD_GRAMS:
                size = merge()
                if size > HELD_GRAMS // 2:
                    yield from flush()
                    size = 0
        merge()
        yield from flush()

    counts = docs.select("lang", "text").mapInArrow(w.lean(count), "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def kneser_ney(counts: DataFrame, scratch: Scratch) -> DataFrame:
    """Interpolated modified Kneser-Ney estimates of all n-grams in ``counts``: (lang, gram, log_p)."""
    by_order = [counts]
    for k in range(ORDER - 1, 0, -1):  # lower orders count the distinct characters before an n-gram
        shorter = F.col("gram").bitwiseAND((1 << BITS * k) - 1).alias("gram")
        by_order.insert(0, scratch.store(by_order[0].groupBy("lang", shorter).agg(F.count_if(F.col("n") > 0).alias("n"))))
    lower = by_order[0].groupBy("lang").agg((1 / F.count("*")).alias("lower")).withColumn("rest", F.lit(0).cast("long"))
    for k, c in enumerate(by_order):
        seen = [F.greatest(F.lit(1), F.count_if(F.col("n") == i)).alias(f"n{i}") for i in range(1, 5)]
        y = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
        off = [F.greatest(F.lit(0.0), F.least(F.lit(0.95 * i), i - (i + 1) * y * F.col(f"n{i + 1}") / F.col(f"n{i}"))).alias(f"off{i}")
               for i in range(1, 4)]
        discounts = c.groupBy("lang").agg(*seen).select("lang", *off)
        c = (c.join(F.broadcast(discounts), "lang")  # one row for each language
             .withColumn("off", F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, F.col("off1"))
                         .when(F.col("n") == 2, F.col("off2")).otherwise(F.col("off3")))
             .select("lang", "gram", "n", "off", F.shiftrightunsigned("gram", BITS).alias("context"),
                     F.col("gram").bitwiseAND((1 << BITS * k) - 1).alias("rest")))
        contexts = c.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.sum("off").alias("left"))
        known = (F.col("n") - F.col("off") + F.col("left") * F.col("lower")) / F.col("total")
        c = (c.join(contexts, ["lang", "context"]).join(lower, ["lang", "rest"])
             .select("lang", "gram", F.when(F.col("total") > 0, known).otherwise(F.col("lower")).alias("lower")))
        lower = c.withColumnRenamed("gram", "rest")
    return scratch.store(c.select("lang", "gram", F.log(F.greatest("lower", F.lit(1e-12))).cast("float").alias("log_p")))


def score(docs: DataFrame, model: DataFrame, scratch: Scratch) -> DataFrame:
    """Surface statistics and log perplexity of every document (null below ``ORDER`` characters).

    The documents of a language form groups by a hash, more for a larger language.
    Each group asks the model once for every n-gram it holds, so a task needs
    memory for the n-grams of one group only.
    """
    spark = docs.sparkSession
    sizes = scratch.store(docs.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")))
    size = sizes.agg(F.sum("size")).first()[0] or 0
    most = max(1, min(GROUP_BYTES, size // (4 * int(spark.conf.get("spark.sql.shuffle.partitions")))))
    groups = sizes.select("lang", F.ceil(F.coalesce("size", F.lit(0)) / most + 1e-9).alias("groups"))
    docs = (docs.join(F.broadcast(groups), "lang")  # one row for each language
            .withColumn("part", F.xxhash64("lang", F.pmod(F.xxhash64("row_key"), "groups"))).drop("groups"))

    def ask(rows: pa.Table) -> pa.Table:
        wanted: dict[str, list[np.ndarray]] = {}
        for _, texts, languages in by_language(rows.to_batches()):
            codes, bounds = gram_codes(texts)
            for name, start, end in languages:
                wanted.setdefault(name, []).append(np.unique(codes[bounds[start]: bounds[end]]))
        found = {name: np.unique(np.concatenate(parts)) for name, parts in wanted.items()}
        grams = np.concatenate([*found.values()])
        names = pa.array(list(found)).take(pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found.values()])))
        return pa.table({"part": pa.repeat(rows["part"][0], len(grams)), "lang": names, "gram": grams})

    def measure(rows: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by([("lang", "ascending"), ("gram", "ascending")]).combine_chunks()
        runs = pc.run_end_encode(answers["lang"].combine_chunks()) if len(answers) else None
        ends = runs.run_ends.to_pylist() if runs else []
        places = dict(zip(runs.values.to_pylist(), zip([0, *ends[:-1]], ends), strict=True)) if runs else {}
        grams, log_p = answers["gram"].to_numpy(), answers["log_p"].to_numpy()
        out = []
        for batch, texts, languages in by_language(rows.to_batches()):
            codes, bounds = gram_codes(texts)
            logs = np.zeros(len(codes))
            for name, start, end in languages:
                if bounds[end] > bounds[start]:
                    first, last = places[name]
                    mine = slice(bounds[start], bounds[end])
                    logs[mine] = log_p[first + np.searchsorted(grams[first:last], codes[mine])]
            n = np.diff(bounds)
            out.append(pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "row_key": batch.column("row_key"), "lang": batch.column("lang"),
                **{k: v.astype(np.int64) for k, v in surface_stats(texts).items()},
                "log_perplexity": pa.array(-w.row_sums(logs, bounds) / np.maximum(n, 1), mask=n == 0)}))
        return pa.Table.from_batches(out)

    asked = docs.groupBy("part").applyInArrow(lambda rows: w.released(ask(rows)), "part long, lang string, gram long")
    answers = asked.join(model, ["lang", "gram"]).select("part", "lang", "gram", "log_p")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        lambda rows, answers: w.released(measure(rows, answers)), f"doc_id {kind}, row_key long, lang string, {STATS}, log_perplexity double")


def quality_rules(docs: DataFrame, good: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                  min_words: int = 50, max_repeat_percent: int = 50, max_symbol_percent: int = 10,
                  false_rejections: float = 0.002) -> DataFrame:
    """Judge every document by its surface statistics and its language's perplexity band.

    A document fails the base rules with fewer than ``min_words`` words, or when
    more than ``max_repeat_percent`` percent of them lie in three-word windows
    found twice. Language models learn from the others, without those that have
    more than ``max_symbol_percent`` symbols to 100 words.

    A band is a range around the median log perplexity of the documents its model
    has learnt from, as a multiple of it. The multiples are those that reject a share
    of ``false_rejections`` of the documents in ``good``, a table of ids of documents
    known to be good, half of them on each side. Without any such document, those
    that the models have learnt from take their place.

    The result has one row per document, with ``row_key`` as a hash of id and text.
    Null and empty texts have no words and fail. Rows are judged one by one, so
    repeated rows and null ids give equal verdicts; an empty table gives an empty
    result. Columns other than the three named are not read.
    """
    scratch = Scratch(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.xxhash64(F.col(doc_id), F.col(text)).alias("row_key"),
                       F.coalesce(F.col(lang).cast("string"), F.lit(SHARED)).alias("lang"))
    counts = scratch.store(count_grams(docs, min_words, max_repeat_percent, max_symbol_percent))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    scored = scratch.store(score(docs, kneser_ney(counts, scratch), scratch).withColumn("base_failed", failed))

    learnt = scored.where(~F.col("base_failed") & (100 * F.col("n_symbols") <= max_symbol_percent * F.col("n_words")))
    middles = scratch.store(learnt.groupBy("lang").agg(F.percentile_approx("log_perplexity", 0.5, 10_000).alias("middle")))
    tails = F.percentile_approx(F.col("log_perplexity") / F.col("middle"),
                                F.array(F.lit(false_rejections / 2), F.lit(1 - false_rejections / 2)), 100_000)
    known = learnt
    if good is not None:
        known = scored.where("not base_failed").join(good.select(F.col(doc_id).alias("doc_id")), "doc_id", "left_semi")
    lowest, highest = (known.join(F.broadcast(middles), "lang").agg(tails).first()[0]
                       or learnt.join(F.broadcast(middles), "lang").agg(tails).first()[0] or (None, None))
    bands = middles.select("lang", (F.col("middle") * F.lit(lowest).cast("double")).alias("lowest"),
                           (F.col("middle") * F.lit(highest).cast("double")).alias("highest"))
    inside = F.coalesce(F.col("log_perplexity").between(F.col("lowest") - 1e-9, F.col("highest") + 1e-9), F.lit(True))
    return (scored.join(F.broadcast(bands), "lang", "left")
            .withColumn("kept", ~F.col("base_failed") & inside)
            .select("doc_id", "row_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", F.exp("log_perplexity").alias("perplexity"), "lowest", "highest"))
