"""How document filters interact: what each removes, and would remove, in every order of applying them.

Each filter stores the ids of the documents that fail it. What a filter removes after
others is its id table without the ids in theirs (a left-anti join), and what they have
made redundant is the part that is in theirs (a left-semi join). Only the set of
earlier filters matters for that, not their order, so each set is joined once and
the orders are put together from the counts.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from headroom.llm.storage import Scratch

LOSSES = ("good", "toxic")
COUNTS = ("removed", *(f"{x}_lost" for x in LOSSES))


def surface_failures(text: Column) -> dict[str, Column]:
    """Failure conditions of surface filters that look at one text alone, by letter.

    A: under 100 words; B: fewer than 80% of the words are distinct; C: over 10% of the
    characters are capital letters A to Z; D: holds one of ``#$%&*|``.
    """
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def with_repeats(rows: DataFrame, name: str) -> DataFrame:
    """Add ``name``: whether a smaller ``doc_id`` has the same text; a null id counts as the largest.

    Texts are known by their SHA-256 in ``_digest``. The smallest id of each is found with a
    partial aggregation, so copies of one text are spread over all tasks.
    """
    first = rows.groupBy(F.col("_digest").alias("_text")).agg(F.min("doc_id").alias("_first"))
    later = F.coalesce(F.col("_first") < F.col("doc_id"), F.col("doc_id").isNull() & F.col("_first").isNotNull())
    return rows.join(first, F.col("_digest") == F.col("_text")).withColumn(name, later).drop("_digest", "_text", "_first")


def store_failures(documents: DataFrame, labels: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """One id table for each filter, written in one pass, and the number of documents of each part.

    E, the repeated text, is the only filter that compares documents; no text is shuffled for
    it. The tables share a folder, one partition (``filter``) each. A document is known by its id and
    a checksum of its text, so rows that share an id stay apart.
    """
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("part"))
    failures = surface_failures(F.col("text"))
    rows = with_repeats(docs.select(
        "part", "doc_id", F.struct("doc_id", F.xxhash64("text").alias("text")).alias("document"),
        F.unhex(F.sha2("text", 256)).alias("_digest"), *[fails.alias(name) for name, fails in failures.items()]), "E")
    failing = F.filter(F.array(*[F.when(F.col(name), F.lit(name)) for name in (*failures, "E")]), lambda x: x.isNotNull())
    judged = scratch.store(rows.select("part", "doc_id", "document", failing.alias("failing")))
    sides = labels.groupBy(F.col("doc_id").alias("_labelled")).agg(
        F.max(F.coalesce((F.col("quality") == 1).cast("int"), F.lit(0))).alias("good"),
        F.max(F.coalesce((F.col("toxic") == 1).cast("int"), F.lit(0))).alias("toxic"))
    ids = (judged.where(F.size("failing") > 0).join(sides, F.col("doc_id") == F.col("_labelled"), "left")
           .select("document", "part", F.explode("failing").alias("filter"), *[F.coalesce(x, F.lit(0)).alias(x) for x in LOSSES]))
    return scratch.store(ids, "filter"), judged.groupBy("part").agg(F.count("*").alias("documents"))


def removals(failures: DataFrame, filters: str) -> DataFrame:
    """What each filter removes after each set of others, by part.

    ``earlier`` is the set of filters applied before, as bits in the order of ``filters``.
    The ids are dealt out once; every set meets the others' id tables where they lie.
    """
    bit = reduce(lambda found, k: found.when(F.col("filter") == filters[k], 1 << k), range(1, len(filters)), F.when(F.col("filter") == filters[0], 1))
    dealt = failures.withColumn("bit", bit).repartition("document")
    sets = F.filter(F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1)), lambda s: s.bitwiseAND(F.col("bit")) == 0)
    own = dealt.withColumn("earlier", F.explode(sets))
    others = dealt.select(F.col("document").alias("_document"), F.col("bit").alias("_bit"))
    gone = (F.col("document") == F.col("_document")) & (F.col("_bit").bitwiseAND(F.col("earlier")) != 0)
    by = ["part", "filter", "earlier"]
    removed = own.join(others, gone, "left_anti").groupBy(*by).agg(
        F.count("*").alias("removed"), *[F.sum(x).alias(f"{x}_lost") for x in LOSSES])
    redundant = own.join(others, gone, "left_semi").groupBy(*by).agg(F.count("*").alias("redundant"))
    return removed.join(redundant, by, "full").fillna(0, [*COUNTS, "redundant"])


def audit_filters(documents: DataFrame, labels: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Effects of every filter at every place of every order, for each language (null: an empty name).

    ``documents`` has ``doc_id``, ``text`` and ``lang``; a null text counts as empty, repeated rows count
    again, and no documents give no rows. ``labels`` has ``doc_id``, ``quality`` and ``toxic``; of several
    labels of one id, any that is set counts.

    Returns ``part``, ``filter_order``, ``step`` and ``filter`` with the documents ``kept`` after the step and
    ``removed`` in it, those that fail but were ``redundant`` because an earlier filter had removed them,
    ``unique_fails`` that fail no other filter, ``good_lost`` and ``toxic_lost`` of the removed, and
    ``shapley``, what the filter removes in all orders together.
    """
    scratch = Scratch(documents.sparkSession)
    failures, parts = store_failures(documents, labels, scratch)
    counts = scratch.store(removals(failures, filters))
    places = [("".join(order), k + 1, f, sum(1 << filters.index(x) for x in order[:k]))
              for order in permutations(filters) for k, f in enumerate(order)]
    orders = documents.sparkSession.createDataFrame(places, "filter_order string, step int, filter string, earlier int")
    steps = F.explode(F.array(*[F.struct(F.lit(f).alias("filter"), F.lit(s).alias("earlier")) for f, s in sorted({p[2:] for p in places})]))
    every = parts.select("part", "documents", steps.alias("_")).select("part", "documents", "_.*")
    by = ["part", "filter"]
    full = every.join(counts, [*by, "earlier"], "left").fillna(0, [*COUNTS, "redundant"])
    last = F.max(F.struct("earlier", "removed")).over(Window.partitionBy(*by))["removed"]  # after all the others
    placed = full.withColumn("unique_fails", last).join(F.broadcast(orders), ["filter", "earlier"])
    before = Window.partitionBy("part", "filter_order").orderBy("step")
    return placed.select(
        "part", "filter_order", "step", "filter", (F.col("documents") - F.sum("removed").over(before)).alias("kept"),
        "removed", "redundant", "unique_fails", *COUNTS[1:], F.sum("removed").over(Window.partitionBy(*by)).alias("shapley"))
