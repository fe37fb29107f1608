"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and
returns a DataFrame; all but the last return the columns of the documents they
were given, so a stage can be left out or run alone. ``run`` applies them to the
documents of a folder and stores what each one returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.llm.mixing import copies_taken, mix_sources
from headroom.llm.neardup import near_duplicates
from headroom.llm.packing import pack_documents
from headroom.llm.perplexity import quality_rules
from headroom.llm.queries import documents, known_good
from headroom.llm.storage import Scratch
from headroom.llm.substrings import keep_rest, remove_repeats
from headroom.llm.tokens import tokenizer_path


def _free(docs: DataFrame, name: str) -> str:
    """``name``, longer where the documents have a column of that name."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with the key by which the operators name rows, and its column."""
    key = _free(docs, "row_key")
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the surface rules and their language's perplexity band."""
    kept = quality_rules(docs, known_good(spark, sf_dir)).where("kept").select("row_key").distinct()
    keyed, key = _keyed(docs)
    return keyed.join(kept.toDF(key), key, "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id; documents without a word form no group."""
    alone = F.when(F.col("group_key").isNull(), F.col("row_key")).alias("alone")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    kept = near_duplicates(docs).groupBy("group_key", alone).agg(first).select("first.row_key")
    keyed, key = _keyed(docs)
    return keyed.join(kept.toDF(key), key, "left_semi").dropDuplicates([key]).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere; those with no word left go."""
    rest = keep_rest(docs, remove_repeats(docs))
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources by target weights takes it."""
    (keyed, key), copies, copy = _keyed(docs), _free(docs, "copies"), _free(docs, "copy")
    return (keyed.join(copies_taken(*mix_sources(docs)).toDF(key, copies), key)
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored and read again by the next."""
    docs, scratch = documents(spark, sf_dir), Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
