"""Runnable queries over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.llm.attribution import attribute_tokens
from headroom.llm.audit import audit_filters
from headroom.llm.cotraining import score_quality
from headroom.llm.language import fit_languages, identify_languages
from headroom.llm.mixing import mix_sources, words_taken
from headroom.llm.neardup import near_duplicates
from headroom.llm.packing import pack_documents
from headroom.llm.perplexity import quality_rules
from headroom.llm.substrings import remove_repeats
from headroom.llm.tokenfiles import read_token_files, write_token_files
from headroom.llm.tokens import tokenizer_path
from headroom.llm.toxicity import fit, score_toxicity
from headroom.llm.vectors import similar_vectors


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def known_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of documents labelled as good, without those held out."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where((F.col("quality") == 1) & ~held_out()).select("doc_id")


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five surface filters remove in each of their 120 orders, by language."""
    return audit_filters(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def perplexity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surface statistics of every document and whether it passes them and its language's perplexity band."""
    return quality_rules(documents(spark, data_dir), known_good(spark, data_dir)).drop("row_key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by target weights takes of each document."""
    return words_taken(*mix_sources(documents(spark, data_dir)))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every token piece of every document in sequences of 2048 tokens."""
    return pack_documents(documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids in Arrow files; returns what reading them back gives per document."""
    return read_token_files(write_token_files(documents(spark, data_dir), tokenizer_path("word_bpe_49k.json")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 75% of their five-word shingles."""
    return near_duplicates(documents(spark, data_dir)).select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur twice in the corpus."""
    return remove_repeats(documents(spark, data_dir)).select("doc_id", "n_words", "n_removed", "kept_sha256")


def fold(folds: int, number: int) -> Column:
    """Whether a document belongs to one of so many parts, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == number, F.lit(False))


def held_out() -> Column:
    """A fifth of all documents that nothing learns from by its label."""
    return fold(5, 0)


def language_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likeliest language of each document, learnt from the named languages of two thirds of them."""
    docs, tested = documents(spark, data_dir), fold(3, 1)
    return identify_languages(docs, fit_languages(docs.where(~tested)), ["doc_id", tested.alias("held_out")])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, learnt from the labelled documents that are not held out."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = fit(docs, labels.where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors linked by a cosine of at least 0.9 and the groups they form."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, by classifiers of its wording and of its metadata."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    return score_quality(documents(spark, data_dir), labels, ~held_out()).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).alias("kept"))


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each line of every document, from one encoding of the whole text."""
    return attribute_tokens(documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"))
