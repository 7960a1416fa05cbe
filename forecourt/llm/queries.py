"""The corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import (
    decontamination,
    group_packing,
    html_content,
    language_model,
    licenses,
    near_duplicates,
    packing,
    phrases,
    quality_rules,
    repeated_lines,
    secret_scan,
    toxicity,
)
from forecourt.sources.tables import read_table


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], packing.TOKENIZER)


def remainder(divisor: int) -> F.Column:
    """A document's fold: the checksum of its id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens: where each piece of each document lies."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a word-pair model of four fifths of them."""
    held_out = F.coalesce(remainder(5) == 1, F.lit(False))
    scored = language_model.language_model_scores(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies each document belongs to, and the one that stands for it."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_lines.without_repeated_lines(docs)


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, the rules it fails and whether it is kept."""
    ledger = quality_rules.quality_ledger(read_table(spark, data_dir, "documents"))
    base = quality_rules.passes(quality_rules.POLICIES["base"])
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~base).alias("base_failed"),
        quality_rules.passes(quality_rules.POLICIES["v1"]).alias("kept"),
        "failures",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Classifier:
    """The classifier, fitted on the labelled documents of three of four folds."""
    labels = read_table(spark, data_dir, "labels").where(remainder(4) != 2)
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; the fold that fitting leaves out is marked."""
    scored = toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    held_out = F.coalesce(remainder(4) == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, plain or wrapped in encodings."""
    return secret_scan.secret_scan(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_content.extract_pages(read_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item, whole or with a few edits."""
    return decontamination.benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return licenses.license_scan(read_table(spark, data_dir, "documents"))


def padding_free_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens, or smaller powers of two, without padding."""
    return group_packing.pack_in_groups(read_table(spark, data_dir, "documents"), tokenizer_path())


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of two or three words in each language."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
