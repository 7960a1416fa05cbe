"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads what its predecessor wrote, so a failed run loses one stage at
most and no stage plans the work of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.decontamination import without_benchmark
from forecourt.llm.near_duplicates import near_duplicates
from forecourt.llm.packing import pack_documents
from forecourt.llm.queries import tokenizer_path, toxicity_model
from forecourt.llm.repeated_lines import without_repeated_lines
from forecourt.llm.toxicity import without_toxic
from forecourt.plans.store import scratch_path
from forecourt.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return without_toxic(docs, toxicity_model(spark, data_dir))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages an earlier one holds; those that were nothing else go."""
    cut = without_repeated_lines(docs)
    left = cut.where((F.col("lines_removed") == 0) | (F.trim(F.translate("text", "\n\t\r", "   ")) != ""))
    return left.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    gone = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(gone, F.col("doc_id") == F.col("_copy"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, dealt into sequences."""
    return pack_documents(docs, tokenizer_path(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed pieces with their token ids."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus-stage")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
