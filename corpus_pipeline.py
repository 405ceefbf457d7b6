"""Cleaning of a document corpus, from raw texts to token ids, stage by stage.

Every stage takes (spark, documents, folder of the tables) and returns what goes
on to the next. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm import (byte_bpe, contamination, line_duplicates, near_duplicates,
                          quality_rules)
from custlens.session import run_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good(docs)


def drop_duplicate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that earlier documents or lines have too.

    A document with no words left held nothing of its own, and goes.
    """
    return (line_duplicates.remove_duplicate_lines(docs)
            .where(F.col("text").rlike(r"[\p{L}\p{N}]"))
            .withColumn("n_chars", F.length("text").cast("long")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every class of near-duplicates."""
    return near_duplicates.keep_one_of_each_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return contamination.keep_clean(docs, benchmark)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document: (doc_id, ids)."""
    return byte_bpe.encode_texts(docs).select("doc_id", "ids")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_duplicate_lines),
    ("near-duplicate dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents, each written and read by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
