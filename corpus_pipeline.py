"""Cleans a corpus in stages and encodes what is left.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it keeps, with the
columns of ``documents``; the last returns their piece ids. ``docs`` are all rows that the stage before
kept. Missing and empty texts pass through all stages like any other text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundframe.llm.contamination import benchmark_matches
from soundframe.llm.lines import remove_repeated_lines
from soundframe.llm.near_copies import near_copy_groups
from soundframe.llm.pieces import default_model, encode_documents
from soundframe.llm.quality import KEEP_SCORE, fit_quality_model
from soundframe.session import fresh_path
from soundframe.sources.paths import table_path


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality score is high enough."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = fit_quality_model(docs, labels)
    return docs.where(model.score(F.col("text")) >= KEEP_SCORE)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that a document with a smaller id holds too."""
    changed = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return remove_repeated_lines(docs).withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and all that have no copy."""
    # The stage before has taken out most of the passages that documents share.
    copies = near_copy_groups(docs, banded=False).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = benchmark_matches(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of each document."""
    return encode_documents(docs, default_model())


STAGES = [
    ("quality", good_documents),
    ("line deduplication", without_repeated_lines),
    ("near copies", one_of_each_group),
    ("benchmark decontamination", without_benchmark_passages),
    ("piece encoding", as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet before the next reads it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
