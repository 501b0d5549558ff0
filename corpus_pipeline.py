"""A pipeline from raw documents to packed training sequences.

Every stage takes the documents that the stage before kept and returns them
with the same columns; the last one returns where each piece of each document
stands in the sequences.  Between stages the documents are written as Parquet,
so a lost executor costs only its own tasks.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvspark.llm.decontaminate import mark_benchmark_words
from kvspark.llm.linededup import remove_repeated_lines
from kvspark.llm.packing import TOKENIZER_FILE, pack_documents
from kvspark.llm.quality import repetition_signals
from kvspark.llm.similarity import similar_documents
from kvspark.workspace import read_table, stage


def _judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``judge`` returns, safe from results that share a name with a column."""
    aside = {c: f"__in_{c}" for c in docs.columns if c not in ("doc_id", "text")}
    return judge(docs.withColumnsRenamed(aside)).select(*(aside.get(c, c) for c in docs.columns)).toDF(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are long enough and do not repeat themselves."""
    return _judged(docs, lambda d: repetition_signals(d).filter("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of runs of lines; those left blank by this are copies and go."""
    left = _judged(docs, lambda d: remove_repeated_lines(d).filter((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    found = similar_documents(docs).select(F.col("doc_id").alias("__id"), "component_id").distinct()
    first = found.filter(F.col("__id").eqNullSafe(F.col("component_id")))
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("__id")), "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark passages."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return _judged(docs, lambda d: mark_benchmark_words(d, benchmark).filter("not contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, step in STAGES[:-1]:
        docs = stage(step(spark, docs, data_dir), "corpus")
    return STAGES[-1][1](spark, docs, data_dir)
