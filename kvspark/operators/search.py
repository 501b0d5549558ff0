"""A search index: for every word the entries that hold it, with a relevance weight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvspark.functions.text import tokenize
from kvspark.workspace import stage

# Folders that the words are spread over; looking up a word reads files of one.
FOLDERS = 64


def _folder(word: Column) -> Column:
    return F.pmod(F.crc32(word.cast("binary")), F.lit(FOLDERS)).cast("int")


def word_postings(entries: DataFrame) -> DataFrame:
    """``word, key, n, phrases, weight`` for every token and entry that holds it.

    ``n`` counts the token in the entry and ``phrases`` the entries that hold
    it.  The weight is ``n`` times the natural logarithm of the number of all
    entries divided by ``phrases``, so a word in every entry weighs nothing.
    """
    found = entries.select(F.explode(tokenize("value")).alias("word"), "key").groupBy("word", "key").agg(F.count(F.lit(1)).alias("n"))
    found = stage(found, "postings")
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("phrases"))
    weight = F.col("n") * F.log(F.lit(float(entries.count())) / F.col("phrases"))
    return found.join(spread, "word").select("word", "key", "n", "phrases", weight.alias("weight"))


def write_index(entries: DataFrame, path: str) -> None:
    """Write the postings of ``entries`` as a table in which one word is found without reading the rest.

    Words are spread over folders and sorted within files, so a lookup reads
    one folder, and there only the row groups that can hold the word.
    """
    placed = word_postings(entries).withColumn("folder", _folder(F.col("word"))).hint("rebalance", "folder")
    placed.sortWithinPartitions("folder", "word", "key").write.partitionBy("folder").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All postings of an index."""
    return spark.read.parquet(path).drop("folder")


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The entries that hold ``word``, most relevant first."""
    folder = spark.range(1).select(_folder(F.lit(word))).first()[0]
    found = spark.read.parquet(path).where((F.col("folder") == folder) & (F.col("word") == word))
    return found.drop("folder").orderBy(F.desc("weight"), "key")
