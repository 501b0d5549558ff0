"""Reducers of the map and reduce jobs, as DataFrame aggregations.

Every reducer here is an integer sum or count, so Spark aggregates partially
before the shuffle: a key holding a third of all rows reaches the exchange as
one row per map task.  Counts are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvspark.functions.columns import as_column
from kvspark.functions.text import phrase_length, star_bar, tokenize


def count_entries(df: DataFrame) -> DataFrame:
    """One row: ``n``, the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def count_by(df: DataFrame, col: Column | str, name: str = "category", count: str = "n") -> DataFrame:
    """Rows per non-null value of ``col``, compared byte for byte."""
    c = as_column(col)
    return df.where(c.isNotNull()).groupBy(c.alias(name)).agg(F.count(F.lit(1)).alias(count))


def sum_by_key(df: DataFrame, key: Column | str, value: Column | str) -> DataFrame:
    """``key, value``: the 64-bit sum of the non-null values per non-null key, null if all are null."""
    k = as_column(key)
    return df.where(k.isNotNull()).groupBy(k.alias("key")).agg(F.sum(as_column(value).cast("bigint")).alias("value"))


def tokens(df: DataFrame, text: str = "value", key: str = "key") -> DataFrame:
    """``key, pos, word``: one row per token occurrence, ``pos`` from 1."""
    return df.select(F.col(key).alias("key"), F.posexplode(tokenize(text)).alias("pos", "word")).select(
        "key", (F.col("pos") + 1).cast("bigint").alias("pos"), "word"
    )


def word_count(df: DataFrame, text: str = "value", word: str = "word", count: str = "n") -> DataFrame:
    """Occurrences of every whitespace token of ``text``, tokens kept byte for byte."""
    words = df.select(F.explode(tokenize(text)).alias(word))
    return words.groupBy(word).agg(F.count(F.lit(1)).alias(count))


def phrase_length_histogram(df: DataFrame, text: str = "value") -> DataFrame:
    """``n_words, n``: phrases per number of space-separated words."""
    return df.groupBy(phrase_length(text).alias("n_words")).agg(F.count(F.lit(1)).alias("n"))


def histogram_report(hist: DataFrame, max_width: int = 80) -> DataFrame:
    """Each bucket with the overall total and a bar of ``min(n, max_width)`` stars.

    The total is a window over the buckets alone, whose number is bounded by
    the number of distinct phrase lengths.
    """
    everything = Window.partitionBy()
    return hist.select(
        "n_words",
        "n",
        F.sum("n").over(everything).cast("bigint").alias("total"),
        star_bar("n", max_width).alias("bar"),
    )


def histogram_lines(hist: DataFrame, max_width: int = 80) -> DataFrame:
    """The printed report: a total line, then one bar line per length, ascending.

    ``line_no`` 1 holds ``TOTAL PHRASES ANALYZED: N. HISTOGRAM:``; then each
    length, padded to three characters, its bar and its count.  The total
    and the bars share one aggregation of the phrases.
    """
    header = hist.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total")).select(
        F.lit(1).cast("bigint").alias("line_no"),
        F.format_string("TOTAL PHRASES ANALYZED: %d. HISTOGRAM:", "total").alias("line"),
    )
    by_length = Window.orderBy("n_words")
    rows = hist.select(
        (F.row_number().over(by_length) + 1).cast("bigint").alias("line_no"),
        F.format_string("%-3d word phrases:%s(%d)", "n_words", star_bar("n", max_width), "n").alias("line"),
    )
    return header.unionByName(rows)
