"""Phrase-length jobs over the phrase store.

The length of a phrase counts the pieces between single spaces (U+0020),
trailing empty pieces dropped: '' has 1, a string of spaces 0, and a run of
spaces makes empty words that count.  Tabs and line breaks belong to words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvspark.functions.text import TOKEN_PATTERN, phrase_length
from kvspark.operators.aggregate import count_entries, histogram_lines, histogram_report, phrase_length_histogram
from kvspark.operators.collocations import collocations
from kvspark.operators.sketches import quantiles
from kvspark.workspace import read_table

LENGTH_QUANTILES = (0.5, 0.9, 0.99, 0.999)

# Neighbouring words with their counts and lift.
COLLOCATIONS_SQL = rf"""
WITH texts AS (SELECT regexp_extract_all(value, '{TOKEN_PATTERN}') AS w FROM phrase_entries),
     places AS (SELECT w, unnest(range(1, len(w))) AS i FROM texts),
     pairs AS (SELECT w[i] AS first, w[i + 1] AS second, count(*) AS n FROM places GROUP BY 1, 2),
     totals AS (SELECT *, CAST(sum(n) OVER (PARTITION BY first) AS BIGINT) AS first_n,
                       CAST(sum(n) OVER (PARTITION BY second) AS BIGINT) AS second_n, sum(n) OVER () AS total FROM pairs)
SELECT first, second, n, first_n, second_n,
       n * CAST(total AS DOUBLE) / (CAST(first_n AS DOUBLE) * second_n) AS lift
FROM totals
"""

# Number of words of a phrase, as SQL over ``value``.
_N_WORDS = r"""CASE WHEN value = '' THEN 1 WHEN rtrim(value, ' ') = '' THEN 0
     ELSE 1 + length(rtrim(value, ' ')) - length(replace(rtrim(value, ' '), ' ', '')) END"""

# Entries of the phrase store.
COUNT_ENTRIES_SQL = "SELECT count(*) AS n FROM phrase_entries"

# Words per phrase.
PHRASE_LENGTH_SQL = rf"SELECT key, CAST({_N_WORDS} AS BIGINT) AS n_words FROM phrase_entries"

# Phrases per number of words.
PHRASE_LENGTH_HISTOGRAM_SQL = rf"""
SELECT CAST({_N_WORDS} AS BIGINT) AS n_words, count(*) AS n FROM phrase_entries GROUP BY 1
"""

# The histogram with its total and star bars.
HISTOGRAM_REPORT_SQL = rf"""
SELECT n_words, n, CAST(sum(n) OVER () AS BIGINT) AS total, repeat('*', CAST(least(n, 80) AS INTEGER)) AS bar
FROM (SELECT CAST({_N_WORDS} AS BIGINT) AS n_words, count(*) AS n FROM phrase_entries GROUP BY 1)
"""

# The printed histogram report.
HISTOGRAM_LINES_SQL = rf"""
WITH h AS (SELECT CAST({_N_WORDS} AS BIGINT) AS n_words, count(*) AS n FROM phrase_entries GROUP BY 1)
SELECT CAST(1 AS BIGINT) AS line_no, 'TOTAL PHRASES ANALYZED: ' || CAST(sum(n) AS VARCHAR) || '. HISTOGRAM:' AS line FROM h
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY n_words) AS BIGINT),
       CASE WHEN length(CAST(n_words AS VARCHAR)) < 3 THEN rpad(CAST(n_words AS VARCHAR), 3, ' ')
            ELSE CAST(n_words AS VARCHAR) END
       || ' word phrases:' || repeat('*', CAST(least(n, 80) AS INTEGER)) || '(' || CAST(n AS VARCHAR) || ')'
FROM h
"""


def _phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "phrase_entries")


def phrase_entry_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n``: entries of the phrase store, empty and repeated phrases included."""
    return count_entries(_phrases(spark, data_dir))


def phrase_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key, n_words`` for every phrase."""
    return _phrases(spark, data_dir).select("key", phrase_length("value").alias("n_words"))


def phrase_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_words, n``: phrases per number of words."""
    return phrase_length_histogram(_phrases(spark, data_dir))


def phrase_histogram_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_words, n, total, bar``: the histogram with its total and a bar of at most 80 stars."""
    return histogram_report(phrase_length_histogram(_phrases(spark, data_dir)))


def phrase_histogram_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_no, line``: the histogram report as printed, total line first."""
    return histogram_lines(phrase_length_histogram(_phrases(spark, data_dir)))


def phrase_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``q, n_words``: estimated quantiles of words per phrase, non-decreasing in ``q``."""
    lengths = _phrases(spark, data_dir).select(phrase_length("value").alias("n_words"))
    return quantiles(lengths, F.col("n_words"), LENGTH_QUANTILES, "n_words")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of neighbouring words of the phrase store with its lift."""
    return collocations(read_table(spark, data_dir, "phrase_entries"))
