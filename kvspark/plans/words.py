"""Word jobs over the phrase store and phrase text files.

A token is a maximal run of characters other than space, tab, LF, CR and
form feed, kept byte for byte.  The counting plan is always the same:
explode the tokens, aggregate partially per task, shuffle on the word,
aggregate finally; a word holding a third of the occurrences costs one row
per map task in the shuffle.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvspark.functions.text import tokenize
from kvspark.operators.aggregate import tokens, word_count
from kvspark.operators.sketches import approx_distinct
from kvspark.operators.userfn import flat_map, flat_map_pandas, reduce_by_key_pandas
from kvspark.plans.jobs import SUM, StoreSink, TextSink, run_job, word_mapper
from kvspark.sources import store as kv
from kvspark.sources.textio import read_text
from kvspark.workspace import new_dir, read_table

# Segments scanned by the segment-restricted word count: ids whose remainder
# modulo 16 is 0, 5 or 10.
CHOSEN_SEGMENTS = tuple(s for s in range(kv.SEGMENTS) if s % 16 in (0, 5, 10))

TOP_WORDS = 100
#: Words in a sketch of the most frequent ones.
TRACKED_WORDS = 20_000

# A token for Python user code: the same characters as the column tokenizer.
TOKEN = re.compile(r"[^ \t\n\r\f]+")

# Word counts over the phrase store, as SQL over a ``phrase_entries`` view.
WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM phrase_entries)
GROUP BY word
"""

# Word counts over the chosen segments of the phrase store.
SEGMENT_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM phrase_entries
      WHERE segment % 16 IN (0, 5, 10))
GROUP BY word
"""

# Token occurrences with their position in the phrase.
TOKENS_SQL = r"""
SELECT key, CAST(pos AS BIGINT) AS pos, words[pos] AS word
FROM (SELECT key, words, unnest(range(1, len(words) + 1)) AS pos
      FROM (SELECT key, regexp_extract_all(value, '[^ \t\n\r\f]+') AS words FROM phrase_entries))
"""

# (token, entry key) pairs, one per occurrence.
WORD_KEY_PAIRS_SQL = r"""
SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS key, key AS value FROM phrase_entries
"""

# The word store after counting the phrase store into a store holding tally_entries.
WORD_COUNT_UPSERT_SQL = r"""
WITH counts AS (
  SELECT word AS key, count(*) AS value
  FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM phrase_entries) GROUP BY word)
SELECT key, value FROM counts
UNION ALL
SELECT key, value FROM tally_entries WHERE key NOT IN (SELECT key FROM counts)
"""

# The same over the phrase text files.
FILE_WORD_COUNT_UPSERT_SQL = r"""
WITH counts AS (
  SELECT word AS key, count(*) AS value
  FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM phrase_lines) GROUP BY word)
SELECT key, value FROM counts
UNION ALL
SELECT key, value FROM tally_entries WHERE key NOT IN (SELECT key FROM counts)
"""

# word<TAB>count lines over the phrase store.
WORD_COUNT_LINES_SQL = r"""
SELECT word || chr(9) || CAST(count(*) AS VARCHAR) AS line
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM phrase_entries)
GROUP BY word
"""

# word<TAB>count lines over the phrase text files.
FILE_WORD_COUNT_LINES_SQL = r"""
SELECT word || chr(9) || CAST(count(*) AS VARCHAR) AS line
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM phrase_lines)
GROUP BY word
"""

# Word store of the documents loaded as phrases.
DOCUMENT_WORD_COUNT_SQL = r"""
SELECT word AS key, count(*) AS value
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word
"""

# Exact number of distinct tokens, which the estimate must approach.
DISTINCT_WORDS_SQL = r"""
SELECT count(DISTINCT word) AS n_distinct
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM phrase_entries)
"""


def _phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "phrase_entries")


def _phrase_lines_as_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase text lines as ``key, value`` rows, the key being the line's place in its file."""
    lines = read_table(spark, data_dir, "phrase_lines")
    return lines.select(F.col("offset").alias("key"), F.col("line").alias("value"))


def phrase_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, n``: occurrences of every token over all phrases of the store."""
    return word_count(_phrases(spark, data_dir))


def segment_word_counts(spark: SparkSession, data_dir: str, segments=CHOSEN_SEGMENTS) -> DataFrame:
    """``word, n`` over the phrase entries of the given segments only."""
    return word_count(kv.scan(spark, f"{data_dir.rstrip('/')}/phrase_entries.parquet", segments))


def phrase_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key, pos, word``: one row per token occurrence of every phrase."""
    return tokens(_phrases(spark, data_dir))


def word_key_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key, value``: a user map function turning each phrase into (token, entry key) pairs."""

    def mapper(key, value):
        return F.transform(tokenize(value), lambda w: F.struct(w.alias("key"), key.alias("value")))

    return flat_map(_phrases(spark, data_dir), mapper)


def word_count_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the phrase store's tokens and upsert them into a word store holding an earlier run.

    The store starts as ``tally_entries``; counted words replace their old
    value and every other key stays.  A second run gives the same store.
    """
    store = new_dir(spark, "word-store")
    kv.copy_store(spark, f"{data_dir.rstrip('/')}/tally_entries.parquet", store)
    run_job(_phrases(spark, data_dir), word_mapper, SUM, StoreSink(store))
    return kv.scan(spark, store).select("key", "value")


def file_word_count_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of the phrase text files and upsert them into the word store."""
    store = new_dir(spark, "word-store")
    kv.copy_store(spark, f"{data_dir.rstrip('/')}/tally_entries.parquet", store)
    run_job(_phrase_lines_as_pairs(spark, data_dir), word_mapper, SUM, StoreSink(store))
    return kv.scan(spark, store).select("key", "value")


def word_count_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the phrase store's tokens into ``word<TAB>count`` part files and read them back."""
    out = new_dir(spark, "word-lines")
    run_job(_phrases(spark, data_dir), word_mapper, SUM, TextSink(out))
    return read_text(spark, out)


def file_word_count_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every phrase text line into ``word<TAB>count`` part files."""
    out = new_dir(spark, "word-lines")
    run_job(_phrase_lines_as_pairs(spark, data_dir), word_mapper, SUM, TextSink(out))
    return read_text(spark, out)


def document_word_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load documents into a phrase store, count its words into a new word store and scan it.

    Documents with a null text are left out by the load.
    """
    work = new_dir(spark, "documents")
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("key"), F.col("text").alias("value"))
    kv.load(docs, f"{work}/phrases", drop_nulls=True)
    counts = word_count(kv.scan(spark, f"{work}/phrases")).select(F.col("word").alias("key"), F.col("n").alias("value"))
    kv.load(counts, f"{work}/words", unique=True)
    return kv.scan(spark, f"{work}/words").select("key", "value")


def distinct_word_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_distinct``: an estimate of the number of distinct tokens, within 2%."""
    words = _phrases(spark, data_dir).select(F.explode(tokenize("value")).alias("word"))
    return approx_distinct(words, "word")


def top_words(spark: SparkSession, data_dir: str, k: int = TOP_WORDS) -> DataFrame:
    """``word, n``: the ``k`` most frequent tokens.

    Each task keeps a sketch of at most ``TRACKED_WORDS`` words, and only the
    sketches move.  Counts are off by less than a thousandth of all tokens.
    """
    words = _phrases(spark, data_dir).select(F.explode(tokenize("value")).alias("word"))
    top = words.agg(F.expr(f"approx_top_k(word, {k}, {TRACKED_WORDS})").alias("top"))
    return top.select(F.inline("top")).toDF("word", "n")


def _split_words(key, value):
    """User map code: ``(token, 1)`` for every token of a phrase."""
    for word in TOKEN.findall(value):
        yield (word, 1)


def _add_partial_counts(pairs: pd.DataFrame) -> pd.DataFrame:
    """User combine code: one ``key, value`` row per word with its summed count."""
    return pairs.groupby("key", as_index=False, sort=False)["value"].sum()


def _word_totals(totals: pd.DataFrame) -> pd.DataFrame:
    """User reduce code: each word with its total count."""
    return pd.DataFrame({"word": totals["key"], "n": totals["value"].astype("int64")})


def user_code_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, n``: the word count run as Python map, combine and reduce code.

    The same job as :func:`phrase_word_counts`, written the way a user writes
    a mapper and a reducer in Python.  Spark runs the code on Arrow batches;
    the combiner sums per task before and after the shuffle, so a frequent
    word moves as one partial count per task.
    """
    pairs = flat_map_pandas(_phrases(spark, data_dir), _split_words, "key string, value bigint")
    return reduce_by_key_pandas(pairs, _word_totals, "word string, n bigint", _add_partial_counts,
                                "key string, value bigint")
