"""Removal of runs of lines that repeat, found by winnowing over line hashes.

A run counts as a repeat if it has several lines, or many words, or is a whole
document.  Other short runs stay, as they repeat by chance.

In every window of consecutive lines the smallest line hash is a fingerprint,
so any two equal runs of that length share one.  Runs of fewer lines that have
many words or are a whole document are fingerprints of their own.  Fingerprints
that occur once are dropped.  Around each of the others the match is extended
both ways: all windows that hold the fingerprint are compared across the
corpus, and of equal windows all but the first lose their lines.  A longer run
is a chain of such windows and goes as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvspark.workspace import read_table, stage

#: Consecutive lines that must repeat for them to be removed, however short they are.
RUN_LINES = 3
#: Words from which on fewer lines are removed too.
RUN_WORDS = 13

#: Thai, Lao, Burmese, Khmer, Japanese and Chinese, written without spaces; two of their characters count as a word.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
_WORD = rf"(?:[{_UNSPACED}]{{1,2}}+|[^\s{_UNSPACED}]++)"


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.rtrim(line))


def _has_words(text: Column, words: int) -> Column:
    """Whether a text has so many words; the rest of it is not read."""
    return text.rlike(rf"\A\s*+(?:{_WORD}\s*+){{{words}}}")


def _winnowed(run: int) -> Column:
    """Fingerprints of all windows of ``run`` lines, each with the lines of all windows around it."""
    minima = F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.size("lines") - run + 1), lambda i: F.array_min(F.slice("lines", i, F.lit(run))))
    )
    begin = lambda p: F.greatest(p["at"] - (run - 1), F.lit(0))
    around = lambda p: F.slice("lines.hash", begin(p) + 1, F.least(p["at"] + 1, F.lit(run)) + run - 1)
    prints = F.transform(minima, lambda p: F.struct(p["hash"].alias("print"), begin(p).alias("from"), around(p).alias("near"), F.lit(run).alias("run")))
    return F.when(F.size("lines") >= run, prints)


def _short_runs(run: int, words: int) -> Column:
    """Runs of ``run`` lines that have ``words`` words or are a whole document with words.

    Runs begin and end with words.  Those whose lines all have enough words are left to their lines.
    """
    parts = F.transform(F.sequence(F.lit(1), F.size("lines") - run + 1), lambda i: F.slice("lines", i, F.lit(run)))
    if run == 1:
        chosen = F.filter(parts, lambda part: part[0]["long"] | ((F.size("lines") == 1) & _has_words(part[0]["line"], 1)))
    else:
        joined = lambda part: F.array_join(part["line"], "\n")
        ends = lambda part: _has_words(part[0]["line"], 1) & _has_words(part[run - 1]["line"], 1)
        whole = lambda part: (F.size("lines") == run) & _has_words(joined(part), 1)
        chosen = F.filter(parts, lambda part: ~F.forall(part, lambda line: line["long"]) & (whole(part) | (_has_words(joined(part), words) & ends(part))))
    prints = F.transform(chosen, lambda part: F.struct(F.xxhash64(part["hash"]).alias("print"), part[0]["at"].alias("from"), part["hash"].alias("near"), F.lit(run).alias("run")))
    return F.when(F.size("lines") >= run, prints)


def repeated_lines(docs: DataFrame, run: int = RUN_LINES, words: int = RUN_WORDS) -> DataFrame:
    """Line numbers to remove per document: ``__key, __doc, removed``, only for documents that lose lines.

    ``docs`` has ``__key`` (the document's id), ``__doc`` (a hash of id and text) and ``text``.
    """
    line = lambda line, i: F.struct(_line_key(line).alias("hash"), i.alias("at"), _has_words(line, words).alias("long"), line.alias("line"))
    hashes = docs.select("__key", "__doc", F.transform(F.split("text", "\n", -1), line).alias("lines")).filter(F.col("lines").isNotNull())
    found = [_winnowed(run), *(_short_runs(n, words) for n in range(1, run))]
    prints = hashes.select("__key", "__doc", F.explode(F.concat(*(F.coalesce(x, F.array()) for x in found))).alias("p")).select("__key", "__doc", "p.*")
    prints = stage(prints, "prints")
    often = prints.groupBy("print").agg(F.count("*").alias("n")).filter("n > 1").select("print")
    starts = F.sequence(F.lit(0), F.size("near") - F.col("run"))
    windows = prints.join(often, "print").select(
        "__key", "__doc", "run", F.explode(F.transform(starts, lambda i: F.struct((F.col("from") + i).alias("at"), F.xxhash64(F.slice("near", i + 1, F.col("run"))).alias("window")))).alias("w")
    )
    windows = windows.select("__key", "__doc", "run", "w.at", "w.window")
    place = F.struct("__key", "__doc", "at")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last")
    later = windows.join(first.select("window", "first"), "window").filter(place != F.col("first"))
    covered = F.flatten(F.transform(F.collect_set(F.struct("at", "run")), lambda w: F.sequence(w["at"], w["at"] + w["run"] - 1)))
    return later.groupBy("__key", "__doc").agg(F.array_distinct(covered).alias("removed"))


def remove_repeated_lines(docs: DataFrame, run: int = RUN_LINES, key: str = "doc_id", words: int = RUN_WORDS) -> DataFrame:
    """The documents without later copies of repeated runs of lines, with ``n_lines`` and ``n_removed``.

    Runs of ``run`` or more lines go, and shorter ones that have ``words`` or
    more words, or that are a whole document and repeat another whole one.
    The first copy in order of ``key``, then line number, stays.  Lines are
    equal if they differ only in spaces at their end.  Repeats inside one
    document count too.  Rows equal in key and text are one document and are
    treated alike.  A null text stays null and has no lines.  Input columns
    called ``n_lines`` or ``n_removed`` are replaced.
    """
    source = docs.select(*(c for c in docs.columns if c.lower() not in ("n_lines", "n_removed")))
    keyed = source.withColumns({"__key": F.col(key), "__doc": F.xxhash64(key, "text")})
    gone = repeated_lines(keyed.select("__key", "__doc", "text"), run, words).select(F.col("__key").alias("__of"), F.col("__doc").alias("__which"), "removed")
    joined = keyed.join(gone, (F.col("__doc") == F.col("__which")) & F.col("__key").eqNullSafe(F.col("__of")), "left")
    lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed"))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return joined.select(
        *(text.alias(c) if c == "text" else F.col(c) for c in source.columns),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
    )


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without later copies of repeated runs of lines."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
